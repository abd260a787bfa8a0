-- uses: run_reports, root_headers, data_lines
SELECT path, line_no, root, root_header AS header, attr_values || fields AS cells
FROM run_reports JOIN root_headers USING (root) JOIN data_lines USING (path)
WHERE is_host_report
