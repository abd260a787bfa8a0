-- uses: run_reports, data_lines
SELECT path, line_no, attr_keys || header AS column_names,
       attr_values || list_resize(fields, len(header)) AS cells
FROM run_reports JOIN data_lines USING (path, header)
WHERE is_host_report
