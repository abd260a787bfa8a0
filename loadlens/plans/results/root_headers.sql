-- The header of each root's merged report: the layout of its first non-empty report.
-- uses: run_reports
SELECT root, arg_min(attr_keys || header, dir) AS root_header
FROM run_reports
WHERE is_host_report AND NOT is_empty
GROUP BY root
