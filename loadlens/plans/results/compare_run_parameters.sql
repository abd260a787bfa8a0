-- uses: run_reports, run_attributes, result_cells
SELECT attr_key, attr_value, column_name, count(DISTINCT path) AS file_count,
       count(*) AS cell_count,
       avg(number) AS mean_value, min(number) AS min_value, max(number) AS max_value
FROM run_reports JOIN run_attributes USING (root, dir) JOIN result_cells USING (path)
WHERE is_host_report AND is_first AND number IS NOT NULL
  AND column_name NOT IN ('Host_alias', 'Start_Time', 'End_Time')
GROUP BY ALL
