-- uses: run_reports, result_cells
WITH lines AS (
    SELECT path, line_no, any_value(cell) FILTER (column_name = 'Host_alias') AS host_alias,
           list(number) FILTER (column_name IN ('max_node.cpu.usr', 'max_node.cpu.sys')) AS peaks
    FROM result_cells
    WHERE is_first
    GROUP BY ALL
)
SELECT path, line_no, attr_values[list_position(attr_keys, 'op')] AS op,
       attr_values[list_position(attr_keys, 'size')] AS size,
       attr_values[list_position(attr_keys, 'workers')] AS workers, host_alias,
       coalesce(list_sum(peaks), 0) AS sum_cpu_peak, list_avg(peaks) AS avg_cpu_peak
FROM run_reports JOIN lines USING (path)
WHERE is_host_report AND len(peaks) = 2
