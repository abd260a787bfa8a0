-- uses: load_targets, load_time_ranges, load_metric_lists, samples
WITH cells AS (
    SELECT desk, t.line_no AS target_line, r.path AS range_path, r.line_no AS range_line,
           m.path AS metric_path, m.line_no AS metric_line, host_alias, start_time, end_time,
           column_name, db, host_pattern, start_utc, end_utc, agg, measurement
    FROM load_targets t JOIN load_time_ranges r USING (desk) JOIN load_metric_lists m USING (desk)
    WHERE t.status = 'ok' AND r.status = 'ok' AND NOT is_repeat AND agg IN ('mean', 'sum', 'max')
), selected AS MATERIALIZED (
    SELECT cells.*, host
    FROM cells JOIN (SELECT DISTINCT db, host FROM points) USING (db)
    WHERE try(regexp_full_match(host, host_pattern, 's'))
), figures AS (
    SELECT desk, target_line, range_path, range_line, metric_path, metric_line,
           CASE any_value(agg) WHEN 'mean' THEN avg(value) WHEN 'sum' THEN sum(value)
                ELSE max(value) END AS value
    FROM selected JOIN samples USING (db, host, measurement)
    WHERE ts BETWEEN start_utc AND end_utc
    GROUP BY ALL
)
SELECT desk, target_line, range_path, range_line, metric_path, metric_line,
       host_alias, start_time, end_time, column_name, value
FROM cells
LEFT JOIN figures USING (desk, target_line, range_path, range_line, metric_path, metric_line)
