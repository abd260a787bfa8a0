-- uses: load_targets, load_time_ranges, load_metric_lists, samples
WITH lines AS (
    SELECT desk, line_no AS target_line, db, host_pattern, host_alias
    FROM load_targets WHERE status = 'ok'
), hosts AS MATERIALIZED (
    SELECT desk, target_line, db, host
    FROM lines JOIN (SELECT DISTINCT db, host FROM points) USING (db)
    WHERE try(regexp_full_match(host, host_pattern, 's'))
), live AS (
    SELECT DISTINCT desk, measurement AS name
    FROM hosts JOIN samples USING (db, host)
    WHERE measurement <> '' AND ts BETWEEN '2022-09-23 00:09:50' AND '2022-09-23 00:10:00'
), names AS (
    SELECT desk, agg, measurement, false AS found FROM load_metric_lists WHERE NOT is_pattern
    UNION
    SELECT desk, agg, name, true FROM load_metric_lists JOIN live USING (desk)
    WHERE is_pattern AND try(regexp_matches(name, measurement, 's'))
), expanded AS (
    SELECT desk, agg, measurement, bool_and(found) AS discovered
    FROM names WHERE agg IN ('mean', 'sum', 'max') GROUP BY ALL
), cells AS (
    SELECT desk, target_line, path AS range_path, line_no AS range_line, agg, measurement,
           discovered, host_alias, start_time, end_time, start_utc, end_utc
    FROM lines JOIN load_time_ranges USING (desk) JOIN expanded USING (desk)
    WHERE status = 'ok'
), selected AS MATERIALIZED (
    FROM cells JOIN hosts USING (desk, target_line)
), figures AS (
    SELECT desk, target_line, range_path, range_line, agg, measurement,
           CASE any_value(agg) WHEN 'mean' THEN avg(value) WHEN 'sum' THEN sum(value)
                ELSE max(value) END AS value
    FROM selected JOIN samples USING (db, host, measurement)
    WHERE ts BETWEEN start_utc AND end_utc
    GROUP BY ALL
)
SELECT cells.* EXCLUDE (start_utc, end_utc),
       agg || '_' || regexp_replace(replace(measurement, ' ', ''), '^netdata\.', '') AS column_name,
       value
FROM cells LEFT JOIN figures USING (desk, target_line, range_path, range_line, agg, measurement)
