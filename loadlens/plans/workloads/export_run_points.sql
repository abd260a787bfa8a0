-- uses: measured_runs, utc_points
SELECT run_id, count(ts) AS point_count, count(DISTINCT host) AS host_count,
       count(DISTINCT measurement) AS measurement_count, min(ts) AS first_ts, max(ts) AS last_ts
FROM measured_runs r LEFT JOIN utc_points p ON p.db = r.db AND ts BETWEEN start_utc AND end_utc
GROUP BY run_id
