-- uses: samples, target_hosts, resolve_metric_names
WITH names AS (
    SELECT DISTINCT agg, found.measurement
    FROM metric_lists line JOIN resolve_metric_names found USING (metric_id)
    WHERE contains(line.measurement, '\w*') AND found.measurement <> ''
)
SELECT db, agg, measurement, min(ts) AS first_ts, max(ts) AS last_ts,
       min(received_at) AS first_received_at
FROM samples JOIN target_hosts USING (db, host) JOIN names USING (measurement)
GROUP BY ALL
