-- uses: run_samples, target_hosts, resolve_metric_names
WITH charted AS (
    SELECT found.measurement
    FROM metric_lists JOIN resolve_metric_names found USING (metric_id)
    WHERE agg = 'max'
), buckets AS (
    SELECT run_id, target_id, measurement,
           date_diff('second', window_start, bucket_start) AS elapsed, max(value) AS peak
    FROM run_samples JOIN target_hosts USING (db, host)
    WHERE measurement IN (FROM charted)
    GROUP BY ALL
)
SELECT run_id, target_id, measurement, list(elapsed ORDER BY elapsed) AS offsets,
       list(peak ORDER BY elapsed) AS bucket_values
FROM buckets
GROUP BY ALL
