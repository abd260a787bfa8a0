-- uses: range_samples, report_metrics
WITH marked AS (
    SELECT *, CASE WHEN received_at <= TIMESTAMP '2022-09-23 00:00:00' THEN value END AS early
    FROM range_samples JOIN report_metrics USING (measurement)
)
SELECT target_id, range_id, metric_id,
       CASE agg WHEN 'mean' THEN avg(early) WHEN 'sum' THEN sum(early)
            ELSE max(early) END AS old_value,
       CASE agg WHEN 'mean' THEN avg(value) WHEN 'sum' THEN sum(value)
            ELSE max(value) END AS new_value,
       count(*) - count(early) AS added_points
FROM marked
GROUP BY target_id, range_id, metric_id, agg
HAVING added_points > 0
