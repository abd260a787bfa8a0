-- uses: range_samples
SELECT target_id, range_id, measurement, ts, sum(sum(value)) OVER cell AS running_total,
       (sum(count(*)) OVER cell)::BIGINT AS running_count
FROM range_samples
WHERE measurement IN (SELECT measurement FROM metric_lists WHERE agg = 'sum')
GROUP BY target_id, range_id, measurement, ts
WINDOW cell AS (PARTITION BY target_id, range_id, measurement ORDER BY ts)
