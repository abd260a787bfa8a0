-- The mean, sum and maximum per target, range and measurement, one row for each.
-- uses: range_samples
SELECT target_id, range_id, measurement, count(*) AS point_count,
       unnest(['mean', 'sum', 'max']) AS agg,
       unnest([avg(value), sum(value), max(value)]) AS value
FROM range_samples
GROUP BY target_id, range_id, measurement
