-- uses: range_samples
WITH counted AS (
    SELECT *, count(*) OVER (PARTITION BY target_id, range_id, measurement, value) AS times
    FROM range_samples
), figures AS (
    SELECT target_id, range_id, measurement,
           unnest(['min', 'count', 'median', 'stddev', 'spread', 'first', 'last', 'mode']) AS agg,
           unnest([min(value), count(*), median(value), stddev_samp(value), max(value) - min(value),
                   first(value ORDER BY ts, value DESC), last(value ORDER BY ts, value),
                   first(value ORDER BY times DESC, value)]) AS value
    FROM counted
    GROUP BY target_id, range_id, measurement
), cells AS (
    FROM targets, time_ranges, metric_lists
    WHERE agg IN ('min', 'count', 'median', 'stddev', 'spread', 'first', 'last', 'mode')
)
SELECT target_id, range_id, metric_id, agg, value
FROM cells LEFT JOIN figures USING (target_id, range_id, agg, measurement)
