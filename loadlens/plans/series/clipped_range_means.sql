-- uses: range_samples
WITH RECURSIVE passes AS (
    SELECT target_id, range_id, count(*) AS point_count, list(value) AS kept, 0 AS rounds
    FROM range_samples
    WHERE measurement = 'netdata.proxy.latency.put'
    GROUP BY target_id, range_id
    UNION ALL
    SELECT target_id, range_id, point_count, survivors, rounds + 1
    FROM (
        SELECT *, [v FOR v IN kept IF abs(v - centre) <= 3 * deviation] AS survivors
        FROM (SELECT *, list_avg(kept) AS centre, list_stddev_samp(kept) AS deviation FROM passes)
    )
    WHERE rounds < 10 AND list_min(kept) < list_max(kept) AND len(survivors) < len(kept)
)
SELECT target_id, range_id, point_count, len(kept) AS kept_count, list_avg(kept) AS clipped_mean,
       rounds
FROM passes
QUALIFY rounds = max(rounds) OVER (PARTITION BY target_id, range_id)
