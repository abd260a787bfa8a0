-- uses: range_rollup
WITH curves AS (
    SELECT target_id, range_id, agg, measurement,
           list(timezone('UTC', bucket_start) ORDER BY bucket_start) AS instants,
           list(value ORDER BY bucket_start) AS bucket_values
    FROM range_rollup
    GROUP BY ALL
)
SELECT target_id, range_id, agg, measurement,
       format('{} ({}) - Server: {}', measurement, upper(agg[1]) || agg[2:], host_pattern) AS title,
       format('query_results/{0}-images/{0}_{1}_{2}_{3}_{4}_graph.png',
              host_pattern, replace(measurement, '.', '_'), agg,
              strftime(timezone('Asia/Tehran', instants[1]), '%Y%m%d_%H%M%S'),
              strftime(timezone('Asia/Tehran', instants[-1]), '%Y%m%d_%H%M%S')) AS file_path,
       [timezone('Asia/Tehran', t)::VARCHAR FOR t IN instants] AS bucket_times,
       bucket_values,
       [timezone('Asia/Tehran', t)::VARCHAR
        FOR t IN range(instants[1], instants[-1], INTERVAL 60 SECOND) || [instants[-1]]] AS ticks
FROM curves JOIN targets USING (target_id)
