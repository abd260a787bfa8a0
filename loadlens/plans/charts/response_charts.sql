-- uses: load_responses
WITH curves AS (
    SELECT response_id, result_no, series_no, server, measurement, fn,
           list(timezone('UTC', ts) ORDER BY ts, pair_no) AS instants,
           list(value ORDER BY ts, pair_no) AS point_values
    FROM load_responses
    GROUP BY ALL
)
SELECT response_id, result_no, series_no,
       format('{} ({}) - Server: {}', measurement, upper(fn[1]) || lower(fn[2:]), server) AS title,
       format('query_results/{0}-images/{0}_{1}_{2}_{3}_{4}_graph.png',
              server, replace(measurement, '.', '_'), fn,
              strftime(timezone('Asia/Tehran', instants[1]), '%Y%m%d_%H%M%S'),
              strftime(timezone('Asia/Tehran', instants[-1]), '%Y%m%d_%H%M%S')) AS file_path,
       [timezone('Asia/Tehran', t)::VARCHAR FOR t IN instants] AS point_times,
       point_values,
       [timezone('Asia/Tehran', t)::VARCHAR
        FOR t IN range(instants[1], instants[-1], INTERVAL 60 SECOND) || [instants[-1]]] AS ticks
FROM curves
