-- uses: measured_runs, samples
WITH levels AS (
    SELECT run_id, (epoch_us(ts) - epoch_us(start_utc)) // 10000000 * 10 AS elapsed,
           avg(value) AS level
    FROM measured_runs JOIN samples USING (db)
    WHERE measurement = 'netdata.node.cpu.usr' AND ts BETWEEN start_utc AND end_utc
    GROUP BY ALL
), splits AS (
    SELECT run_id, list(elapsed ORDER BY elapsed) AS starts, list(level ORDER BY elapsed) AS curve,
           unnest(generate_series(1, count(*) // 2)) AS head
    FROM levels
    GROUP BY run_id
    HAVING count(*) >= 6
), scored AS (
    SELECT *, head * list_var_pop(curve[:head])
              + (len(curve) - head) * list_var_pop(curve[head + 1:]) AS misfit
    FROM splits
)
SELECT run_id, starts[head + 1] AS warmup_seconds, list_avg(curve[:head]) AS warm_level,
       list_avg(curve[head + 1:]) AS steady_level, warmup_seconds <= 60 AS trim_enough
FROM scored
QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY round(misfit, 9), head) = 1
