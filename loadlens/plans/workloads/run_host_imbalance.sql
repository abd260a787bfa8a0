-- uses: run_samples
WITH levels AS (
    SELECT run_id, measurement, host, avg(value) AS level,
           max(level) OVER (PARTITION BY run_id, measurement) AS peak
    FROM run_samples
    WHERE host IS NOT NULL AND measurement IN ('netdata.node.cpu.usr', 'netdata.node.cpu.wait')
    GROUP BY run_id, measurement, host
    HAVING count(*) >= 5
), led AS (
    SELECT *, min(host) FILTER (peak - level <= 1e-9 * abs(peak))
              OVER (PARTITION BY run_id, measurement) AS top_host
    FROM levels
)
SELECT run_id, measurement, count(*) AS host_count, top_host,
       max(level) FILTER (host = top_host) AS top_level,
       avg(level) FILTER (host <> top_host) AS others_level,
       top_level / nullif(others_level, 0) AS ratio
FROM led
GROUP BY run_id, measurement, top_host
HAVING host_count >= 2
