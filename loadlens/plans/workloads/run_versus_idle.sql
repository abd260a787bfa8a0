-- uses: host_levels, samples, measured_runs
WITH idle AS (
    SELECT s.db, host, avg(value) AS idle_mean
    FROM samples s ANTI JOIN measured_runs r ON r.db = s.db AND ts BETWEEN start_utc AND end_utc
    WHERE measurement = 'netdata.node.cpu.usr'
    GROUP BY ALL
)
SELECT run_id, host, level AS run_mean, idle_mean, level / nullif(idle_mean, 0) AS ratio
FROM host_levels LEFT JOIN idle USING (db, host)
