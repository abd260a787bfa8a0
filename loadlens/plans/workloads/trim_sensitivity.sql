-- uses: measured_runs, samples
WITH trims AS (SELECT *, unnest([0, 30, 60, 90, 120]) AS trim_seconds FROM measured_runs),
     cpu AS (FROM samples WHERE measurement = 'netdata.node.cpu.usr')
SELECT run_id, trim_seconds, count(value) AS point_count, avg(value) AS mean_cpu
FROM trims
LEFT JOIN cpu ON cpu.db = trims.db
    AND ts BETWEEN start_utc + to_seconds(trim_seconds) AND end_utc - to_seconds(trim_seconds)
GROUP BY ALL
