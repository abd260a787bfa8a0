-- uses: samples
WITH components AS (
    SELECT db, host, bucket_start, measurement, avg(value) AS level
    FROM samples
    WHERE host IS NOT NULL
      AND measurement IN ('netdata.node.cpu.usr', 'netdata.node.cpu.sys', 'netdata.node.cpu.wait')
    GROUP BY ALL
)
SELECT db, host, bucket_start, count(*)::INT AS component_count,
       sum(level) AS sum_cpu, avg(level) AS avg_cpu
FROM components
GROUP BY ALL
