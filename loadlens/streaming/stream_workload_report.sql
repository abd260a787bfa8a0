-- uses: run_samples
SELECT run_id, host, window_start, window_end, count(*) AS point_count, max(value) AS max_cpu
FROM run_samples
WHERE measurement = 'netdata.node.cpu.usr' AND host IS NOT NULL
GROUP BY ALL
