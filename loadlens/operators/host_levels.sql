-- Each host's mean CPU use in the window of each run.
-- uses: run_samples
SELECT run_id, db, workload, host, avg(value) AS level
FROM run_samples
WHERE measurement = 'netdata.node.cpu.usr' AND host IS NOT NULL
GROUP BY ALL
