-- uses: load_stage_logs, samples
WITH stages AS (
    SELECT run_id, db, stage, min(launched_at) AS opens, max(completed_at) AS closes
    FROM load_stage_logs JOIN runs USING (run_id)
    WHERE launched_at IS NOT NULL AND completed_at IS NOT NULL
    GROUP BY ALL
)
SELECT run_id, stage, host, count(*) AS point_count, avg(value) AS mean_cpu, max(value) AS max_cpu
FROM stages JOIN samples USING (db)
WHERE measurement = 'netdata.node.cpu.usr' AND host IS NOT NULL AND ts BETWEEN opens AND closes
GROUP BY ALL
