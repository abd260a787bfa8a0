-- uses: measured_runs, load_stage_logs, host_levels
WITH done AS (
    SELECT run_id, sum(op_count)::BIGINT AS operations FROM load_stage_logs
    WHERE is_main GROUP BY ALL
), spent AS (
    SELECT run_id, sum(level) AS cluster_cpu FROM host_levels GROUP BY ALL
)
SELECT run_id, operations,
       if(end_utc > start_utc, operations / epoch(end_utc - start_utc), NULL) AS ops_per_second,
       cluster_cpu, ops_per_second / nullif(cluster_cpu, 0) AS ops_per_cpu
FROM measured_runs LEFT JOIN done USING (run_id) LEFT JOIN spent USING (run_id)
