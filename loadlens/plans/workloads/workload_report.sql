-- uses: measured_runs, workload_result_dirs, labelled_targets, report_metrics, run_peaks
WITH RECURSIVE queue AS (
    SELECT run_id, db, replace(workload, '.xml', '') AS base,
           row_number() OVER (PARTITION BY db ORDER BY submitted_at, run_id) AS turn
    FROM runs JOIN workload_result_dirs USING (run_id, db)
    WHERE workload_id IS NOT NULL
), folders AS (
    SELECT run_id, db, turn, [base] AS taken FROM queue WHERE turn = 1
    UNION ALL
    SELECT queue.run_id, db, queue.turn, list_append(taken, [
        name FOR name IN [base] || [base || '_' || number || '_' FOR number IN range(1, queue.turn)]
        IF NOT list_contains(taken, name)
    ][1])
    FROM folders JOIN queue USING (db)
    WHERE queue.turn = folders.turn + 1
), cells AS (
    SELECT *, taken[-1] AS result_dir
    FROM measured_runs JOIN folders USING (run_id, db) JOIN labelled_targets USING (db),
         report_metrics
    WHERE agg = 'max'
)
SELECT run_id, target_id, metric_id, result_dir, host_alias,
       timezone('Asia/Tehran', timezone('UTC', window_start))::VARCHAR AS start_time,
       timezone('Asia/Tehran', timezone('UTC', window_end))::VARCHAR AS end_time, column_name, value
FROM cells LEFT JOIN run_peaks USING (run_id, target_id, measurement)
