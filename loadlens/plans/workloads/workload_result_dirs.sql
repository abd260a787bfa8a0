WITH announcements AS (
    SELECT run_id, line_no, regexp_extract_all(line, '[^ \t]+') AS words
    FROM submit_logs
    WHERE contains(line, 'ID')
), ids AS (
    SELECT run_id, arg_min(words[-1], line_no) AS workload_id
    FROM announcements
    WHERE len(words) >= 2
    GROUP BY run_id
), named AS (
    SELECT *, replace(workload, '.xml', '') AS base_name,
           row_number() OVER (
               PARTITION BY db, base_name, workload_id IS NULL ORDER BY submitted_at, run_id
           ) - 1 AS repeat_no
    FROM runs LEFT JOIN ids USING (run_id)
)
SELECT run_id, db, workload_id,
       CASE WHEN workload_id IS NULL THEN NULL WHEN repeat_no = 0 THEN base_name
            ELSE base_name || '_' || repeat_no || '_' END AS result_dir,
       (row_number() OVER (PARTITION BY db ORDER BY workload, run_id))::INT AS name_order
FROM named
