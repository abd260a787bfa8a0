-- uses: stage_fields
WITH ends AS (
    SELECT run_id, count(*)::INT AS main_lines,
           arg_min(stage_fields, line_no) AS opening, arg_max(stage_fields, line_no) AS closing
    FROM stage_fields
    WHERE ends_with(fields[1], 'main')
    GROUP BY run_id
)
SELECT run_id,
       CASE WHEN ends.main_lines IS NULL THEN 'no_main'
            WHEN opening.launched IS NULL OR closing.completed IS NULL THEN 'bad_time'
            ELSE 'ok' END AS status,
       coalesce(main_lines, 0) AS main_lines, opening.launched::VARCHAR AS start_local,
       closing.completed::VARCHAR AS end_local, opening.completed::VARCHAR AS first_end_local,
       opening.launched_at AS start_utc, closing.completed_at AS end_utc
FROM runs LEFT JOIN ends USING (run_id)
