-- The runs that have a period, with its bounds and those of the trimmed window.
-- uses: workload_windows
SELECT run_id, db, workload, start_utc, end_utc,
       start_utc + INTERVAL 60 SECOND AS window_start, end_utc - INTERVAL 60 SECOND AS window_end
FROM runs JOIN workload_windows USING (run_id)
WHERE status = 'ok'
