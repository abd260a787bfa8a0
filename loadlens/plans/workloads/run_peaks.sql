-- The maximum of each measurement per run and target.
-- uses: run_samples, target_hosts
SELECT run_id, target_id, measurement, max(value) AS value
FROM run_samples JOIN target_hosts USING (db, host)
GROUP BY ALL
