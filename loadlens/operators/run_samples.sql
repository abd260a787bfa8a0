-- Every sample once per run of its db whose trimmed window holds it.
-- uses: samples, measured_runs
SELECT *
FROM samples JOIN measured_runs USING (db)
WHERE ts BETWEEN window_start AND window_end
