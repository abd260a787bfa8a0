-- The points that carry a finite value.
-- uses: utc_points
SELECT *, time_bucket(INTERVAL 10 SECOND, ts) AS bucket_start
FROM utc_points
WHERE isfinite(value)
