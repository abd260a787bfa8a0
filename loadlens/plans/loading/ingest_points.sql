-- uses: utc_points
SELECT ts::DATE AS day, db,
       CASE WHEN host IS NULL OR host = '' THEN 'no_host'
            WHEN measurement = '' THEN 'no_measurement'
            WHEN value IS NULL OR NOT isfinite(value) THEN 'bad_value'
            ELSE 'accepted' END AS verdict,
       count(*) AS row_count, min(ts) AS first_ts, max(ts) AS last_ts
FROM utc_points
GROUP BY ALL
