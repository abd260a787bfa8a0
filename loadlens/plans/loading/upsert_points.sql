-- uses: samples
SELECT db, host, measurement, ts, value, received_at
FROM samples
WHERE host IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY db, host, measurement, ts ORDER BY received_at DESC, value DESC
) = 1
