-- uses: utc_points
WITH steps AS (
    SELECT *, epoch_us(ts) - epoch_us(lag(ts) OVER series) AS gap
    FROM utc_points
    WHERE host IS NOT NULL
    WINDOW series AS (PARTITION BY db, host, measurement ORDER BY ts)
)
SELECT db, host, measurement, count(*) AS row_count,
       count(*) FILTER (isfinite(value)) AS finite_count,
       count(DISTINCT ts) AS instant_count, min(ts) AS first_ts, max(ts) AS last_ts,
       nullif(max(gap), 0) / 1e6 AS longest_gap_seconds
FROM steps
GROUP BY ALL
