-- uses: utc_points
WITH lags AS (
    SELECT db, ts::DATE AS day, (epoch_us(received_at) - epoch_us(ts)) / 1e6 AS delay
    FROM utc_points
), ranked AS (
    SELECT *, 100 * count(*) OVER (PARTITION BY db, day ORDER BY delay)
              >= 99 * count(*) OVER (PARTITION BY db, day) AS in_tail
    FROM lags
)
SELECT db, day, count(*) AS row_count, count(*) FILTER (delay < 0) AS early_count,
       count(*) FILTER (delay > 10) AS after_10s, count(*) FILTER (delay > 120) AS after_120s,
       min(delay) FILTER (in_tail) AS p99_lag, max(delay) AS max_lag
FROM ranked
GROUP BY ALL
