-- uses: samples
WITH instants AS (
    SELECT db, host, measurement, ts, max(value) AS level FROM samples
    WHERE host IS NOT NULL GROUP BY ALL
), steps AS (
    SELECT *, level - lag(level) OVER series AS difference,
           (epoch_us(ts) - epoch_us(lag(ts) OVER series)) / 1e6 AS elapsed
    FROM instants
    WINDOW series AS (PARTITION BY db, host, measurement ORDER BY ts)
)
SELECT db, host, measurement, ts, difference, difference / elapsed AS per_second,
       if(per_second < 0, NULL, per_second) AS non_negative_per_second
FROM steps
WHERE elapsed IS NOT NULL
