-- uses: samples, range_windows
WITH instants AS (
    SELECT range_id, db, host, measurement, epoch_us(ts) AS micros, avg(value) AS level
    FROM samples JOIN range_windows ON ts BETWEEN start_utc AND end_utc
    WHERE host IS NOT NULL
    GROUP BY ALL
), steps AS (
    SELECT *,
           (level + lag(level) OVER series) / 2 * (micros - lag(micros) OVER series) / 1e6 AS piece
    FROM instants
    WINDOW series AS (PARTITION BY range_id, db, host, measurement ORDER BY micros)
)
SELECT range_id, db, host, measurement, coalesce(sum(piece), 0) AS area,
       (max(micros) - min(micros)) / 1e6 AS covered_seconds,
       area / nullif(covered_seconds, 0) AS weighted_mean
FROM steps
GROUP BY range_id, db, host, measurement
