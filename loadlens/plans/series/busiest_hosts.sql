-- uses: samples, range_windows
WITH peaks AS (
    SELECT range_id, measurement, db, host, max(value) AS peak,
           first(ts ORDER BY value DESC, ts) AS peak_ts
    FROM samples JOIN range_windows ON ts BETWEEN start_utc AND end_utc
    WHERE host IS NOT NULL
      AND measurement IN (SELECT measurement FROM metric_lists WHERE agg = 'max')
    GROUP BY ALL
)
SELECT range_id, measurement,
       (row_number()
           OVER (PARTITION BY range_id, measurement ORDER BY peak DESC, db, host))::INT AS place,
       db, host, peak, peak_ts
FROM peaks
QUALIFY place <= 10
