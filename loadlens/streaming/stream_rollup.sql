-- uses: samples
SELECT db, host, measurement, bucket_start, count(*) AS point_count, sum(value) AS sum_value,
       avg(value) AS mean_value, max(value) AS max_value
FROM samples
WHERE host IS NOT NULL AND received_at <= ts + INTERVAL 600 SECOND
GROUP BY ALL
