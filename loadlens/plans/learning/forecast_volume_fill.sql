-- uses: samples
WITH fills AS (
    SELECT *, (epoch_us(ts) - epoch_us(TIMESTAMP '2022-09-24 00:00:00')) / 3.6e9 AS elapsed_hours
    FROM samples
    WHERE measurement = 'netdata.volume.data.fill' AND host IS NOT NULL
)
SELECT db, host, count(*) AS point_count, regr_slope(value, elapsed_hours) AS slope_per_hour,
       regr_intercept(value, elapsed_hours) AS forecast_fill,
       if(slope_per_hour > 0.001, (100 - forecast_fill) / slope_per_hour, NULL) AS hours_to_full
FROM fills
GROUP BY db, host
HAVING count(DISTINCT ts) >= 12
