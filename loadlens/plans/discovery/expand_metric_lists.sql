-- uses: samples, target_hosts
WITH live AS (
    SELECT DISTINCT db, measurement
    FROM samples JOIN target_hosts USING (db, host)
    WHERE measurement <> '' AND ts BETWEEN '2022-09-23 00:09:50' AND '2022-09-23 00:10:00'
), names AS (
    SELECT db, agg, measurement, metric_id
    FROM targets, metric_lists
    WHERE NOT contains(measurement, '\w*')
    UNION
    SELECT db, agg, live.measurement, NULL
    FROM live, metric_lists line
    WHERE contains(line.measurement, '\w*')
      AND try(regexp_matches(live.measurement, line.measurement, 's'))
)
SELECT db, agg, measurement, min(metric_id) AS literal_id,
       (row_number() OVER (PARTITION BY db, agg ORDER BY literal_id NULLS LAST, measurement))::INT
           AS position
FROM names
GROUP BY db, agg, measurement
