WITH names AS (
    SELECT measurement, count(*) AS point_count,
           count(DISTINCT (db, host)) FILTER (host IS NOT NULL) AS host_count
    FROM points
    GROUP BY ALL
)
SELECT metric_id, names.measurement, names.measurement = line.measurement AS is_exact,
       point_count, host_count
FROM names JOIN metric_lists line ON try(regexp_matches(names.measurement, line.measurement, 's'))
