-- The metric lines that make a report column: of equal lines, the first.
SELECT agg, measurement, min(metric_id) AS metric_id,
       agg || '_' || regexp_replace(replace(measurement, ' ', ''), '^netdata\.', '') AS column_name
FROM metric_lists
WHERE agg IN ('mean', 'sum', 'max')
GROUP BY agg, measurement
