-- uses: setting_lines
WITH lines AS (
    SELECT path, line_no, desk, left(file_name, -length('_metric_list.txt')) AS agg,
           replace(line, '\\', '\') AS measurement
    FROM setting_lines
    WHERE ends_with(file_name, '_metric_list.txt')
)
SELECT *,
       agg || '_' || regexp_replace(replace(measurement, ' ', ''), '^netdata\.', '') AS column_name,
       contains(measurement, '\w*') AS is_pattern,
       row_number() OVER (PARTITION BY path, measurement ORDER BY line_no) > 1 AS is_repeat,
       agg IN ('mean', 'sum', 'max', 'min', 'count', 'median', 'stddev', 'spread', 'first', 'last',
               'mode') AS known_agg
FROM lines
