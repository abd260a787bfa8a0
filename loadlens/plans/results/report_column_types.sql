-- uses: result_lines, result_cells
WITH heads AS (
    SELECT path, generate_subscripts(fields, 1)::INT AS position, unnest(fields) AS column_name
    FROM result_lines
    WHERE line_no = 1 AND ends_with(path, '.csv')
), counts AS (
    SELECT path, position, column_name,
           count(line_no) FILTER (coalesce(cell, '') IN ('', 'None', 'null')) AS missing_count,
           count(number) AS number_count,
           count(line_no) - missing_count - number_count AS text_count,
           count(number) FILTER (regexp_full_match(cell, '[+-]?\d+')) AS integers
    FROM heads LEFT JOIN result_cells USING (path, position, column_name)
    GROUP BY path, position, column_name
)
SELECT path, position, column_name,
       CASE WHEN text_count > 0 THEN 'text' WHEN number_count = 0 THEN 'empty'
            WHEN integers = number_count THEN 'integer' ELSE 'float' END AS inferred_type,
       missing_count, number_count, text_count
FROM counts
