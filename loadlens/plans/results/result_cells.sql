-- One row per data line and header field, with the cell's text and its finite number, if any.
-- uses: data_lines
WITH cells AS (
    SELECT path, line_no, header, fields, generate_subscripts(header, 1)::INT AS position,
           unnest(header) AS column_name
    FROM data_lines
)
SELECT path, line_no, position, column_name, fields[position] AS cell,
       position = list_position(header, column_name) AS is_first,
       CASE WHEN regexp_full_match(cell, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
             AND isfinite(try_cast(cell AS DOUBLE)) THEN try_cast(cell AS DOUBLE) END AS number
FROM cells
