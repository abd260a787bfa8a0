-- uses: run_reports, data_lines
WITH root_columns AS (
    SELECT root, true AS is_attribute, unnest(attr_keys) AS column_name FROM run_reports
    UNION
    SELECT root, false, unnest(header) FROM run_reports
)
SELECT path, line_no, is_attribute, column_name,
       if(is_attribute, attr_values[list_position(attr_keys, column_name)],
          fields[list_position(header, column_name)]) AS cell
FROM run_reports JOIN root_columns USING (root) JOIN data_lines USING (path, header)
