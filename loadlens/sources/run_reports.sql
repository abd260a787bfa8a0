-- The CSV files in the result folders of runs that have attributes.
-- uses: run_attributes, result_lines
WITH folders AS (
    SELECT root, dir, list(attr_key ORDER BY position) AS attr_keys,
           list(attr_value ORDER BY position) AS attr_values
    FROM run_attributes
    GROUP BY ALL
)
SELECT path, folders.*, fields AS header, content = '' AS is_empty,
       path LIKE '%/all\_hosts\_output.csv' ESCAPE '\' AS is_host_report
FROM result_files
JOIN result_lines USING (path)
JOIN folders ON root = split_part(path, '/', 1) AND dir = split_part(path, '/', 2)
WHERE line_no = 1 AND regexp_full_match(path, '[^/]+/[^/]+/query_results/[^/]*\.csv')
