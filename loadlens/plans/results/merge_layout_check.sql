-- uses: run_reports, root_headers, data_lines
WITH layouts AS (
    SELECT path, is_empty, if(is_empty, [], attr_keys || header) AS own,
           if(is_empty, [], root_header) AS expected
    FROM run_reports LEFT JOIN root_headers USING (root)
    WHERE is_host_report
)
SELECT path,
       CASE WHEN is_empty THEN 'empty' WHEN own = expected THEN 'same'
            WHEN list_sort(own) = list_sort(expected) THEN 'reordered'
            ELSE 'different' END AS status,
       list_sort(list_distinct([n FOR n IN expected IF NOT list_contains(own, n)]))
           AS missing_names,
       list_sort(list_distinct([n FOR n IN own IF NOT list_contains(expected, n)])) AS extra_names,
       coalesce(short_lines, 0) AS short_lines, coalesce(long_lines, 0) AS long_lines
FROM layouts
LEFT JOIN (
    SELECT path, count(*) FILTER (len(fields) < len(header)) AS short_lines,
           count(*) FILTER (len(fields) > len(header)) AS long_lines
    FROM data_lines
    GROUP BY path
) USING (path)
