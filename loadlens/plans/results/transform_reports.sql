-- Each step puts its column in front, so that a name finds the newest column of that name.
-- uses: result_cells, data_lines
WITH RECURSIVE rules AS (
    SELECT *, row_number() OVER (PARTITION BY spec_dir ORDER BY spec_id) AS step
    FROM transform_specs
), sets AS (
    SELECT spec_dir, max(step) AS step, flatten(list(inputs)) AS consumed FROM rules GROUP BY ALL
), lines AS (
    SELECT path, line_no, header, list(number ORDER BY position) AS numbers
    FROM data_lines LEFT JOIN result_cells USING (path, line_no)
    WHERE ends_with(path, '/query_results/all_hosts_output.csv')
    GROUP BY ALL
), applied AS (
    SELECT path, line_no, spec_dir, 0::BIGINT AS step, header AS names, numbers FROM lines, sets
    UNION ALL
    SELECT path, line_no, spec_dir, rules.step, [op || '.' || new_name] || names,
           [if(op = 'sum',
               coalesce(list_sum([numbers[list_position(names, n)] FOR n IN inputs]), 0),
               list_avg([numbers[list_position(names, n)] FOR n IN inputs]))] || numbers
    FROM applied JOIN rules USING (spec_dir)
    WHERE rules.step = applied.step + 1 AND op IN ('sum', 'avg')
      AND len([n FOR n IN inputs IF list_contains(names, n)]) = len(inputs)
), remaining AS (
    SELECT *, unnest(list_distinct(names)) AS column_name
    FROM applied JOIN sets USING (spec_dir, step)
)
SELECT path, spec_dir, line_no, column_name, numbers[list_position(names, column_name)] AS value
FROM remaining
WHERE NOT list_contains(consumed || ['Host_alias', 'Start_Time', 'End_Time'], column_name)
