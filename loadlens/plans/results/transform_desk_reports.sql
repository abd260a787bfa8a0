-- Each step puts its column in front, so that a name finds the newest column of that name.
-- uses: host_report_from_files
WITH RECURSIVE files AS (
    FROM rule_files UNION ALL FROM config_files ANTI JOIN rule_files USING (path)
), split AS (
    SELECT path, split_part(path, '/', 1) AS desk, regexp_replace(path, '/[^/]*$', '') AS spec_dir,
           [trim(l, ' ' || chr(9)) FOR l IN string_split_regex(content, '\r?\n')] AS lines
    FROM files
    WHERE regexp_full_match(path, '[^/]+/[^/]+/t[^/]*\.txt')
), rules AS (
    SELECT desk, spec_dir, row_number() OVER (PARTITION BY spec_dir ORDER BY path) AS step,
           regexp_extract(lines[1], '^(sum|avg)[:-].', 1) AS op, lines[1][5:] AS new_name,
           [l FOR l IN lines[2:] IF l <> ''] AS inputs
    FROM split
), sets AS (
    SELECT desk, spec_dir, max(step) AS step, flatten(list(inputs)) AS consumed
    FROM rules GROUP BY ALL
), report AS (
    SELECT desk, {'target_line': target_line, 'range_path': range_path, 'range_line': range_line}
               AS place, {'host_alias': host_alias, 'start_time': start_time, 'end_time': end_time}
               AS labels,
           list(column_name ORDER BY metric_path, metric_line) AS names,
           list(value ORDER BY metric_path, metric_line) AS numbers
    FROM host_report_from_files GROUP BY ALL
), applied AS (
    SELECT spec_dir, place, labels, 0::BIGINT AS step, names, numbers
    FROM report JOIN sets USING (desk)
    UNION ALL
    SELECT spec_dir, place, labels, rules.step, [op || '.' || new_name] || names,
           [if(op = 'sum',
               coalesce(list_sum([numbers[list_position(names, n)] FOR n IN inputs]), 0),
               list_avg([numbers[list_position(names, n)] FOR n IN inputs]))] || numbers
    FROM applied JOIN rules USING (spec_dir)
    WHERE rules.step = applied.step + 1 AND op <> '' AND len(inputs) > 0
      AND list_has_all(names, inputs)
), remaining AS (
    SELECT *, unnest(list_distinct(names)) AS column_name
    FROM applied JOIN sets USING (spec_dir, step)
)
SELECT spec_dir, place.*, column_name, labels.*, numbers[list_position(names, column_name)] AS value
FROM remaining
WHERE NOT list_contains(consumed, column_name)
