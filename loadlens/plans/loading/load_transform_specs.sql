WITH split AS (
    SELECT path, regexp_replace(path, '/[^/]*$', '') AS spec_dir,
           [trim(l, ' ' || chr(9)) FOR l IN string_split_regex(content, '\r?\n')] AS lines
    FROM config_files
    WHERE regexp_full_match(path, '[^/]+/[^/]+/t[^/]*\.txt')
), parsed AS (
    SELECT *, nullif(regexp_extract(lines[1], '^(\w+)[:-].', 1), '') AS op,
           [l FOR l IN lines[2:] IF l <> ''] AS inputs
    FROM split
)
SELECT path, spec_dir, (row_number() OVER (PARTITION BY spec_dir ORDER BY path))::INT AS position,
       CASE WHEN op IS NULL THEN 'bad_header' WHEN op NOT IN ('sum', 'avg') THEN 'unknown_op'
            WHEN len(inputs) = 0 THEN 'no_inputs' ELSE 'ok' END AS status,
       op, op || '.' || substr(lines[1], length(op) + 2) AS new_column, inputs
FROM parsed
