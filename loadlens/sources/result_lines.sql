-- Every line of every result file, empty ones too, with its unquoted CSV fields.
WITH split AS (
    SELECT path, string_split_regex(content, '\r?\n') AS lines FROM result_files
), numbered AS (
    SELECT path, generate_subscripts(lines, 1)::INT AS line_no, unnest(lines) AS line FROM split
)
SELECT path, line_no,
       [CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END
        FOR f IN regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1)
        IF line <> ''] AS fields
FROM numbered
