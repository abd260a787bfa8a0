-- The trimmed lines of the files on a desk that are neither empty nor comments.
WITH split AS (
    SELECT path, string_split_regex(content, '\r?\n') AS lines
    FROM config_files
    WHERE regexp_full_match(path, '[^/]+/[^/]+')
), numbered AS (
    SELECT path, generate_subscripts(lines, 1)::INT AS line_no,
           trim(unnest(lines), ' ' || chr(9)) AS line
    FROM split
)
SELECT *, split_part(path, '/', 1) AS desk, split_part(path, '/', 2) AS file_name
FROM numbered
WHERE line <> '' AND NOT starts_with(line, '#')
