-- uses: setting_lines
WITH split AS (
    SELECT desk, line_no,
           CASE WHEN len(string_split(line, ',')) = 3 THEN string_split(line, ',') END AS fields,
           string_split(fields[3], ':') AS pieces
    FROM setting_lines
    WHERE file_name = 'status.conf'
)
SELECT desk, line_no,
       CASE WHEN fields IS NULL THEN 'bad_fields' WHEN pieces[1] = '' THEN 'empty_host'
            ELSE 'ok' END AS status,
       fields[1] AS endpoint, fields[2] AS db, pieces[1] AS host_pattern,
       coalesce(nullif(pieces[2], ''), pieces[1]) AS host_alias
FROM split
