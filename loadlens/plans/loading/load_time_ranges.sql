-- uses: setting_lines
WITH split AS (
    SELECT path, line_no, desk, [trim(f, ' ' || chr(9)) FOR f IN string_split(line, ',')] AS fields
    FROM setting_lines
    WHERE contains(file_name, 'time') AND NOT contains(file_name, 'metric')
), parsed AS (
    SELECT *, [try_cast(f AS TIMESTAMP) FOR f IN fields
               IF strftime(try_cast(f AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = f] AS locals
    FROM split
), converted AS (
    SELECT *, [least(timezone('Asia/Tehran', t),
                     timezone('Asia/Tehran', t - INTERVAL 1 HOUR) + INTERVAL 1 HOUR)
               FOR t IN locals IF len(fields) = 2 AND len(locals) = 2] AS bounds
    FROM parsed
), trimmed AS (
    SELECT *, bounds[1] + INTERVAL 60 SECOND AS opens, bounds[2] - INTERVAL 60 SECOND AS closes
    FROM converted
)
SELECT path, line_no, desk, if(opens IS NULL, 'bad', 'ok') AS status,
       timezone('UTC', opens) AS start_utc, timezone('UTC', closes) AS end_utc,
       timezone('Asia/Tehran', opens)::VARCHAR AS start_time,
       timezone('Asia/Tehran', closes)::VARCHAR AS end_time, opens > closes AS inverted
FROM trimmed
