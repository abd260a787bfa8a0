-- The distinct lines of the result logs, with their CSV fields and both wall-clock times.
WITH split AS (
    SELECT DISTINCT run_id, line_no, line,
           [CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END
            FOR f IN regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1)] AS fields
    FROM stage_logs
), stamped AS (
    SELECT *,
           [trim(string_split(f, '@')[2], ' ' || chr(9))
               FOR f IN [fields[22], fields[25]]] AS stamps
    FROM split
), timed AS (
    SELECT *, [CASE WHEN strftime(try_cast(s AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = s
                    THEN try_cast(s AS TIMESTAMP) END FOR s IN stamps] AS locals
    FROM stamped
), converted AS (
    SELECT *, [timezone('UTC', least(timezone('Asia/Tehran', t),
                                     timezone('Asia/Tehran', t - INTERVAL 1 HOUR)
                                         + INTERVAL 1 HOUR))
               FOR t IN locals] AS instants
    FROM timed
)
SELECT run_id, line_no, line, fields, locals[1] AS launched, locals[2] AS completed,
       instants[1] AS launched_at, instants[2] AS completed_at
FROM converted
