-- uses: stage_fields
WITH typed AS (
    SELECT *, [CASE WHEN regexp_full_match(f, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                     AND isfinite(try_cast(f AS DOUBLE)) THEN try_cast(f AS DOUBLE) END
               FOR f IN fields] AS numbers
    FROM stage_fields
    WHERE contains(line, '@')
)
SELECT run_id, line_no, fields[1] AS stage, fields[3] AS operation,
       ends_with(fields[1], 'main') AS is_main,
       CASE WHEN regexp_full_match(fields[4], '\d{1,18}') THEN fields[4]::BIGINT END AS op_count,
       numbers[6] AS mean_response_ms, numbers[14] AS ops_per_second, launched_at, completed_at
FROM typed
