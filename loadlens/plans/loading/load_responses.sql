WITH answers AS (
    SELECT response_id, server,
           json_extract(if(json_valid(body), body, NULL), '$.results[*]') AS items
    FROM responses
), results AS (
    SELECT response_id, server, generate_subscripts(items, 1)::INT AS result_no,
           json_extract(unnest(items), '$.series[*]') AS members
    FROM answers
), series AS (
    SELECT * EXCLUDE (members), generate_subscripts(members, 1)::INT AS series_no,
           unnest(members) AS member
    FROM results
), described AS (
    SELECT * EXCLUDE (member), member ->> '$.name' AS measurement, member ->> '$.columns[1]' AS fn,
           json_extract(member, '$.values[*]') AS pairs
    FROM series
), flat AS (
    SELECT * EXCLUDE (pairs), generate_subscripts(pairs, 1)::INT AS pair_no, unnest(pairs) AS pair
    FROM described
), typed AS (
    SELECT *, pair ->> '$[0]' AS stamp, try_strptime(stamp, '%Y-%m-%dT%H:%M:%SZ') AS ts,
           CASE WHEN json_type(pair, '$[1]') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN try_cast(pair ->> '$[1]' AS DOUBLE) END AS reading
    FROM flat
)
SELECT response_id, result_no, series_no, pair_no, server, measurement, fn, ts,
       if(isfinite(reading), reading, NULL) AS value
FROM typed
WHERE measurement IS NOT NULL AND fn IS NOT NULL AND strftime(ts, '%Y-%m-%dT%H:%M:%SZ') = stamp
