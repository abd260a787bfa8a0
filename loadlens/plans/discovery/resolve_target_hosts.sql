-- uses: target_hosts
WITH found AS (
    SELECT target_id, list_sort(list(DISTINCT host)) AS hosts, count(*) AS point_count
    FROM target_hosts JOIN points USING (db, host)
    GROUP BY ALL
)
SELECT target_id,
       CASE WHEN try(regexp_matches('', host_pattern)) IS NULL THEN 'invalid'
            WHEN found.hosts IS NULL THEN 'dead' ELSE 'ok' END AS status,
       coalesce(hosts, []) AS hosts, coalesce(point_count, 0) AS point_count
FROM targets LEFT JOIN found USING (target_id)
