-- uses: utc_points, target_hosts
WITH unlisted AS (
    SELECT db, host, count(*) AS point_count, max(ts) AS last_ts,
           translate(trim(host, ' ' || chr(9)),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS tidy
    FROM utc_points ANTI JOIN target_hosts USING (db, host)
    WHERE host IS NOT NULL
    GROUP BY db, host
)
SELECT db, host, point_count, last_ts,
       coalesce(bool_or(try(regexp_full_match(tidy, host_pattern, 's'))), false) AS near_miss
FROM unlisted LEFT JOIN targets USING (db)
GROUP BY ALL
