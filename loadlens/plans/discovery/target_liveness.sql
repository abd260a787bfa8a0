-- uses: samples, target_hosts
WITH heard AS (
    SELECT target_id, max(ts) AS last_ts,
           count(DISTINCT measurement) FILTER (ts >= '2022-09-23 00:09:50') AS live
    FROM samples JOIN target_hosts USING (db, host)
    WHERE measurement <> '' AND ts <= '2022-09-23 00:10:00'
    GROUP BY ALL
)
SELECT target_id,
       CASE WHEN live > 0 THEN 'live' WHEN last_ts IS NULL THEN 'never' ELSE 'silent' END AS state,
       last_ts, coalesce(live, 0) AS live_measurements
FROM targets LEFT JOIN heard USING (target_id)
