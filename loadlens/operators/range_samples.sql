-- Every sample once per target and time range that it counts for.
-- uses: samples, target_hosts, range_windows
SELECT target_id, range_id, samples.*
FROM samples
JOIN target_hosts USING (db, host)
JOIN range_windows ON ts BETWEEN start_utc AND end_utc
