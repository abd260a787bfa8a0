-- Every target with each host of its db that its pattern matches as a whole.
SELECT target_id, db, host
FROM targets JOIN (SELECT DISTINCT db, host FROM points) USING (db)
WHERE try(regexp_full_match(host, host_pattern, 's'))
