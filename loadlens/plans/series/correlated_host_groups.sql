-- uses: samples
WITH RECURSIVE curves AS (
    SELECT db, host, bucket_start, avg(value) AS level
    FROM samples
    WHERE measurement = 'netdata.node.cpu.usr' AND host IS NOT NULL
    GROUP BY db, host, bucket_start
    QUALIFY count(*) OVER (PARTITION BY db, host) >= 30
), links AS (
    SELECT db, a.host, b.host AS other
    FROM curves a JOIN curves b USING (db, bucket_start)
    WHERE a.host <> b.host
    GROUP BY ALL
    HAVING count(*) >= 30 AND min(a.level) < max(a.level) AND min(b.level) < max(b.level)
       AND corr(a.level, b.level) >= 0.95
), reached AS (
    SELECT db, host, host AS member FROM curves
    UNION
    SELECT reached.db, reached.host, other
    FROM reached JOIN links ON links.db = reached.db AND links.host = member
)
SELECT db, host, count(DISTINCT other) AS link_count, min(member) AS group_host,
       count(DISTINCT member) AS group_size
FROM reached LEFT JOIN links USING (db, host)
GROUP BY ALL
