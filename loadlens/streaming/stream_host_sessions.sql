-- uses: samples
WITH steps AS (
    SELECT db, host, ts,
           ts > lag(ts) OVER (PARTITION BY db, host ORDER BY ts) + INTERVAL 30 SECOND AS opens
    FROM samples
    WHERE measurement = 'netdata.node.cpu.usr' AND host IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY db, host ORDER BY ts) AS session_no
    FROM steps
)
SELECT db, host, min(ts) AS session_start, max(ts) AS session_end, count(*) AS point_count
FROM numbered
GROUP BY db, host, session_no
