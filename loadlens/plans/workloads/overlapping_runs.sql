-- uses: measured_runs
WITH RECURSIVE periods AS (
    SELECT run_id, db, epoch(start_utc)::BIGINT AS opens, epoch(end_utc)::BIGINT AS closes
    FROM measured_runs
    WHERE end_utc > start_utc
), pairs AS (
    SELECT a.run_id, b.run_id AS other, greatest(a.opens, b.opens) AS low,
           least(a.closes, b.closes) AS high
    FROM periods a JOIN periods b USING (db)
    WHERE a.run_id <> b.run_id AND a.opens < b.closes AND b.opens < a.closes
), swept AS (
    SELECT *, max(high) OVER (
        PARTITION BY run_id ORDER BY low, other ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS covered
    FROM pairs
), totals AS (
    SELECT run_id, count(*) AS partners, sum(greatest(high - greatest(low, covered), 0)) AS shared
    FROM swept
    GROUP BY run_id
), reached AS (
    SELECT run_id, run_id AS member FROM periods
    UNION
    SELECT reached.run_id, other FROM reached JOIN pairs ON pairs.run_id = member
)
SELECT run_id, coalesce(partners, 0) AS overlap_count,
       coalesce(shared, 0)::BIGINT AS shared_seconds,
       min(member) AS group_id
FROM reached LEFT JOIN totals USING (run_id)
GROUP BY ALL
