-- Each time range as trimmed instants. Of a repeated local time's two instants, the earlier counts.
WITH converted AS (
    SELECT range_id,
           [least(timezone('Asia/Tehran', t),
                  timezone('Asia/Tehran', t - INTERVAL 1 HOUR) + INTERVAL 1 HOUR)
            FOR t IN [start_local, end_local]] AS bounds
    FROM time_ranges
), trimmed AS (
    SELECT range_id, bounds[1] + INTERVAL 60 SECOND AS opens,
           bounds[2] - INTERVAL 60 SECOND AS closes
    FROM converted
)
SELECT range_id, timezone('UTC', opens) AS start_utc, timezone('UTC', closes) AS end_utc,
       strftime(timezone('Asia/Tehran', opens), '%Y-%m-%d %H:%M:%S') AS start_time,
       strftime(timezone('Asia/Tehran', closes), '%Y-%m-%d %H:%M:%S') AS end_time
FROM trimmed
