-- uses: host_levels
SELECT db, workload, host, count(*) AS run_count, avg(level) AS mean_level, min(level) AS min_level,
       max(level) AS max_level, max_level / nullif(min_level, 0) AS max_to_min
FROM host_levels
GROUP BY db, workload, host
HAVING run_count >= 2
