-- uses: labelled_targets, range_windows, range_samples
WITH lines AS (FROM labelled_targets, range_windows)
SELECT target_id, range_id, row_number() OVER (ORDER BY target_id, range_id) AS row_no,
       host_alias, start_time, end_time,
       max(value) FILTER (measurement = 'netdata.node.cpu.usr') AS max_cpu_usr,
       avg(value) FILTER (measurement = 'netdata.node.cpu.usr') AS mean_cpu_usr,
       max(value) FILTER (measurement = 'netdata.node.cpu.sys') AS max_cpu_sys,
       avg(value) FILTER (measurement = 'netdata.link.bond0.rx') AS mean_link_rx,
       sum(value) FILTER (measurement = 'netdata.proxy.errors') AS sum_errors,
       sum(value) FILTER (measurement = 'netdata.node.swap.taken') AS sum_swap
FROM lines LEFT JOIN range_samples USING (target_id, range_id)
GROUP BY target_id, range_id, host_alias, start_time, end_time
