-- uses: labelled_targets, range_samples
WITH lines AS (FROM labelled_targets, time_ranges), wide AS (
    SELECT target_id, range_id, host_alias,
           [max(value) FILTER (measurement = 'netdata.node.cpu.usr'),
            max(value) FILTER (measurement = 'netdata.node.cpu.sys')] AS peaks,
           [max(value) FILTER (measurement = 'netdata.drive.vdb.busy'),
            max(value) FILTER (measurement = 'netdata.drive.vdc.busy')] AS drives,
           avg(value) FILTER (measurement = 'netdata.node.cpu.usr') AS level,
           avg(value) FILTER (measurement = 'netdata.link.bond0.rx') AS mean_link_rx
    FROM lines LEFT JOIN range_samples USING (target_id, range_id)
    GROUP BY ALL
)
SELECT target_id, range_id, host_alias, mean_link_rx, list_avg(peaks) AS avg_cpu_peak,
       coalesce(list_sum(drives), 0) AS sum_drives,
       list_avg([coalesce(list_sum(peaks), 0), level, level]) AS avg_cpu_blend
FROM wide
