-- Attributes are found without lookarounds, as in run_attributes.
-- uses: measured_runs, workload_result_dirs, labelled_targets, run_peaks
WITH pieces AS (
    SELECT run_id, db,
           [p[strpos(p, '#') + 1:]
               FOR p IN string_split(result_dir, ':')[:-2] IF contains(p, '#')] AS ks,
           [p[strpos(p, ':') + 1:]
               FOR p IN string_split(result_dir, '#')[:-2] IF contains(p, ':')] AS vs
    FROM measured_runs JOIN workload_result_dirs USING (run_id, db)
), described AS (
    SELECT run_id, db,
           list_zip(flatten([if(ends_with(k, '#'), [k, ''], [k]) FOR k IN ks]),
                    flatten([if(ends_with(v, ':'), [v, ''], [v]) FOR v IN vs]), true) AS pairs
    FROM pieces
), lines AS (
    SELECT run_id, target_id, [p[2] FOR p IN pairs IF p[1] = 'op'][-1] AS op,
           [p[2] FOR p IN pairs IF p[1] = 'size'][-1] AS size,
           [p[2] FOR p IN pairs IF p[1] = 'workers'][-1] AS workers, host_alias
    FROM described JOIN labelled_targets USING (db)
    WHERE len(pairs) > 0
)
SELECT lines.*, max(value) FILTER (measurement = 'netdata.node.cpu.usr') AS max_cpu_usr,
       max(value) FILTER (measurement = 'netdata.node.cpu.sys') AS max_cpu_sys,
       max(value) FILTER (measurement = 'netdata.node.mem.taken') AS max_mem_taken
FROM lines LEFT JOIN run_peaks USING (run_id, target_id)
GROUP BY ALL
