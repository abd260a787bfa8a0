-- uses: labelled_targets, range_windows, report_metrics, range_figures
WITH cells AS (FROM labelled_targets, range_windows, report_metrics)
SELECT target_id, range_id, metric_id, host_alias, start_time, end_time, column_name, value
FROM cells LEFT JOIN range_figures USING (target_id, range_id, agg, measurement)
