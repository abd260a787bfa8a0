-- uses: range_figures, report_metrics
SELECT target_id, range_id, metric_id, point_count, value
FROM range_figures JOIN report_metrics USING (agg, measurement)
