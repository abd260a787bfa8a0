"""Registry of all jobs that run on a directory of tables, keyed by name."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from loadlens.plans.charts import images, records, rollups
from loadlens.plans.discovery import expansion, inventory
from loadlens.plans.discovery.desks import discover_and_report_desks
from loadlens.plans.learning import cpu, profiles, trends
from loadlens.plans.loading import logs, points, remote, responses, settings
from loadlens.plans.reports import answers, desks, hosts, refresh
from loadlens.plans.results import inspection, lineage, merge, transform
from loadlens.plans.results.desks import transform_desk_reports
from loadlens.plans.series import fleet, ranges
from loadlens.plans.workloads import analysis, export, periods, report
from loadlens.streaming import runs, samples

Job = Callable[..., DataFrame]

JOB_GROUPS: dict[str, tuple[Job, ...]] = {
    "Reports": (
        expansion.discover_and_report,
        hosts.host_report,
        hosts.host_report_wide,
        hosts.report_named_aggregates,
        hosts.report_then_transform,
        answers.report_from_answers,
        desks.host_report_from_files,
        discover_and_report_desks,
        transform_desk_reports,
        refresh.refresh_report_late_points,
    ),
    "Rollups and charts": (
        rollups.range_rollup,
        rollups.rollup_tiers,
        rollups.long_period_rollup,
        rollups.rollup_cpu_total,
        records.range_charts,
        records.workload_charts,
        records.response_charts,
        images.chart_images,
        images.workload_images,
        images.response_images,
    ),
    "Discovery": (
        expansion.expand_metric_lists,
        inventory.resolve_target_hosts,
        inventory.resolve_metric_names,
        inventory.unlisted_hosts,
        inventory.target_liveness,
        inventory.series_catalog,
        inventory.approx_series_counts,
    ),
    "Result trees": (
        transform.transform_reports,
        transform.transform_and_merge,
        lineage.transform_lineage,
        merge.merge_runs,
        merge.merge_runs_by_name,
        inspection.merge_layout_check,
        inspection.run_attributes,
        inspection.report_column_types,
        inspection.compare_run_parameters,
    ),
    "Load tests": (
        report.workload_report,
        report.workload_report_merged,
        periods.workload_windows,
        periods.workload_result_dirs,
        periods.overlapping_runs,
        export.export_run_points,
        analysis.stage_report,
        analysis.repeat_run_spread,
        analysis.run_versus_idle,
        analysis.trim_sensitivity,
        analysis.workload_efficiency,
        analysis.run_host_imbalance,
        analysis.run_spikes,
    ),
    "Series": (
        ranges.range_integrals,
        ranges.range_running_totals,
        ranges.report_coverage,
        ranges.busiest_hosts,
        ranges.clipped_range_means,
        ranges.approx_range_percentiles,
        fleet.series_rates,
        fleet.arrival_lag,
        fleet.approx_fleet_bands,
        fleet.correlated_host_groups,
    ),
    "Models": (
        cpu.learn_cpu_from_workload,
        profiles.learn_host_groups,
        trends.learn_warmup_trim,
        trends.forecast_volume_fill,
    ),
    "Loading": (
        settings.load_targets,
        settings.load_time_ranges,
        settings.load_metric_lists,
        settings.load_transform_specs,
        logs.load_stage_logs,
        remote.fetch_remote_series,
        responses.load_responses,
        responses.upsert_response_series,
        points.ingest_points,
        points.upsert_points,
    ),
    "Streams": (
        samples.stream_rollup,
        samples.stream_host_report,
        samples.stream_metric_discovery,
        samples.stream_latest_values,
        samples.stream_host_sessions,
        runs.stream_workload_report,
        runs.stream_merge_runs,
    ),
}

JOBS: dict[str, Job] = {
    job.__name__: job for jobs in JOB_GROUPS.values() for job in jobs
}
