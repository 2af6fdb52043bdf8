"""Runnable jobs: each function takes a SparkSession and the folder holding the
ticket tables (``ticket_exports``, ``sla_targets`` and ``ticket_feed`` as
Parquet) and returns the job's result as a DataFrame.

These are the entry points a scheduler or notebook calls; the work itself
lives in :mod:`deskmetrics.plans` and :mod:`deskmetrics.streaming`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from deskmetrics.plans import agents, cleaning, estimates, history, incremental, models, pipeline, quality, reports, sql_reports, trends, unified
from deskmetrics.session import new_run_dir
from deskmetrics.streaming import feed as stream_feed
from deskmetrics.streaming import tickets as stream_tickets
from deskmetrics.plans import feed_cleaning
from deskmetrics.sources import feed
from deskmetrics.sources.exports import read_ticket_exports
from deskmetrics.sources.files import write_table
from deskmetrics.sources.targets import read_sla_targets


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def raw_tickets(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_ticket_exports(spark, table_path(base_dir, "ticket_exports"))


def sla_targets(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_sla_targets(spark, table_path(base_dir, "sla_targets"))


def clean_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The clean ticket table (24 columns, one row per ticket)."""
    return cleaning.clean_tickets(raw_tickets(spark, base_dir), sla_targets(spark, base_dir))


# Cleaning ------------------------------------------------------------------


def scan_raw_tickets(spark: SparkSession, base_dir: str) -> DataFrame:
    return raw_tickets(spark, base_dir)


def clean_tickets(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean_table(spark, base_dir)


def rejected_tickets(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaning.rejected_tickets(raw_tickets(spark, base_dir), sla_targets(spark, base_dir))


def rule_failure_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaning.rule_failure_counts(raw_tickets(spark, base_dir), sla_targets(spark, base_dir))


def ticket_version_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaning.ticket_version_counts(raw_tickets(spark, base_dir), sla_targets(spark, base_dir))


def duplicate_target_priorities(spark: SparkSession, base_dir: str) -> DataFrame:
    from deskmetrics.operators.validation import duplicate_target_priorities as dupes

    return dupes(sla_targets(spark, base_dir))


def quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaning.quality_of_run(raw_tickets(spark, base_dir), sla_targets(spark, base_dir))


def exact_duplicate_count(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.exact_duplicate_count(raw_tickets(spark, base_dir))


def normalize_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.normalize_labels(raw_tickets(spark, base_dir))


def coerce_timestamps(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.coerce_timestamps(raw_tickets(spark, base_dir))


def coerce_numerics(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.coerce_numerics(raw_tickets(spark, base_dir))


def ticket_sla_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean_table(spark, base_dir).select(
        "ticket_id",
        "resolution_hours",
        "first_response_sla_met",
        "resolution_sla_met",
        "overall_sla_met",
        "is_reopened",
        "created_date",
        "created_month",
        "created_week",
    )


def clean_null_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.clean_null_counts(clean_table(spark, base_dir))


def clean_table_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.clean_table_profile(clean_table(spark, base_dir))


def top_null_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.top_null_columns(clean_table(spark, base_dir))


def export_file_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.export_file_quality(raw_tickets(spark, base_dir), sla_targets(spark, base_dir))


def late_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.late_versions(raw_tickets(spark, base_dir))


def tickets_missing_from_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.tickets_missing_from_reports(raw_tickets(spark, base_dir), sla_targets(spark, base_dir))


def _published(spark: SparkSession, job: str, table: DataFrame, **others: DataFrame) -> DataFrame:
    """Write a job's table, and others beside it, to a fresh run folder; returns the table as written."""
    run = new_run_dir(spark, job)
    for name, frame in {job: table, **others}.items():
        write_table(frame, f"{run}/{name}")
    return spark.read.parquet(f"{run}/{job}")


# History -------------------------------------------------------------------


def ticket_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write every valid ticket version with the period in which it was current."""
    return _published(spark, "ticket_history", history.ticket_history(raw_tickets(spark, base_dir), sla_targets(spark, base_dir)))


def time_in_status_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    return history.time_in_status_by_category(history.ticket_history(raw_tickets(spark, base_dir), sla_targets(spark, base_dir)))


def month_end_restatement(spark: SparkSession, base_dir: str) -> DataFrame:
    return history.month_end_restatement(raw_tickets(spark, base_dir), sla_targets(spark, base_dir))


def clean_ticket_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the inserts and updates of the clean table, export time by export time."""
    return _published(spark, "clean_ticket_changes", history.clean_ticket_changes(raw_tickets(spark, base_dir), sla_targets(spark, base_dir)))


# Agents --------------------------------------------------------------------


def ticket_assignments(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, "ticket_assignments"))


def agent_performance(spark: SparkSession, base_dir: str) -> DataFrame:
    return agents.agent_performance(clean_table(spark, base_dir), ticket_assignments(spark, base_dir))


def agent_daily_workload(spark: SparkSession, base_dir: str) -> DataFrame:
    return agents.agent_daily_workload(clean_table(spark, base_dir), ticket_assignments(spark, base_dir))


# Reports -------------------------------------------------------------------


def _report(fn):
    def run(spark: SparkSession, base_dir: str) -> DataFrame:
        return fn(clean_table(spark, base_dir))

    run.__name__ = fn.__name__
    run.__doc__ = fn.__doc__
    return run


kpi_summary = _report(reports.kpi_summary)
team_performance = _report(reports.team_performance)
category_performance = _report(reports.category_performance)
weekly_ticket_volume = _report(reports.weekly_ticket_volume)
status_counts = _report(reports.status_counts)
sla_compliance = _report(reports.sla_compliance)
team_volume = _report(reports.team_volume)
team_sla_ranking = _report(reports.team_sla_ranking)
chart_top_categories = _report(reports.chart_top_categories)
chart_team_sla = _report(reports.chart_team_sla)
top_categories = _report(reports.top_categories)
preview_rows = _report(reports.preview_rows)
team_category_breaches = _report(reports.team_category_breaches)
breach_breakdown_by_team = _report(reports.breach_breakdown_by_team)
priority_team_sla = _report(reports.priority_team_sla)
channel_performance = _report(reports.channel_performance)
source_system_performance = _report(reports.source_system_performance)
customer_ticket_summary = _report(reports.customer_ticket_summary)
top_customers_by_breaches = _report(reports.top_customers_by_breaches)
daily_sla_trend = _report(reports.daily_sla_trend)
monthly_team_trend = _report(reports.monthly_team_trend)
sla_breach_list = _report(reports.sla_breach_list)
resolution_hours_percentiles = _report(reports.resolution_hours_percentiles)
response_minutes_percentiles = _report(reports.response_minutes_percentiles)
csat_distribution = _report(reports.csat_distribution)
reopen_by_team_priority = _report(reports.reopen_by_team_priority)
weekly_team_share = _report(reports.weekly_team_share)
hourly_arrival_profile = _report(reports.hourly_arrival_profile)
mix_adjusted_team_sla = _report(reports.mix_adjusted_team_sla)
rolling_7day_sla_by_team = _report(trends.rolling_7day_sla_by_team)
weekly_volume_change = _report(trends.weekly_volume_change)
team_weekly_sla_rank = _report(trends.team_weekly_sla_rank)
daily_open_backlog = _report(trends.daily_open_backlog)
repeat_contact_customers = _report(trends.repeat_contact_customers)
sla_change_drivers = _report(trends.sla_change_drivers)


def unresolved_share_by_age(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = raw_tickets(spark, base_dir)
    return trends.unresolved_share_by_age(cleaning.clean_tickets(raw, sla_targets(spark, base_dir)), raw)


def dashboard_facts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the dashboard's fact table of additive measures."""
    return _published(spark, "dashboard_facts", reports.dashboard_facts(clean_table(spark, base_dir)))


def open_backlog_aging(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = raw_tickets(spark, base_dir)
    return trends.open_backlog_aging(cleaning.clean_tickets(raw, sla_targets(spark, base_dir)), raw)


# SQL reports ---------------------------------------------------------------


def _sql_report(name: str):
    def run(spark: SparkSession, base_dir: str) -> DataFrame:
        return sql_reports.run_sql_report(spark, clean_table(spark, base_dir), sql_reports.SQL_REPORTS[name])

    run.__name__ = name
    run.__doc__ = f"The {name} SQL report over the published clean table."
    return run


sql_kpi_summary = _sql_report("sql_kpi_summary")
sql_team_performance = _sql_report("sql_team_performance")
sql_top_categories = _sql_report("sql_top_categories")
sql_priority_sla = _sql_report("sql_priority_sla")
sql_monthly_trend = _sql_report("sql_monthly_trend")
sql_reopen_by_category = _sql_report("sql_reopen_by_category")
sql_team_performance_brief = _sql_report("sql_team_performance_brief")
sql_priority_sla_by_volume = _sql_report("sql_priority_sla_by_volume")


# Message feed --------------------------------------------------------------


def raw_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    return feed.read_ticket_feed(spark, table_path(base_dir, "ticket_feed"))


def ingest_ticket_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write parsed feed events without redeliveries, and unreadable payloads with their reasons beside them."""
    result = feed.ingest_ticket_feed(raw_feed(spark, base_dir))
    return _published(spark, "feed_events", result.events, unreadable=result.quarantine)


def clean_feed_tickets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the clean table of feed tickets, with rejected rows and unreadable payloads beside it."""
    result = feed_cleaning.clean_feed_tickets(raw_feed(spark, base_dir), sla_targets(spark, base_dir))
    return _published(spark, "clean_feed_tickets", result.clean, rejected=result.rejected, unreadable=result.unreadable)


def sync_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    return feed.read_ticket_feed(spark, table_path(base_dir, "ticket_sync_feed"))


def unify_ticket_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write one clean table over exports and both feeds, with the rejected rows and unreadable payloads beside it."""
    feeds = {"feed": raw_feed(spark, base_dir), "sync_feed": sync_feed(spark, base_dir)}
    result = unified.unify_ticket_sources(raw_tickets(spark, base_dir), feeds, sla_targets(spark, base_dir))
    return _published(spark, "unified_tickets", result.clean, rejected=result.rejected, unreadable=result.unreadable)


def feed_export_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    fed = feed_cleaning.clean_feed_tickets(sync_feed(spark, base_dir), sla_targets(spark, base_dir)).clean
    return unified.feed_export_overlap(clean_table(spark, base_dir), fed)


# Publishing runs -----------------------------------------------------------


def publish_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the four standard reports under a fresh run folder; returns what was written."""
    return pipeline.publish_reports(spark, _published(spark, "clean_tickets", clean_table(spark, base_dir)), new_run_dir(spark, "publish_reports"))


def run_sql_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the exported SQL reports and write each under its name; returns what was written."""
    return pipeline.run_sql_reports(spark, _published(spark, "clean_tickets", clean_table(spark, base_dir)), new_run_dir(spark, "run_sql_reports"))


def run_all_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole job from raw exports to every output; returns what was written."""
    return pipeline.run_all_reports(
        spark, raw_tickets(spark, base_dir), sla_targets(spark, base_dir), new_run_dir(spark, "run_all_reports")
    )


# Streaming -----------------------------------------------------------------


def _stream_source(base_dir: str, name: str) -> str:
    # A file-stream source needs a folder or a glob; a glob names the one table file.
    return f"{base_dir.rstrip('/')}/{name}.parque[t]"


def _export_stream_run(spark: SparkSession, base_dir: str, job: str) -> str:
    run = new_run_dir(spark, job)
    lines = stream_tickets.read_export_stream(spark, _stream_source(base_dir, "ticket_exports"))
    stream = stream_tickets.start_ticket_stream(lines, sla_targets(spark, base_dir), f"{run}/out", f"{run}/checkpoint")
    stream.wait()
    return f"{run}/out"


def stream_clean_tickets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the exports through the cleaning job; returns the resulting clean table."""
    return stream_tickets.read_clean_tickets(spark, _export_stream_run(spark, base_dir, "stream_clean_tickets"))


def stream_weekly_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    return stream_tickets.read_weekly_volume(spark, _export_stream_run(spark, base_dir, "stream_weekly_volume"))


def stream_team_sla(spark: SparkSession, base_dir: str) -> DataFrame:
    return stream_tickets.read_team_performance(spark, _export_stream_run(spark, base_dir, "stream_team_sla"))


def stream_kpi_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return stream_tickets.read_kpi_summary(spark, _export_stream_run(spark, base_dir, "stream_kpi_summary"))


def stream_breach_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    return stream_tickets.read_open_alerts(spark, _export_stream_run(spark, base_dir, "stream_breach_alerts"))


def stream_feed_tickets(spark: SparkSession, base_dir: str) -> DataFrame:
    run = new_run_dir(spark, "stream_feed_tickets")
    events = stream_feed.read_feed_stream(spark, _stream_source(base_dir, "ticket_feed"))
    tickets, unreadable = stream_feed.start_feed_ticket_stream(
        events, sla_targets(spark, base_dir), f"{run}/out", f"{run}/checkpoint"
    )
    tickets.wait()
    unreadable.awaitTermination()
    return stream_tickets.read_clean_tickets(spark, f"{run}/out")


def stream_feed_hourly_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    run = new_run_dir(spark, "stream_feed_hourly_volume")
    events = stream_feed.read_feed_stream(spark, _stream_source(base_dir, "ticket_feed"))
    stream_feed.start_hourly_volume_stream(events, f"{run}/out", f"{run}/checkpoint").awaitTermination()
    return stream_feed.read_hourly_volume(spark, f"{run}/out")


# Incremental merge ---------------------------------------------------------


def merge_ticket_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply the exports to maintained tables quarter by quarter of export time; returns the clean table.

    Each quarter's files are one merge (a range filter on exported_at that
    reaches the Parquet scan); the result equals a full clean over all files
    applied.
    """
    from pyspark.sql import functions as F

    root = new_run_dir(spark, "merge_ticket_export")
    lines = raw_tickets(spark, base_dir)
    targets = sla_targets(spark, base_dir)
    quarter = F.date_trunc("quarter", F.col("exported_at"))
    starts = [r[0] for r in lines.select(quarter.alias("q")).distinct().orderBy("q").collect()]
    state = incremental.committed(spark, root)
    for i, start in enumerate(starts):
        chunk = lines.filter(F.col("exported_at") >= F.lit(start))
        if i + 1 < len(starts):
            chunk = chunk.filter(F.col("exported_at") < F.lit(starts[i + 1]))
        state = incremental.merge_export_files(spark, root, chunk, targets)
    if state.seq == 0:
        return cleaning.clean_tickets(lines, targets)
    return incremental.maintained_clean(spark, state)


# Estimates and models ------------------------------------------------------

approx_resolution_quantiles = _report(estimates.approx_resolution_quantiles)
approx_distinct_customers_by_week = _report(estimates.approx_distinct_customers_by_week)
breach_risk_model = _report(models.breach_risk_model)
csat_prediction = _report(models.csat_prediction)
ticket_clusters = _report(models.ticket_clusters)
weekly_volume_forecast = _report(models.weekly_volume_forecast)


def approx_top_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    return estimates.approx_top_customers(raw_tickets(spark, base_dir))
