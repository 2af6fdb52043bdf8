"""DataFrame reports over the clean ticket table.

Every report is a pruned read of the clean table, a partial aggregate, one
shuffle on the report key and a small final sort. Rates are means of 0/1
flags scaled to percent and rounded half to even to two decimals; means are
rounded the same way. "Resolved" means status ``Resolved``. Reports that
group by a label see it as a reader of the published table would: ``''``
and missing-value tokens count as NULL, and the NULL group is left out
unless a report says otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskmetrics.functions.labels import report_label
from deskmetrics.functions.numbers import pct, r2
from deskmetrics.operators.percentiles import exact_percentiles
from deskmetrics.schemas import CLEAN_FIELDS, LABEL_FIELDS
from deskmetrics.session import work_root

def resolved() -> Column:
    """True for rows with status ``Resolved``."""
    return F.col("status") == F.lit("Resolved")


def resolved_mean(c: str) -> Column:
    """Mean of ``c`` over resolved rows (NULLs skipped)."""
    return F.avg(F.when(resolved(), F.col(c)))


def with_report_labels(clean: DataFrame, columns: list[str] = LABEL_FIELDS) -> DataFrame:
    """Labels as reports read them: ``''`` and missing-value tokens become NULL."""
    return clean.withColumns({c: report_label(F.col(c)) for c in columns})


def labeled(clean: DataFrame, key: str) -> DataFrame:
    """Report labels applied, rows with a NULL ``key`` dropped."""
    return with_report_labels(clean).filter(F.col(key).isNotNull())


def kpi_summary(clean: DataFrame) -> DataFrame:
    """The eight headline KPIs as (metric, value) rows, in their fixed order.

    Tickets are summed once by status and resolution hours; that table, kept
    in the checkpoint folder, gives the totals and the exact median.
    """
    work_root(clean.sparkSession)
    measures = ["overall_sla_met", "first_response_minutes", "csat_score", "is_reopened"]
    sums = [x for c in measures for x in (F.sum(c).cast("double").alias(c), F.count(c).alias(f"{c}_n"))]
    cells = clean.groupBy("status", "resolution_hours").agg(F.count("*").alias("n"), *sums).checkpoint()

    def mean(c: str, rows: Column | None = None) -> Column:
        kept = F.lit(True) if rows is None else rows
        count = F.sum(F.when(kept, F.col(f"{c}_n")))
        return F.when(count > 0, F.sum(F.when(kept, F.col(c))) / count)

    def tickets(rows: Column) -> Column:
        return F.coalesce(F.sum(F.when(rows, F.col("n"))), F.lit(0)).cast("double")

    totals = cells.agg(
        tickets(F.lit(True)).alias("total"),
        tickets(resolved()).alias("resolved"),
        tickets(F.col("status").isin("Open", "Pending")).alias("backlog"),
        pct(mean("overall_sla_met", resolved())).alias("sla"),
        r2(mean("first_response_minutes")).alias("response"),
        r2(mean("csat_score", resolved())).alias("csat"),
        pct(mean("is_reopened", resolved())).alias("reopen"),
    )
    median = exact_percentiles(cells.filter(resolved()), [], "resolution_hours", {"median": 0.5}, count_col="n").select(
        r2(F.col("median")).alias("median")
    )
    wide = totals.join(median, F.lit(True), "left")  # without resolved tickets there is no median
    metrics = [
        ("Total Tickets", "total"),
        ("Resolved Tickets", "resolved"),
        ("Open + Pending Tickets", "backlog"),
        ("SLA Compliance %", "sla"),
        ("Avg First Response Minutes", "response"),
        ("Median Resolution Hours", "median"),
        ("Average CSAT", "csat"),
        ("Reopen Rate %", "reopen"),
    ]
    rows = F.explode(
        F.array(
            *[
                F.struct(F.lit(i).alias("i"), F.lit(name).alias("metric"), F.col(c).cast("double").alias("value"))
                for i, (name, c) in enumerate(metrics)
            ]
        )
    )
    return wide.select(rows.alias("r")).select("r.*").orderBy("i").drop("i")


def team_performance(clean: DataFrame) -> DataFrame:
    """Per team: volume, response time, SLA compliance, resolution time, CSAT and reopen rate.

    One pass: all-ticket and resolved-only figures are conditional aggregates
    of the same grouping, so a team with nothing resolved stays with NULL
    resolved-only values.
    """
    return (
        labeled(clean, "assigned_team")
        .groupBy("assigned_team")
        .agg(
            F.count(F.lit(1)).alias("total_tickets"),
            F.count_if(resolved()).alias("resolved_tickets"),
            r2(F.avg("first_response_minutes")).alias("avg_first_response_min"),
            pct(resolved_mean("overall_sla_met")).alias("sla_compliance"),
            r2(resolved_mean("resolution_hours")).alias("avg_resolution_hours"),
            r2(resolved_mean("csat_score")).alias("avg_csat"),
            pct(resolved_mean("is_reopened")).alias("reopen_rate"),
        )
        .orderBy("assigned_team")
    )


def category_performance(clean: DataFrame) -> DataFrame:
    """Per category: volume, then SLA compliance, resolution time and CSAT of resolved tickets."""
    return (
        labeled(clean, "category")
        .groupBy("category")
        .agg(
            F.count(F.lit(1)).alias("total_tickets"),
            pct(resolved_mean("overall_sla_met")).alias("sla_compliance"),
            r2(resolved_mean("resolution_hours")).alias("avg_resolution_hours"),
            r2(resolved_mean("csat_score")).alias("avg_csat"),
        )
        .orderBy(F.desc("total_tickets"), "category")
    )


def weekly_ticket_volume(clean: DataFrame) -> DataFrame:
    """Clean tickets per creation week, oldest first; empty weeks are absent."""
    return (
        clean.groupBy("created_week")
        .agg(F.count(F.lit(1)).alias("ticket_volume"))
        .orderBy("created_week")
    )


def status_counts(clean: DataFrame) -> DataFrame:
    """Clean tickets per status, largest first."""
    return clean.groupBy("status").agg(F.count(F.lit(1)).alias("tickets")).orderBy(F.desc("tickets"), "status")


def sla_compliance(clean: DataFrame) -> DataFrame:
    """One row: SLA compliance % of resolved tickets (NULL when none is resolved)."""
    return clean.agg(pct(resolved_mean("overall_sla_met")).alias("sla_compliance_pct"))


def team_volume(clean: DataFrame) -> DataFrame:
    """Clean tickets per team, largest first."""
    return (
        labeled(clean, "assigned_team")
        .groupBy("assigned_team")
        .agg(F.count(F.lit(1)).alias("total_tickets"))
        .orderBy(F.desc("total_tickets"), "assigned_team")
    )


def team_sla_ranking(clean: DataFrame) -> DataFrame:
    """Teams by SLA compliance of their resolved tickets, worst first; teams with none resolved are absent."""
    return (
        labeled(clean, "assigned_team")
        .filter(resolved())
        .groupBy("assigned_team")
        .agg(pct(F.avg("overall_sla_met")).alias("sla_compliance"))
        .orderBy("sla_compliance", "assigned_team")
    )


def chart_top_categories(clean: DataFrame, k: int = 8) -> DataFrame:
    """Chart data: the ``k`` largest categories, smallest first."""
    top = category_performance(clean).select("category", "total_tickets").limit(k)
    return top.orderBy("total_tickets", "category")


def chart_team_sla(clean: DataFrame) -> DataFrame:
    """Chart data: every team's SLA compliance, lowest first, NULL last."""
    return (
        team_performance(clean)
        .select("assigned_team", "sla_compliance")
        .orderBy(F.asc_nulls_last("sla_compliance"), "assigned_team")
    )


def top_categories(clean: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` categories with the most clean tickets."""
    return (
        labeled(clean, "category")
        .groupBy("category")
        .agg(F.count(F.lit(1)).alias("ticket_count"))
        .orderBy(F.desc("ticket_count"), "category")
        .limit(k)
    )


def preview_rows(clean: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` clean tickets with the lowest ids, all columns."""
    return clean.orderBy("ticket_id").limit(n).select(*CLEAN_FIELDS)


def team_category_breaches(clean: DataFrame) -> DataFrame:
    """Per (team, category) of resolved tickets: resolved, breached and breach rate."""
    rows = with_report_labels(clean).filter(
        resolved() & F.col("assigned_team").isNotNull() & F.col("category").isNotNull()
    )
    agg = rows.groupBy("assigned_team", "category").agg(
        F.count(F.lit(1)).alias("resolved_tickets"),
        F.count_if(F.col("overall_sla_met") == 0).alias("breached_tickets"),
    )
    return agg.withColumn(
        "breach_rate_pct", r2(F.col("breached_tickets") * F.lit(100.0) / F.col("resolved_tickets"))
    ).orderBy(F.desc("breached_tickets"), "assigned_team", "category")


def breach_breakdown_by_team(clean: DataFrame) -> DataFrame:
    """Per team, resolved tickets split into response-only, resolution-only, both-missed and met."""
    response = F.col("first_response_sla_met")
    resolution = F.col("resolution_sla_met")
    return (
        labeled(clean, "assigned_team")
        .filter(resolved())
        .groupBy("assigned_team")
        .agg(
            F.count(F.lit(1)).alias("resolved_tickets"),
            F.count_if((response == 0) & (resolution == 1)).alias("response_only"),
            F.count_if((response == 1) & (resolution == 0)).alias("resolution_only"),
            F.count_if((response == 0) & (resolution == 0)).alias("both_missed"),
            F.count_if((response == 1) & (resolution == 1)).alias("met"),
        )
        .orderBy("assigned_team")
    )


def priority_team_sla(clean: DataFrame) -> DataFrame:
    """Per (priority, team): volume, resolved count and SLA compliance."""
    rows = with_report_labels(clean).filter(F.col("priority").isNotNull() & F.col("assigned_team").isNotNull())
    return (
        rows.groupBy("priority", "assigned_team")
        .agg(
            F.count(F.lit(1)).alias("total_tickets"),
            F.count_if(resolved()).alias("resolved_tickets"),
            pct(resolved_mean("overall_sla_met")).alias("sla_compliance"),
        )
        .orderBy("priority", "assigned_team")
    )


def channel_performance(clean: DataFrame) -> DataFrame:
    """Per intake channel (a NULL channel is its own group): volume, response, SLA and CSAT."""
    return (
        clean.groupBy("channel")
        .agg(
            F.count(F.lit(1)).alias("total_tickets"),
            r2(F.avg("first_response_minutes")).alias("avg_first_response_min"),
            pct(resolved_mean("overall_sla_met")).alias("sla_compliance"),
            r2(resolved_mean("csat_score")).alias("avg_csat"),
        )
        .orderBy(F.asc_nulls_first("channel"))
    )


def source_system_performance(clean: DataFrame) -> DataFrame:
    """Per source system (NULL is its own group): volume, resolved, SLA, resolution time, reopen rate."""
    return (
        clean.groupBy("source_system")
        .agg(
            F.count(F.lit(1)).alias("total_tickets"),
            F.count_if(resolved()).alias("resolved_tickets"),
            pct(resolved_mean("overall_sla_met")).alias("sla_compliance"),
            r2(resolved_mean("resolution_hours")).alias("avg_resolution_hours"),
            pct(resolved_mean("is_reopened")).alias("reopen_rate"),
        )
        .orderBy(F.asc_nulls_first("source_system"))
    )


def customer_ticket_summary(clean: DataFrame) -> DataFrame:
    """Per customer: tickets, resolved, breached, reopened and mean CSAT of resolved tickets.

    A customer may hold a large share of all tickets; the partial aggregate
    collapses its rows map-side before the shuffle.
    """
    return (
        clean.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("total_tickets"),
            F.count_if(resolved()).alias("resolved_tickets"),
            F.count_if(resolved() & (F.col("overall_sla_met") == 0)).alias("breached_tickets"),
            F.count_if(resolved() & (F.col("is_reopened") == 1)).alias("reopened_tickets"),
            r2(resolved_mean("csat_score")).alias("avg_csat"),
        )
    )


def top_customers_by_breaches(clean: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` customers with the most SLA-breaching resolved tickets."""
    return (
        customer_ticket_summary(clean)
        .select("customer_id", "breached_tickets", "resolved_tickets")
        .orderBy(F.desc("breached_tickets"), "customer_id")
        .limit(k)
    )


def daily_sla_trend(clean: DataFrame) -> DataFrame:
    """Per creation day: tickets, resolved tickets and SLA compliance."""
    return (
        clean.groupBy("created_date")
        .agg(
            F.count(F.lit(1)).alias("total_tickets"),
            F.count_if(resolved()).alias("resolved_tickets"),
            pct(resolved_mean("overall_sla_met")).alias("sla_compliance"),
        )
        .orderBy("created_date")
    )


def monthly_team_trend(clean: DataFrame) -> DataFrame:
    """Per (creation month, team): volume, SLA compliance and mean resolution hours."""
    return (
        labeled(clean, "assigned_team")
        .groupBy("created_month", "assigned_team")
        .agg(
            F.count(F.lit(1)).alias("total_tickets"),
            pct(resolved_mean("overall_sla_met")).alias("sla_compliance"),
            r2(resolved_mean("resolution_hours")).alias("avg_resolution_hours"),
        )
        .orderBy("created_month", "assigned_team")
    )


def sla_breach_list(clean: DataFrame) -> DataFrame:
    """Every resolved ticket that missed its SLA, with how far it missed each target."""
    over_min = F.col("first_response_minutes") - F.col("first_response_target_min")
    over_hours = F.col("resolution_hours") - F.col("resolution_target_hours")
    return clean.filter(resolved() & (F.col("overall_sla_met") == 0)).select(
        "ticket_id",
        "priority",
        "assigned_team",
        "category",
        F.greatest(over_min.cast("double"), F.lit(0.0)).alias("response_over_min"),
        F.greatest(over_hours, F.lit(0.0)).alias("resolution_over_hours"),
    )


def resolution_hours_percentiles(clean: DataFrame) -> DataFrame:
    """Per priority: exact p50, p90 and p99 of resolution hours of resolved tickets."""
    result = exact_percentiles(
        clean.filter(resolved()), ["priority"], "resolution_hours", {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    )
    return result.select("priority", F.col("n").alias("resolved_tickets"), "p50", "p90", "p99").orderBy("priority")


def response_minutes_percentiles(clean: DataFrame) -> DataFrame:
    """Per priority, all statuses: exact p50 and p90 of response minutes and the share within target."""
    quantiles = exact_percentiles(clean, ["priority"], "first_response_minutes", {"p50": 0.5, "p90": 0.9})
    counts = clean.groupBy("priority").agg(
        F.count(F.lit(1)).alias("tickets"),
        pct(F.avg("first_response_sla_met")).alias("within_target_pct"),
    )
    return (
        counts.join(quantiles.drop("n"), on="priority", how="left")
        .select("priority", "tickets", "p50", "p90", "within_target_pct")
        .orderBy("priority")
    )


def csat_distribution(clean: DataFrame) -> DataFrame:
    """Per team, resolved tickets by satisfaction score and each score's share of the team."""
    scored = labeled(clean, "assigned_team").filter(resolved() & F.col("csat_score").isNotNull())
    counts = scored.groupBy("assigned_team", "csat_score").agg(F.count(F.lit(1)).alias("tickets"))
    team = Window.partitionBy("assigned_team")
    return counts.withColumn(
        "share_pct", r2(F.col("tickets") * F.lit(100.0) / F.sum("tickets").over(team))
    ).orderBy("assigned_team", "csat_score")


def reopen_by_team_priority(clean: DataFrame) -> DataFrame:
    """Per (team, priority) of resolved tickets: resolved, reopened and reopen rate."""
    rows = labeled(clean, "assigned_team").filter(resolved())
    agg = rows.groupBy("assigned_team", "priority").agg(
        F.count(F.lit(1)).alias("resolved_tickets"),
        F.count_if(F.col("is_reopened") == 1).alias("reopened_tickets"),
    )
    return agg.withColumn(
        "reopen_rate", r2(F.col("reopened_tickets") * F.lit(100.0) / F.col("resolved_tickets"))
    ).orderBy("assigned_team", "priority")


def weekly_team_share(clean: DataFrame) -> DataFrame:
    """Per creation week, each team's share of that week's tickets with a team."""
    counts = (
        labeled(clean, "assigned_team")
        .groupBy("created_week", "assigned_team")
        .agg(F.count(F.lit(1)).alias("tickets"))
    )
    week = Window.partitionBy("created_week")
    return counts.withColumn(
        "share_pct", r2(F.col("tickets") * F.lit(100.0) / F.sum("tickets").over(week))
    ).orderBy("created_week", "assigned_team")


def hourly_arrival_profile(clean: DataFrame) -> DataFrame:
    """Ticket arrivals by weekday (1 = Monday) and wall-clock hour, with each cell's share."""
    weekday = ((F.dayofweek(F.to_date("created_at")) + 5) % 7 + 1).alias("weekday")
    counts = clean.groupBy(weekday, F.hour("created_at").alias("hour")).agg(F.count(F.lit(1)).alias("tickets"))
    # At most 168 cells, so the grand total is a window over the small result.
    everything = Window.partitionBy()
    return counts.select(
        F.col("weekday").cast("int"),
        F.col("hour").cast("int"),
        "tickets",
        r2(F.col("tickets") * F.lit(100.0) / F.sum("tickets").over(everything)).alias("share_pct"),
    ).orderBy("weekday", "hour")


def mix_adjusted_team_sla(clean: DataFrame) -> DataFrame:
    """Per team: SLA compliance beside what its mix of priorities and categories leads one to expect.

    The expected value of a ticket is the mean of all teams' resolved tickets
    with its priority and category. Both means are taken from sums by team,
    priority and category, so the tickets are read once.
    """
    cells = (
        labeled(clean, "assigned_team")
        .filter(resolved())
        .groupBy("assigned_team", "priority", "category")
        .agg(F.count("*").alias("tickets"), F.sum("overall_sla_met").alias("met"))
    )
    mix = Window.partitionBy("priority", "category")
    expected = cells.withColumn("expected", F.col("tickets") * F.sum("met").over(mix) / F.sum("tickets").over(mix))
    return (
        expected.groupBy("assigned_team")
        .agg(
            F.sum("tickets").alias("resolved_tickets"),
            (100 * F.sum("met") / F.sum("tickets")).alias("sla_compliance"),
            (100 * F.sum("expected") / F.sum("tickets")).alias("expected_compliance"),
        )
        .orderBy("assigned_team")
    )


FACT_LABELS = ["assigned_team", "category", "priority", "channel", "source_system"]


def dashboard_facts(clean: DataFrame) -> DataFrame:
    """Measures per day and labels that can be summed over any choice of them; rates follow from the sums."""
    measures = {
        "resolved_tickets": F.lit(1),
        "sla_met_tickets": F.col("overall_sla_met"),
        "reopened_tickets": F.col("is_reopened"),
        "resolution_hours_sum": F.col("resolution_hours"),
        "csat_count": F.when(F.col("csat_score").isNotNull(), 1),
        "csat_sum": F.col("csat_score"),
    }
    sums = [F.coalesce(F.sum(F.when(resolved(), value)), F.lit(0)).alias(name) for name, value in measures.items()]
    return (
        with_report_labels(clean)
        .groupBy("created_date", *FACT_LABELS)
        .agg(F.count("*").alias("total_tickets"), F.sum("first_response_minutes").alias("first_response_minutes_sum"), *sums)
    )
