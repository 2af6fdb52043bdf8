"""Time-based reports: rolling windows, week-over-week change, ranks, backlog and repeats.

Each report first aggregates the clean table to a small per-period table
(team x day, week, customer x 7-day bucket) and only then applies window
functions, so no window ever spans raw ticket rows of one hot key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskmetrics.functions.numbers import pct, r2
from deskmetrics.functions.times import hours_between, ntz_micros
from deskmetrics.plans.reports import labeled, resolved, with_report_labels
from deskmetrics.session import work_root

HOUR_US = 3_600_000_000
REPEAT_WINDOW_HOURS = 168


def rolling_7day_sla_by_team(clean: DataFrame, days: int = 7) -> DataFrame:
    """Per (team, day with a resolved ticket): SLA compliance over the trailing ``days`` days.

    Daily per-team sums are computed first; the range window then runs over
    at most one row per team and calendar day. Days without tickets still
    count as days of the window.
    """
    daily = (
        labeled(clean, "assigned_team")
        .filter(resolved())
        .groupBy("assigned_team", "created_date")
        .agg(F.count(F.lit(1)).alias("_n"), F.sum("overall_sla_met").alias("_met"))
        .withColumn("_day", F.unix_date(F.to_date("created_date")))
    )
    trailing = Window.partitionBy("assigned_team").orderBy("_day").rangeBetween(-(days - 1), 0)
    return (
        daily.select(
            "assigned_team",
            "created_date",
            F.sum("_n").over(trailing).alias("window_resolved"),
            F.sum("_met").over(trailing).alias("_wmet"),
        )
        .select(
            "assigned_team",
            "created_date",
            F.col("window_resolved").cast("bigint"),
            pct(F.col("_wmet") / F.col("window_resolved")).alias("window_sla"),
        )
        .orderBy("assigned_team", "created_date")
    )


def weekly_volume_change(clean: DataFrame) -> DataFrame:
    """Per creation week: volume, the previous calendar week's volume and the change in percent."""
    weekly = (
        clean.groupBy("created_week")
        .agg(F.count(F.lit(1)).alias("ticket_volume"))
        .withColumn("_start", F.to_date(F.substring("created_week", 1, 10)))
    )
    previous = weekly.select(
        F.date_add("_start", 7).alias("_start"), F.col("ticket_volume").alias("prev_week_volume")
    )
    return (
        weekly.join(previous, on="_start", how="left")
        .select(
            "created_week",
            "ticket_volume",
            "prev_week_volume",
            r2(
                (F.col("ticket_volume") - F.col("prev_week_volume")) * F.lit(100.0) / F.col("prev_week_volume")
            ).alias("change_pct"),
        )
        .orderBy("created_week")
    )


def team_weekly_sla_rank(clean: DataFrame) -> DataFrame:
    """Teams ranked within each creation week by SLA compliance of resolved tickets (ties share a rank)."""
    weekly = (
        labeled(clean, "assigned_team")
        .filter(resolved())
        .groupBy("created_week", "assigned_team")
        .agg(F.count(F.lit(1)).alias("resolved_tickets"), pct(F.avg("overall_sla_met")).alias("sla_compliance"))
    )
    in_week = Window.partitionBy("created_week").orderBy(F.desc("sla_compliance"))
    return weekly.withColumn("sla_rank", F.rank().over(in_week).cast("int")).orderBy(
        "created_week", "sla_rank", "assigned_team"
    )


def daily_open_backlog(clean: DataFrame) -> DataFrame:
    """For every calendar day from the first to the last creation day: tickets still open at its end.

    A ticket counts from its creation day on, until the day a Resolved
    ticket was resolved. Each ticket adds one on the first of these days and
    takes one off on the other; running sums go over one row per day.
    """
    closed = F.when(resolved(), F.to_date("resolved_at"))
    changes = clean.select(
        F.explode(F.array(F.struct(F.to_date("created_at").alias("day"), F.lit(1).alias("change")), F.struct(closed.alias("day"), F.lit(-1).alias("change")))).alias("x")
    )
    work_root(clean.sparkSession)
    daily = (
        changes.where("x.day is not null")
        .groupBy("x.day")
        .agg(F.sum("x.change").alias("change"), F.max(F.when(F.col("x.change") > 0, F.col("x.day"))).alias("created"))
        .checkpoint()
    )
    # No ticket is resolved before it was created, so the first change is a creation.
    days = daily.agg(F.min("created").alias("first"), F.max("created").alias("last")).select(F.explode(F.sequence("first", "last")).alias("day"))
    upto = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return (
        days.join(daily, "day", "left")
        .select(F.col("day").cast("string").alias("open_date"), F.sum(F.coalesce("change", F.lit(0))).over(upto).cast("bigint").alias("open_tickets"))
        .orderBy("open_date")
    )


# Age bands of the open backlog: label and upper bound in hours (exclusive).
AGE_BANDS = [("<1d", 24), ("1-3d", 72), ("3-7d", 168), ("7-30d", 720)]
OLDEST_BAND = ">=30d"


def open_backlog_aging(clean: DataFrame, raw: DataFrame) -> DataFrame:
    """Open and Pending tickets by priority and age band at the time of the latest export.

    ``raw`` supplies ``exported_at``; its maximum is a one-row aggregate
    joined to every row.
    """
    as_of = raw.agg(F.max(F.col("exported_at").cast("timestamp_ntz")).alias("_as_of"))
    backlog = clean.filter(F.col("status").isin("Open", "Pending")).crossJoin(as_of)
    age_hours = (F.col("_as_of") - F.col("created_at")).cast("decimal(24,6)") / F.lit(3600)
    band = F.lit(OLDEST_BAND)
    for label, bound in reversed(AGE_BANDS):
        band = F.when(age_hours < bound, F.lit(label)).otherwise(band)
    return (
        backlog.groupBy("priority", band.alias("age_band"))
        .agg(F.count(F.lit(1)).alias("tickets"), F.min("created_at").alias("oldest_created_at"))
        .orderBy("priority", "age_band")
    )


def repeat_contact_customers(clean: DataFrame, window_hours: int = REPEAT_WINDOW_HOURS) -> DataFrame:
    """Customers who open another ticket within ``window_hours`` of their previous one.

    A ticket is a repeat when the ticket before it (by created_at) is at most
    ``window_hours`` older. Instead of ordering each customer's tickets (one
    task per customer, a bottleneck for a customer with a large share of the
    tickets), times are cut into buckets of ``window_hours``: inside a bucket
    every ticket but the earliest is a repeat, and the earliest is a repeat
    exactly when the previous bucket's latest ticket is close enough. So
    repeats = tickets - chain starts, from one row per customer and bucket,
    which stays small for any customer.
    """
    micros = ntz_micros(F.col("created_at"))
    width = window_hours * HOUR_US
    buckets = (
        clean.filter(F.col("customer_id").isNotNull())
        .select("customer_id", "created_at", micros.alias("_t"))
        .groupBy("customer_id", F.floor(F.col("_t") / F.lit(width)).alias("_b"))
        .agg(F.count("*").alias("_n"), F.min("_t").alias("_first"), F.max("_t").alias("_last"), F.min("created_at").alias("_created"))
    )
    in_order = Window.partitionBy("customer_id").orderBy("_b")
    chained = F.coalesce(F.col("_first") - F.lag("_last").over(in_order) <= width, F.lit(False))
    return (
        buckets.withColumn("_repeats", F.col("_n") - F.when(chained, 0).otherwise(1))
        .groupBy("customer_id")
        .agg(F.sum("_n").alias("tickets"), F.sum("_repeats").alias("repeat_tickets"), F.min("_created").alias("first_created_at"))
        .filter(F.col("repeat_tickets") > 0)
    )


def unresolved_share_by_age(clean: DataFrame, raw: DataFrame) -> DataFrame:
    """Per priority and age in hours: the estimated share of tickets that are still unresolved.

    A product-limit estimate: open tickets count as unresolved up to their
    age at the latest export, and not at all beyond it. One row per age at which a ticket was resolved.
    """
    as_of = raw.agg(F.max(F.col("exported_at").cast("timestamp_ntz")).alias("_as_of"))
    hours = F.when(resolved(), F.col("resolution_hours")).otherwise(hours_between(F.col("created_at"), F.col("_as_of")))
    ages = (
        clean.crossJoin(as_of)
        .select("priority", hours.alias("hours"), resolved().alias("resolved"))
        .where("hours >= 0")
        .groupBy("priority", F.floor("hours").alias("age_hours"))
        .agg(F.count("*").alias("tickets"), F.count_if("resolved").alias("resolved_tickets"))
    )
    older = Window.partitionBy("priority").orderBy(F.desc("age_hours"))
    younger = Window.partitionBy("priority").orderBy("age_hours")
    at_risk = ages.withColumn("at_risk", F.sum("tickets").over(older)).where("resolved_tickets > 0")
    share = F.product(1 - F.col("resolved_tickets") / F.col("at_risk")).over(younger)
    return at_risk.select("priority", "age_hours", "at_risk", "resolved_tickets", share.alias("unresolved_share")).orderBy("priority", "age_hours")


def sla_change_drivers(clean: DataFrame) -> DataFrame:
    """How much each team and category added to a month's change in SLA compliance, in percentage points.

    A group contributes by how far its tickets exceed the previous month's
    compliance, weighted by its share of tickets, in this month less in the previous one. The
    contributions of a month add up to its change.
    """
    cells = (
        with_report_labels(clean)
        .filter(resolved())
        .groupBy("created_month", "assigned_team", "category")
        .agg(F.count("*").alias("n"), F.sum("overall_sla_met").alias("met"))
    )
    following = F.date_format(F.add_months(F.to_date(F.concat("created_month", F.lit("-01"))), 1), "yyyy-MM")
    views = F.array(
        F.struct(F.col("created_month").alias("month"), "n", "met", F.lit(0).cast("long").alias("n_before"), F.lit(0).cast("long").alias("met_before")),
        F.struct(following.alias("month"), F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("met"), F.col("n").alias("n_before"), F.col("met").alias("met_before")),
    )
    sums = ["n", "met", "n_before", "met_before"]
    groups = cells.select("assigned_team", "category", F.explode(views).alias("x")).groupBy("x.month", "assigned_team", "category").agg(*[F.sum(f"x.{c}").alias(c) for c in sums])
    month = Window.partitionBy("month")
    totals = groups.withColumns({f"all_{c}": F.sum(c).over(month) for c in sums}).where("all_n > 0 and all_n_before > 0")
    usual = F.col("all_met_before") / F.col("all_n_before")
    excess = (F.col("met") - usual * F.col("n")) / F.col("all_n") - (F.col("met_before") - usual * F.col("n_before")) / F.col("all_n_before")
    return totals.select(
        F.col("month").alias("created_month"), "assigned_team", "category", F.col("n").alias("resolved_tickets"), F.round(100 * excess, 6).alias("contribution")
    ).orderBy("created_month", "assigned_team", "category")
