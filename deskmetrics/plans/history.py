"""All valid versions of every ticket, and reports on past states.

The versions are ordered inside the partitioning that cleaning already
made, so history costs no further shuffle. A version that arrives late takes
its place by its own time, not by its arrival.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskmetrics.functions.labels import report_label
from deskmetrics.functions.numbers import pct
from deskmetrics.functions.times import hours_between
from deskmetrics.operators.copies import FIRST_POSITION, PARTITION_KEY
from deskmetrics.operators.latest import latest_order
from deskmetrics.operators.sla import with_sla_fields
from deskmetrics.plans.cleaning import valid_rows, validated_rows
from deskmetrics.schemas import CLEAN_FIELDS, TICKET_FIELDS


def ticket_history(raw: DataFrame, targets: DataFrame) -> DataFrame:
    """Every valid version with ``version_no``, ``valid_to`` and ``is_current``.

    A version is current from its ``updated_at`` until that of the next one;
    a missing time counts as newest, ties follow the input order. The last
    version, which is the one in the clean table, has no end.
    """
    oldest_first = Window.partitionBy(PARTITION_KEY).orderBy(F.col("updated_at").asc_nulls_last(), FIRST_POSITION)
    return valid_rows(validated_rows(raw, targets)).select(
        *TICKET_FIELDS,
        F.row_number().over(oldest_first).alias("version_no"),
        F.lead("updated_at").over(oldest_first).alias("valid_to"),
        F.lead(F.lit(True)).over(oldest_first).isNull().alias("is_current"),
    )


def time_in_status_by_category(history: DataFrame) -> DataFrame:
    """Hours that resolved tickets spent in each status, by the category of their current version.

    Only versions with a known start and end count. Hours of one ticket in
    one status are added up before tickets are counted.
    """
    current = F.max(F.when(F.col("is_current"), F.struct(report_label("category").alias("category"), report_label("status").alias("status"))))
    versions = history.select(
        "ticket_id",
        report_label("status").alias("status"),
        hours_between(F.col("updated_at"), F.col("valid_to")).alias("hours"),
        current.over(Window.partitionBy("ticket_id")).alias("now"),
    )
    spent = (
        versions.where("now.status = 'Resolved' and now.category is not null and hours is not null")
        .groupBy("ticket_id", F.col("now.category").alias("category"), "status")
        .agg(F.sum("hours").alias("hours"))
    )
    return (
        spent.groupBy("category", "status")
        .agg(F.count("*").alias("tickets"), F.sum("hours").alias("total_hours"), F.avg("hours").alias("avg_hours"))
        .orderBy("category", "status")
    )


def month_end_restatement(raw: DataFrame, targets: DataFrame) -> DataFrame:
    """Per creation month: figures as known at the month's end beside today's.

    One pass finds for each version from when it was known and when a newer
    one replaced it, instead of cleaning again for every month's end. An
    export counts for a month if it was made before the next month began.
    """
    versions = valid_rows(validated_rows(raw, targets)).withColumn("_known", F.col(f"{FIRST_POSITION}.exported_at").cast("timestamp_ntz"))
    newer = Window.partitionBy(PARTITION_KEY).orderBy(*latest_order()).rowsBetween(Window.unboundedPreceding, -1)
    placed = with_sla_fields(versions.withColumns({"_replaced": F.min("_known").over(newer), "_newer": F.count("*").over(newer)}))
    month_end = F.add_months(F.trunc("created_at", "month"), 1).cast("timestamp_ntz")
    published = (F.col("_known") < month_end) & F.coalesce(F.col("_replaced") >= month_end, F.lit(True))
    resolved = F.col("status") == "Resolved"

    def figures(name: str, counted) -> list:
        return [
            F.count_if(counted).alias(f"{name}_total"),
            F.count_if(counted & resolved).alias(f"{name}_resolved"),
            pct(F.avg(F.when(counted & resolved, F.col("overall_sla_met")))).alias(f"{name}_sla_compliance"),
        ]

    return (
        placed.groupBy("created_month")
        .agg(*figures("published", published), *figures("current", F.col("_newer") == 0))
        .where("current_total > 0")
        .orderBy("created_month")
    )


def clean_ticket_changes(raw: DataFrame, targets: DataFrame) -> DataFrame:
    """The clean table's inserts and updates, export time by export time.

    A version becomes a ticket's row when no newer one was known by the end of
    its export; it is a change if it differs from the row before it.
    """
    versions = valid_rows(validated_rows(raw, targets)).withColumn("exported_at", F.col(f"{FIRST_POSITION}.exported_at"))
    newer = Window.partitionBy(PARTITION_KEY).orderBy(*latest_order()).rowsBetween(Window.unboundedPreceding, -1)
    kept = versions.withColumn("_replaced", F.min("exported_at").over(newer)).where("_replaced is null or _replaced > exported_at")
    by_export = Window.partitionBy(PARTITION_KEY).orderBy("exported_at")
    row = F.struct(*CLEAN_FIELDS)
    changes = with_sla_fields(kept).withColumn("_before", F.lag(row).over(by_export)).where(F.col("_before").isNull() | ~F.col("_before").eqNullSafe(row))
    kind = F.when(F.col("_before").isNull(), "insert").otherwise("update")
    return changes.select("exported_at", kind.alias("change_type"), *CLEAN_FIELDS)
