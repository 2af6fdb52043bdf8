"""SLA measures derived for each clean ticket."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskmetrics.functions.times import day_label, hours_between, month_label, week_label


def sla_columns() -> dict:
    """Resolution hours, the three SLA flags, the reopen flag and the period labels.

    * resolution_hours: wall-clock hours from creation to resolution, any status.
    * first_response_sla_met: response minutes within target, any status.
    * resolution_sla_met / overall_sla_met: NULL unless Resolved.
    * is_reopened: a reopen count above 0, NULL counting as 0.
    """
    resolved = F.col("status") == F.lit("Resolved")
    hours = hours_between(F.col("created_at"), F.col("resolved_at"))
    response_met = (F.col("first_response_minutes") <= F.col("first_response_target_min")).cast("int")
    resolution_met = F.when(resolved, (F.col("resolution_hours") <= F.col("resolution_target_hours")).cast("int"))
    overall = F.when(
        resolved, ((F.col("first_response_sla_met") == 1) & (F.col("resolution_sla_met") == 1)).cast("int")
    )
    return {
        "resolution_hours": hours,
        "first_response_sla_met": response_met,
        "resolution_sla_met": resolution_met,
        "overall_sla_met": overall,
        "is_reopened": (F.coalesce(F.col("reopened_count"), F.lit(0.0)) > 0).cast("int"),
        "created_date": day_label(F.col("created_at")),
        "created_month": month_label(F.col("created_at")),
        "created_week": week_label(F.col("created_at")),
    }


def with_sla_fields(df: DataFrame) -> DataFrame:
    """Add the columns of :func:`sla_columns`, in their listed order."""
    cols = sla_columns()
    out = df.withColumn("resolution_hours", cols["resolution_hours"])
    out = out.withColumns(
        {"first_response_sla_met": cols["first_response_sla_met"], "resolution_sla_met": cols["resolution_sla_met"]}
    )
    out = out.withColumn("overall_sla_met", cols["overall_sla_met"])
    return out.withColumns({k: cols[k] for k in ["is_reopened", "created_date", "created_month", "created_week"]})
