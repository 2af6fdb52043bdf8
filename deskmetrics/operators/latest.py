"""Keep the latest valid version of each ticket."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskmetrics.operators.copies import FIRST_POSITION, PARTITION_KEY


def latest_order(position: str = FIRST_POSITION) -> list:
    """Newest first: a NULL updated_at counts as newest, ties go to the later input row."""
    return [F.col("updated_at").desc_nulls_first(), F.col(position).desc()]


def keep_latest(valid: DataFrame, key: str | list[str] = PARTITION_KEY, position: str = FIRST_POSITION) -> DataFrame:
    """One row per ``key``: the greatest updated_at, NULL greatest, later input row on ties.

    Partitioned by the same key as the copy removal, so no new shuffle is
    needed, also not when further columns follow it in ``key``.
    """
    newest = Window.partitionBy(key).orderBy(*latest_order(position))
    return valid.withColumn("_rank", F.row_number().over(newest)).filter(F.col("_rank") == 1).drop("_rank")


def version_counts(valid: DataFrame, key: str = PARTITION_KEY, position: str = FIRST_POSITION) -> DataFrame:
    """Per ticket: valid_versions, superseded, and the updated_at and status of the kept row."""
    newest = Window.partitionBy(key).orderBy(*latest_order(position))
    every = Window.partitionBy(key)
    ranked = valid.select(
        "ticket_id",
        "updated_at",
        "status",
        F.row_number().over(newest).alias("_rank"),
        F.count(F.lit(1)).over(every).alias("valid_versions"),
    )
    return ranked.filter(F.col("_rank") == 1).select(
        "ticket_id",
        F.col("valid_versions").cast("bigint"),
        (F.col("valid_versions") - 1).cast("bigint").alias("superseded"),
        F.col("updated_at").alias("kept_updated_at"),
        F.col("status").alias("kept_status"),
    )
