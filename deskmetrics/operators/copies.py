"""Exact copies of export lines.

Two lines are copies when all 14 ticket fields are equal, NULL equal to
NULL, compared as raw text before any cleaning. The first copy in input
order is kept, because its position decides ties in the keep-latest step.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskmetrics.schemas import TICKET_FIELDS

PARTITION_KEY = "_pkey"
FIRST_POSITION = "_first"


def content_key(fields: list[str] = TICKET_FIELDS) -> Column:
    """A key that is equal exactly for rows equal in all raw ticket fields (NULL equal to NULL)."""
    return F.sha2(F.to_json(F.struct(*fields)), 256)


def with_partition_key(df: DataFrame, fields: list[str] = TICKET_FIELDS) -> DataFrame:
    """Add the shuffle key of the cleaning job: the ticket_id, or a row hash when it is NULL.

    Copies always share a ticket_id, so partitioning by ticket_id keeps both
    the copy removal and the keep-latest step local to one shuffle. Lines
    without a ticket_id would all meet in one task, so they are spread by a
    hash of their fields instead; they never reach the keep-latest step
    because a missing ticket_id fails validation.
    """
    salt = F.concat(F.lit("\u0000#"), F.xxhash64(*fields).cast("string"))
    return df.withColumn(PARTITION_KEY, F.coalesce(F.col("ticket_id"), salt))


def first_copies(keyed: DataFrame, order_cols: list[str], fields: list[str] = TICKET_FIELDS) -> DataFrame:
    """One row per distinct combination of ``fields``, carrying its first input position.

    ``keyed`` must carry ``_pkey`` (see :func:`with_partition_key`);
    ``order_cols`` give the input order. The result has ``_pkey``, the fields
    and ``_first`` (a struct of the order columns of the first copy). When
    ``keyed`` is already hash-partitioned by ``_pkey`` this is a per-key sort
    with no further shuffle.
    """
    position = F.struct(*order_cols)
    first = Window.partitionBy(PARTITION_KEY, *fields).orderBy(*order_cols)
    return (
        keyed.withColumn("_copy", F.row_number().over(first))
        .filter(F.col("_copy") == 1)
        .select(PARTITION_KEY, *fields, position.alias(FIRST_POSITION))
    )


def count_exact_copies(raw: DataFrame, fields: list[str] = TICKET_FIELDS) -> DataFrame:
    """One row: raw_rows, distinct_rows and exact_duplicates (three equal rows count 2).

    Copies collapse in a partial aggregation before the shuffle; the final
    counts come from one small global aggregate. Lines are told apart by a
    digest of 32 bytes, so that no task holds their whole text.
    """
    per_row = raw.groupBy(F.unhex(content_key(fields)).alias("_content")).agg(F.count(F.lit(1)).alias("_n"))
    return per_row.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("raw_rows"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_rows"),
    ).withColumn("exact_duplicates", F.col("raw_rows") - F.col("distinct_rows"))
