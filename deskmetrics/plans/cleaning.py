"""The cleaning job: raw export lines to clean tickets, rejected rows and a quality report.

Steps, in an order that is part of the meaning:

1. Drop exact copies (all 14 ticket fields equal, compared before cleaning),
   keeping the first copy's input position.
2. Clean labels, parse times and numbers, null out-of-range CSAT.
3. Validate every distinct row against the rules; failing rows go to the
   quarantine with their cleaned values and reasons.
4. Keep the latest valid version of each ticket.
5. Join the SLA targets by priority and derive the SLA fields.

Physical plan: one shuffle on ticket_id (NULL ids spread by a row hash)
carries steps 1 to 4; the SLA lookup is broadcast after a size check.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskmetrics.operators.copies import PARTITION_KEY, count_exact_copies, first_copies, with_partition_key
from deskmetrics.operators.latest import keep_latest, latest_order, version_counts
from deskmetrics.operators.sla import with_sla_fields
from deskmetrics.operators.validation import (
    RULE_CODES,
    attach_targets,
    checked_targets,
    rejection_reason,
    validation_rules,
)
from deskmetrics.operators.values import clean_ticket_values
from deskmetrics.schemas import CLEAN_FIELDS, INPUT_ORDER, TICKET_FIELDS
from deskmetrics.session import work_root


def validated_rows(
    raw: DataFrame, targets: DataFrame, order_cols: list[str] = INPUT_ORDER, source: list[str] | None = None
) -> DataFrame:
    """Steps 1-3: distinct raw rows, cleaned, joined to targets, with ``rejection_reason``.

    Rows that differ in one of the ``source`` columns are no copies of each
    other; these columns are kept. Fails when the target lookup repeats a
    priority.
    """
    fields = [*TICKET_FIELDS, *(source or [])]
    targets = checked_targets(targets)
    keyed = with_partition_key(raw.select(*fields, *order_cols))
    distinct = first_copies(keyed.repartition(F.col(PARTITION_KEY)), order_cols, fields)
    typed = clean_ticket_values(distinct)
    joined = attach_targets(typed, targets)
    return joined.withColumn("rejection_reason", rejection_reason())


def valid_rows(validated: DataFrame) -> DataFrame:
    """The rows that pass every rule: all valid versions of all tickets."""
    return validated.filter(F.col("rejection_reason") == "")


def clean_from_validated(validated: DataFrame) -> DataFrame:
    """Steps 4-5: the latest valid row per ticket with targets and SLA fields (24 columns)."""
    return with_sla_fields(keep_latest(valid_rows(validated))).select(*CLEAN_FIELDS)


def rejected_from_validated(validated: DataFrame) -> DataFrame:
    """Distinct rows failing a rule: their 14 cleaned fields and the reason list."""
    return validated.filter(F.col("rejection_reason") != "").select(*TICKET_FIELDS, "rejection_reason")


def clean_tickets(raw: DataFrame, targets: DataFrame, order_cols: list[str] = INPUT_ORDER) -> DataFrame:
    """One typed, validated row per ticket with SLA targets, flags and period labels."""
    return clean_from_validated(validated_rows(raw, targets, order_cols))


def rejected_tickets(raw: DataFrame, targets: DataFrame, order_cols: list[str] = INPUT_ORDER) -> DataFrame:
    """The quarantine: distinct raw rows failing validation, cleaned, with their reasons."""
    return rejected_from_validated(validated_rows(raw, targets, order_cols))


def rule_failure_counts(raw: DataFrame, targets: DataFrame, order_cols: list[str] = INPUT_ORDER) -> DataFrame:
    """Per rule: rows failing it; plus rows failing two or more rules (same on every row)."""
    validated = validated_rows(raw, targets, order_cols)
    flags = [F.when(pred, 1).otherwise(0).alias(code) for code, pred in validation_rules()]
    per_row = validated.select(*flags)
    several = sum((F.col(code) for code in RULE_CODES), F.lit(0)) >= 2
    totals = per_row.agg(
        *[F.sum(code).cast("bigint").alias(code) for code in RULE_CODES],
        F.count_if(several).cast("bigint").alias("multi_reason_rows"),
    )
    stacked = F.stack(
        F.lit(len(RULE_CODES)), *[x for code in RULE_CODES for x in (F.lit(code), F.coalesce(F.col(code), F.lit(0)))]
    ).alias("rule", "failed_rows")
    return totals.select(stacked, F.coalesce(F.col("multi_reason_rows"), F.lit(0)).alias("multi_reason_rows")).select(
        "rule", F.col("failed_rows").cast("bigint"), F.col("multi_reason_rows").cast("bigint")
    )


def ticket_version_counts(raw: DataFrame, targets: DataFrame, order_cols: list[str] = INPUT_ORDER) -> DataFrame:
    """Per ticket: valid distinct versions, how many were superseded, and the kept row's updated_at and status."""
    validated = validated_rows(raw, targets, order_cols)
    valid = validated.filter(F.col("rejection_reason") == "")
    return version_counts(valid)


def quality_report(raw: DataFrame, clean: DataFrame, rejected: DataFrame) -> DataFrame:
    """One row: raw_rows, exact_duplicates_removed, valid_clean_rows, rejected_rows and
    missing_values_after_cleaning (each clean column mapped to its NULL count).

    The counters need not add up: superseded versions fall in none of them.
    """
    distinct = raw.groupBy(*TICKET_FIELDS).agg(F.count(F.lit(1)).alias("_n"))
    raw_counts = distinct.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("raw_rows"),
        F.count(F.lit(1)).cast("bigint").alias("_distinct"),
    )
    clean_counts = clean.agg(
        F.count(F.lit(1)).cast("bigint").alias("valid_clean_rows"),
        *[F.count_if(F.col(c).isNull()).cast("bigint").alias(f"_null_{c}") for c in CLEAN_FIELDS],
    )
    rejected_counts = rejected.agg(F.count(F.lit(1)).cast("bigint").alias("rejected_rows"))
    nulls = F.create_map(*[x for c in CLEAN_FIELDS for x in (F.lit(c), F.col(f"_null_{c}"))])
    return (
        raw_counts.crossJoin(clean_counts)
        .crossJoin(rejected_counts)
        .select(
            "raw_rows",
            (F.col("raw_rows") - F.col("_distinct")).alias("exact_duplicates_removed"),
            "valid_clean_rows",
            "rejected_rows",
            nulls.alias("missing_values_after_cleaning"),
        )
    )


def quality_of_run(raw: DataFrame, targets: DataFrame) -> DataFrame:
    """The :func:`quality_report` of a run whose tables are not needed otherwise, cleaning once.

    Clean and rejected rows are counted in the partitions that validation made.
    """
    outcome = Window.partitionBy(PARTITION_KEY, "_valid").orderBy(*latest_order())
    rows = validated_rows(raw, targets).withColumn("_valid", F.col("rejection_reason") == "").withColumn("_rank", F.row_number().over(outcome))
    kept = with_sla_fields(rows.where("_rank = 1 or not _valid"))
    work_root(raw.sparkSession)
    counted = kept.groupBy("_valid").agg(F.count("*").alias("n"), *[F.count_if(F.col(c).isNull()).alias(c) for c in CLEAN_FIELDS]).checkpoint()

    def count(name: str, valid: bool) -> Column:
        return F.coalesce(F.sum(F.when(F.col("_valid") == valid, F.col(name))), F.lit(0)).cast("bigint")

    nulls = F.create_map(*[x for c in CLEAN_FIELDS for x in (F.lit(c), count(c, True))])
    outcomes = counted.agg(count("n", True).alias("valid_clean_rows"), count("n", False).alias("rejected_rows"), nulls.alias("missing_values_after_cleaning"))
    return count_exact_copies(raw).crossJoin(outcomes).select(
        "raw_rows", F.col("exact_duplicates").alias("exact_duplicates_removed"), "valid_clean_rows", "rejected_rows", "missing_values_after_cleaning"
    )


@dataclass
class CleanRun:
    """The outputs of one cleaning run over the same validated rows."""

    raw: DataFrame
    validated: DataFrame
    clean: DataFrame
    rejected: DataFrame

    def quality(self) -> DataFrame:
        return quality_report(self.raw, self.clean, self.rejected)

    def release(self) -> None:
        self.validated.unpersist()


def run_cleaning(
    raw: DataFrame,
    targets: DataFrame,
    order_cols: list[str] = INPUT_ORDER,
    storage: StorageLevel = StorageLevel.MEMORY_AND_DISK,
) -> CleanRun:
    """Validate once and derive clean, rejected and quality outputs from the shared rows.

    The validated rows are persisted (memory, spilling to disk) because
    every output reads them; a lost executor recomputes its blocks from the
    lineage.
    """
    validated = validated_rows(raw, targets, order_cols).persist(storage)
    return CleanRun(raw, validated, clean_from_validated(validated), rejected_from_validated(validated))
