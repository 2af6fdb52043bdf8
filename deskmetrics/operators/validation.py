"""Validation rules, the rejection reason and the SLA target lookup checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Ticket statuses a clean row may carry.
VALID_STATUSES = ["Resolved", "Open", "Pending"]

TARGET_MATCH = "_target_match"


def _resolved_or_unknown() -> Column:
    # A missing status counts as resolved for the resolution rules, so a row
    # with neither status nor resolution time reports both problems.
    return F.coalesce(F.col("status") == F.lit("Resolved"), F.lit(True))


def validation_rules() -> list[tuple[str, Column]]:
    """The rules in reporting order, as (code, failing-row predicate) pairs.

    Predicates never return NULL. ``invalid_priority`` needs the target
    match column added by :func:`attach_targets`.
    """
    return [
        ("missing_ticket_id", F.col("ticket_id").isNull()),
        ("invalid_created_at", F.col("created_at").isNull()),
        ("invalid_priority", F.col(TARGET_MATCH).isNull()),
        ("invalid_status", ~F.coalesce(F.col("status").isin(VALID_STATUSES), F.lit(False))),
        ("invalid_first_response", F.coalesce(F.col("first_response_minutes") <= 0, F.lit(True))),
        ("missing_resolved_at", _resolved_or_unknown() & F.col("resolved_at").isNull()),
        (
            "resolved_before_created",
            _resolved_or_unknown() & F.coalesce(F.col("resolved_at") < F.col("created_at"), F.lit(False)),
        ),
    ]


# Rule codes in reporting order (the codes of :func:`validation_rules`).
RULE_CODES = [
    "missing_ticket_id",
    "invalid_created_at",
    "invalid_priority",
    "invalid_status",
    "invalid_first_response",
    "missing_resolved_at",
    "resolved_before_created",
]


def rejection_reason() -> Column:
    """Failed rule codes in rule order, each followed by ``;``; ``''`` for a valid row."""
    return F.concat_ws("", *[F.when(pred, F.lit(code + ";")) for code, pred in validation_rules()])


def duplicate_target_priorities(targets: DataFrame) -> DataFrame:
    """Priorities that occur on more than one row of the lookup, with their count."""
    return (
        targets.groupBy("priority")
        .agg(F.count(F.lit(1)).cast("bigint").alias("occurrences"))
        .filter(F.col("occurrences") > 1)
    )


class DuplicateTargetError(ValueError):
    """The SLA target lookup repeats a priority, so a ticket could match twice."""


def checked_targets(targets: DataFrame) -> DataFrame:
    """The lookup itself, or an error that counts the priorities it repeats and names some."""
    dupes = duplicate_target_priorities(targets)
    repeats = dupes.agg(F.count(F.lit(1)).alias("n"), F.min("priority").alias("first"), F.max("priority").alias("last")).first()
    if repeats["n"]:
        raise DuplicateTargetError(f"sla targets repeat {repeats['n']} priorities, from {repeats['first']!r} to {repeats['last']!r}")
    return targets


def attach_targets(df: DataFrame, targets: DataFrame) -> DataFrame:
    """Left-join both targets by priority, with a match marker for the priority rule."""
    lookup = targets.select(
        "priority",
        "first_response_target_min",
        "resolution_target_hours",
        F.lit(True).alias(TARGET_MATCH),
    )
    return df.join(lookup, on="priority", how="left")
