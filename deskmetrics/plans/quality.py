"""Data-quality views of a cleaning run: copies, rule failures, NULLs, profiles, loads.

Also the per-value views of the cleaning rules (how each raw header, label,
time and number text is read), which let a data team review the rules
against the values that actually arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskmetrics.functions.labels import normalize_label
from deskmetrics.functions.numbers import with_parsed_numbers
from deskmetrics.functions.times import with_parsed_times
from deskmetrics.operators.copies import count_exact_copies
from deskmetrics.operators.values import clean_ticket_values
from deskmetrics.operators.validation import RULE_CODES, attach_targets, checked_targets, rejection_reason
from deskmetrics.plans.cleaning import validated_rows
from deskmetrics.schemas import CLEAN_FIELDS, CLEAN_SCHEMA, LABEL_FIELDS, NUMERIC_FIELDS, TICKET_FIELDS, TIME_FIELDS
from deskmetrics.sources.exports import header_mapping

# Largest number of late hours before a line's version counts as late in its file.
LATE_AFTER_HOURS = 48


def clean_null_counts(clean: DataFrame) -> DataFrame:
    """One row per clean column with its NULL count, zeros included (``''`` is not NULL)."""
    counts = clean.agg(*[F.count_if(F.col(c).isNull()).cast("bigint").alias(c) for c in CLEAN_FIELDS])
    stacked = F.stack(F.lit(len(CLEAN_FIELDS)), *[x for c in CLEAN_FIELDS for x in (F.lit(c), F.col(c))])
    return counts.select(stacked.alias("column_name", "null_count"))


def top_null_columns(clean: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` clean columns with the most NULLs, ties by name."""
    return clean_null_counts(clean).orderBy(F.desc("null_count"), "column_name").limit(k)


def clean_table_profile(clean: DataFrame) -> DataFrame:
    """Per clean column: 1-based position, Spark SQL type name, non-NULL count and the row count."""
    types = {f.name: f.dataType.simpleString() for f in CLEAN_SCHEMA.fields}
    counts = clean.agg(
        F.count(F.lit(1)).cast("bigint").alias("_rows"),
        *[F.count(F.col(c)).cast("bigint").alias(c) for c in CLEAN_FIELDS],
    )
    stacked = F.stack(
        F.lit(len(CLEAN_FIELDS)),
        *[x for i, c in enumerate(CLEAN_FIELDS) for x in (F.lit(c), F.lit(i + 1), F.lit(types[c]), F.col(c))],
    )
    return counts.select(stacked.alias("column_name", "position", "data_type", "non_null_count"), "_rows").select(
        "column_name",
        F.col("position").cast("int"),
        "data_type",
        "non_null_count",
        F.col("_rows").alias("row_count"),
    )


def normalize_headers(df: DataFrame) -> DataFrame:
    """(raw_name, column_name) for each input column, after checking the ticket columns bind.

    Raises when a required ticket column is missing after normalization. The
    rows come from the input's column names, so the table is as small as
    its header.
    """
    from deskmetrics.sources.exports import bind_ticket_columns

    bind_ticket_columns(df)
    spark = df.sparkSession
    return spark.createDataFrame(header_mapping(df.columns), "raw_name string, column_name string")


def normalize_labels(raw: DataFrame) -> DataFrame:
    """Each distinct raw value of the six label columns and its cleaned label."""
    per_column = [
        raw.select(F.lit(c).alias("column_name"), F.col(c).alias("raw_value")).distinct()
        for c in LABEL_FIELDS
    ]
    values = per_column[0]
    for more in per_column[1:]:
        values = values.unionByName(more)
    cleaned = F.lit(None).cast("string")
    for c in LABEL_FIELDS:
        cleaned = F.when(F.col("column_name") == c, normalize_label(F.col("raw_value"), c)).otherwise(cleaned)
    return values.withColumn("clean_value", cleaned)


def _distinct_values(raw: DataFrame, columns: list[str]) -> DataFrame:
    stacked = F.stack(F.lit(len(columns)), *[x for c in columns for x in (F.lit(c), F.col(c))])
    return raw.select(stacked.alias("column_name", "raw_value")).filter(F.col("raw_value").isNotNull()).distinct()


def coerce_timestamps(raw: DataFrame) -> DataFrame:
    """Each distinct non-NULL raw text of the three time columns and its parsed timestamp."""
    values = _distinct_values(raw, TIME_FIELDS)
    return with_parsed_times(values.withColumn("parsed", F.col("raw_value")), ["parsed"])


def coerce_numerics(raw: DataFrame) -> DataFrame:
    """Each distinct non-NULL raw text of the three numeric columns and its number."""
    values = _distinct_values(raw, NUMERIC_FIELDS)
    return with_parsed_numbers(values.withColumn("value", F.col("raw_value")), ["value"])


def exact_duplicate_count(raw: DataFrame) -> DataFrame:
    """One row: raw_rows, distinct_rows (14 ticket fields, NULL equal to NULL) and exact_duplicates."""
    return count_exact_copies(raw)


def late_versions(raw: DataFrame) -> DataFrame:
    """Export lines carrying a ticket version older than one delivered in an earlier export.

    Per ticket, the newest version seen in strictly earlier exports comes
    from a running maximum over one row per (ticket, export time); the raw
    lines are then joined back. The running window spans a ticket's exports,
    not its raw lines.
    """
    # Lines equal in (export_file, line_no) are redelivered copies.
    distinct_lines = raw.select("ticket_id", "updated_at", "export_file", "line_no", "exported_at").dropDuplicates(
        ["export_file", "line_no"]
    )
    # Lines without an updated_at drop out at the final comparison; filtering
    # on the parsed value here would copy the parser into the pushed-down filter.
    lines = with_parsed_times(distinct_lines.filter(F.col("ticket_id").isNotNull()), ["updated_at"])
    per_export = lines.groupBy("ticket_id", "exported_at").agg(F.max("updated_at").alias("_newest"))
    earlier = (
        Window.partitionBy("ticket_id").orderBy("exported_at").rowsBetween(Window.unboundedPreceding, -1)
    )
    seen = per_export.select("ticket_id", "exported_at", F.max("_newest").over(earlier).alias("seen_updated_at"))
    # coalesce keeps the condition NULL-tolerant, so the optimizer infers no
    # NOT NULL filter on the parsed value (which would inline the parser below).
    older = F.coalesce(F.col("updated_at") < F.col("seen_updated_at"), F.lit(False))
    return (
        lines.join(seen, on=["ticket_id", "exported_at"])
        .filter(older)
        .select("ticket_id", "export_file", "line_no", "updated_at", "seen_updated_at")
    )


def export_file_quality(raw: DataFrame, targets: DataFrame) -> DataFrame:
    """Per export file: lines, redelivered lines, invalid lines and late lines.

    Invalid lines are distinct lines that fail a validation rule once
    cleaned; late lines carry an updated_at more than 48 hours before the
    file's export time.
    """
    targets = checked_targets(targets)
    lines = raw.groupBy("export_file", "line_no").agg(
        F.count(F.lit(1)).alias("_copies"),
        F.first("exported_at").alias("exported_at"),
        *[F.first(c, ignorenulls=False).alias(c) for c in TICKET_FIELDS],
    )
    typed = attach_targets(clean_ticket_values(lines), targets)
    late_limit = F.col("exported_at").cast("timestamp_ntz") - F.expr(f"INTERVAL {LATE_AFTER_HOURS} HOURS")
    flagged = typed.select(
        "export_file",
        "exported_at",
        "_copies",
        (rejection_reason() != "").alias("_invalid"),
        F.coalesce(F.col("updated_at") < late_limit, F.lit(False)).alias("_late"),
    )
    return (
        flagged.groupBy("export_file")
        .agg(
            F.max("exported_at").alias("exported_at"),
            F.sum("_copies").cast("bigint").alias("lines"),
            (F.sum("_copies") - F.count(F.lit(1))).cast("bigint").alias("redelivered_lines"),
            F.count_if("_invalid").cast("bigint").alias("invalid_lines"),
            F.count_if("_late").cast("bigint").alias("late_lines"),
        )
        .orderBy("exported_at", "export_file")
    )


def tickets_missing_from_reports(raw: DataFrame, targets: DataFrame) -> DataFrame:
    """Tickets of which every version was rejected, with all rules that any of them failed.

    The rules come in their usual order, each followed by ``;``. One pass
    over the validated rows, which are already grouped by ticket.
    """
    rows = validated_rows(raw, targets).where("ticket_id is not null")
    failed = [F.when(F.max(F.col("rejection_reason").contains(f"{code};")), f"{code};") for code in RULE_CODES]
    tickets = rows.groupBy("ticket_id").agg(
        F.count("*").alias("rejected_rows"),
        F.concat_ws("", *failed).alias("failed_rules"),
        F.max("updated_at").alias("last_updated_at"),
        F.min(F.length("rejection_reason")).alias("_least"),
    )
    return tickets.where("_least > 0").drop("_least")
