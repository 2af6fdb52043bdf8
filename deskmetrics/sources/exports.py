"""Ticket export lines: header binding, missing-value tokens, input order.

Exports arrive as daily files with one line per changed ticket version. The
14 ticket fields are raw text. Columns are bound by their normalized header
name, never by position, so reordered or re-spelled headers still land in
the right field.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmetrics.functions.labels import null_if_missing
from deskmetrics.schemas import ORIGIN_FIELDS, TICKET_FIELDS


def normalize_header(name: str) -> str:
    """Strip, lower-case and turn each inner space into one ``_``."""
    return name.strip().lower().replace(" ", "_")


def header_mapping(columns: list[str]) -> list[tuple[str, str]]:
    """``(raw_name, column_name)`` for each input column."""
    return [(c, normalize_header(c)) for c in columns]


def bind_ticket_columns(df: DataFrame, required: list[str] | None = None) -> DataFrame:
    """Rename every column to its normalized header; fail when a required column is missing.

    Columns that no job uses keep their normalized name and pass through.
    """
    required = TICKET_FIELDS if required is None else required
    mapping = header_mapping(df.columns)
    names = [new for _, new in mapping]
    duplicated = sorted({n for n in names if names.count(n) > 1})
    if duplicated:
        raise ValueError(f"columns collide after header normalization: {duplicated}")
    missing = [c for c in required if c not in names]
    if missing:
        raise ValueError(f"required ticket columns are missing: {missing}")
    return df.toDF(*names)


def scan_raw_tickets(df: DataFrame) -> DataFrame:
    """Raw export lines with empty cells and missing-value tokens turned into NULL.

    Output: the 14 ticket fields as text, then export_file, line_no and
    exported_at. Every other value is kept byte for byte. The input order
    used to break ties later is exported_at, export_file, line_no.
    """
    bound = bind_ticket_columns(df, TICKET_FIELDS + ORIGIN_FIELDS)
    return bound.select(
        *[null_if_missing(F.col(c).cast("string")).alias(c) for c in TICKET_FIELDS],
        F.col("export_file").cast("string"),
        F.col("line_no").cast("int"),
        F.col("exported_at").cast("timestamp"),
    )


def read_ticket_exports(spark: SparkSession, path: str) -> DataFrame:
    """Read ticket export lines stored as Parquet and scan them (see :func:`scan_raw_tickets`)."""
    return scan_raw_tickets(spark.read.parquet(path))


def files_by_header(spark: SparkSession, path: str) -> dict[str, list[str]]:
    """The CSV files below ``path``, grouped by their header line."""
    lines = spark.read.option("recursiveFileLookup", True).text(path).select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("seq")
    )
    headers = lines.where("block = 0").groupBy("file").agg(F.min_by("value", "seq").alias("header"))
    return {row.header: row.files for row in headers.groupBy("header").agg(F.collect_list("file").alias("files")).collect()}


def read_ticket_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder of headered CSV exports as raw export lines.

    Files may differ in the order and spelling of their columns: those with
    the same header are read together and bound by normalized name, and a
    header that lacks a ticket field fails the run. Cells are text and may hold line
    breaks, so each file is read by one task. The origin comes from columns
    ``export_file``, ``line_no`` and ``exported_at`` (a folder named
    ``export_file=...`` counts as a column); without them it is the file's name, the record's
    place in it and its modification time.
    """
    options = {"header": True, "escape": '"', "multiLine": True, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "basePath": path}
    origin = {
        "export_file": F.col("_metadata.file_name"),
        # Records of one file follow each other in one task.
        "line_no": (F.monotonically_increasing_id().bitwiseAND((1 << 31) - 1) + 1).cast("int"),
        "exported_at": F.col("_metadata.file_modification_time"),
    }
    parts = []
    for files in files_by_header(spark, path).values():
        raw = spark.read.options(**options).csv(files)
        located = raw.select("*", *[place.alias(f"_{name}") for name, place in origin.items()])
        bound = bind_ticket_columns(located)
        parts.append(bound.select(*TICKET_FIELDS, *[F.col(c if c in bound.columns else f"_{c}").alias(c) for c in ORIGIN_FIELDS]))
    if not parts:
        raise ValueError(f"no CSV exports below {path}")
    return reduce(DataFrame.union, [scan_raw_tickets(part) for part in parts])
