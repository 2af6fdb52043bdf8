"""Ticket change events from the message feed.

Each event carries the record key, the broker time and a JSON payload with
the 14 ticket fields. Delivery is at least once, so a redelivered event (same
key and payload as an event with a lower offset) is dropped. Payloads that
are NULL or not a JSON object go to a quarantine with their offset.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmetrics.schemas import TICKET_FIELDS

FEED_KEYS = ["feed_offset", "feed_partition", "event_time"]

# Strings are passed over whole, up to a number that follows a colon outside them.
BARE_NUMBER = r'((?:\G|^)(?:[^":]|"(?:[^"\\]|\\.)*+"|:(?!\s*[-0-9]))*+:\s*)(-?[0-9][-+.0-9eE]*)'


def read_ticket_feed(spark: SparkSession, path: str) -> DataFrame:
    """Read stored feed events (feed_offset, feed_partition, event_time, ticket_key, payload)."""
    return spark.read.parquet(path).select(
        F.col("feed_offset").cast("bigint"),
        F.col("feed_partition").cast("int"),
        F.col("event_time").cast("timestamp"),
        F.col("ticket_key").cast("string"),
        F.col("payload").cast("string"),
    )


def payload_schema() -> str:
    """The payload's 14 ticket fields, all read as text."""
    return ", ".join(f"`{c}` string" for c in TICKET_FIELDS)


def parse_feed_events(events: DataFrame) -> DataFrame:
    """Parse each payload; adds the 14 ticket fields as text and a ``payload_error`` code.

    Fields are read with a declared all-text schema, so a JSON string gives
    its unescaped value. Bare numbers are put in quotes first, so that they
    keep the text as written (``1.10`` stays ``'1.10'``). Absent fields and JSON null give NULL; unknown fields such
    as ``schema_version`` are ignored. ``payload_error`` is ``null_payload``,
    ``malformed_json`` or ``not_an_object`` for unreadable events, NULL
    otherwise.
    """
    # As the only element of an array, text behind the object makes the payload malformed.
    elements = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), "payload", F.lit("]"))), "$", "array<variant>")
    valid = F.coalesce(F.size(elements) == 1, F.lit(False))
    quoted = F.regexp_replace("payload", BARE_NUMBER, r'$1"$2"')
    is_object = F.col("payload").rlike(r"^[ \t\r\n]*\{")
    error = (
        F.when(F.col("payload").isNull(), F.lit("null_payload"))
        .when(~valid, F.lit("malformed_json"))
        .when(~is_object, F.lit("not_an_object"))
    )
    parsed = events.withColumn("payload_error", error).withColumn("_doc", F.from_json(quoted, payload_schema()))
    return parsed.withColumns({c: F.col("_doc")[c] for c in TICKET_FIELDS}).drop("_doc")


def first_deliveries(events: DataFrame) -> DataFrame:
    """Keep the lowest-offset event of each (ticket_key, payload), NULL equal to NULL.

    A grouped minimum with partial aggregation, so redelivered copies are
    collapsed before the shuffle.
    """
    firsts = events.groupBy("ticket_key", "payload").agg(F.min(F.struct(*FEED_KEYS)).alias("_first"))
    return firsts.select(*[F.col("_first")[k].alias(k) for k in FEED_KEYS], "ticket_key", "payload")


@dataclass
class FeedIngest:
    """Parsed feed events and the quarantine of unreadable payloads."""

    events: DataFrame
    quarantine: DataFrame


def ingest_ticket_feed(feed: DataFrame) -> FeedIngest:
    """Drop redeliveries, parse payloads and split readable events from the quarantine.

    ``events`` has feed_offset, feed_partition, event_time and the 14 ticket
    fields as text. ``quarantine`` has feed_offset, feed_partition,
    event_time, ticket_key, payload and reason.
    """
    parsed = parse_feed_events(first_deliveries(feed))
    events = parsed.filter(F.col("payload_error").isNull()).select(*FEED_KEYS, *TICKET_FIELDS)
    quarantine = parsed.filter(F.col("payload_error").isNotNull()).select(
        *FEED_KEYS, "ticket_key", "payload", F.col("payload_error").alias("reason")
    )
    return FeedIngest(events, quarantine)
