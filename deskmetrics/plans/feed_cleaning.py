"""Clean tickets delivered through the message feed.

Feed events go through the export cleaning rules unchanged: missing-value
tokens become NULL, exact copies (on the 14 ticket fields only) count once,
and the latest valid version of each ticket is kept, with the feed offset as
input order.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskmetrics.functions.labels import null_if_missing
from deskmetrics.plans.cleaning import clean_from_validated, rejected_from_validated, validated_rows
from deskmetrics.schemas import TICKET_FIELDS
from deskmetrics.sources.feed import ingest_ticket_feed

FEED_ORDER = ["feed_offset"]


@dataclass
class FeedClean:
    clean: DataFrame
    rejected: DataFrame
    unreadable: DataFrame


def feed_raw_rows(events: DataFrame) -> DataFrame:
    """Parsed feed events as raw ticket rows: the 14 fields with tokens mapped to NULL, plus the offset."""
    return events.select(*[null_if_missing(F.col(c)).alias(c) for c in TICKET_FIELDS], *FEED_ORDER)


def clean_feed_tickets(feed: DataFrame, targets: DataFrame) -> FeedClean:
    """Clean table, quarantine of rejected rows, and quarantine of unreadable payloads for the feed."""
    ingest = ingest_ticket_feed(feed)
    validated = validated_rows(feed_raw_rows(ingest.events), targets, FEED_ORDER)
    return FeedClean(clean_from_validated(validated), rejected_from_validated(validated), ingest.quarantine)
