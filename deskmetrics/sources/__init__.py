"""Readers for the ticket inputs and writers for the job outputs."""

from deskmetrics.sources.exports import (
    bind_ticket_columns,
    header_mapping,
    normalize_header,
    read_ticket_csv,
    read_ticket_exports,
    scan_raw_tickets,
)
from deskmetrics.sources.feed import ingest_ticket_feed, parse_feed_events, read_ticket_feed
from deskmetrics.sources.targets import read_sla_targets

__all__ = [
    "bind_ticket_columns",
    "header_mapping",
    "normalize_header",
    "read_ticket_csv",
    "read_ticket_exports",
    "scan_raw_tickets",
    "ingest_ticket_feed",
    "parse_feed_events",
    "read_ticket_feed",
    "read_sla_targets",
]
