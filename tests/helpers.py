"""Small builders for hand-written ticket rows."""

from __future__ import annotations

import datetime as dt

from deskmetrics.schemas import RAW_SCHEMA, TICKET_FIELDS
from deskmetrics.sources.exports import scan_raw_tickets

# A valid ticket version, made up for the tests.
BASE = {
    "ticket_id": "TKT0000000001",
    "created_at": "2025-03-03 09:00:00",
    "resolved_at": "2025-03-03 11:00:00",
    "updated_at": "2025-03-03 11:00:00",
    "customer_id": "CUST000000001",
    "channel": "Email",
    "priority": "High",
    "category": "Login Issue",
    "assigned_team": "Account",
    "status": "Resolved",
    "first_response_minutes": "20",
    "csat_score": "4",
    "reopened_count": "0",
    "source_system": "CRM",
}


def raw_rows(spark, rows: list[dict], start=dt.datetime(2025, 3, 4, 2, 0)):
    """Scanned raw export lines: each dict overrides BASE; lines are numbered in list order.

    ``file``, ``line`` and ``at`` keys set the origin of a line explicitly.
    """
    data = []
    for i, override in enumerate(rows):
        row = {**BASE, **{k: v for k, v in override.items() if k in TICKET_FIELDS}}
        data.append(
            tuple(row[c] for c in TICKET_FIELDS)
            + (override.get("file", "crm_tickets_test.csv"), override.get("line", i + 1), override.get("at", start))
        )
    return scan_raw_tickets(spark.createDataFrame(data, RAW_SCHEMA))


def targets(spark, rows=None):
    rows = rows or [("Low", 120, 48), ("Medium", 60, 24), ("High", 30, 8), ("Critical", 10, 4)]
    return spark.createDataFrame(rows, "priority string, first_response_target_min int, resolution_target_hours int")
