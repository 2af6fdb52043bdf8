"""Change drivers and unresolved shares on made-up tickets, with figures written out by hand."""

import datetime as dt

import pytest

from deskmetrics.plans import trends
from deskmetrics.plans.cleaning import clean_tickets
from tests.helpers import raw_rows, targets

LATE = {"first_response_minutes": "99"}
APRIL = {"created_at": "2025-04-03 09:00:00", "resolved_at": "2025-04-03 11:00:00"}


def tables(spark, rows):
    raw = raw_rows(spark, [{"ticket_id": str(i)} | r for i, r in enumerate(rows)], dt.datetime(2025, 3, 3, 19, 30))
    return clean_tickets(raw, targets(spark)), raw


def test_contributions_add_up_to_the_change(spark):
    """March: Account 1 of 2 and Billing 1 of 2 in time. April: Account 3 of 3, Billing 0 of 1. Compliance rises from 50 to 75."""
    billing = {"assigned_team": "Billing"}
    rows = [{}, LATE, billing, billing | LATE, APRIL, APRIL, APRIL, APRIL | billing | LATE]
    found = {(r.created_month, r.assigned_team): (r.resolved_tickets, r.contribution) for r in trends.sla_change_drivers(tables(spark, rows)[0]).collect()}
    assert found == {("2025-04", "Account"): (3, 37.5), ("2025-04", "Billing"): (1, -12.5)}


def test_open_tickets_count_up_to_their_age(spark):
    """Resolved after 2, 2 and 12 hours; one ticket is open for 10.5 hours."""
    late = {"resolved_at": "2025-03-03 21:00:00"}
    rows = [{}, {}, late, {"status": "Open", "resolved_at": None}]
    found = [tuple(r) for r in trends.unresolved_share_by_age(*tables(spark, rows)).collect()]
    assert found == [("High", 2, 4, 2, pytest.approx(0.5)), ("High", 12, 1, 1, 0.0)]
