"""The SQL reports on made-up tickets, with figures written out by hand."""

import pytest

from deskmetrics.plans.cleaning import clean_tickets
from deskmetrics.plans.sql_reports import SQL_REPORTS, run_sql_report
from tests.helpers import raw_rows, targets

LATE = {"first_response_minutes": "99"}
OPEN = {"status": "Open", "resolved_at": None, "csat_score": None}


@pytest.fixture(scope="module")
def clean(spark):
    """Eight resolved tickets of one team, one of them late; another team with an open ticket; one of no team."""
    rows = [{"resolved_at": "2025-03-03 10:00:00"}] * 7 + [LATE | {"csat_score": "1", "reopened_count": "1"}]
    rows += [OPEN | {"assigned_team": "Billing", "priority": "Low", "first_response_minutes": "10"}, {"assigned_team": "none", "category": "API Error", "csat_score": None}]
    rows += [{"category": "API Error", "assigned_team": "Billing", "priority": "Low", "csat_score": None}]
    table = clean_tickets(raw_rows(spark, [{"ticket_id": str(i)} | r for i, r in enumerate(rows)]), targets(spark)).persist()
    yield table
    table.unpersist()


def report(spark, clean, name):
    return [tuple(r) for r in run_sql_report(spark, clean, SQL_REPORTS[name]).collect()]


def test_kpis(spark, clean):
    # Response: (9 * 20 + 99 + 10) / 11; hours: (7 * 1 + 3 * 2) / 10.
    assert report(spark, clean, "sql_kpi_summary") == [(11, 10, 90.0, 26.27, 1.3)]


def test_teams_worst_first(spark, clean):
    # 7 of 8 meet the target; halves are rounded away from zero: 9 / 8 = 1.125, 29 / 8 = 3.625.
    account = ("Account", 8, 87.5, 1.13, 3.63)
    assert report(spark, clean, "sql_team_performance") == [account, (None, 1, 100.0, 2.0, None), ("Billing", 2, 100.0, 2.0, None)]
    assert report(spark, clean, "sql_team_performance_brief") == [account[:4], (None, 1, 100.0, 2.0), ("Billing", 2, 100.0, 2.0)]


def test_priorities(spark, clean):
    assert report(spark, clean, "sql_priority_sla") == [("High", 9, 88.89), ("Low", 2, 100.0)]
    assert report(spark, clean, "sql_priority_sla_by_volume") == [("High", 9, 88.89), ("Low", 2, 100.0)]


def test_reopened_share_of_categories_with_ten_resolved_tickets(spark, clean):
    more = clean.union(clean.where("category = 'Login Issue' and is_reopened = 0"))
    assert report(spark, more, "sql_reopen_by_category") == [("Login Issue", 15, 6.67)]
    assert report(spark, clean, "sql_reopen_by_category") == []
