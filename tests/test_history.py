"""Ticket versions, past states and the reports built on them, on made-up tickets."""

import datetime as dt

from deskmetrics.plans import history
from tests.helpers import raw_rows, targets


def at(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


OPEN = {"status": "Open", "resolved_at": None}


def versions(spark):
    """A ticket opened on 3 March and resolved on the 5th, whose version of the 4th arrives last."""
    return raw_rows(
        spark,
        [
            OPEN | {"updated_at": "2025-03-03 09:00:00", "at": at("2025-03-04")},
            {"updated_at": "2025-03-05 09:00:00", "resolved_at": "2025-03-05 09:00:00", "at": at("2025-03-06")},
            OPEN | {"status": "Pending", "updated_at": "2025-03-04 15:00:00", "at": at("2025-03-09")},
            OPEN | {"updated_at": "2025-03-06 00:00:00", "status": "Closed", "at": at("2025-03-10")},
        ],
    )


def test_late_versions_take_their_place_by_time(spark):
    rows = history.ticket_history(versions(spark), targets(spark)).orderBy("version_no").collect()
    assert [(r.version_no, r.status, r.valid_to, r.is_current) for r in rows] == [
        (1, "Open", at("2025-03-04 15:00"), False),
        (2, "Pending", at("2025-03-05 09:00"), False),
        (3, "Resolved", None, True),
    ]


def test_equal_and_missing_times(spark):
    """Ties follow the input order, and a missing time is newest."""
    rows = [{"updated_at": None, "csat_score": "1"}, {"csat_score": "3"}, {"csat_score": "2"}, {"csat_score": "2"}]
    found = history.ticket_history(raw_rows(spark, rows), targets(spark)).orderBy("version_no").collect()
    assert [r.csat_score for r in found] == [3, 2, 1]
    assert [r.valid_to for r in found] == [at("2025-03-03 11:00"), None, None]


def test_time_in_status(spark):
    rows = history.time_in_status_by_category(history.ticket_history(versions(spark), targets(spark))).collect()
    assert [tuple(r) for r in rows] == [("Login Issue", "Open", 1, 30.0, 30.0), ("Login Issue", "Pending", 1, 18.0, 18.0)]


def test_figures_known_at_the_month_end(spark):
    """One ticket is resolved in an export of the next month, another arrives only then."""
    rows = [
        OPEN | {"ticket_id": "A", "at": at("2025-03-31 23:59:59")},
        {"ticket_id": "A", "updated_at": "2025-03-31 12:00:00", "at": at("2025-04-01")},
        {"ticket_id": "B", "at": at("2025-03-05")},
        {"ticket_id": "B", "updated_at": "2025-03-01 00:00:00", "csat_score": "1", "at": at("2025-04-05")},
        {"ticket_id": "C", "first_response_minutes": "31", "at": at("2025-04-02")},
    ]
    found = history.month_end_restatement(raw_rows(spark, rows), targets(spark)).collect()
    assert [tuple(r) for r in found] == [("2025-03", 2, 1, 100.0, 3, 3, 66.67)]


def test_changes_of_the_clean_table(spark):
    rows = history.clean_ticket_changes(versions(spark), targets(spark)).orderBy("exported_at").collect()
    assert [(r.exported_at, r.change_type, r.status) for r in rows] == [
        (at("2025-03-04"), "insert", "Open"),
        (at("2025-03-06"), "update", "Resolved"),
    ]


def test_no_tickets(spark):
    empty = versions(spark).limit(0)
    assert history.ticket_history(empty, targets(spark)).count() == 0
    assert history.month_end_restatement(empty, targets(spark)).count() == 0
