"""Agents' figures on made-up tickets and assignments."""

import datetime as dt

from deskmetrics.plans import agents, trends
from deskmetrics.plans.cleaning import clean_tickets
from tests.helpers import raw_rows, targets

ENTRIES = "assignment_id long, ticket_id string, agent_id string, assigned_at timestamp_ntz"


def day(number: int, hour: int = 12) -> dt.datetime:
    return dt.datetime(2025, 3, number, hour)


def tables(spark):
    tickets = [
        {"ticket_id": "A", "created_at": "2025-03-01 10:00:00", "resolved_at": "2025-03-04 10:00:00", "csat_score": "5"},
        {"ticket_id": "B", "created_at": "2025-03-02 10:00:00", "resolved_at": "2025-03-02 11:00:00", "csat_score": None},
        {"ticket_id": "C", "created_at": "2025-03-02 10:00:00", "resolved_at": None, "status": "Open"},
        {"ticket_id": "D", "created_at": "2025-03-05 10:00:00", "resolved_at": "2025-03-05 12:00:00", "csat_score": "2"},
    ]
    entries = [
        (1, "A", "ann", day(2)),
        (2, "A", "bob", day(3)),
        (3, "A", "eve", day(3)),  # a correction at the same time
        (4, "A", "bob", day(6)),  # after the resolution
        (5, "B", "ann", day(1)),
        (6, "C", "bob", day(2, 13)),
        (7, "C", None, day(4)),
        (8, None, "bob", day(1)),
    ]
    return clean_tickets(raw_rows(spark, tickets), targets(spark)), spark.createDataFrame(entries, ENTRIES)


def test_tickets_count_for_their_holder_when_resolved(spark):
    rows = [tuple(r) for r in agents.agent_performance(*tables(spark)).collect()]
    # Only A, open for 72 hours, misses its target.
    assert rows == [(None, 1, 100.0, 2.0, 2.0, 0.0), ("ann", 1, 100.0, 1.0, None, 0.0), ("eve", 1, 0.0, 72.0, 5.0, 0.0)]


def test_open_tickets_held_at_the_end_of_each_day(spark):
    clean, entries = tables(spark)
    rows = [(r.open_date[-2:], r.agent_id, r.open_tickets) for r in agents.agent_daily_workload(clean, entries).collect()]
    assert rows == [("01", None, 1), ("02", "ann", 1), ("02", "bob", 1), ("03", "bob", 1), ("03", "eve", 1), ("04", None, 1), ("05", None, 1)]
    backlog = {r.open_date[-2:]: r.open_tickets for r in trends.daily_open_backlog(clean).collect()}
    assert backlog == {d: sum(n for e, _, n in rows if e == d) for d in backlog}


def test_no_assignments(spark):
    clean, entries = tables(spark)
    assert [r.agent_id for r in agents.agent_performance(clean, entries.limit(0)).collect()] == [None]
    assert agents.agent_daily_workload(clean.limit(0), entries).count() == 0
