"""Reports on made-up tickets with figures written out by hand."""

from deskmetrics.plans import quality, reports
from deskmetrics.plans.cleaning import clean_tickets
from deskmetrics.plans.sql_reports import SQL_REPORTS, run_sql_report
from tests.helpers import raw_rows, targets

LATE = {"first_response_minutes": "99"}


def clean(spark, rows):
    return clean_tickets(raw_rows(spark, [{"ticket_id": str(i)} | r for i, r in enumerate(rows)]), targets(spark))


def test_expected_compliance_follows_the_mix(spark):
    """Plan changes meet the target in 1 of 2 cases, login issues in 2 of 2."""
    rows = [{"category": "Plan Change"}, {"category": "Plan Change", "assigned_team": "Billing"} | LATE, {}, {"assigned_team": "Billing"}, {"assigned_team": "none"} | LATE]
    found = [tuple(r) for r in reports.mix_adjusted_team_sla(clean(spark, rows)).collect()]
    assert found == [("Account", 2, 100.0, 75.0), ("Billing", 2, 50.0, 75.0)]


def test_facts_add_up(spark):
    rows = [{"csat_score": None}, {"reopened_count": "2"}, LATE, {"status": "Open", "resolved_at": None}, {"created_at": "2025-03-02 09:00:00", "status": "Pending", "category": "none"}]
    facts = {r.created_date: r for r in reports.dashboard_facts(clean(spark, rows)).collect()}
    assert tuple(facts["2025-03-03"])[6:] == (4, 159.0, 3, 2, 1, 6.0, 2, 8.0)
    assert facts["2025-03-02"].category is None and tuple(facts["2025-03-02"])[6:] == (1, 20.0, 0, 0, 0, 0.0, 0, 0.0)


def test_tickets_that_no_report_counts(spark):
    """A fails two rules in different versions, B has a valid version, C has no time, one row has no id."""
    rows = [
        {"ticket_id": "A", "status": "Closed"},
        {"ticket_id": "A", "created_at": "junk", "updated_at": "2025-03-05 00:00:00"},
        {"ticket_id": "B", "status": "Closed"},
        {"ticket_id": "B"},
        {"ticket_id": "C", "priority": "P2", "updated_at": None},
        {"ticket_id": None},
    ]
    found = {r.ticket_id: r for r in quality.tickets_missing_from_reports(raw_rows(spark, rows), targets(spark)).collect()}
    assert found.keys() == {"A", "C"}
    assert (found["A"].rejected_rows, found["A"].failed_rules, str(found["A"].last_updated_at)) == (2, "invalid_created_at;invalid_status;", "2025-03-05 00:00:00")
    assert (found["C"].failed_rules, found["C"].last_updated_at) == ("invalid_priority;", None)


def test_other_priorities_are_ordered_by_name(spark):
    names = ["Low", "Backlog", "Medium", "Critical", "High"]
    lookup = targets(spark, [(n, 60, 24) for n in names])
    tickets = clean_tickets(raw_rows(spark, [{"ticket_id": n, "priority": n} for n in names]), lookup)
    assert [r.priority for r in run_sql_report(spark, tickets, SQL_REPORTS["sql_priority_sla"]).collect()] == ["Critical", "High", "Medium", "Backlog", "Low"]


def test_profile_counts_values(spark):
    rows = {r.column_name: r for r in quality.clean_table_profile(clean(spark, [{}, {"csat_score": None}])).collect()}
    assert len(rows) == 24 and rows["csat_score"].asDict().items() >= {"non_null_count": 1}.items() and rows["ticket_id"]["non_null_count"] == 2
