import datetime as dt

import pytest
from pyspark.sql import functions as F

from deskmetrics.operators.validation import DuplicateTargetError
from deskmetrics.plans.cleaning import clean_tickets, quality_report, rejected_tickets, rule_failure_counts
from tests.helpers import raw_rows, targets


def run(spark, rows, lookup=None):
    raw = raw_rows(spark, rows)
    lookup = lookup if lookup is not None else targets(spark)
    return raw, clean_tickets(raw, lookup), rejected_tickets(raw, lookup)


def test_exact_copies_and_case_differences(spark):
    rows = [{}, {}, {}, {"priority": "high"}]
    raw, clean, rejected = run(spark, rows)
    report = quality_report(raw, clean, rejected).first()
    assert report["raw_rows"] == 4
    assert report["exact_duplicates_removed"] == 2
    assert report["valid_clean_rows"] == 1
    assert report["rejected_rows"] == 0
    assert report["missing_values_after_cleaning"]["csat_score"] == 0


def test_null_updated_at_wins(spark):
    rows = [{"updated_at": "2025-03-03 12:00:00", "status": "Open", "resolved_at": None},
            {"updated_at": None, "csat_score": "5"}]
    _, clean, _ = run(spark, rows)
    kept = clean.collect()
    assert len(kept) == 1 and kept[0]["updated_at"] is None and kept[0]["csat_score"] == 5.0


def test_tie_goes_to_later_input_row(spark):
    rows = [{"csat_score": "3"}, {"csat_score": "5"}]
    _, clean, _ = run(spark, rows)
    assert clean.first()["csat_score"] == 5.0


def test_tie_uses_position_of_first_copy(spark):
    # Copy A comes first and last; the middle row B wins the tie on updated_at.
    rows = [{"csat_score": "3"}, {"csat_score": "5"}, {"csat_score": "3"}]
    _, clean, _ = run(spark, rows)
    assert clean.first()["csat_score"] == 5.0


def test_invalid_newer_version_does_not_displace_valid_older(spark):
    rows = [{"updated_at": "2025-03-03 11:00:00"}, {"updated_at": "2025-03-04 11:00:00", "first_response_minutes": "0"}]
    _, clean, rejected = run(spark, rows)
    assert clean.first()["updated_at"] == dt.datetime(2025, 3, 3, 11, 0)
    assert [r["rejection_reason"] for r in rejected.collect()] == ["invalid_first_response;"]


def test_reasons_in_rule_order(spark):
    rows = [
        {"ticket_id": None, "priority": "Urgent", "first_response_minutes": "0"},
        {"ticket_id": "TKT2", "status": None, "resolved_at": None},
        {"ticket_id": "TKT3", "resolved_at": "2025-03-03 07:00:00"},
        {"ticket_id": "TKT4", "created_at": "31/02/2025 10:00", "status": "Closed"},
    ]
    _, _, rejected = run(spark, rows)
    got = {r["ticket_id"]: r["rejection_reason"] for r in rejected.collect()}
    assert got == {
        None: "missing_ticket_id;invalid_priority;invalid_first_response;",
        "TKT2": "invalid_status;missing_resolved_at;",
        "TKT3": "resolved_before_created;",
        "TKT4": "invalid_created_at;invalid_status;",
    }
    counts = {r["rule"]: (r["failed_rows"], r["multi_reason_rows"]) for r in rule_failure_counts(raw_rows(spark, rows), targets(spark)).collect()}
    assert counts["invalid_status"] == (2, 3)
    assert counts["missing_resolved_at"] == (1, 3)
    assert len(counts) == 7


def test_resolution_edge_cases(spark):
    rows = [
        {"ticket_id": "AT_CREATION", "resolved_at": "2025-03-03 09:00:00"},
        {"ticket_id": "OPEN_EARLY", "status": "Open", "resolved_at": "2025-03-03 07:00:00"},
    ]
    _, clean, rejected = run(spark, rows)
    got = {r["ticket_id"]: r for r in clean.collect()}
    assert rejected.count() == 0
    assert got["AT_CREATION"]["resolution_hours"] == 0.0
    assert got["OPEN_EARLY"]["resolution_hours"] == -2.0
    assert got["OPEN_EARLY"]["resolution_sla_met"] is None and got["OPEN_EARLY"]["overall_sla_met"] is None


def test_sla_flags_on_the_boundary(spark):
    rows = [
        {"ticket_id": "EXACT", "priority": "Critical", "first_response_minutes": "10", "resolved_at": "2025-03-03 13:00:00"},
        {"ticket_id": "LATE", "priority": "Critical", "first_response_minutes": "10", "resolved_at": "2025-03-03 13:00:01"},
    ]
    _, clean, _ = run(spark, rows)
    got = {r["ticket_id"]: (r["first_response_sla_met"], r["resolution_sla_met"], r["overall_sla_met"]) for r in clean.collect()}
    assert got == {"EXACT": (1, 1, 1), "LATE": (1, 0, 0)}


def test_reopen_flag_and_csat_range(spark):
    rows = [
        {"ticket_id": "A", "reopened_count": None, "csat_score": "0"},
        {"ticket_id": "B", "reopened_count": "-1", "csat_score": "4.5"},
        {"ticket_id": "C", "reopened_count": "0", "csat_score": "7"},
        {"ticket_id": "D", "reopened_count": "2", "csat_score": "5"},
    ]
    _, clean, rejected = run(spark, rows)
    got = {r["ticket_id"]: (r["is_reopened"], r["csat_score"]) for r in clean.collect()}
    assert got == {"A": (0, None), "B": (0, 4.5), "C": (0, None), "D": (1, 5.0)}
    assert rejected.count() == 0


def test_missing_team_becomes_unknown_and_blank_category_stays(spark):
    rows = [{"ticket_id": "A", "assigned_team": "N/A", "category": "   "}]
    raw = raw_rows(spark, rows)
    clean = clean_tickets(raw, targets(spark)).first()
    assert clean["assigned_team"] == "Unknown"
    assert clean["category"] == ""


def test_repeated_target_priority_stops_the_run(spark):
    lookup = targets(spark, [("Low", 120, 48), ("Low", 100, 40), ("High", 30, 8)])
    with pytest.raises(DuplicateTargetError):
        clean_tickets(raw_rows(spark, [{}]), lookup).collect()


def test_same_result_for_any_partition_count(spark):
    rows = [{"ticket_id": f"T{i % 7}", "updated_at": f"2025-03-0{1 + i % 5} 10:00:00", "csat_score": str(1 + i % 5)} for i in range(40)]
    raw = raw_rows(spark, rows)
    first = sorted(map(tuple, clean_tickets(raw, targets(spark)).collect()))
    second = sorted(map(tuple, clean_tickets(raw.repartition(5), targets(spark)).collect()))
    assert first == second
