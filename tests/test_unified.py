"""One table from exports and feeds, on made-up tickets."""

import datetime as dt
import json

from deskmetrics.plans.cleaning import clean_tickets
from deskmetrics.plans.feed_cleaning import clean_feed_tickets
from deskmetrics.plans.unified import feed_export_overlap, unify_ticket_sources
from deskmetrics.schemas import FEED_SCHEMA
from tests.helpers import BASE, raw_rows, targets


def events(spark, rows):
    made = [(i, 0, dt.datetime(2025, 3, 4), r.get("ticket_id"), json.dumps(BASE | r)) for i, r in enumerate(rows)]
    return spark.createDataFrame([*made, (99, 0, dt.datetime(2025, 3, 4), None, None)], FEED_SCHEMA)


LATER, EARLIER = "2025-03-03 12:00:00", "2025-03-03 10:00:00"


def test_latest_version_of_any_path_is_kept(spark):
    """On equal times exports come first, then the sync feed; a missing time is newest."""
    exports = raw_rows(spark, [{"ticket_id": t} for t in "ABCD"] + [{"ticket_id": "R", "status": "Closed"}])
    sync = events(spark, [{"ticket_id": "A"}, {"ticket_id": "B", "updated_at": LATER}, {"ticket_id": "C", "updated_at": EARLIER}, {"ticket_id": "D", "updated_at": None}, {"ticket_id": "E"}])
    feed = events(spark, [{"ticket_id": "E", "csat_score": "1"}, {"ticket_id": "F"}, {"ticket_id": "F"}])
    result = unify_ticket_sources(exports, {"feed": feed, "sync_feed": sync}, targets(spark))
    kept = {r.ticket_id: r.kept_source for r in result.clean.collect()}
    assert kept == {"A": "exports", "B": "sync_feed", "C": "exports", "D": "sync_feed", "E": "sync_feed", "F": "feed"}
    assert [r.ticket_id for r in result.rejected.collect()] == ["R"]
    assert sorted(r.source for r in result.unreadable.collect()) == ["feed", "sync_feed"]
    both = feed_export_overlap(clean_tickets(exports, targets(spark)), clean_feed_tickets(sync, targets(spark)).clean)
    assert {r.ticket_id: r.kept_source for r in both.collect()} == {t: kept[t] for t in "ABCD"}


def test_rows_of_all_paths_are_cleaned_once(spark):
    """Made-up rows: A is rejected twice beside its valid versions, two lines have no ticket_id, one line comes twice."""
    bad = [{"ticket_id": "A", "status": s} for s in ("Lost", "lost", None)]
    lines = [{"ticket_id": "A"}, *bad, bad[0], {"ticket_id": "A", "updated_at": LATER}, {"ticket_id": None}, {"ticket_id": None, "csat_score": "1"}]
    result = unify_ticket_sources(raw_rows(spark, lines), {"feed": events(spark, [bad[0], {"ticket_id": ""}])}, targets(spark))
    assert [(r.ticket_id, str(r.updated_at), r.kept_source) for r in result.clean.collect()] == [("A", LATER, "exports")]
    rejected = sorted((r.ticket_id or "", r.rejection_reason) for r in result.rejected.collect())
    assert rejected == [("", "missing_ticket_id;")] * 3 + [("A", "invalid_status;")] * 4
    for table in (result.clean, result.rejected):
        assert "RepartitionByExpression" not in table._jdf.queryExecution().optimizedPlan().toString()
