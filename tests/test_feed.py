import datetime as dt

from deskmetrics.plans.feed_cleaning import clean_feed_tickets
from deskmetrics.schemas import FEED_SCHEMA
from deskmetrics.sources.feed import ingest_ticket_feed
from tests.helpers import targets

T0 = dt.datetime(2025, 5, 1, 10, 0)

# Payloads are made up for the test.
GOOD = (
    '{"ticket_id":"TKT0090000001","created_at":"2025-05-01 09:00:00","resolved_at":"2025-05-01 10:00:00",'
    '"updated_at":"2025-05-01 10:00:00","customer_id":"CUST000000001","channel":"Chat","priority":"high",'
    '"category":"Login Issue","assigned_team":"Account","status":"Resolved","first_response_minutes":45.0,'
    '"csat_score":4,"reopened_count":"0","source_system":"CRM","schema_version":2}'
)
MISSING_FIELDS = '{"ticket_id":"TKT0090000002","created_at":"2025-05-01 09:00:00","status":null}'


def feed(spark, rows):
    return spark.createDataFrame(rows, FEED_SCHEMA)


def test_ingest_keeps_literal_numbers_and_drops_redeliveries(spark):
    rows = [
        (0, 1, T0, "TKT0090000001", GOOD),
        (1, 1, T0 + dt.timedelta(seconds=2), "TKT0090000001", GOOD),
        (2, 2, T0, "TKT0090000002", MISSING_FIELDS),
        (3, 2, T0, "TKT0090000003", '{"ticket_id":"TKT0090000003",'),
        (4, 3, T0, None, None),
        (5, 3, T0, "TKT0090000004", "[1, 2]"),
    ]
    result = ingest_ticket_feed(feed(spark, rows))
    events = {r["feed_offset"]: r for r in result.events.collect()}
    assert sorted(events) == [0, 2]
    assert events[0]["first_response_minutes"] == "45.0"
    assert events[0]["csat_score"] == "4" and events[0]["reopened_count"] == "0"
    assert events[0]["priority"] == "high"
    assert events[2]["status"] is None and events[2]["channel"] is None
    reasons = {r["feed_offset"]: r["reason"] for r in result.quarantine.collect()}
    assert reasons == {3: "malformed_json", 4: "null_payload", 5: "not_an_object"}


def test_feed_tickets_are_cleaned_like_exports(spark):
    rows = [(0, 1, T0, "TKT0090000001", GOOD), (7, 1, T0, "TKT0090000001", GOOD.replace('"csat_score":4', '"csat_score":5'))]
    result = clean_feed_tickets(feed(spark, rows), targets(spark))
    clean = result.clean.collect()
    assert len(clean) == 1 and clean[0]["priority"] == "High" and clean[0]["csat_score"] == 5.0
    assert clean[0]["first_response_minutes"] == 45.0 and clean[0]["overall_sla_met"] == 0


def test_numbers_keep_their_text_and_trailing_junk_is_malformed(spark):
    payloads = ['{"ticket_id":"a: 5","csat_score":1.10,"reopened_count": 1e2 ,"first_response_minutes":-0.50,"x":{"y":[1,2]},"status":"\\"z\\": 7"}', '{"ticket_id":"a"} junk', '{"ticket_id":"a"},{}', '{"ticket_id":"b"}\n']
    result = ingest_ticket_feed(feed(spark, [(i, 0, T0, "a", p) for i, p in enumerate(payloads)]))
    events = {r.feed_offset: r for r in result.events.collect()}
    assert events.keys() == {0, 3}
    row = events[0]
    assert (row.ticket_id, row.csat_score, row.reopened_count, row.first_response_minutes, row.status) == ("a: 5", "1.10", "1e2", "-0.50", '"z": 7')
    assert {r.feed_offset: r.reason for r in result.quarantine.collect()} == {1: "malformed_json", 2: "malformed_json"}
