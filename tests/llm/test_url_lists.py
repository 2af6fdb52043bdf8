import random
from datetime import datetime, timedelta

from deskmetrics.llm import url_lists

CAPTURES = "page_id long, url string, fetched_at timestamp, html string, entry string"
CHANGES = "entry string, changed_at timestamp, listed boolean, category string"


def day(n):
    return datetime(2024, 1, 1) + timedelta(days=n)


def verdicts(spark, captures, changes):
    frame = spark.createDataFrame([(i, url, at, None, "other") for i, (url, at) in enumerate(captures)], CAPTURES)
    rows = url_lists.judge_captures(frame, spark.createDataFrame(changes, CHANGES)).collect()
    assert len(rows) == len(captures)
    return [(r.blocked, r.entry) for r in sorted(rows, key=lambda r: r.page_id)]


def test_entry_holds_from_its_listing_to_its_delisting(spark):
    changes = [("Bad.example", day(10), True, "a"), ("bad.example", day(90), False, "a"), ("good.example/ads/", day(0), True, "b")]
    captures = [
        ("http://bad.example/x", day(9)),
        ("http://bad.example/x", day(10)),
        ("https://user@www.BAD.example:8080/y?q", day(50)),
        ("http://bad.example/x", day(90)),
        ("http://notbad.example/", day(50)),
        ("http://good.example/ads/banner", day(400)),
        ("http://good.example/adsense", day(400)),
        (None, day(50)),
        ("http://bad.example", None),
        ("", day(50)),
    ]
    hit, miss = (True, "bad.example"), (False, None)
    assert verdicts(spark, captures, changes) == [miss, hit, hit, miss, miss, (True, "good.example/ads"), miss, miss, miss, miss]


def test_same_as_replaying_all_changes(spark):
    rng = random.Random(3)
    entries = ["a.example", "b.a.example", "a.example/p", "c.example"]
    changes = [(rng.choice(entries), day(rng.randint(0, 200)), rng.random() < 0.6, "k") for _ in range(120)] + [("a.example", None, True, "k"), (None, day(1), True, "k")]
    captures = [(rng.choice(["http://a.example/", "http://b.a.example/p", "http://a.example/p/q", "http://c.example/p"]), day(rng.randint(0, 300))) for _ in range(200)]

    def replay(url, at):
        host, _, path = url.removeprefix("http://").partition("/")
        covering = [e for e in entries if (host + "." ).endswith(e + ".") or f"{host}/{path}/".startswith(e + "/")]
        covering = [e for e in covering if "/" in e or host == e or host.endswith("." + e)]
        active = []
        for entry in covering:
            past = [(when, listed) for e, when, listed, _ in changes if e == entry and when is not None and when <= at]
            if past and max(past)[1]:
                active.append(entry)
        return (True, max(active, key=lambda e: (len(e), e))) if active else (False, None)

    assert verdicts(spark, captures, changes) == [replay(*c) for c in captures]


def test_empty_tables(spark):
    assert verdicts(spark, [("http://a.example", day(1))], []) == [(False, None)]
    assert verdicts(spark, [], [("a.example", day(1), True, "k")]) == []
