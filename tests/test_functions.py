import datetime as dt

import pytest
from pyspark.sql import functions as F

from deskmetrics.functions import normalize_label, parse_number, parse_ticket_time, pct, r2, sql_r2
from deskmetrics.functions.times import hours_between, week_label, with_parsed_times
from deskmetrics.functions.labels import with_normalized_labels


def one_column(spark, values, kind="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {kind}")


def test_time_readings(spark):
    cases = {
        "2025-04-08": dt.datetime(2025, 4, 8),
        "08/04/2025": dt.datetime(2025, 4, 8),
        "04/25/2025": dt.datetime(2025, 4, 25),
        "31/02/2025 10:00": None,
        "0000-00-00 00:00:00": None,
        "not a date": None,
        "2025-01-05T03:04:05": dt.datetime(2025, 1, 5, 3, 4, 5),
        " 2025-01-05 10:00\t": dt.datetime(2025, 1, 5, 10, 0),
        "12/16/2025 10:15 PM": dt.datetime(2025, 12, 16, 22, 15),
        "12/16/2025 12:15 AM": dt.datetime(2025, 12, 16, 0, 15),
        "05/06/2025 10:15 PM": dt.datetime(2025, 6, 5, 22, 15),
        "5 Mar 2025": dt.datetime(2025, 3, 5),
        "5 Mar 2025 10:00": None,
        "2025/3/9 2:30": dt.datetime(2025, 3, 9, 2, 30),
        "2025-01-05 23:59:60": None,
        "2025-01-05 24:00": None,
        "15-07-2025 14:25": dt.datetime(2025, 7, 15, 14, 25),
    }
    df = one_column(spark, list(cases))
    staged = {r["v"]: r["t"] for r in with_parsed_times(df.withColumn("t", F.col("v")), ["t"]).collect()}
    single = {r["v"]: r["t"] for r in df.select("v", parse_ticket_time("v").alias("t")).collect()}
    assert staged == cases
    assert single == cases


def test_time_parsing_ignores_session_zone(spark):
    # 02:30 on 2025-03-09 does not exist in New York; the wall-clock value must survive.
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = one_column(spark, ["2025-03-09 00:00:00", "2025-03-09 02:30:00", "2025-03-09 04:00:00"])
        parsed = with_parsed_times(df.withColumn("t", F.col("v")), ["t"])
        rows = parsed.select(
            "v", "t", hours_between(F.first("t").over(__import__("pyspark.sql").sql.Window.orderBy("v")), F.col("t")).alias("h")
        ).collect()
        assert [r["t"] for r in rows] == [dt.datetime(2025, 3, 9, 0, 0), dt.datetime(2025, 3, 9, 2, 30), dt.datetime(2025, 3, 9, 4, 0)]
        assert [r["h"] for r in rows] == [0.0, 2.5, 4.0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_labels(spark):
    raw = ["\tAPI ERROR", "e-mail bounce", "api timeout", "oAUTH ISSUE", "  ", None, " MEDIUM ", "mEDIUM ", "2fa"]
    df = one_column(spark, raw)
    got = {r["v"]: r["c"] for r in df.select("v", normalize_label("v", "category").alias("c")).collect()}
    assert got == {
        "\tAPI ERROR": "API Error",
        "e-mail bounce": "E-Mail Bounce",
        "api timeout": "Api Timeout",
        "oAUTH ISSUE": "OAuth Issue",
        "  ": "",
        None: "Unknown",
        " MEDIUM ": "Medium",
        "mEDIUM ": "Medium",
        "2fa": "2Fa",
    }
    staged = with_normalized_labels(df.select(F.col("v").alias("channel"), F.col("v").alias("source_system")), ["channel", "source_system"])
    rows = staged.collect()
    assert all(r["channel"] is None for r in rows if r["source_system"] is None)
    fixes = spark.createDataFrame([("api monitoring", "crm")], "channel string, source_system string")
    fixed = with_normalized_labels(fixes, ["channel", "source_system"]).first()
    assert (fixed["channel"], fixed["source_system"]) == ("API Monitoring", "CRM")


def test_numbers(spark):
    cases = {"45": 45.0, "45.0": 45.0, ".5": 0.5, "-5": -5.0, "1e2": 100.0, " 7 ": 7.0, "1,000": None, "12d": None,
             "NaN": None, "inf": None, "abc": None, "": None, "n/a": None}
    df = one_column(spark, list(cases))
    got = {r["v"]: r["n"] for r in df.select("v", parse_number("v").alias("n")).collect()}
    assert got == cases


@pytest.mark.parametrize(
    "value,half_even,half_up",
    [(1.015, 1.01, 1.02), (0.125, 0.12, 0.13), (2.675, 2.67, 2.68), (3.125, 3.12, 3.13)],
)
def test_rounding(spark, value, half_even, half_up):
    row = spark.range(1).select(r2(F.lit(value)).alias("a"), sql_r2(F.lit(value)).alias("b")).first()
    # Halves are judged on the scaled double, as report code does.
    assert row["a"] == round(value * 100) / 100
    assert row["b"] == half_up


def test_percent_of_one_in_32(spark):
    row = spark.range(1).select(pct(F.lit(1 / 32)).alias("a"), F.round(F.lit(1 / 32) * 100, 2).alias("b")).first()
    assert (row["a"], row["b"]) == (3.12, 3.13)


def test_week_labels(spark):
    df = spark.createDataFrame([(dt.datetime(2025, 1, 5, 23, 0),), (dt.datetime(2025, 1, 6, 0, 0),)], "t timestamp_ntz")
    assert [r[0] for r in df.select(week_label(F.col("t"))).collect()] == [
        "2024-12-30/2025-01-05",
        "2025-01-06/2025-01-12",
    ]


def test_strip_handles_unicode_spaces(spark):
    df = one_column(spark, ["  High　", " \tlow ", "​x"])
    got = [r[0] for r in df.select(normalize_label("v", "priority")).collect()]
    # U+200B is not white space, so it stays.
    assert got == ["High", "Low", "​X"]


def test_fast_and_general_time_paths_agree(spark):
    # Zero-padded texts take the fast path; the same instants written without
    # padding take the general path.
    padded = ["2025-04-08 10:05:09", "2025-04-08T10:05:09", "2025-04-08 10:05", "2025-04-08", "08/04/2025 10:05",
              "04/25/2025 10:05", "31/02/2025 10:05", "12/16/2025 10:15 PM", "05/06/2025 12:15 am", "2025-02-29 10:00:00",
              "2025-04-08 24:00:00", "13/13/2025 10:05", "2025-04-08 10:05:60", "2025-0408- 10:05:09"]
    loose = ["2025-4-8 10:05:09", "2025-4-8T10:05:09", "2025-4-8 10:05", "2025-4-8", "8/4/2025 10:05",
             "4/25/2025 10:05", "31/2/2025 10:05", "12/16/2025 10:15 PM", "5/6/2025 12:15 am", "2025-2-29 10:00:00",
             "2025-4-8 24:00:00", "13/13/2025 10:05", "2025-4-8 10:05:60", "2025-0408- 10:05:09"]
    df = spark.createDataFrame(list(zip(padded, loose)), "a string, b string")
    rows = with_parsed_times(df, ["a", "b"]).collect()
    assert [r["a"] for r in rows] == [r["b"] for r in rows]
    assert rows[0]["a"] == dt.datetime(2025, 4, 8, 10, 5, 9)
    assert rows[5]["a"] == dt.datetime(2025, 4, 25, 10, 5)
    assert rows[8]["a"] == dt.datetime(2025, 6, 5, 0, 15)
    assert [r["a"] for r in rows[9:]] == [None] * 5
