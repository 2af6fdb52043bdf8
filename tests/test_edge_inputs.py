import itertools

import pytest
from pyspark.sql import functions as F

from deskmetrics import catalog
from deskmetrics.functions.times import fixed_width_time
from deskmetrics.plans import models, reports, sql_reports

LAYOUTS = ["2025-04-08", "2025-04-08 12:30", "2025-04-08 12:30:00", "2025-04-08T12:30:00", "08/04/2025 12:30", "04/08/2025 12:30 PM"]


def test_one_changed_character_never_stops_the_job(spark):
    """Made-up damage: each position of each layout replaced, and characters swapped."""
    texts = {t[:i] + c + t[i + 1 :] for t in LAYOUTS for i, c in itertools.product(range(19), "0 Tx/-:") if i < len(t)}
    texts |= {t[:i] + t[i + 1] + t[i] + t[i + 2 :] for t in LAYOUTS for i in range(len(t) - 1)}
    applies, value = fixed_width_time(F.col("t"))
    rows = spark.createDataFrame([(t,) for t in sorted(texts)], "t string").select("t", F.when(applies, value).alias("v")).collect()
    found = {r.t: r.v for r in rows}
    assert found["2025-04-081T2:30:00"] is None and found["2025-04-081 2:30"] is None
    assert all(value is None or value.year < 10_000 for value in found.values())


@pytest.fixture(scope="module")
def clean(spark, data_dir):
    table = catalog.clean_tickets(spark, f"{data_dir}/sf0.001").persist()
    yield table
    table.unpersist()


@pytest.mark.parametrize("rows, total", [("1 = 0", 0), ("status <> 'Resolved'", None)])
def test_kpis_without_resolved_tickets(clean, rows, total):
    part = clean.where(rows)
    kpis = {r.metric: r.value for r in reports.kpi_summary(part).collect()}
    assert len(kpis) == 8 and kpis["Resolved Tickets"] == 0
    assert kpis["Total Tickets"] == (part.count() if total is None else total)
    assert kpis["Median Resolution Hours"] is None and kpis["SLA Compliance %"] is None


def test_every_unscored_resolved_ticket_gets_a_prediction(clean):
    wanted = clean.where("status = 'Resolved' and csat_score is null")
    rows = models.csat_prediction(clean).collect()
    assert {r.ticket_id for r in rows} == {r.ticket_id for r in wanted.collect()}
    assert all(1 <= r.predicted_csat <= 5 for r in rows)


def test_forecast_follows_all_complete_weeks(spark, clean):
    """A made-up team with 10, 11, 12, ... tickets in 30 weeks, and two in the week just begun."""
    weeks = spark.range(30).select(F.explode(F.sequence(F.lit(1), F.col("id") + 10)).alias("n"), "id").select(F.expr("date_add(date'2025-01-06', int(id * 7))").alias("d"))
    days = weeks.union(spark.range(2).select(F.expr("date'2025-08-04'")))
    rows = days.select(F.lit("Billing").alias("assigned_team"), F.col("d").cast("timestamp_ntz").alias("created_at"))
    named = rows.select(*[F.col(c) if c in rows.columns else F.lit(None).cast(clean.schema[c].dataType).alias(c) for c in clean.columns])
    forecast = [round(r.forecast_tickets, 6) for r in models.weekly_volume_forecast(named).collect()]
    assert forecast == [40, 41, 42, 43]


def test_sql_kpis_of_an_empty_table(spark, clean):
    row = sql_reports.run_sql_report(spark, clean.limit(0), sql_reports.SQL_REPORTS["sql_kpi_summary"]).first()
    assert tuple(row) == (0, None, None, None, None)
