import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from deskmetrics.operators.percentiles import exact_percentiles
from deskmetrics.plans.trends import repeat_contact_customers


def test_exact_percentiles_match_numpy_with_a_hot_group(spark):
    rng = random.Random(7)
    rows = [("hot", round(rng.expovariate(0.05), 3)) for _ in range(3000)]
    rows += [("cold", float(rng.randint(0, 50))) for _ in range(101)]
    rows += [("one", 5.5), ("pair", 1.0), ("pair", 10.0), ("none", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r["g"]: r for r in exact_percentiles(df, ["g"], "v", {"p50": 0.5, "p90": 0.9, "p99": 0.99}).collect()}
    for group in ["hot", "cold", "one", "pair"]:
        values = np.array([v for g, v in rows if g == group and v is not None])
        for name, q in [("p50", 0.5), ("p90", 0.9), ("p99", 0.99)]:
            assert got[group][name] == pytest.approx(float(np.quantile(values, q)), abs=1e-9)
        assert got[group]["n"] == len(values)
    assert got["none"]["n"] == 0 if "none" in got else True


def test_weighted_percentiles_equal_expanded_rows(spark):
    df = spark.createDataFrame([(1.0, 3), (2.0, 1), (10.0, 2), (7.0, 0)], "v double, n long")
    row = exact_percentiles(df, [], "v", {"median": 0.5}, count_col="n").first()
    assert row["median"] == float(np.median([1, 1, 1, 2, 10, 10]))


def brute_force_repeats(rows, hours=168):
    by_customer = {}
    for customer, created in rows:
        by_customer.setdefault(customer, []).append(created)
    out = {}
    for customer, times in by_customer.items():
        times.sort()
        repeats = sum(1 for a, b in zip(times, times[1:]) if (b - a) <= dt.timedelta(hours=hours))
        if repeats:
            out[customer] = (len(times), repeats, times[0])
    return out


def test_repeat_contacts_match_brute_force(spark):
    rng = random.Random(3)
    start = dt.datetime(2025, 1, 1)
    rows = []
    for c in range(30):
        for _ in range(rng.randint(1, 12)):
            rows.append((f"C{c}", start + dt.timedelta(hours=rng.choice([0, 168, 167.5, 336, rng.uniform(0, 2000)]))))
    rows += [("HOT", start + dt.timedelta(hours=168 * i)) for i in range(50)]
    rows += [("EQUAL", start), ("EQUAL", start), ("GAP", start), ("GAP", start + dt.timedelta(hours=168, seconds=1))]
    df = spark.createDataFrame(rows, "customer_id string, created_at timestamp_ntz")
    got = {r["customer_id"]: (r["tickets"], r["repeat_tickets"], r["first_created_at"]) for r in repeat_contact_customers(df).collect()}
    assert got == brute_force_repeats(rows)
    assert "GAP" not in got and got["EQUAL"][1] == 1 and got["HOT"][1] == 49
