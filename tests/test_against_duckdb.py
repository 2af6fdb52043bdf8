"""Every query that has DuckDB SQL must return the same rows (and order) in Spark."""

import math

import duckdb
import pytest

from deskmetrics import catalog
from deskmetrics.plans import expected

# Queries whose SQL is a streaming or incremental run; they are compared in
# their own tests on smaller, split inputs.
SLOW = {name for name in expected.available() if name.startswith("stream_") or name == "merge_ticket_export"}
BATCH = [name for name in expected.available() if name not in SLOW]


def normalize(value):
    if isinstance(value, float):
        return "nan" if math.isnan(value) else round(value, 9)
    if hasattr(value, "isoformat"):
        return value.isoformat()
    if isinstance(value, dict):
        return tuple(sorted(value.items()))
    return value


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_dir):
    folder = data_dir / request.param
    if not folder.exists():
        pytest.skip(f"{folder} is absent")
    con = duckdb.connect()
    for t in ["ticket_exports", "sla_targets", "ticket_feed"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return str(folder), con


@pytest.mark.parametrize("name", BATCH)
def test_query_matches_duckdb(spark, tables, name):
    folder, con = tables
    sql = expected.expected_sql(name)
    want = [tuple(normalize(v) for v in row) for row in con.execute(sql).fetchall()]
    got = [tuple(normalize(v) for v in row) for row in getattr(catalog, name)(spark, folder).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    body = (expected.SQL_DIR / f"{name}.sql").read_text()
    if "ORDER BY" in body.upper().rsplit(")", 1)[-1]:
        assert got == want, "rows are equal but their order differs"
