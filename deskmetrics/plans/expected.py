"""DuckDB SQL that states what each query returns, used as an independent check.

Each ``duckdb/<query>.sql`` file holds the final SELECT of one query. The
shared cleaning steps (``duckdb/_cleaning.sql``) are common table
expressions over the raw ``ticket_exports`` and ``sla_targets`` tables; the
feed queries add ``duckdb/_feed.sql`` over ``ticket_feed``; a file whose
first line starts with ``-- standalone`` is a complete statement. The files are
written in DuckDB's dialect with its own parsing functions, so agreement
with the Spark jobs is evidence that both read the rules the same way.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("duckdb")


def _read(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    """Names of the queries that have DuckDB SQL."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if not p.stem.startswith("_"))


def expected_sql(name: str) -> str:
    """Full DuckDB statement for query ``name``, shared steps included."""
    body = _read(name).strip().rstrip(";")
    if body.startswith("-- standalone"):
        return body
    base = _read("_cleaning").strip()
    if body.startswith("-- uses feed"):
        base = base + ",\n" + _read("_feed").strip().removeprefix("WITH").strip()
    head = "\n".join(line for line in body.splitlines() if line.startswith("--"))
    body = "\n".join(line for line in body.splitlines() if not line.startswith("--")).strip()
    if body.upper().startswith("WITH"):
        return f"{head}\n{base},\n{body[4:].strip()}"
    return f"{head}\n{base}\n{body}"
