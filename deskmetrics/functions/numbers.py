"""Number parsing and report rounding."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskmetrics.functions.labels import strip_space

# A plain decimal number: optional sign, digits with at most one decimal
# point (at least one digit), optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def parse_number(c: Column | str) -> Column:
    """Read a raw text as a double; junk such as ``12d``, ``1,000`` or ``NaN`` gives NULL."""
    text = strip_space(F.col(c) if isinstance(c, str) else c)
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))


def number_stages(columns: list[str]) -> tuple[list[dict], list[str]]:
    """Staged projections that parse the named raw numeric columns, and the helper columns to drop."""
    stages = [
        {f"__{c}_text": strip_space(F.col(c)) for c in columns},
        {
            c: F.when(F.col(f"__{c}_text").rlike(NUMBER_PATTERN), F.col(f"__{c}_text").try_cast("double"))
            for c in columns
        },
    ]
    return stages, [f"__{c}_text" for c in columns]


def with_parsed_numbers(df: DataFrame, columns: list[str]) -> DataFrame:
    """Replace each named raw numeric column by its parsed double (see :func:`parse_number`)."""
    stages, helpers = number_stages(columns)
    for stage in stages:
        df = df.withColumns(stage)
    return df.drop(*helpers)


def r2(c: Column) -> Column:
    """Round to two decimals, halves to even (as DataFrame reports do)."""
    return F.rint(c * F.lit(100.0)) / F.lit(100.0)


def pct(rate: Column) -> Column:
    """A 0-1 rate as a percentage, rounded like :func:`r2`."""
    return r2(rate * F.lit(100.0))


def sql_r2(c: Column) -> Column:
    """Round to two decimals, halves away from zero (as SQL reports do)."""
    return F.round(c, 2)


def sql_pct(rate: Column) -> Column:
    """A 0-1 rate as a percentage, rounded like :func:`sql_r2`."""
    return F.round(rate * F.lit(100.0), 2)


__all__ = ["NUMBER_PATTERN", "parse_number", "with_parsed_numbers", "r2", "pct", "sql_r2", "sql_pct"]
