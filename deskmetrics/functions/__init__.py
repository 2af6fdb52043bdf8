"""Column expressions used by the cleaning and reporting jobs.

Every function takes and returns a :class:`pyspark.sql.Column` built from
Spark's own SQL functions, so the work stays inside whole-stage code
generation and never calls back into Python.
"""

from deskmetrics.functions.labels import (
    MISSING_TOKENS,
    is_missing_token,
    normalize_label,
    null_if_missing,
    report_label,
    strip_space,
    title_case,
    with_normalized_labels,
)
from deskmetrics.functions.numbers import parse_number, pct, r2, sql_pct, sql_r2, with_parsed_numbers
from deskmetrics.functions.times import (
    hours_between,
    month_label,
    parse_ticket_time,
    week_label,
    day_label,
    week_start,
    with_parsed_times,
)

__all__ = [
    "MISSING_TOKENS",
    "is_missing_token",
    "normalize_label",
    "null_if_missing",
    "report_label",
    "strip_space",
    "title_case",
    "with_normalized_labels",
    "with_parsed_numbers",
    "with_parsed_times",
    "week_start",
    "parse_number",
    "pct",
    "r2",
    "sql_pct",
    "sql_r2",
    "hours_between",
    "month_label",
    "parse_ticket_time",
    "week_label",
    "day_label",
]
