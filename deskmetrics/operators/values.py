"""Typing of raw ticket values: labels, times and numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskmetrics.functions.labels import label_stages
from deskmetrics.functions.numbers import number_stages
from deskmetrics.functions.times import apply_stages, time_stages
from deskmetrics.schemas import LABEL_FIELDS, NUMERIC_FIELDS, TIME_FIELDS

# Satisfaction scores outside this range are treated as missing; the row stays.
CSAT_RANGE = (1.0, 5.0)


def clean_ticket_values(df: DataFrame) -> DataFrame:
    """Clean labels, parse times and numbers, and null out-of-range satisfaction scores.

    Other columns (identifiers, input order) pass through untouched. The
    three kinds of column are staged side by side, so the whole clean-up is
    four projections.
    """
    typed = apply_stages(df, label_stages(LABEL_FIELDS), time_stages(TIME_FIELDS), number_stages(NUMERIC_FIELDS))
    low, high = CSAT_RANGE
    return typed.withColumn("csat_score", F.when(F.col("csat_score").between(low, high), F.col("csat_score")))
