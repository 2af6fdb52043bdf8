"""The per-priority SLA target lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_sla_targets(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read the SLA targets: priority, first_response_target_min, resolution_target_hours.

    Neither headers nor values are normalized; priorities are matched to
    cleaned ticket priorities exactly as written.
    """
    reader = spark.read
    if fmt == "csv":
        reader = reader.option("header", True)
    df = reader.format(fmt).load(path)
    return df.select(
        F.col("priority").cast("string"),
        F.col("first_response_target_min").cast("int"),
        F.col("resolution_target_hours").cast("int"),
    )
