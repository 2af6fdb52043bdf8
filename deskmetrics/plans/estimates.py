"""Estimates that trade exactness for bounded memory per group.

Each uses a mergeable sketch aggregate (Greenwald-Khanna quantiles,
HyperLogLog++ distinct counts), so partial results combine map-side and a
group with a large share of the rows costs no more memory than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskmetrics.plans.reports import resolved

# Rank accuracy of the quantile sketch: relative rank error is 1 / accuracy.
QUANTILE_ACCURACY = 10_000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01
# Share of all raw lines from which a customer counts as a top customer.
TOP_CUSTOMER_SHARE = 0.01


def approx_resolution_quantiles(clean: DataFrame) -> DataFrame:
    """Per priority: exact resolved count and sketch estimates of p50, p90 and p99 resolution hours."""
    estimates = F.percentile_approx("resolution_hours", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        clean.filter(resolved())
        .groupBy("priority")
        .agg(F.count(F.lit(1)).alias("resolved_tickets"), estimates.alias("_q"))
        .select(
            "priority",
            "resolved_tickets",
            F.col("_q")[0].alias("p50"),
            F.col("_q")[1].alias("p90"),
            F.col("_q")[2].alias("p99"),
        )
        .orderBy("priority")
    )


def approx_distinct_customers_by_week(clean: DataFrame) -> DataFrame:
    """Per creation week: exact ticket count and an estimate of distinct customers."""
    return (
        clean.groupBy("created_week")
        .agg(
            F.count(F.lit(1)).alias("tickets"),
            F.approx_count_distinct("customer_id", DISTINCT_RSD).cast("bigint").alias("customers"),
        )
        .orderBy("created_week")
    )


def approx_top_customers(raw: DataFrame, share: float = TOP_CUSTOMER_SHARE) -> DataFrame:
    """Customers holding at least ``share`` of all raw export lines, with their line counts.

    Per-customer counts are a grouped count with map-side combining, so the
    customer holding a tenth of the lines is collapsed before the shuffle;
    the counts are exact, well inside the allowed error.
    """
    total = raw.agg(F.count(F.lit(1)).alias("_n"))
    per_customer = raw.filter(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("est_lines")
    )
    return (
        per_customer.crossJoin(total)
        .filter(F.col("est_lines") >= F.lit(share) * F.col("_n"))
        .select("customer_id", F.col("est_lines").cast("bigint"))
        .orderBy(F.desc("est_lines"), "customer_id")
    )
