"""Exact percentiles without gathering a group into one task.

Spark's ``percentile`` aggregate is exact but merges every distinct value of
a group in one task, so a group holding a large share of the rows becomes a
single-task bottleneck. Here the ranks are found in two passes instead:

1. Count rows per (group, value) and per (group, coarse bucket of values);
   the bucket table is small, so running sums over it locate the bucket that
   holds each wanted rank.
2. Only the values inside those few buckets are ranked exactly.

Every step is an aggregation or a join on a small table, so a hot group is
spread over many tasks like any other. The per-value counts are written to
the checkpoint folder (``spark.checkpoint.dir``) once and read by each step. Percentile p of n sorted values is
the value at 0-based position p * (n - 1), interpolated linearly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskmetrics.session import work_root


def exact_percentiles(
    df: DataFrame,
    group_cols: list[str],
    value_col: str,
    probs: dict[str, float],
    bucket_width: float = 1.0,
    count_col: str | None = None,
) -> DataFrame:
    """One row per group with ``n`` (non-NULL values) and one column per entry of ``probs``.

    ``probs`` maps output column names to fractions in [0, 1]. ``bucket_width``
    sets the coarse buckets of the first pass; choose it so that a bucket
    holds few distinct values (one hour for durations in hours). With
    ``count_col``, each input row stands for that many copies of its value
    (rows with a count of 0 or less are ignored).
    """
    g = list(group_cols)
    if not g:
        # A whole-table percentile uses one constant group.
        result = exact_percentiles(
            df.withColumn("_all", F.lit(0)), ["_all"], value_col, probs, bucket_width, count_col
        )
        return result.drop("_all")
    weight = F.lit(1).cast("bigint") if count_col is None else F.col(count_col).cast("bigint")
    values = df.select(*g, F.col(value_col).alias("_v"), weight.alias("_w")).filter(
        F.col("_v").isNotNull() & (F.col("_w") > 0)
    )
    # Distinct values with their counts feed three branches below; a reliable
    # checkpoint computes the input once and cuts the lineage.
    work_root(df.sparkSession)
    counted = values.groupBy(*g, "_v").agg(F.sum("_w").alias("_c")).checkpoint()
    bucketed = counted.withColumn("_b", F.floor(F.col("_v") / F.lit(bucket_width)))
    buckets = bucketed.groupBy(*g, "_b").agg(F.sum("_c").alias("_bn"))
    by_group = Window.partitionBy(*g)
    running = Window.partitionBy(*g).orderBy("_b")
    spans = (
        buckets.withColumn("_end", F.sum("_bn").over(running.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("_start", F.col("_end") - F.col("_bn"))
        .withColumn("_n", F.sum("_bn").over(by_group))
    )
    wanted = F.explode(
        F.array(
            *[
                F.struct(F.lit(name).alias("_p"), F.lit(float(p)).alias("_q"))
                for name, p in probs.items()
            ]
        )
    )
    totals = spans.select(*g, "_n").distinct()
    ranks = totals.select(*g, "_n", wanted.alias("_w")).select(
        *g,
        "_n",
        F.col("_w._p").alias("_p"),
        (F.col("_w._q") * (F.col("_n") - 1)).alias("_pos"),
    )
    ranks = ranks.withColumns({"_lo": F.floor("_pos"), "_hi": F.ceil("_pos")})
    ends = ranks.select(*g, "_p", "_pos", F.col("_lo").alias("_rank"), F.lit("lo").alias("_end_kind")).unionByName(
        ranks.select(*g, "_p", "_pos", F.col("_hi").alias("_rank"), F.lit("hi").alias("_end_kind"))
    )
    located = ends.join(spans.select(*g, "_b", "_start", "_end"), on=g, how="inner").filter(
        (F.col("_rank") >= F.col("_start")) & (F.col("_rank") < F.col("_end"))
    )
    needed = located.select(*g, "_b").distinct()
    inside = bucketed.join(needed, on=g + ["_b"], how="inner")
    within = Window.partitionBy(*g, "_b").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    inside = inside.withColumn("_cend", F.sum("_c").over(within)).withColumn("_cstart", F.col("_cend") - F.col("_c"))
    picked = (
        located.join(inside, on=g + ["_b"], how="inner")
        .filter(
            (F.col("_rank") - F.col("_start") >= F.col("_cstart")) & (F.col("_rank") - F.col("_start") < F.col("_cend"))
        )
        .select(*g, "_p", "_pos", "_end_kind", "_v")
    )
    ends_wide = picked.groupBy(*g, "_p", "_pos").agg(
        F.max(F.when(F.col("_end_kind") == "lo", F.col("_v"))).alias("_lov"),
        F.max(F.when(F.col("_end_kind") == "hi", F.col("_v"))).alias("_hiv"),
    )
    interpolated = ends_wide.withColumn(
        "_val", F.col("_lov") + (F.col("_hiv") - F.col("_lov")) * (F.col("_pos") - F.floor("_pos"))
    )
    wide = interpolated.groupBy(*g).agg(
        *[F.max(F.when(F.col("_p") == name, F.col("_val"))).alias(name) for name in probs]
    )
    return totals.join(wide, on=g, how="left").select(*g, F.col("_n").cast("bigint").alias("n"), *probs.keys())
