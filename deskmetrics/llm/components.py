"""Connected components of links between numbered rows: distributed, and inside one task."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskmetrics.llm import tables


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for every node of ``links`` (``a`` and ``b``).

    Union-find by stars: each round ties every node's larger neighbours to its
    smallest one, then its smaller neighbours, until each component is a star
    around its smallest node. That takes about log(n) rounds, each written to
    the shared work folder. A node with very many links is only ever reduced
    to a minimum and joined, so no task has to hold its links. Links with a
    null end and links to itself are ignored.
    """
    high, low = F.greatest("a", "b"), F.least("a", "b")
    stars = tables.saved(links.where("a <> b").select(high.alias("a"), low.alias("b")).distinct(), "links")
    before = None
    while (now := stars.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.bit_xor(F.xxhash64("b", "a"))).first()) != before:
        before = now
        both = stars.union(stars.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("x"))
        stars = tables.saved(small.select("x.*").where("a <> b").distinct(), "links")
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(stars.select("b", "b").distinct())


def join_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Give linked positions the same label, the smallest position of their component.

    ``labels`` starts as ``arange(n)`` and may come from an earlier call.
    """
    while True:
        low, high = np.minimum(labels[a], labels[b]), np.maximum(labels[a], labels[b])
        open_ = low != high
        if not open_.any():
            return labels
        a, b = a[open_], b[open_]
        np.minimum.at(labels, high[open_], low[open_])
        while (labels[labels] != labels).any():
            labels = labels[labels]
