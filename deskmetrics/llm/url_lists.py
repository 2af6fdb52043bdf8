"""Page captures judged by the URL lists that held when each page was fetched.

List entries come as dated changes: an entry is listed, later delisted,
perhaps listed again. The changes become validity intervals, and each capture
is joined to the interval that holds at its fetch time. An entry is a domain,
which covers its subdomains, or a domain with the start of a path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MONTH = 30 * 86400  # seconds in a period; joins look for intervals by period
ADDRESS = r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.\-]*:)?//)?(?:[^/?#@]*@)?([^/?#\s]*)([^?#]*)"


def _month(time: Column) -> Column:
    return F.floor(F.unix_seconds(time.cast("timestamp")) / MONTH)


def host_of(url: Column) -> Column:
    """Lower-case host without user, port or final dot; empty for a null or relative address."""
    return F.coalesce(F.lower(F.regexp_replace(F.regexp_extract(url, ADDRESS, 1), r"\.?(:\d*)?$", "")), F.lit(""))


def path_parts(url: Column) -> Column:
    parts = F.split(F.regexp_extract(url, ADDRESS, 2), "/")
    return F.filter(F.coalesce(parts, F.array().cast("array<string>")), lambda part: part != "")


def validity(changes: DataFrame) -> DataFrame:
    """Intervals ``entry``, ``category``, ``valid_from``, ``valid_to`` (exclusive, null: still listed).

    ``changes`` has ``entry``, ``changed_at``, ``listed`` and ``category``.
    Of several changes at one moment, a listing wins, then the first category
    by name. Changes without entry or time are left out. Each entry's changes
    are ordered month by month, so that one that changes without end does not
    meet in one task.
    """
    known = changes.where(F.col("changed_at").isNotNull()).select(
        F.concat_ws("/", host_of(F.col("entry")), F.array_join(path_parts(F.col("entry")), "/")).alias("entry"),
        F.col("changed_at").cast("timestamp").alias("at"),
        F.coalesce("listed", F.lit(False)).alias("listed"),
        "category",
    )
    known = known.withColumn("entry", F.regexp_replace("entry", "/$", "")).where(F.col("entry") != "")
    states = known.groupBy("entry", "at").agg(F.max("listed").alias("listed"), F.min(F.when(F.col("listed"), F.col("category"))).alias("category"))
    states = states.withColumn("month", _month(F.col("at")))
    months = states.groupBy("entry", "month").agg(F.min("at").alias("first"))
    months = months.withColumn("next_month", F.lead("first").over(Window.partitionBy("entry").orderBy("month"))).drop("first")
    within = states.withColumn("next", F.lead("at").over(Window.partitionBy("entry", "month").orderBy("at")))
    return (
        within.join(months, ["entry", "month"])
        .where("listed")
        .select("entry", "category", F.col("at").alias("valid_from"), F.coalesce("next", "next_month").alias("valid_to"))
    )


def judge_captures(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """One row for each row of ``captures``: ``page_id``, ``url``, ``fetched_at``, ``blocked``, ``entry``, ``category``.

    ``entry`` is the longest entry that covers the URL and was listed at the
    fetch time. A capture without URL or fetch time is not blocked. Equal
    captures are judged once and all get the verdict; other columns of
    ``captures`` are not read.
    """
    captures = captures.select("page_id", F.col("url").cast("string").alias("url"), F.col("fetched_at").cast("timestamp").alias("fetched_at"))
    intervals = validity(changes)
    reach = F.size(F.split("entry", "/")) - 1
    bounds = intervals.agg(F.max(reach).alias("deepest")).first()
    deepest = bounds["deepest"] or 0
    last_month = captures.agg(F.max(_month(F.col("fetched_at")))).first()[0]
    if last_month is None:
        last_month = -1
    end = F.least(F.lit(last_month), F.coalesce(_month(F.col("valid_to")), F.lit(last_month)))
    start = _month(F.col("valid_from"))
    by_month = intervals.where(start <= end).withColumn("month", F.explode(F.sequence(start, end)))

    distinct = captures.where("url is not null and fetched_at is not null").select("url", "fetched_at").distinct()
    labels, parts = F.split(F.col("host"), r"\."), F.col("parts")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    prefixes = F.transform(
        F.filter(F.sequence(F.lit(0), F.least(F.size(parts), F.lit(deepest))), lambda i: i > 0),
        lambda i: F.concat_ws("/", F.col("host"), F.array_join(F.slice(parts, 1, i), "/")),
    )
    keys = distinct.withColumns({"host": host_of(F.col("url")), "parts": path_parts(F.col("url")), "month": _month(F.col("fetched_at"))})
    keys = keys.select("url", "fetched_at", "month", F.explode(F.array_union(domains, prefixes)).alias("entry"))
    hits = (
        keys.join(by_month, ["entry", "month"])
        .where((F.col("valid_from") <= F.col("fetched_at")) & (F.col("valid_to").isNull() | (F.col("fetched_at") < F.col("valid_to"))))
        .groupBy("url", "fetched_at")
        .agg(F.max(F.struct(F.length("entry").alias("size"), "entry", "category")).alias("hit"))
    )
    return captures.join(hits, ["url", "fetched_at"], "left").select(
        "page_id", "url", "fetched_at", F.col("hit").isNotNull().alias("blocked"), F.col("hit.entry").alias("entry"), F.col("hit.category").alias("category")
    )
