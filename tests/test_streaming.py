"""Streams over files that arrive in several batches, with a stop and a restart."""
from pyspark.sql import functions as F

from deskmetrics import catalog
from deskmetrics.plans.cleaning import clean_tickets, rejected_tickets
from deskmetrics.streaming import feed as stream_feed
from deskmetrics.streaming import state
from tests.test_plans import exchanges, plan_text


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=repr)


def sorts(text):
    return sum(line.lstrip(" :+-").startswith("Sort [") for line in text.splitlines())


def land(raw_table, landing, months):
    """Write the export lines of the given export months as one Parquet file per month."""
    for month in months:
        part = raw_table.filter(F.date_format("exported_at", "yyyy-MM") == month)
        part.coalesce(1).write.mode("overwrite").parquet(f"{landing}/{month}")


def test_feed_hourly_volume_counts_first_deliveries(spark, data_dir, scratch):
    base = str(data_dir / "sf0.001")
    feed = spark.read.parquet(catalog.table_path(base, "ticket_feed"))
    landing = f"{scratch}/feed"
    for i, (lo, hi) in enumerate([(0, 700), (700, 1400), (1400, 1 << 40)]):
        feed.filter((F.col("feed_offset") >= lo) & (F.col("feed_offset") < hi)).coalesce(1).write.parquet(f"{landing}/{i}")
    events = stream_feed.read_feed_stream(spark, f"{landing}/*", max_files_per_trigger=1)
    query = stream_feed.start_hourly_volume_stream(events, f"{scratch}/out", f"{scratch}/checkpoint")
    query.awaitTermination()
    assert not query.lastProgress["stateOperators"]
    got = stream_feed.read_hourly_volume(spark, f"{scratch}/out").collect()
    firsts = feed.groupBy("ticket_key", "payload").agg(F.min("feed_offset").alias("feed_offset"))
    kept = feed.join(firsts.select("feed_offset"), "feed_offset")
    want = (
        kept.groupBy(F.date_trunc("hour", F.col("event_time").cast("timestamp")).alias("window_start"))
        .agg(F.count(F.lit(1)).alias("events"), F.countDistinct("ticket_key").alias("tickets"))
        .orderBy("window_start")
        .collect()
    )
    assert got == want


def test_ticket_versions_are_kept_over_many_batches(spark, scratch):
    """Made-up versions, one in each micro-batch: A changes each time, B has a tie and a late copy of its first version."""
    fields = {c: F.lit(None) for c in state.VERSION_COLUMNS}

    def batch(i, rows):
        frame = spark.createDataFrame(rows, "ticket_id string, _ukey long, _pos string, _content string")
        versions = state.write_versions(frame.select(*[c if c in frame.columns else v.alias(c) for c, v in fields.items()]), str(scratch), i)
        return {(r.ticket_id, r._content, r._was, r._is) for r in versions.where("_was <> _is").collect()}

    assert batch(0, [("A", 0, "00", "a0"), ("B", 5, "00", "b0"), ("B", 4, "09", "b-old")]) == {("A", "a0", False, True), ("B", "b0", False, True)}
    assert batch(1, [("B", 5, "01", "b1")]) == {("B", "b1", False, True), ("B", "b0", True, False)}
    assert batch(2, [("B", 5, "02", "b0"), ("B", 3, "03", "b-old")]) == set()
    for i in range(3, 13):
        assert batch(i, [("A", i, f"{i:02}", f"a{i}")]) == {("A", f"a{i}", False, True), ("A", f"a{i - 1 if i > 3 else 0}", True, False)}
    assert batch(13, [("B", 6, "00", "b2")]) == {("B", "b2", False, True), ("B", "b1", True, False)}


def test_versions_are_merged_in_one_shuffle_and_one_sort(spark):
    """Made-up versions of three tickets, that arrive once more in the next micro-batch."""
    new = spark.range(3).select(*[F.col("id").cast("string").alias(c) for c in state.VERSION_COLUMNS])
    first = state.merge_versions(new, None)
    second = state.merge_versions(new, first.withColumn("_batch", F.lit(0)))
    assert (exchanges(plan_text(first)), sorts(plan_text(first))) == (1, 1)
    assert {(r._was, r._is, r._tied) for r in first.collect()} == {(False, True, True)}
    assert {(r._was, r._is, r._tied) for r in second.collect()} == {(True, True, True)}
