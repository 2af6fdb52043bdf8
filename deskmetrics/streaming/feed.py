"""Streaming over the message feed: clean feed tickets and hourly event volume.

Feed files arrive under a landing folder in offset order. The clean table
keeps the latest versions as for the exports, with the feed offset as
input order; a redelivered event is an exact copy of its first delivery, so
it counts once. Redeliveries are also dropped across batches for
the unreadable-payload quarantine and for the hourly counts, where the first
(lowest-offset) delivery decides an event's hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmetrics.plans.feed_cleaning import feed_raw_rows
from deskmetrics.schemas import FEED_SCHEMA
from deskmetrics.session import state_partitions
from deskmetrics.sources.attempts import one_attempt_per_unit, write_once
from deskmetrics.sources.feed import parse_feed_events
from deskmetrics.streaming.tickets import TicketStream, start_ticket_stream


def read_feed_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Feed events arriving as Parquet files under ``source`` (a folder or a glob)."""
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source).select(
        F.col("feed_offset").cast("bigint"),
        F.col("feed_partition").cast("int"),
        F.col("event_time").cast("timestamp"),
        F.col("ticket_key").cast("string"),
        F.col("payload").cast("string"),
    )


def feed_position() -> F.Column:
    """Input order of a feed event: its offset, as sortable text."""
    return F.lpad(F.col("feed_offset").cast("string"), 20, "0")


def start_feed_ticket_stream(
    events: DataFrame, targets: DataFrame, out_dir: str, checkpoint_dir: str, available_now: bool = True
) -> tuple[TicketStream, object]:
    """Start the clean-feed-ticket queries and the unreadable-payload quarantine query."""
    parsed = parse_feed_events(events)
    readable = feed_raw_rows(parsed.filter(F.col("payload_error").isNull()))
    tickets = start_ticket_stream(readable, targets, out_dir, checkpoint_dir, feed_position(), available_now)
    trigger = {"availableNow": True} if available_now else {"processingTime": "30 seconds"}
    with state_partitions(events.sparkSession):
        unreadable = (
            parsed.filter(F.col("payload_error").isNotNull())
            .dropDuplicates(["ticket_key", "payload"])
            .select(
                "feed_offset", "feed_partition", "event_time", "ticket_key", "payload", F.col("payload_error").alias("reason")
            )
            .writeStream.outputMode("append")
            .format("parquet")
            .option("path", f"{out_dir}/unreadable")
            .option("checkpointLocation", f"{checkpoint_dir}/unreadable")
            .trigger(**trigger)
            .start()
        )
    return tickets, unreadable


def start_hourly_volume_stream(
    events: DataFrame, out_dir: str, checkpoint_dir: str, available_now: bool = True
):
    """Start the hourly feed volume query: per batch, the first delivery of each event in it.

    The first of all batches is found on reading, so the stream keeps no state.
    """
    event = F.sha2(F.to_json(F.struct("ticket_key", "payload")), 256).alias("event")
    delivery = F.struct("feed_offset", F.date_trunc("hour", F.col("event_time")).alias("window_start"), "ticket_key")

    def write(batch: DataFrame, batch_id: int) -> None:
        firsts = batch.groupBy(event).agg(F.min(delivery).alias("first")).select("event", "first.*")
        write_once(firsts.withColumn("batch_id", F.lit(batch_id).cast("bigint")), f"{out_dir}/first_deliveries/batch={batch_id}")

    trigger = {"availableNow": True} if available_now else {"processingTime": "30 seconds"}
    return events.writeStream.foreachBatch(write).option("checkpointLocation", f"{checkpoint_dir}/hourly").trigger(**trigger).start()


def read_hourly_volume(spark: SparkSession, out_dir: str) -> DataFrame:
    """Per hour of broker time: events and distinct non-NULL ticket keys."""
    batches = one_attempt_per_unit(spark, f"{out_dir}/first_deliveries/batch=*")
    nothing = spark.createDataFrame([], "event string, feed_offset bigint, window_start timestamp, ticket_key string")
    deliveries = spark.read.parquet(*batches) if batches else nothing
    firsts = deliveries.groupBy("event").agg(F.min(F.struct("feed_offset", "window_start", "ticket_key")).alias("first")).select("first.*")
    per_key = firsts.groupBy("window_start", "ticket_key").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_key.groupBy("window_start")
        .agg(F.sum("n").cast("bigint").alias("events"), F.count("ticket_key").cast("bigint").alias("tickets"))
        .orderBy("window_start")
    )
