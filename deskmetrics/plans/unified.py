"""One clean ticket table from several delivery paths."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskmetrics.operators.copies import PARTITION_KEY
from deskmetrics.operators.latest import keep_latest
from deskmetrics.operators.sla import with_sla_fields
from deskmetrics.plans.cleaning import rejected_from_validated, valid_rows, validated_rows
from deskmetrics.plans.feed_cleaning import FEED_ORDER, FeedClean, feed_raw_rows
from deskmetrics.schemas import CLEAN_FIELDS, INPUT_ORDER, TARGET_FIELDS, TICKET_FIELDS
from deskmetrics.session import new_run_dir
from deskmetrics.sources.attempts import write_attempt
from deskmetrics.sources.feed import ingest_ticket_feed

SOURCE = "kept_source"

# Of versions with equal times, that of the path named first is kept.
PRECEDENCE = ["exports", "sync_feed", "feed"]


def unify_ticket_sources(exports: DataFrame, feeds: dict[str, DataFrame], targets: DataFrame) -> FeedClean:
    """Clean table, rejected rows and unreadable payloads over all paths.

    ``exports`` are scanned export lines; ``feeds`` maps a path's name to its
    events. Copies are dropped within a path. Each ticket keeps its latest
    valid version, and ``kept_source`` names the path that brought it.

    The rows are shuffled and cleaned once: the latest versions and the
    rejected rows are written together below the checkpoint folder, and both
    tables read them from there.
    """
    ingests = {name: ingest_ticket_feed(events) for name, events in feeds.items()}
    order = [*INPUT_ORDER, *FEED_ORDER]
    paths = {"exports": exports} | {name: feed_raw_rows(ingest.events) for name, ingest in ingests.items()}

    def lined_up(name: str, rows: DataFrame) -> DataFrame:
        types = exports.schema
        places = [F.col(c) if c in rows.columns else F.lit(None).cast(types[c].dataType if c in types.fieldNames() else "long").alias(c) for c in order]
        return rows.select(*TICKET_FIELDS, F.lit(name).alias(SOURCE), F.lit(-PRECEDENCE.index(name)).alias("path_rank"), *places)

    rows = reduce(DataFrame.unionByName, [lined_up(name, rows) for name, rows in paths.items()])
    validated = validated_rows(rows, targets, ["path_rank", *order], [SOURCE])
    # Each rejected row is a group of its own, so it stays and displaces no version of its ticket.
    grouped = validated.withColumn("_rejected", F.when(F.col("rejection_reason") != "", F.monotonically_increasing_id()))
    outcomes = keep_latest(grouped, [PARTITION_KEY, "_rejected"]).select(*TICKET_FIELDS, *TARGET_FIELDS, SOURCE, "rejection_reason")
    spark = exports.sparkSession
    settled = spark.read.parquet(write_attempt(outcomes, new_run_dir(spark, "unified_outcomes")))
    clean = with_sla_fields(valid_rows(settled)).select(*CLEAN_FIELDS, SOURCE)
    unreadable = reduce(DataFrame.unionByName, [ingest.quarantine.withColumn("source", F.lit(name)) for name, ingest in ingests.items()])
    return FeedClean(clean, rejected_from_validated(settled), unreadable)


def feed_export_overlap(exported: DataFrame, fed: DataFrame) -> DataFrame:
    """Tickets in both clean tables, their two latest times, and the path whose version is the newer one.

    A missing time counts as newest; ties go to the exports.
    """
    both = exported.select("ticket_id", F.col("updated_at").alias("export_updated_at")).join(
        fed.select("ticket_id", F.col("updated_at").alias("feed_updated_at")), "ticket_id"
    )
    feed_is_newer = F.col("export_updated_at").isNotNull() & F.coalesce(F.col("feed_updated_at") > F.col("export_updated_at"), F.lit(True))
    return both.withColumn(SOURCE, F.when(feed_is_newer, "sync_feed").otherwise("exports"))
