"""The versions of each ticket that a stream keeps between micro-batches, as files beside its checkpoint.

The winner of a ticket is the valid version with the greatest updated_at
(NULL greatest); on a tie, the version whose first copy came later in input
order. Exact copies share a content key, and a content's position is that
of its earliest copy. Every distinct version tied at the current greatest
updated_at (usually one) is kept, so the outcome does not depend on how lines
are split into micro-batches or in what order batches hold them.

A micro-batch writes the versions of the tickets it touches; every
``SNAPSHOT_EVERY``-th writes those of all tickets, so that reading never goes
back further.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deskmetrics.schemas import TICKET_FIELDS
from deskmetrics.sources.attempts import one_attempt_per_unit, write_once

VERSION_COLUMNS = [*TICKET_FIELDS, "first_response_target_min", "resolution_target_hours", "_ukey", "_pos", "_content"]
SNAPSHOT_EVERY = 10


def kept_versions(spark: SparkSession, folder: str, batch_id: int) -> DataFrame | None:
    """What the micro-batches before ``batch_id`` wrote, from the last snapshot on; None for the first."""
    if batch_id == 0:
        return None
    wanted = range((batch_id - 1) // SNAPSHOT_EVERY * SNAPSHOT_EVERY, batch_id)
    found = {int(path.split("/batch=")[-1].split("/")[0]): path for path in one_attempt_per_unit(spark, f"{folder}/batch=*")}
    if missing := [i for i in wanted if i not in found]:
        raise ValueError(f"the ticket versions of micro-batch {missing[0]} are missing below {folder}")
    return spark.read.parquet(*[found[i] for i in wanted])


def merge_versions(new: DataFrame, kept: DataFrame | None) -> DataFrame:
    """Each ticket's versions after ``new`` ones arrive.

    ``_is`` marks the winner and ``_was`` the one before, ``_tied`` the
    versions that later ones compete with. One shuffle by ticket serves all steps,
    and the order in which copies are found is that of tickets as well.
    """
    rows = new.select(*VERSION_COLUMNS, F.lit(False).alias("_was"), F.lit(None).cast("bigint").alias("_batch"))
    ticket = Window.partitionBy("ticket_id")
    if kept is not None:
        rows = rows.unionByName(kept.select(*VERSION_COLUMNS, F.col("_is").alias("_was"), "_batch", "_tied").where("_tied").drop("_tied"))
    rows = rows.repartition("ticket_id")
    if kept is not None:
        rows = rows.withColumn("_last", F.max("_batch").over(ticket)).where("_batch is null or _batch = _last")
    content = Window.partitionBy("ticket_id", "_content").orderBy("_pos")
    all_copies = content.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    version = F.struct("_ukey", "_pos", "_content")
    firsts = (
        rows.withColumns({"_was": F.max("_was").over(all_copies), "_copy": F.row_number().over(content)})
        .where("_copy = 1")
        .withColumn("_newest", F.max(version).over(ticket))
        .withColumns({"_is": version == F.col("_newest"), "_tied": F.col("_ukey") == F.col("_newest._ukey")})
    )
    return firsts.where("_tied or _was").select(*VERSION_COLUMNS, "_was", "_is", "_tied")


def write_versions(new: DataFrame, folder: str, batch_id: int) -> DataFrame:
    """Merge a micro-batch of valid versions into those kept in ``folder``; returns what was written for it."""
    spark = new.sparkSession
    kept = kept_versions(spark, folder, batch_id)
    if kept is not None and batch_id % SNAPSHOT_EVERY:
        kept = kept.join(new.select("ticket_id").distinct(), "ticket_id", "left_semi")
    merged = merge_versions(new, kept).withColumn("_batch", F.lit(batch_id).cast("bigint"))
    return spark.read.parquet(write_once(merged, f"{folder}/batch={batch_id}"))
