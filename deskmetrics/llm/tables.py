"""Helpers shared by the corpus operators: reading a table, writing a step's result, running Python on Arrow batches."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmetrics.session import new_run_dir, ship_package


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def saved(frame: DataFrame, step: str) -> DataFrame:
    """Write ``frame`` to the shared work folder and read it back.

    Later steps then start from files that outlive any executor, instead of
    computing the frame again.
    """
    path = new_run_dir(frame.sparkSession, step)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def map_arrow(frame: DataFrame, function, schema: str) -> DataFrame:
    """``frame.mapInArrow`` with this package importable on the executors."""
    ship_package(frame.sparkSession)
    return frame.mapInArrow(function, schema)


def grouped(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """The rows of each key of batches sorted by ``key``, also where a key goes on in the next batch."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        if not len(keys):
            continue
        if held and held[-1].column(key)[0].as_py() != keys[0]:
            yield pa.Table.from_batches(held)
            held = []
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
        for start, stop in zip(cuts, cuts[1:]):
            held.append(batch.slice(start, stop - start))
            if stop < len(keys):
                yield pa.Table.from_batches(held)
                held = []
    if held:
        yield pa.Table.from_batches(held)


class Sieve:
    """Tells which rows cannot match a column of whole numbers, so that they need not be shuffled.

    Holds one bit for each remainder of the values. There are at least 16
    remainders for each value, up to ``MOST_SLOTS``: with still more values it
    lets more rows through, but never stops a matching one. A join still has
    to follow.
    """

    SLOTS, MOST_SLOTS = 1 << 22, 1 << 26
    BITMAP = 1 << 15  # bits in a value of bitmap_construct_agg

    def __init__(self, frame: DataFrame, column: str):
        self.slots = min(self.MOST_SLOTS, max(self.SLOTS, 1 << (16 * frame.count()).bit_length()))
        bits = np.zeros((self.slots // self.BITMAP, self.BITMAP // 8), dtype=np.uint8)
        for row in self.bitmaps(frame, column, self.slots).collect():
            bits[row["part"]] = np.frombuffer(row["bits"], dtype=np.uint8)
        self.bits = bits.ravel()

    @classmethod
    def bitmaps(cls, frame: DataFrame, column: str, slots: int) -> DataFrame:
        """The remainders that occur, as one bitmap for each ``BITMAP`` of them, however many rows there are."""
        slot = F.pmod(F.col(column).cast("long"), F.lit(slots))
        found = frame.select(slot.alias("slot")).where("slot is not null")
        return found.groupBy(F.floor(F.col("slot") / cls.BITMAP).alias("part")).agg(F.bitmap_construct_agg(F.col("slot") % cls.BITMAP).alias("bits"))

    def _passes(self, values: pa.Array) -> np.ndarray:
        slot = values.fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64) % self.slots
        hit = (self.bits[slot >> 3] >> (slot & 7).astype(np.uint8)) & 1
        return hit.astype(bool) & values.is_valid().to_numpy(zero_copy_only=False)

    def keep(self, batch: pa.RecordBatch, column: str) -> pa.RecordBatch:
        return batch.filter(pa.array(self._passes(batch.column(column))))

    def split(self, frame: DataFrame, column: str) -> tuple[DataFrame, DataFrame]:
        """The rows that may match, and those that cannot."""

        def part(wanted: bool):
            def run(batches):
                for batch in batches:
                    yield batch.filter(pa.array(self._passes(batch.column(column)) == wanted))

            return map_arrow(frame, run, frame.schema)

        return part(True), part(False)
