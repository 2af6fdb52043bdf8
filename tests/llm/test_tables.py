import pyarrow as pa
from pyspark.sql import functions as F

from deskmetrics.llm import tables


def test_sieve_is_built_from_few_rows_and_stops_no_match(spark):
    values = spark.range(300_000).select(F.when(F.col("id") > 0, F.xxhash64("id")).alias("node"))
    assert tables.Sieve.bitmaps(values, "node", tables.Sieve.SLOTS).count() == tables.Sieve.SLOTS // tables.Sieve.BITMAP
    sieve = tables.Sieve(values, "node")
    found = values.where("node is not null").limit(5000).toArrow().combine_chunks().to_batches()[0]
    assert sieve.keep(found, "node").num_rows == 5000
    others = spark.range(10**6, 10**6 + 5000).select(F.xxhash64("id").alias("node")).toArrow().combine_chunks().to_batches()[0]
    assert sieve.keep(others, "node").num_rows < 500
    assert sieve.keep(pa.record_batch({"node": pa.nulls(3, pa.int64())}), "node").num_rows == 0
