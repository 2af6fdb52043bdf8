"""From raw documents to token sequences for training, in five stages.

Each stage takes the documents that the one before kept. Every result is
written before the next stage reads it, so a lost executor costs at most the
stage at work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from deskmetrics.llm import benchmark, lines, pieces, quality, queries, simhash, tables


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return quality.keep_good_documents(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return lines.remove_repeated_lines(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return simhash.keep_one_of_each_group(docs, shingle=4, distance=4)


def decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return benchmark.remove_contaminated(docs, tables.read_table(spark, folder, "benchmark"))


def tokenization(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return pieces.encode_documents(docs, queries.piece_model())


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("SimHash near-dedup", near_dedup),
    ("benchmark decontamination", decontamination),
    ("SentencePiece encoding", tokenization),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The tokens of every document that all stages keep."""
    docs = tables.read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = tables.saved(stage(spark, docs, folder), name.replace(" ", "-").lower())
    return docs
