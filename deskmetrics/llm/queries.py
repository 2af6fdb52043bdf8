"""Corpus jobs over a folder of tables, each a function of ``(spark, folder)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from deskmetrics.llm import benchmark, byte_pairs, language_model, lines, passages, pieces, quality, simhash, spelling, tables, token_counts, whitening


def piece_model() -> str:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def byte_pair_ranks() -> str:
    """The byte-level BPE vocabulary for many languages in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    return quality.judge_documents(tables.read_table(spark, folder, "documents"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    return token_counts.count_tokens(tables.read_table(spark, folder, "documents"), piece_model())


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    return pieces.encode_documents(tables.read_table(spark, folder, "documents"), piece_model())


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    return simhash.near_duplicates(tables.read_table(spark, folder, "documents"), shingle=4, distance=4)


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    return lines.remove_repeated_lines(tables.read_table(spark, folder, "documents")).select("doc_id", "text")


def documents_without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    return passages.digest_without_repeats(tables.read_table(spark, folder, "documents"), n=13)


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    return benchmark.contained_items(tables.read_table(spark, folder, "documents"), tables.read_table(spark, folder, "benchmark"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    return language_model.score_documents(tables.read_table(spark, folder, "documents"))


def spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    return spelling.spelling_variants(tables.read_table(spark, folder, "documents"))


def byte_pair_digests(spark: SparkSession, folder: str) -> DataFrame:
    return byte_pairs.encoding_digests(tables.read_table(spark, folder, "documents"), byte_pair_ranks())


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    return whitening.whitened_components(tables.read_table(spark, folder, "embeddings"))
