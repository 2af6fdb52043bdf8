"""Small document tables for the corpus operators; all texts are made up for the tests."""

import os

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts):
    """A documents table from ``texts``, a dict or list of texts by id."""
    items = texts.items() if isinstance(texts, dict) else enumerate(texts)
    return spark.createDataFrame([(i, text, "en", "made-up", len(text or "")) for i, text in items], DOCUMENTS)


def by_id(frame, key="doc_id"):
    return {row[key]: row for row in frame.collect()}


def piece_model():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
