import hashlib
import os

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from deskmetrics.llm import byte_pairs
from tests.llm.helpers import DOCUMENTS, by_id, documents

RANK_FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def ranks():
    return byte_pairs.Ranks.read(RANK_FILE)


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding("test", pat_str=byte_pairs.PATTERN.removeprefix("(?U)"), mergeable_ranks=ranks.ranks, special_tokens={})


@settings(max_examples=300, deadline=None)
@given(st.text("ab theing é日", min_size=2, max_size=60))
def test_long_words_are_merged_like_others(ranks, library, text):
    word = text.encode()
    if word not in ranks.ranks:
        assert ranks.encode_long(word) == library._encode_single_piece(word)


# Made-up texts, some of them very long.
TEXTS = [
    "Hello there, it's 2025.  Two  spaces\n\n and\ttabs \r\n", "", None, " ", "   \n  x", "<|endoftext|>", "日本語のテキスト 😀 é", " x  y\u0085z", "a" * 200, "\0\x01",
    "ab" * 50_000, "wurzelbrunft knaxiglotz " * 3000, "wurzelbrunft", "Ünïcödé 'S 's'll", "= " * 300 + "=" * 300,
]


def test_numbers_and_bytes_equal_the_library(spark, library, monkeypatch):
    """Also where a task starts to remember words afresh, and for a repeated row."""
    monkeypatch.setattr(byte_pairs, "TOGETHER", 5)
    monkeypatch.setattr(byte_pairs, "REMEMBERED", 3)
    docs = documents(spark, TEXTS).selectExpr("*", "'x' as words", "0 as key").coalesce(1)
    rows = by_id(byte_pairs.encoding_digests(docs.union(docs.where("doc_id = 0")), RANK_FILE))
    for i, text in enumerate(TEXTS):
        ids = library.encode_ordinary(text or "")
        digests = [hashlib.sha256(x.encode()).hexdigest() for x in (",".join(map(str, ids)), text or "")]
        assert tuple(rows[i]) == (i, len(ids), *digests), text


def test_empty_table(spark):
    assert byte_pairs.encode_documents(spark.createDataFrame([], DOCUMENTS), RANK_FILE).count() == 0
