import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from deskmetrics.llm import token_counts
from tests.llm.helpers import DOCUMENTS, by_id, documents, piece_model

ODD = ["a", "the", "ing", " ", "  ", "\n", "\t", "\r", "é", "①", "😀", "▁", "<s>", "</s>", "<0x0A>", "\0", "\xa0"]
TEXTS = st.lists(st.none() | st.lists(st.sampled_from(ODD), max_size=15).map("".join), max_size=8)


@pytest.fixture(scope="module")
def counter():
    with open(piece_model(), "rb") as file:
        return token_counts.Counter(file.read())


@settings(max_examples=400, deadline=None)
@given(TEXTS)
def test_counts_equal_the_library(counter, texts):
    assert counter.count(texts) == [len(x) for x in counter.processor.encode([t or "" for t in texts])]


def test_lookup_holds_only_single_tokens(counter):
    parts = [p for p in counter.single if p and not p.startswith("\n")]
    assert len(parts) > 10_000
    assert {len(x) for x in counter.processor.encode(parts)} == {1}


def test_forgetting_changes_no_count(counter, monkeypatch):
    monkeypatch.setattr(token_counts, "REMEMBERED", 2)
    texts = ["zyxwv qqq", "uvwxy zzzq jjj", "zyxwv qqq jjj"]
    assert [counter.count([t])[0] for t in texts] == [len(x) for x in counter.processor.encode(texts)]


def test_table_of_counts(spark):
    texts = {1: "Hello there\nfriend", 2: None, 3: "", 4: "word " * 5000, 5: "é"}
    docs = documents(spark, texts).selectExpr("*", "7 as n_tokens")
    library = sentencepiece.SentencePieceProcessor(model_file=piece_model())
    rows = by_id(token_counts.count_tokens(docs.union(docs.where("doc_id = 5")), piece_model()))
    for i, text in texts.items():
        n = len(library.encode(text or ""))
        assert tuple(rows[i]) == (i, len((text or "").encode()), n, n > 4096)
    assert token_counts.count_tokens(spark.createDataFrame([], DOCUMENTS), piece_model()).count() == 0
