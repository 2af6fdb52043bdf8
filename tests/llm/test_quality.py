import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from deskmetrics.llm import quality
from tests.llm.helpers import DOCUMENTS, by_id, documents

COMMON = "the of and to in is that it was for on are as with his they at be this from".split()


def plain_text(rng, n):
    """Invented prose: common words between random ones."""
    rare = ["".join(rng.choices("abcdefghilmnoprstu", k=rng.randint(4, 9))) for _ in range(n)]
    return " ".join(rng.choice(COMMON) if rng.random() < 0.5 else w for w in rare) + "."


def brute(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
    repeated = {i + k for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for k in range(5)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
    symbols = sum(text.count(c) for c in "#*$%&|<>")
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated), failed


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(5)
    texts = {i: plain_text(rng, 200 + i) for i in range(60)}
    texts[100] = " ".join(w.upper() + "!!" for w in texts[0].split())  # shouted
    texts[101] = " ".join(w + "###" for w in texts[1].split())  # littered with symbols
    texts[102] = " ".join("".join(rng.choices("bcdfgh", k=6)) for _ in range(200))  # no common word
    texts[103] = "one two three four five six " * 20
    texts[104], texts[105], texts[106] = None, "", "too short"
    texts[107] = "a b c d e f é ñ x\x1cy\n\n a line\n a line\n \t\n" + texts[2]
    return texts


def test_counts_match_a_direct_reading(spark, corpus):
    for i, row in by_id(quality.judge_documents(documents(spark, corpus))).items():
        assert tuple(row)[1:7] == brute(corpus[i]), i


def test_strange_text_goes_and_plain_text_stays(spark, corpus):
    rows = by_id(quality.judge_documents(documents(spark, corpus)))
    assert all(rows[i].kept for i in range(60))
    assert not any(rows[i].kept for i in (100, 101, 102, 103, 104, 105, 106))
    assert not rows[100].base_failed and not rows[101].base_failed and not rows[102].base_failed


def test_rare_languages_are_judged_by_their_own_text_or_not_at_all(spark):
    """Invented languages: the common one has over a thousand times the words of each rare one."""
    rng = random.Random(8)

    def foreign(n):
        return " ".join(rng.choice(["zu", "ko", "mi", "ra", "te"]) if rng.random() < 0.5 else "".join(rng.choices("vwxyz", k=6)) for _ in range(n))

    rows = [(i, "to be " * 50_000, "en", "s", 1) for i in range(70)]
    rows += [(1000 + i, foreign(200), "rare", "s", 1) for i in range(30)]
    rows += [(2000, plain_text(rng, 200).upper().replace(" ", "!! "), "rare", "s", 1), (3000, foreign(200), "single", "s", 1), (3001, "too short", "single", "s", 1)]
    docs = spark.createDataFrame(rows, DOCUMENTS)
    assert [r["lang"] for r in quality.language_references(docs, quality.Limits())] == ["en", "rare"]
    kept = {r.doc_id for r in quality.judge_documents(docs.where("doc_id >= 1000 or doc_id = 0")).collect() if r.kept}
    assert kept >= {*range(1000, 1030), 3000} and not kept & {2000, 3001}
    assert {r.doc_id for r in quality.keep_good_documents(docs).collect()} == {*range(1000, 1030), 3000}


def test_filter_keeps_all_columns_and_repeated_rows(spark, corpus):
    docs = documents(spark, corpus)
    docs = docs.union(docs.where("doc_id = 3")).selectExpr("*", "'x' as kept", "1 as n_words")
    kept = quality.keep_good_documents(docs)
    assert kept.schema == docs.schema
    assert Counter(r.doc_id for r in kept.collect())[3] == 2


def test_empty_table_and_missing_language(spark):
    assert quality.judge_documents(spark.createDataFrame([], DOCUMENTS)).count() == 0
    rows = spark.createDataFrame([(1, "w " * 9, None, None, 1), (None, None, None, None, None)], DOCUMENTS)
    assert [r.kept for r in quality.judge_documents(rows).collect()] == [False, False]


def test_distance_is_zero_for_equal_and_one_for_disjoint_histograms():
    import numpy as np

    found = quality.distance(np.array([[2.0, 2.0, 0.0], [0.0, 0.0, 5.0], [0.0, 0.0, 0.0]]), np.array([1.0, 1.0, 0.0]))
    assert found == pytest.approx([0, 1, 0])
    assert quality.character_counts(pa.array(["aB1 ;é#", None])).tolist() == [[1, 1, 1, 1, 1, 1, 0, 1], [0] * 8]
