import hashlib
import random
import re

import pytest

from deskmetrics.llm import passages
from tests.llm.helpers import DOCUMENTS, by_id, documents


def brute(texts, n=13):
    """Kept words of each text, by comparing all windows."""
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", text or "") for i, text in texts.items()}
    first = {}
    for i in sorted(words):
        for k in range(len(words[i]) - n + 1):
            first.setdefault(tuple(words[i][k : k + n]), i)
    out = {}
    for i, own in words.items():
        gone = {k + j for k in range(len(own) - n + 1) if first[tuple(own[k : k + n])] < i for j in range(n)}
        out[i] = [w for k, w in enumerate(own) if k not in gone]
    return words, out


@pytest.fixture(scope="module")
def texts():
    """Invented documents that share passages, some just long enough and some one word short."""
    rng = random.Random(8)

    def prose(n):
        return [rng.choice(["a", "b", "the", "é", "longer", "Word", "word"]) + str(rng.randint(0, 30)) for _ in range(n)]

    shared = [prose(k) for k in (12, 13, 14, 40, 70)]
    out = {i: " ".join(prose(rng.randint(0, 30)) + rng.choice(shared) + prose(5) + rng.choice(shared)) for i in range(1, 60)}
    out[60], out[61], out[62] = out[5], None, ""
    out[63] = "\n\t".join(shared[4]) + "  " + " ".join(shared[4])
    out[2**40] = " ".join(shared[3])
    out[-5] = " ".join(shared[3][5:30])
    out[70] = "x " * 50
    out[71] = "x " * 20
    return out


def test_same_as_comparing_all_windows(spark, texts):
    words, kept = brute(texts)
    docs = documents(spark, texts).selectExpr("*", "1 as passages", "2 as window")
    rows = by_id(passages.digest_without_repeats(docs))
    for i in texts:
        digest = hashlib.sha256(" ".join(kept[i]).encode()).hexdigest()
        assert tuple(rows[i]) == (i, len(words[i]), len(words[i]) - len(kept[i]), digest)
    assert {i: r.text for i, r in by_id(passages.remove_repeats(docs)).items()} == {i: " ".join(kept[i]) for i in texts}


def test_odd_rows(spark):
    assert passages.digest_without_repeats(spark.createDataFrame([], DOCUMENTS)).count() == 0
    text = " ".join(f"w{i}" for i in range(20))
    rows = [(None, text, "en", "s", 1), (3, text, "en", "s", 1), (3, text, "en", "s", 1), (4, text, "en", "s", 1)]
    found = passages.digest_without_repeats(spark.createDataFrame(rows, DOCUMENTS)).collect()
    assert sorted((str(r.doc_id), r.n_removed) for r in found) == [("3", 0), ("3", 0), ("4", 20), ("None", 0)]
