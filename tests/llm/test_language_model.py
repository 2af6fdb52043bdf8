import math
import random
import re
import zlib
from collections import Counter

import pytest

from deskmetrics.llm import language_model
from tests.llm.helpers import DOCUMENTS, by_id, documents


@pytest.fixture(scope="module")
def texts():
    """Invented documents of common words and words put together from syllables."""
    rng = random.Random(7)
    syllables = "ka lo mi ten ra shu bel or".split()

    def word():
        return rng.choice(["The", "of", "and"]) if rng.random() < 0.5 else "".join(rng.choices(syllables, k=rng.randint(2, 5)))

    return {i: " ".join(word() for _ in range(120)) for i in range(150)} | {500: None, 501: "", 502: "The\tOF  and"}


def test_baseline_and_counts_match_a_direct_reading(spark, texts):
    def tokens(text):
        return re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower()) + [None]

    held = {i: zlib.crc32(str(i).encode()) % 5 == 1 for i in texts}
    known = Counter(t for i, text in texts.items() if not held[i] for t in tokens(text))
    total = sum(known.values())
    rows = by_id(language_model.score_documents(documents(spark, texts).selectExpr("*", "1 as score")))
    assert len(rows) == len(texts)
    for i, text in texts.items():
        own = tokens(text)
        base = sum(math.log10((known[t] + 0.5) / (total + 0.5 * (len(known) + 1))) for t in own)
        assert (rows[i].held_out, rows[i].n_tokens, rows[i].n_known, rows[i].train_tokens) == (held[i], len(own), sum(t in known for t in own), total)
        assert rows[i].base_score == pytest.approx(base) and rows[i].score < 0
    # Unseen words are put together from known parts, which letters predict.
    fresh = [r for i, r in rows.items() if held[i] and i < 500]
    assert sum(r.score for r in fresh) > 1.15 * sum(r.base_score for r in fresh)


def test_words_in_their_usual_order_score_higher(spark):
    """Invented texts in which every word has a usual follower."""
    rng = random.Random(4)
    chain = ["".join(rng.choices("abcdefghij", k=5)) for _ in range(60)]
    usual = {i: " ".join((chain * 3)[i % 60 : i % 60 + 80]) for i in range(200)}
    ids = [i for i in range(1000, 1100) if zlib.crc32(str(i).encode()) % 5 == 1][:2]
    mixed = chain[:]
    rng.shuffle(mixed)
    rows = by_id(language_model.score_documents(documents(spark, usual | {ids[0]: " ".join(chain), ids[1]: " ".join(mixed)})))
    ordered, shuffled = (rows[i] for i in ids)
    assert ordered.held_out and shuffled.held_out and ordered.base_score == pytest.approx(shuffled.base_score)
    assert ordered.score > 0.5 * shuffled.score


def test_the_word_before_the_last_one_counts(spark):
    """Invented texts in which the word behind "then" follows from the one before it."""
    rng = random.Random(5)
    follower = {"".join(rng.choices("abcdefgh", k=4)): "".join(rng.choices("mnopqrst", k=4)) for _ in range(12)}

    def text(follower):
        return " ".join(f"{word} then {follower[word]}" for word in rng.choices(list(follower), k=40))

    ids = [i for i in range(1000, 1100) if zlib.crc32(str(i).encode()) % 5 == 1][:2]
    swapped = dict(zip(follower, [*list(follower.values())[1:], *list(follower.values())[:1]]))
    rows = by_id(language_model.score_documents(documents(spark, {i: text(follower) for i in range(300)} | {ids[0]: text(follower), ids[1]: text(swapped)})))
    assert rows[ids[0]].score > 0.7 * rows[ids[1]].score


def test_odd_rows(spark):
    assert language_model.score_documents(spark.createDataFrame([], DOCUMENTS)).count() == 0
    rows = spark.createDataFrame([(None, "a b", None, None, None), (3, "a b " + "x" * 3000, "en", "s", 1)], DOCUMENTS)
    assert {r.doc_id: r.n_tokens for r in language_model.score_documents(rows).collect()} == {None: 3, 3: 4}
