import random
import re
import zlib
from collections import Counter

from deskmetrics.llm import spelling
from tests.llm.helpers import DOCUMENTS, by_id, documents


def one_edit(a: str, b: str) -> bool:
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[i + (len(a) >= len(b)) :] == b[i + (len(b) >= len(a)) :]


def expected(texts: dict) -> dict:
    """Every word compared with every other one."""
    counts = Counter()
    for doc, text in texts.items():
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = re.sub("[A-Z]+", lambda m: m[0].lower(), run)
            code = zlib.crc32(f"{doc}:{word}".encode())
            if code % 97 == 0:
                word = word[: code % len(word)] + word[code % len(word) + 1 :]
            counts[word] += len(word) >= 5
    n = {word: count for word, count in counts.items() if count >= 3}
    near = {word: sorted((x for x in n if one_edit(word, x)), key=lambda x: (-n[x], x)) for word in n}
    form = {word: found[0] if found and n[found[0]] >= 2 * n[word] else None for word, found in near.items()}

    def root(word):
        return root(form[word]) if form[word] else word

    return {w: (w, form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n}


def test_variants_equal_comparing_all_words(spark, monkeypatch):
    """Made-up words of few letters, so that many differ by one character; small blocks, so that halves fall into several."""
    monkeypatch.setattr(spelling, "INDEXED", 300)
    monkeypatch.setattr(spelling, "SEARCHED", 50)
    draw = random.Random(5)
    words = ["".join(draw.choice("abÉéc") for _ in range(draw.choice([4, 5, 5, 6, 7, 8]))) for _ in range(400)]
    texts = {i: " ".join(draw.choices(words, range(1, 401), k=150)) for i in range(60)}
    texts |= {100: None, 101: "", 102: "12 .. ×÷", 103: "Receive receive RECEIVE recieve receive " * 3, 104: ("x" * 30_000 + " ") * 3, 105: ("x" * 29_999 + " ") * 7}
    found = by_id(spelling.spelling_variants(documents(spark, texts).selectExpr("*", "1 as n", "'x' as word")), "word")
    assert {word: tuple(row) for word, row in found.items()} == expected(texts)
    assert sum(row.form is not None for row in found.values()) > 20


def test_empty_and_repeated_rows(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], DOCUMENTS)).count() == 0
    docs = documents(spark, {1: "strange strange"})
    assert [tuple(r) for r in spelling.spelling_variants(docs.union(docs)).collect()] == [("strange", None, "strange", 4, 0, None)]
