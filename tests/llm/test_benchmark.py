import random

import numpy as np
import pytest

from deskmetrics.llm import benchmark
from tests.llm.helpers import DOCUMENTS, documents


def direct_tiles(item, doc, least):
    """Greedy tiling by comparing all positions."""
    free_item, free_doc, covered = [True] * len(item), [True] * len(doc), 0
    while True:
        best = (0, 0, 0)
        for i in range(len(item)):
            for j in range(len(doc)):
                n = 0
                while i + n < len(item) and j + n < len(doc) and item[i + n] == doc[j + n] and free_item[i + n] and free_doc[j + n]:
                    n += 1
                best = max(best, (n, -i, -j))
        n, i, j = best[0], -best[1], -best[2]
        if n < least:
            return covered
        free_item[i : i + n] = [False] * n
        free_doc[j : j + n] = [False] * n
        covered += n


def test_first_tile_and_coverage_match_direct_tiling():
    rng = random.Random(3)
    for _ in range(60):
        item = [rng.randint(0, 40) for _ in range(rng.randint(5, 40))]
        doc = [rng.randint(0, 40) for _ in range(20)] + item[15:] + [99] + item[:15] + [rng.randint(0, 40) for _ in range(10)]
        codes = [benchmark._word_codes([str(x).encode() for x in words]) for words in (item, doc)]
        tiles = benchmark.tile(*codes, 5)
        assert sum(n for _, _, n in tiles) == direct_tiles(item, doc, 5)
        assert all(item[i : i + n] == doc[j : j + n] for i, j, n in tiles)
        assert [n for _, _, n in tiles] == sorted((n for _, _, n in tiles), reverse=True)


@pytest.fixture(scope="module")
def items():
    """Invented benchmark questions."""
    rng = random.Random(1)
    return {i: " ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(30)) for i in range(8)}


def test_copies_are_found_in_any_order_and_clean_text_is_not(spark, items, monkeypatch):
    monkeypatch.setattr(benchmark, "ITEM_BYTES", 400)  # several passes
    parts = items[2].split()
    texts = {
        1: f"before {items[0].upper()}, after",
        2: " ".join(["x", *parts[20:], "moved", *parts[10:20], "around", *parts[:10], "y"]),
        3: " ".join(items[3].split()[:15]) + " only half",
        4: " ".join(reversed(items[4].split())),
        5: "clean text " * 20,
        6: None,
        7: "",
        8: items[5] + "\n" + items[6],
        9: "two words",
    }
    docs = documents(spark, texts).selectExpr("*", "1 as item_id")
    bench = spark.createDataFrame([*items.items(), (50, None), (51, ""), (52, "two words"), (None, "clean text clean text")], "item_id long, text string")
    found = benchmark.contained_items(docs, bench).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(1, 0), (2, 2), (8, 5), (8, 6), (9, 52)}
    assert [r.tiles for r in found if r.doc_id == 2] == [3]
    kept = benchmark.remove_contaminated(docs, bench)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [3, 4, 5, 6, 7]


def test_short_items_are_found_inside_longer_texts(spark):
    """Invented items of one to four words."""
    bench = spark.createDataFrame([(1, "Gravity?"), (2, "who was first"), (3, "name the red planet")], "item_id long, text string")
    texts = ["we asked: who was first, and nobody knew", "please name the red planet now", "gravity holds all of us down here", "first was who the planet red name", "who was"]
    docs = documents(spark, texts)
    assert {(r.doc_id, r.item_id) for r in benchmark.contained_items(docs, bench).collect()} == {(0, 2), (1, 3), (2, 1)}
    assert sorted(r.doc_id for r in benchmark.remove_contaminated(docs, bench).collect()) == [3, 4]


def test_empty_tables(spark, items):
    nothing = spark.createDataFrame([], "item_id long, text string")
    assert benchmark.contained_items(documents(spark, ["a b c d e f"]), nothing).count() == 0
    assert benchmark.contained_items(spark.createDataFrame([], DOCUMENTS), spark.createDataFrame([*items.items()], "item_id long, text string")).count() == 0
    assert len(benchmark.rolling(np.arange(3, dtype=np.uint64), 4)) == 0
