"""Documents that contain benchmark items, also with their parts in another order.

Shared word shingles are the seeds that pair a document with an item. Greedy
string tiling then covers the item with passages of the document: again and
again the longest common stretch of words not yet used is found by
Karp-Rabin hashes and marked. The share of the item that its tiles cover
decides, so moved sentences count as much as a verbatim copy.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskmetrics.llm import tables, words

SHINGLE = 5  # least words of a tile
ITEM_BYTES = 32 << 20  # text of benchmark items that travel with a job; more items take further passes
FACTOR = 0x9E3779B97F4A7C15


def normal_words(text: bytes) -> list[bytes]:
    """Words in lower case without punctuation around them; a word of punctuation alone is left out."""
    return [w for w in (re.sub(rb"^[!-/:-@\[-`{-~]+|[!-/:-@\[-`{-~]+$", b"", w) for w in text.lower().split()) if w]


def _word_codes(found: list[bytes]) -> np.ndarray:
    return np.fromiter((xxhash.xxh64_intdigest(w) for w in found), dtype=np.uint64, count=len(found))


def rolling(codes: np.ndarray, n: int) -> np.ndarray:
    """Karp-Rabin hashes of all runs of ``n`` words, from one pass of prefix sums."""
    if len(codes) < n:
        return np.zeros(0, dtype=np.uint64)
    powers = np.full(len(codes) + 1, FACTOR, dtype=np.uint64)
    powers[0] = 1
    powers = np.cumprod(powers, dtype=np.uint64)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(codes * powers[:-1], dtype=np.uint64)])
    # Instead of dividing by the power of its start, each run is raised to the power of the last one.
    return (sums[n:] - sums[:-n]) * powers[len(codes) - n :: -1]


def _free_runs(free: np.ndarray, n: int) -> np.ndarray:
    """Starts of runs of ``n`` words that no tile has used."""
    before = np.concatenate([[0], np.cumsum(free)])
    return np.flatnonzero(before[n:] - before[:-n] == n) if len(free) >= n else np.zeros(0, dtype=np.int64)


def _common(item: np.ndarray, doc: np.ndarray, free_item: np.ndarray, free_doc: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts of unmarked runs of ``n`` words in the item, and for each a start of an equal unmarked run in the document or -1."""
    joined = rolling(np.concatenate([item, np.zeros(1, np.uint64), doc]), n)
    a, b = joined[: max(0, len(item) - n + 1)], joined[len(item) + 1 :]
    starts, places = _free_runs(free_item, n), _free_runs(free_doc, n)
    if not len(starts) or not len(places):
        return starts, np.full(len(starts), -1)
    order = places[np.argsort(b[places], kind="stable")]
    at = np.minimum(np.searchsorted(b[order], a[starts]), len(order) - 1)
    return starts, np.where(b[order[at]] == a[starts], order[at], -1)


def tile(item: np.ndarray, doc: np.ndarray, least: int) -> list[tuple[int, int, int]]:
    """Tiles ``(start in item, start in document, words)`` of at least ``least`` words, the longest first."""
    free_item, free_doc = np.ones(len(item), dtype=np.int64), np.ones(len(doc), dtype=np.int64)
    tiles, longest = [], min(len(item), len(doc))
    while longest >= least:
        low, high = least - 1, longest  # the longest common run has a length between these
        while low < high:
            middle = (low + high + 1) // 2
            if (_common(item, doc, free_item, free_doc, middle)[1] >= 0).any():
                low = middle
            else:
                high = middle - 1
        if low < least:
            break
        longest = low
        for i, j in zip(*_common(item, doc, free_item, free_doc, longest)):
            if j >= 0 and free_item[i : i + longest].all() and free_doc[j : j + longest].all():
                tiles.append((int(i), int(j), longest))
                free_item[i : i + longest] = 0
                free_doc[j : j + longest] = 0
    return tiles


class Items:
    """Benchmark items with their shingles, sorted for lookup."""

    def __init__(self, rows: list[tuple[int, str]]):
        self.ids = [i for i, _ in rows]
        self.codes = [_word_codes(normal_words(text.encode())) for _, text in rows]
        seeds = [rolling_shingles(codes, min(SHINGLE, len(codes))) for codes in self.codes]
        owner = np.repeat(np.arange(len(rows)), [len(x) for x in seeds])
        seeds = np.concatenate([np.zeros(0, np.uint64), *seeds])
        order = np.argsort(seeds, kind="stable")
        self.seeds, self.owner = seeds[order], owner[order]
        self.short = sorted({len(codes) for codes in self.codes if 0 < len(codes) < SHINGLE})

    def shingles(self, codes: np.ndarray) -> np.ndarray:
        """Shingles of a document, also of each length that an item shorter than a shingle has."""
        return np.concatenate([rolling_shingles(codes, n) for n in (*self.short, SHINGLE)])

    def near(self, shingles: np.ndarray, coverage: float) -> list[int]:
        """Items of which the shared shingles can cover enough words."""
        left, right = (np.searchsorted(self.seeds, np.unique(shingles), side) for side in ("left", "right"))
        size = right - left
        hits = np.repeat(left, size) + np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
        item, n = np.unique(self.owner[hits], return_counts=True)
        return [int(i) for i, k in zip(item, n) if k * SHINGLE >= coverage * len(self.codes[i])]


def rolling_shingles(codes: np.ndarray, n: int) -> np.ndarray:
    """Position-free hashes of all runs of ``n`` words."""
    hashes = np.zeros(max(0, len(codes) - n + 1) if n else 0, dtype=np.uint64)
    for i in range(n):
        hashes = (hashes ^ (hashes >> np.uint64(31))) * np.uint64(FACTOR) + codes[i : i + len(hashes)]
    return hashes


def leaks(codes: np.ndarray, items: Items, coverage: float) -> list[tuple[int, float, int]]:
    """Item, covered share and number of tiles for each item that the document contains."""
    found = []
    for k in items.near(items.shingles(codes), coverage):
        item = items.codes[k]
        tiles = tile(item, codes, min(SHINGLE, len(item)))
        share = sum(n for _, _, n in tiles) / len(item)
        if share >= coverage:
            found.append((items.ids[k], share, len(tiles)))
    return found


def _item_blocks(benchmark: DataFrame):
    """The items in blocks of bounded size, read one after the other."""
    block, size = [], 0
    rows = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string")).where("item_id is not null and text is not null")
    for i, text in rows.toLocalIterator():
        block.append((i, text))
        size += len(text)
        if size > ITEM_BYTES:
            yield Items(block)
            block, size = [], 0
    yield Items(block)


def _codes_of(texts: pa.Array):
    """Word codes of each text; equal words are normalized once."""
    tokens = words.words(texts)
    parts = [normal_words(w) for w in tokens.values.cast(pa.binary()).to_pylist()]
    code = np.fromiter((xxhash.xxh64_intdigest(p[0]) if p else 0 for p in parts), dtype=np.uint64, count=len(parts))
    real = np.array([bool(p) for p in parts], dtype=bool)[tokens.codes]
    codes, row = code[tokens.codes[real]], tokens.row[real]
    ends = np.searchsorted(row, np.arange(len(texts) + 1))
    for start, stop in zip(ends, ends[1:]):
        yield codes[start:stop]


def contained_items(docs: DataFrame, benchmark: DataFrame, coverage: float = 0.8) -> DataFrame:
    """``doc_id``, ``item_id``, ``coverage`` and ``tiles`` for each benchmark item that a document contains.

    An item counts as contained if tiles of at least five words cover
    ``coverage`` of it; an item of fewer words has to appear whole. Words are
    compared in lower case without surrounding punctuation. Null and empty
    texts and items match nothing. Repeated rows are judged one by one. Items
    travel to the tasks in blocks of bounded size, and every block is compared
    with all documents.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))

    def search(items: Items):
        def run(batches):
            for part in words.slices(batches):
                ids, rows = part.column("doc_id").to_pylist(), []
                for i, codes in zip(ids, _codes_of(part.column("text"))):
                    rows += [(i, *leak) for leak in leaks(codes, items, coverage)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r[k] for r in rows], kind) for k, kind in enumerate((pa.int64(), pa.int64(), pa.float64(), pa.int64()))],
                    names=["doc_id", "item_id", "coverage", "tiles"],
                )

        return tables.map_arrow(docs, run, "doc_id long, item_id long, coverage double, tiles long")

    found = None
    for items in _item_blocks(benchmark):
        found = search(items) if found is None else found.union(search(items))
    return found


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, coverage: float = 0.8) -> DataFrame:
    """The rows of ``docs`` that contain no benchmark item; see :func:`contained_items`."""

    def keep(items: Items):
        def run(batches):
            for part in words.slices(batches):
                clean = [not leaks(codes, items, coverage) for codes in _codes_of(part.column("text"))]
                yield part.filter(pa.array(clean, pa.bool_()))

        return run

    for items in _item_blocks(benchmark):
        docs = tables.map_arrow(docs, keep(items), docs.schema)
    return docs
