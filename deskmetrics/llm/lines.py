"""Removal of lines that repeat, exactly or nearly, anywhere in the corpus.

Lines are compared by their sets of five-byte shingles. One hash of each
shingle is dealt into bins whose minima form the line's signature. Lines that
agree in a band of bins, and roughly in a bit of every bin, are compared by
their exact Jaccard similarity. Only lines found similar are linked; linked
lines form a component, of which the first line of the smallest document
stays. Equal lines count as one until then.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskmetrics.llm import tables, words
from deskmetrics.llm.components import connected_components

SHINGLE = 5  # bytes
ROWS, BANDS = 5, 12  # two lines of similarity s share a band with probability 1 - (1 - s**ROWS) ** BANDS
BINS = ROWS * BANDS
MOST_APART = 18  # differing bits of two sketches, of BINS, up to which lines are compared; at a similarity of 0.8 about 6 differ
CACHED_BYTES = 1 << 16
EMPTY = np.uint32(0xFFFFFFFF)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


# Where an empty bin looks for a value: a row for each attempt, an order of its own for each bin. Bins of a
# short line thus repeat its few minima independently, and bands stay as telling as in a long line.
PROBES = np.argsort(_mixed(_mixed(np.arange(1, BINS * BINS + 1, dtype=np.uint64))).reshape(BINS, BINS), axis=0)


def shingles(data: np.ndarray) -> np.ndarray:
    """The number that each run of ``SHINGLE`` bytes spells."""
    if len(data) < SHINGLE:
        return np.zeros(0, dtype=np.uint64)
    wide = data.astype(np.uint64)
    pairs = (wide[:-1] << np.uint64(8)) | wide[1:]
    return (((pairs[:-3] << np.uint64(16)) | pairs[2:-1]) << np.uint64(8)) | wide[4:]


def shingle_set(line: bytes) -> np.ndarray:
    data = np.frombuffer(line.ljust(SHINGLE, b"\0"), dtype=np.uint8)
    found = np.sort(shingles(data))  # several times faster than np.unique on a line's few shingles
    return found[np.append(True, found[1:] != found[:-1])]


def similarity(a: np.ndarray, b: np.ndarray) -> float:
    both = len(np.intersect1d(a, b, assume_unique=True))
    return both / (len(a) + len(b) - both)


def signatures(lines: list[bytes]) -> np.ndarray:
    """The least hash in each bin, a row for each line."""
    ends = np.cumsum([len(line) for line in lines])
    # A few lines at a time, so that their hashes fit the processor's cache.
    cuts = np.searchsorted(ends, np.arange(CACHED_BYTES, ends[-1], CACHED_BYTES)) if len(lines) else []
    edges = np.unique([0, *cuts, len(lines)])
    return np.concatenate([np.zeros((0, BINS), dtype=np.uint32), *[_signatures(lines[a:b]) for a, b in zip(edges, edges[1:])]])


def _signatures(lines: list[bytes]) -> np.ndarray:
    padded = [line.ljust(SHINGLE, b"\0") for line in lines]
    data = np.frombuffer(b"".join(padded), dtype=np.uint8)
    sizes = np.array([len(line) for line in padded])
    line = np.repeat(np.arange(len(lines)), sizes)
    hashes = _mixed(shingles(data))
    inside = line[: len(hashes)] == line[SHINGLE - 1 :]
    hashes, line = hashes[inside], line[: len(inside)][inside]
    signature = np.full(len(lines) * BINS, EMPTY, dtype=np.uint32)
    np.minimum.at(signature, line * BINS + ((hashes >> np.uint64(32)) * np.uint64(BINS) >> np.uint64(32)).astype(np.int64), (hashes & np.uint64(0xFFFFFFFE)).astype(np.uint32))
    gaps = np.flatnonzero(signature == EMPTY)
    filled = signature.copy()
    for probe in PROBES:
        filled[gaps] = signature[gaps - gaps % BINS + probe[gaps % BINS]]
        gaps = gaps[filled[gaps] == EMPTY]
    return filled.reshape(-1, BINS)


def band_keys(signature: np.ndarray) -> np.ndarray:
    """A key for each line and band; equal keys mean equal bins."""
    keys = np.zeros((len(signature), BANDS), dtype=np.uint64)
    for i in range(ROWS):
        keys = _mixed(keys + signature[:, i * BANDS : (i + 1) * BANDS] + np.arange(1, BANDS + 1, dtype=np.uint64))
    return keys


def sketches(signature: np.ndarray) -> np.ndarray:
    """One bit of each bin. Two lines differ in about half the bits of the bins in which they differ."""
    return ((signature >> np.uint32(7)) & np.uint32(1)).astype(np.uint64) @ (np.uint64(1) << np.arange(BINS, dtype=np.uint64))


def likely_groups(keys: np.ndarray, nodes: np.ndarray, sketch: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Groups of nodes that share a key, without those whose sketch is far from all others of the key.

    Returns a group and a node for each member. A group is named by its
    smallest node, so groups of several keys that have it in common are one.
    """
    order = np.lexsort((nodes, keys))
    keys, nodes, sketch = keys[order], nodes[order], sketch[order]
    new = np.ones(len(keys), dtype=bool)
    new[1:] = (keys[1:] != keys[:-1]) | (nodes[1:] != nodes[:-1])
    keys, nodes, sketch = keys[new], nodes[new], sketch[new]
    likely = np.zeros(len(keys), dtype=bool)
    left, step = np.arange(len(keys)), 1
    while len(left):
        left = left[left + step < len(keys)]
        left = left[keys[left] == keys[left + step]]
        open_ = left[~(likely[left] & likely[left + step])]
        near = open_[np.bitwise_count(sketch[open_] ^ sketch[open_ + step]) <= MOST_APART]
        likely[near] = likely[near + step] = True
        step += 1
    keys, nodes = keys[likely], nodes[likely]
    first = np.ones(len(keys), dtype=bool)
    first[1:] = keys[1:] != keys[:-1]
    return nodes[first][np.cumsum(first) - 1] if len(keys) else nodes, nodes


def compare_group(sets: list[np.ndarray], least: float) -> list[tuple[int, int]]:
    """Links that connect exactly the lines which similarities of at least ``least`` connect.

    A line is compared with all lines not yet reached at once, so a group of
    copies is settled by its first few lines.
    """
    if len(sets) == 2:
        return [(1, 0)] if similarity(*sets) >= least else []
    sizes = np.array([len(x) for x in sets])
    _, codes = np.unique(np.concatenate(sets), return_inverse=True)
    ends = np.cumsum(sizes)
    owner = np.repeat(np.arange(len(sets)), sizes)
    present = np.zeros(codes.max() + 1, dtype=bool)
    links, waiting, left = [], [], np.ones(len(sets), dtype=bool)
    left_codes, left_owner = codes, owner
    while left.any():
        now = waiting.pop() if waiting else int(left.argmax())
        left[now] = False
        mine = codes[ends[now] - sizes[now] : ends[now]]
        present[mine] = True
        both = np.bincount(left_owner[present[left_codes]], minlength=len(sets))
        present[mine] = False
        near = np.flatnonzero(left & (both >= least * (sizes + sizes[now] - both)))
        links += [(int(i), now) for i in near]
        waiting += near.tolist()
        left[near] = False
        if len(near) or 2 * left[left_owner].sum() < len(left_owner):
            keep = left[left_owner]
            left_codes, left_owner = left_codes[keep], left_owner[keep]
    return links


def _line_hashes(lines: list[bytes]) -> np.ndarray:
    return np.fromiter((xxhash.xxh64_intdigest(line) for line in lines), dtype=np.uint64, count=len(lines))


def _distinct_lines(batch: pa.RecordBatch) -> list[bytes]:
    return words.lines_with_words(batch.column("text")).values.cast(pa.binary()).to_pylist()


def _batch(**columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in columns.values()], names=list(columns))


def candidate_groups(docs: DataFrame) -> DataFrame:
    """``group`` and ``node``, the hash of a line, for groups of lines that are worth comparing."""

    def bands(batches):
        for part in words.slices(batches):
            lines = _distinct_lines(part)
            if lines:
                signature = signatures(lines)
                yield _batch(key=band_keys(signature).ravel(), node=np.repeat(_line_hashes(lines), BANDS), sketch=np.repeat(sketches(signature), BANDS))

    def groups(batches):
        parts = [[b.column(i).to_numpy().view(np.uint64) for i in range(3)] for b in batches]
        if parts:
            group, node = likely_groups(*map(np.concatenate, zip(*parts)))
            yield _batch(group=group, node=node)

    keyed = tables.map_arrow(docs.select("text"), bands, "key long, node long, sketch long").repartition("key")
    return tables.map_arrow(keyed, groups, "group long, node long").distinct()


def similar_lines(docs: DataFrame, least: float) -> DataFrame:
    """Links ``a`` and ``b`` between the hashes of lines with a Jaccard similarity of at least ``least``.

    A line's text goes to the tasks of its candidate groups only, so lines
    without a likely partner are never shuffled.
    """
    groups = tables.saved(candidate_groups(docs), "line-candidates")
    possible = tables.Sieve(groups, "node")

    def texts(batches):
        for part in words.slices(batches):
            lines = _distinct_lines(part)
            batch = pa.RecordBatch.from_arrays([pa.array(_line_hashes(lines).view(np.int64)), pa.array(lines, pa.binary())], names=["node", "line"])
            yield possible.keep(batch, "node")

    def compare(batches):
        for group in tables.grouped(batches, "group"):
            node = group.column("node").to_numpy()
            if len(node) > 1:
                links = np.array(compare_group([shingle_set(line) for line in group.column("line").to_pylist()], least), dtype=np.int64).reshape(-1, 2)
                yield _batch(a=node[links[:, 0]], b=node[links[:, 1]])

    lines = tables.map_arrow(docs.select("text"), texts, "node long, line binary").dropDuplicates(["node"])
    dealt = lines.join(groups, "node").select("group", "node", "line").repartition("group").sortWithinPartitions("group")
    return tables.map_arrow(dealt, compare, "a long, b long")


def repeated_lines(docs: DataFrame, least: float = 0.8) -> DataFrame:
    """``doc_id`` and ``lines``, the numbers (from 0) of its lines that repeat a line that stays."""

    def positions(batches):
        for part in words.slices(batches):
            lists = pc.split_pattern(part.column("text"), "\n")
            number = np.concatenate([np.arange(n) for n in pc.list_value_length(lists).to_pylist()] or [np.zeros(0, dtype=np.int64)])
            row = np.repeat(np.arange(len(lists)), pc.list_value_length(lists).to_numpy(zero_copy_only=False))
            flat = lists.flatten()
            blank = pc.or_(pc.equal(pc.binary_length(flat), 0), pc.ascii_is_space(flat)).to_numpy(zero_copy_only=False)
            hashes = _line_hashes(flat.cast(pa.binary()).to_pylist()).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id").take(pa.array(row[~blank])), pa.array(number[~blank]), pa.array(hashes[~blank])], names=["doc_id", "line", "node"]
            )

    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("doc_id is not null and text is not null")
    groups = tables.saved(connected_components(similar_lines(docs, least)), "line-groups")
    lines = tables.map_arrow(docs, positions, "doc_id long, line long, node long").join(groups, "node", "left")
    lines = tables.saved(lines.select("doc_id", "line", F.coalesce("component", "node").alias("group")), "lines")
    place = F.struct("doc_id", "line")
    first = lines.groupBy("group").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first <> last")
    return lines.join(first, "group").where(place != F.col("first")).groupBy("doc_id").agg(F.collect_set("line").alias("lines"))


def remove_repeated_lines(docs: DataFrame, least: float = 0.8) -> DataFrame:
    """``docs`` with every repeated line cut from ``text`` but the first of its kind.

    Lines are the stretches between line feeds. Lines without a word always
    stay, as do rows without ``doc_id`` or text; rows that repeat a ``doc_id``
    are cut alike. A document whose lines all repeat keeps its row with an
    empty text. ``n_chars``, where there is such a column, follows the text.
    """
    cuts = tables.saved(repeated_lines(docs, least).toDF("cut_id", "cut_lines"), "line-cuts")
    touched, whole = tables.Sieve(cuts, "cut_id").split(docs, "doc_id")
    joined = touched.join(cuts, touched["doc_id"] == cuts["cut_id"], "left")
    kept = F.array_join(
        F.filter(F.split(touched["text"], "\n"), lambda line, i: ~F.array_contains(cuts["cut_lines"], i.cast("long"))),
        "\n",
    )
    text = F.when(cuts["cut_lines"].isNull(), touched["text"]).otherwise(kept)
    new = {"text": text} | ({"n_chars": F.length(text).cast(docs.schema["n_chars"].dataType)} if "n_chars" in docs.columns else {})
    return joined.select(*[new[c].alias(c) if c in new else touched[c] for c in docs.columns]).union(whole)
