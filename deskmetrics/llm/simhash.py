"""Near-duplicate documents by SimHash fingerprints, joined through binary tries.

Two 64-bit fingerprints that differ in at most k bits agree in at least one of
k + 1 blocks of bits. For each block, fingerprints are sent to the task of
their value in it and sorted with that block in front, which lays them out as
a binary trie. The trie is joined with itself: pairs of nodes are followed
down together, their differing bits add up, and a pair is dropped as soon as
it has more than k, or when all below it is known to be connected.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskmetrics.llm import tables, words
from deskmetrics.llm.components import connected_components, join_labels

BITS = 64
SEED = 42
FRONTIER = 1 << 20  # node pairs a task follows at a time


def fingerprint(text: bytes | None, shingle: int) -> int:
    """Bit by bit the majority over the XXH64 hashes of all word shingles; 0 without words."""
    found = (text or b"").lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    ends = np.cumsum([len(w) + 1 for w in found]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(1, len(found) - shingle + 1)
    last = ends[min(shingle, len(found)) - 1 :]
    hashes = np.fromiter((xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts[:n].tolist(), last.tolist())), dtype=">u8", count=n)
    ones = np.zeros(BITS, dtype=np.int64)
    for part in np.array_split(hashes, n // 100_000 + 1):
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (its 64 bits as a signed number) for each row."""

    def run(batches):
        for batch in words.slices(batches):
            texts = batch.column("text").cast(pa.binary()).to_pylist()
            values = np.array([fingerprint(text, shingle) for text in texts], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(values.view(np.int64))], names=["doc_id", "fingerprint"])

    return tables.map_arrow(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), run, "doc_id long, fingerprint long")


def trie_links(values: np.ndarray, fixed: int, distance: int) -> np.ndarray:
    """Labels that connect all values with equal first ``fixed`` bits and at most ``distance`` differing bits.

    ``values`` are sorted and distinct. A trie node is a range of them.
    """
    n = len(values)
    labels = np.arange(n)
    heads = values >> np.uint64(BITS - fixed)
    first = np.flatnonzero(np.concatenate([[True], heads[1:] != heads[:-1]]))
    ends = np.append(first[1:], n)
    ones: dict[int, np.ndarray] = {}  # for each depth, how many values before a position have that bit
    for errors in sorted({min(1, distance), distance}):  # close values first: what they connect need not be compared again
        roots = np.stack([first, ends, first, ends, np.zeros(len(first), dtype=np.int64)])
        stack = [(fixed, roots[:, ends - first > 1])]
        while stack:
            depth, nodes = stack.pop()
            if nodes.shape[1] > FRONTIER:
                half = nodes.shape[1] // 2
                stack += [(depth, nodes[:, :half]), (depth, nodes[:, half:])]
                continue
            changes = np.append(np.flatnonzero(labels[1:] != labels[:-1]) + 1, n)
            uniform_to = changes[np.searchsorted(changes, nodes[[0, 2]], "right")]
            joined = (labels[nodes[0]] == labels[nodes[2]]) & (uniform_to[0] >= nodes[1]) & (uniform_to[1] >= nodes[3])
            nodes = nodes[:, ~joined]
            single = (nodes[1] - nodes[0] == 1) & (nodes[3] - nodes[2] == 1)
            a, b = nodes[0, single], nodes[2, single]
            near = np.bitwise_count(values[a] ^ values[b]) <= errors
            labels = join_labels(labels, a[near], b[near])
            nodes = nodes[:, ~single]
            if not nodes.shape[1]:
                continue
            if depth not in ones:
                ones[depth] = np.concatenate([[0], np.cumsum((values >> np.uint64(BITS - 1 - depth)) & np.uint64(1), dtype=np.int64)])
            count = ones[depth]
            a0, a1, b0, b1, wrong = nodes
            a, b = a1 - (count[a1] - count[a0]), b1 - (count[b1] - count[b0])
            other = (a0 != b0) | (a1 != b1)
            below = np.concatenate(
                [
                    np.stack([a0, a, b0, b, wrong]),
                    np.stack([a, a1, b, b1, wrong]),
                    np.stack([a0, a, b, b1, wrong + 1]),
                    np.stack([a, a1, b0, b, wrong + 1])[:, other],
                ],
                axis=1,
            )
            alive = (below[1] > below[0]) & (below[3] > below[2]) & (below[4] <= errors)
            alive &= (below[0] != below[2]) | (below[1] - below[0] > 1)  # a value alone has no pair
            stack.append((depth + 1, below[:, alive]))
    return labels


def near_links(distinct: DataFrame, distance: int) -> DataFrame:
    """Links ``a`` and ``b`` between the ``node`` numbers of fingerprints that differ in at most ``distance`` bits.

    All such fingerprints are connected, directly or through others; each task
    gives at most one link for each fingerprint it holds.
    """
    blocks = distance + 1
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    value = F.col("fingerprint")
    turned = [
        F.struct(F.lit(i).alias("block"), (F.shiftleft(value, at).bitwiseOR(F.shiftrightunsigned(value, BITS - at)) if at else value).alias("value"))
        for i, at in enumerate(edges[:-1])
    ]
    rows = distinct.select("node", F.explode(F.array(*turned)).alias("x")).select("node", "x.*")
    widths = F.element_at(F.array(*[F.lit(BITS - (b - a)) for a, b in zip(edges, edges[1:])]), F.col("block") + 1)
    rows = rows.withColumn("head", F.call_function("shiftrightunsigned", F.col("value"), widths))

    def run(batches):
        parts = [(b.column("node").to_numpy(), b.column("block").to_numpy(), b.column("value").to_numpy().view(np.uint64)) for b in batches]
        if not parts:
            return
        node, block, value = map(np.concatenate, zip(*parts))
        for i in np.unique(block):
            mine = np.flatnonzero(block == i)
            mine = mine[np.argsort(value[mine])]
            labels = trie_links(value[mine], edges[i + 1] - edges[i], distance)
            linked = np.flatnonzero(labels != np.arange(len(labels)))
            yield pa.RecordBatch.from_arrays([pa.array(node[mine[linked]]), pa.array(node[mine[labels[linked]]])], names=["a", "b"])

    return tables.map_arrow(rows.repartition("block", "head").select("node", "block", "value"), run, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` for each row of ``docs``.

    Documents are linked when their fingerprints differ in at most
    ``distance`` bits; ``component_id`` is the smallest ``doc_id`` that links
    lead to, the document itself included. Null texts and texts without words
    have fingerprint zero and are linked like any other. Rows without a
    ``doc_id`` get the component of their fingerprint. Equal fingerprints are
    reduced to one before any comparison; other columns are not read.
    """
    marked = tables.saved(fingerprints(docs, shingle), "fingerprints")
    distinct = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    found = connected_components(near_links(distinct.where("node is not null"), distance))
    groups = distinct.join(found, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return marked.join(groups, "fingerprint").select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def keep_one_of_each_group(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """The rows of ``docs`` without those whose near-duplicate group has a smaller ``doc_id``.

    Rows without a ``doc_id`` stay, and rows that repeat a kept ``doc_id``
    stay with it.
    """
    groups = near_duplicates(docs, shingle, distance)
    surplus = groups.where("doc_id <> component_id").select(F.col("doc_id").alias("surplus_id")).distinct()
    return docs.join(surplus, docs["doc_id"] == surplus["surplus_id"], "left_anti")
