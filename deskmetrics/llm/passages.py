"""Removal of passages that repeat in other documents, word for word.

First, hashes of all word windows say which windows recur and in which
document each starts first. A task settles what repeats inside its own slice
of text and sends on one document for each window, so a passage that very many
documents share stays small. Then the recurring passages of every shard of
documents are compiled into an Aho-Corasick automaton, and the shard's texts
are streamed through it to mark every occurrence.
"""

from __future__ import annotations

import hashlib

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskmetrics.llm import tables, words

FACTOR = 0x9E3779B97F4A7C15
SHARD_BYTES = 1 << 20


def window_hashes(tokens: words.Tokens, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts of the windows inside one text, and a hash of each window's words."""
    starts = words.window_starts(tokens.row, n)
    values = tokens.values.cast(pa.binary()).to_pylist()
    of_word = np.fromiter((xxhash.xxh64_intdigest(w) for w in values), dtype=np.uint64, count=len(values))[tokens.codes]
    hashes = np.zeros(len(starts), dtype=np.uint64)
    for i in range(n):
        hashes = (hashes ^ (hashes >> np.uint64(31))) * np.uint64(FACTOR) + of_word[starts + i]
    return starts, (hashes ^ (hashes >> np.uint64(32))) * np.uint64(FACTOR)


def _lists(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]).astype(np.int32)), pa.array(values))


def repeated_windows(docs: DataFrame, n: int) -> DataFrame:
    """``doc_id`` and ``window`` for every window that also starts in a document with a smaller ``doc_id``.

    ``window`` is the upper 48 bits of a hash; the lower ones choose the
    bucket. Rows carry arrays, a bucket's share of a slice of text each, which
    keeps a window at ten bytes: 48 bits of hash and, for usual document
    numbers, four bytes that are not zero.
    """
    buckets = max(1024, 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))

    def find(batches):
        for part in words.slices(batches):
            tokens = words.words(part.column("text"))
            starts, hashes = window_hashes(tokens, n)
            doc = part.column("doc_id").to_numpy(zero_copy_only=False)[tokens.row[starts]]
            bucket = ((hashes & np.uint64(0xFFFFFFFF)) % np.uint64(buckets)).astype(np.int32)
            order = np.lexsort((doc, hashes))
            order = order[np.argsort(bucket[order], kind="stable")]
            hashes, doc, bucket = hashes[order], doc[order], bucket[order]
            new = np.ones(len(hashes), dtype=bool)
            new[1:] = hashes[1:] != hashes[:-1]
            smallest = doc[new][np.cumsum(new) - 1] if len(doc) else doc
            again = doc != smallest
            again[1:] &= (doc[1:] != doc[:-1]) | new[1:]
            names = np.unique(bucket)
            upper = (hashes >> np.uint64(16)).view(np.int64)
            ends, ends_again = (np.searchsorted(bucket[mask], names, "right") for mask in (new, again))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(names),
                    _lists((upper[new] >> 16).astype(np.int32), ends),
                    _lists((upper[new] & 0xFFFF).astype(np.uint16).view(np.int16), ends),
                    _lists((doc[new] >> 32).astype(np.int32), ends),
                    _lists((doc[new] & 0xFFFFFFFF).astype(np.uint32).view(np.int32), ends),
                    _lists(upper[again], ends_again),
                    _lists(doc[again], ends_again),
                ],
                names=["bucket", "upper", "lower", "doc_upper", "doc_lower", "settled", "settled_doc"],
            )

    def settle(batches):
        for group in tables.grouped(batches, "bucket"):
            flat = {c: group.column(c).combine_chunks().flatten().to_numpy() for c in group.column_names[1:]}
            window = (flat["upper"].astype(np.int64) << 16 | flat["lower"].view(np.uint16)) & ((1 << 48) - 1)
            doc = flat["doc_upper"].astype(np.int64) << 32 | flat["doc_lower"].view(np.uint32)
            order = np.lexsort((doc, window))
            window, doc = window[order], doc[order]
            new = np.ones(len(window), dtype=bool)
            new[1:] = window[1:] != window[:-1]
            later = doc != doc[new][np.cumsum(new) - 1]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([doc[later], flat["settled_doc"]])), pa.array(np.concatenate([window[later], flat["settled"]]))],
                names=["doc_id", "window"],
            )

    schema = "bucket int, upper array<int>, lower array<short>, doc_upper array<int>, doc_lower array<int>, settled array<long>, settled_doc array<long>"
    found = tables.map_arrow(docs, find, schema).repartition("bucket").sortWithinPartitions("bucket")
    return tables.map_arrow(found, settle, "doc_id long, window long")


def mark_repeats(tokens: words.Tokens, passages: list, n: int) -> np.ndarray:
    """True for each word in an occurrence of its text's ``passages``, lists of window numbers or None."""
    starts, hashes = window_hashes(tokens, n)
    row = tokens.row[starts]
    listed = np.concatenate([np.zeros(0, np.int64), *[np.asarray(x, np.int64) for x in passages if x is not None]])
    _, window = np.unique(np.concatenate([(hashes >> np.uint64(16)).view(np.int64), listed]), return_inverse=True)
    owner = np.repeat(np.arange(len(passages)), [0 if x is None else len(x) for x in passages])
    width = len(window) + 1
    wanted = np.unique(owner * width + window[len(starts) :])
    confirmed = np.flatnonzero(np.isin(row * width + window[: len(starts)], wanted))
    if not len(confirmed):
        return np.zeros(len(tokens.row), dtype=bool)
    # Recurring windows that follow each other make one passage.
    begin = starts[confirmed]
    head = np.ones(len(begin), dtype=bool)
    head[1:] = (begin[1:] != begin[:-1] + 1) | (row[confirmed][1:] != row[confirmed][:-1])
    tail = np.append(head[1:], True)
    codes = tokens.codes + 1
    numbers, wanted = {}, set()
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS, ahocorasick.KEY_SEQUENCE)
    for i, at, end in zip(row[confirmed][head].tolist(), begin[head].tolist(), (begin[tail] + n).tolist()):
        number = numbers.setdefault(codes[at:end].tobytes(), len(numbers))
        automaton.add_word(tuple(codes[at:end].tolist()), number)
        wanted.add((i, number))
    automaton.make_automaton()
    sizes = [len(key) // codes.itemsize for key in numbers]
    first = np.searchsorted(tokens.row, np.arange(len(passages) + 1)).tolist()
    edges = np.zeros(len(codes) + 1, dtype=np.int64)
    for i in np.unique(row[confirmed]).tolist():
        for last, number in automaton.iter(tuple(codes[first[i] : first[i + 1]].tolist())):
            if (i, number) in wanted:  # the document in which a passage starts first keeps it
                edges[first[i] + last + 1] -= 1
                edges[first[i] + last + 1 - sizes[number]] += 1
    return np.cumsum(edges)[: len(codes)] > 0


def _with_passages(docs: DataFrame, n: int) -> DataFrame:
    """``docs`` with the list of repeated windows of each document as ``passages``, null where there are none."""
    plain = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("doc_id is not null and text is not null")
    lists = repeated_windows(plain, n).groupBy("doc_id").agg(F.collect_list("window").alias("passages"))
    lists = tables.saved(lists.withColumnRenamed("doc_id", "passage_doc"), "passages")
    touched, whole = tables.Sieve(lists, "passage_doc").split(docs, "doc_id")
    joined = touched.join(lists, touched["doc_id"] == lists["passage_doc"], "left").drop(lists["passage_doc"])
    return joined.union(whole.withColumn("_", F.lit(None).cast("array<long>")))


def digest_without_repeats(docs: DataFrame, n: int = 13) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and ``kept_sha256`` for each row of ``docs``.

    A word is removed if it lies in a window of ``n`` words that also starts
    in a document with a smaller ``doc_id``. The digest covers the kept words,
    joined by single spaces. Null texts have no words. Rows without a
    ``doc_id`` are left whole and take no part in the search; rows that repeat
    a ``doc_id`` count as one document.
    """
    return _stream(docs, n, digest=True)


def remove_repeats(docs: DataFrame, n: int = 13) -> DataFrame:
    """``doc_id`` and ``text``, the kept words joined by single spaces; see :func:`digest_without_repeats`."""
    return _stream(docs, n, digest=False)


def _stream(docs: DataFrame, n: int, digest: bool) -> DataFrame:
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))

    def run(batches):
        for part in words.slices(batches, size=SHARD_BYTES):
            tokens = words.words(part.column("text"))
            gone = mark_repeats(tokens, part.column(2).to_pylist(), n)
            kept = tokens.values.take(pa.array(tokens.codes[~gone]))
            counts = np.bincount(tokens.row[~gone], minlength=part.num_rows)
            texts = pc.binary_join(_with_offsets(kept, counts), " ")
            if digest:
                columns = [pa.array(tokens.per_row(part.num_rows)), pa.array(np.bincount(tokens.row[gone], minlength=part.num_rows))]
                columns.append(pa.array([hashlib.sha256(x).hexdigest() for x in texts.cast(pa.binary()).to_pylist()], pa.string()))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *columns], names=["doc_id", "n_words", "n_removed", "kept_sha256"])
            else:
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), texts], names=["doc_id", "text"])

    return tables.map_arrow(_with_passages(docs, n), run, "doc_id long, n_words long, n_removed long, kept_sha256 string" if digest else "doc_id long, text string")


def _with_offsets(values: pa.Array, counts: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)), values)
