"""Words, lines and characters of Arrow text columns, handled a few megabytes at a time.

A word is a run of characters other than space and the control characters
tab to carriage return. Null texts have no words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20


def slices(batches: Iterable[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into pieces of about ``size`` bytes of text; a longer text makes a piece of its own."""
    for batch in batches:
        ends = np.cumsum(lengths(batch.column(column)))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + size, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def lengths(texts: pa.Array) -> np.ndarray:
    """UTF-8 bytes of each text."""
    return pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)


@dataclass
class Tokens:
    """The tokens of several texts in order: ``values[code]`` is a token's text, ``row`` the text it stands in."""

    codes: np.ndarray
    row: np.ndarray
    values: pa.Array

    def per_row(self, rows: int) -> np.ndarray:
        return np.bincount(self.row, minlength=rows)


def _tokens(lists: pa.Array, wanted) -> Tokens:
    flat = lists.flatten()
    row = np.repeat(np.arange(len(lists)), pc.list_value_length(lists).to_numpy(zero_copy_only=False))
    mask = wanted(flat)
    encoded = flat.filter(mask).dictionary_encode()
    keep = mask.to_numpy(zero_copy_only=False)
    return Tokens(encoded.indices.to_numpy(zero_copy_only=False).astype(np.int64), row[keep], encoded.dictionary)


def words(texts: pa.Array) -> Tokens:
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    return _tokens(lists, lambda flat: pc.greater(pc.binary_length(flat), 0))


def lines_with_words(texts: pa.Array) -> Tokens:
    """Lines between line feeds that hold a word."""
    lists = pc.split_pattern(pc.fill_null(texts, ""), "\n")
    return _tokens(lists, lambda flat: pc.and_(pc.greater(pc.binary_length(flat), 0), pc.invert(pc.ascii_is_space(flat))))


def window_ids(codes: np.ndarray, n: int) -> np.ndarray:
    """A number for each run of ``n`` tokens, by its start: equal numbers mean equal runs.

    A run is named by the pair of shorter runs at its two ends, so nothing
    depends on hashes. Runs may cross from one text into the next.
    """
    ids, span = np.asarray(codes, dtype=np.int64), 1
    while span < n:
        step = min(span, n - span)
        if len(ids) <= step:
            return ids[:0]
        base = int(ids.max()) + 1
        ids = pd.factorize(ids[:-step] * base + ids[step:])[0].astype(np.int64)
        span += step
    return ids


def window_starts(row: np.ndarray, n: int) -> np.ndarray:
    """Where runs of ``n`` tokens start that stay inside one text."""
    if len(row) < n:
        return np.zeros(0, dtype=np.int64)
    return np.flatnonzero(row[: len(row) - n + 1] == row[n - 1 :])


def covered(starts: np.ndarray, n: int, length: int) -> np.ndarray:
    """True for each of ``length`` tokens that lies in a run of ``n`` starting at one of ``starts``."""
    edges = np.zeros(length + n + 1, dtype=np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + n, -1)
    return np.cumsum(edges)[:length] > 0


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts one after the other, and the text each byte belongs to."""
    sizes = lengths(texts)
    joined = b"".join(x or b"" for x in pc.cast(texts, pa.binary()).to_pylist())
    return np.frombuffer(joined, dtype=np.uint8), np.repeat(np.arange(len(texts), dtype=np.int32), sizes)


def lower_ascii(texts: pa.Array) -> pa.Array:
    """Texts with A to Z in lower case and every other character as it is."""
    return pc.ascii_lower(pc.fill_null(texts, ""))
