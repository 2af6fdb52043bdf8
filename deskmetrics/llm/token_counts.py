"""Token counts of whole texts under a SentencePiece merge model, mostly without running its merges.

Merging never joins two characters that stand together in no piece. If no
piece holds a space mark after another character, and none holds a line
feed, a text falls into parts that are encoded independently: the stretches
between spaces and line feeds. The vocabulary is checked for this once, and
at the same time every piece is encoded alone: those that come back as one
token are counted by lookup. Only other parts are merged, once for each
distinct part a task meets.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskmetrics.llm import tables, words

MARK = "▁"  # stands for a space inside pieces
REMEMBERED = 400_000  # parts a task keeps counts for before it starts afresh


class Counter:
    """Token counts of parts; a part that follows a line feed is written with the line feed in front."""

    def __init__(self, model: bytes):
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = self.processor.get_piece_size()
        pieces = [self.processor.id_to_piece(i) for i in range(size) if not self.processor.is_byte(i)]
        self.splits = not any(MARK in piece.lstrip(MARK) or "\n" in piece for piece in pieces)
        probe = "a  b \n\n c"
        self.splits &= self.processor.encode(probe, out_type=str)[-1] == f"{MARK}c" and self.processor.decode(self.processor.encode(probe)) == probe
        self.single = self._single_tokens(pieces) if self.splits else {}
        self.known = dict(self.single)

    def _single_tokens(self, pieces: list[str]) -> dict[str, int]:
        """Parts proved to be one token by encoding every vocabulary string alone."""
        led = [p[1:] for p in pieces if p.startswith(MARK) and MARK not in p[1:] and len(p) > 1]
        bare = [f"\n{p}" for p in pieces if MARK not in p]
        counts = map(len, self.processor.encode(led + bare, num_threads=1))
        # A line feed in front adds two tokens: the space mark every text begins with, and itself.
        single = {part: 1 for part, n in zip(led + bare, counts) if n == (3 if part.startswith("\n") else 1)}
        return single | {"": 1}  # a space mark with nothing behind it

    def merge(self, parts: list[str]) -> None:
        counts = map(len, self.processor.encode(parts, num_threads=1))
        self.known.update((part, n - 2 if part.startswith("\n") else n) for part, n in zip(parts, counts))

    def count(self, texts: list[str | None]) -> list[int]:
        texts = [text or "" for text in texts]
        if not self.splits:
            return list(map(len, self.processor.encode(texts, num_threads=1)))
        # A space mark written in a text is read as a space, as the model does.
        split = [list(_parts(text.replace(MARK, " "))) for text in texts]
        met = {part for parts in split for part in parts}
        if len(self.known) + len(met) > len(self.single) + REMEMBERED:
            self.known = dict(self.single)
        self.merge(list(met.difference(self.known)))
        known = self.known
        return [sum(known[part] for part in parts) + text.count("\n") for text, parts in zip(texts, split)]


def _parts(text: str):
    """The independent parts of a text, without its line feeds."""
    if not text:
        return
    first, *rest = text.split("\n")
    # The space mark that every text begins with leads the first part.
    yield from first.split(" ") if "  " not in f" {first} " else [m[1:] for m in re.findall(" +[^ ]*", f" {first}")]
    for line in rest:
        if not line:
            continue
        head, space, tail = line.partition(" ")
        if head:
            yield f"\n{head}"
        if space:
            yield from tail.split(" ") if "  " not in f" {tail} " else [m[1:] for m in re.findall(" +[^ ]*", f" {tail}")]


def count_tokens(docs: DataFrame, model_path: str, limit: int = 4096) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_tokens`` and whether the tokens exceed ``limit``, for each row of ``docs``.

    Counts are those of the ``sentencepiece`` library for whole texts, without
    begin or end tokens. A null text counts as empty: no bytes, no tokens.
    Repeated rows are counted one by one, other columns are not read. The
    model file is read on the driver and travels with the job.
    """
    with open(model_path, "rb") as file:
        model = file.read()

    def count(batches):
        counter = Counter(model)
        for batch in words.slices(batches):
            texts = batch.column("text")
            n = np.array(counter.count(texts.to_pylist()), dtype=np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(words.lengths(texts)), pa.array(n), pa.array(n > limit)],
                names=["doc_id", "n_bytes", "n_tokens", "over_limit"],
            )

    return tables.map_arrow(
        docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), count, "doc_id long, n_bytes long, n_tokens long, over_limit boolean"
    )
