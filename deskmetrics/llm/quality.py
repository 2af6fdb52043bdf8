"""Quality rules for documents: count-based limits and distance from the language's usual text.

The corpus itself says what usual text looks like: per language, the share
of each kind of character and of each of the most common words, counted over
all documents. A document is compared with every language by Jensen-Shannon
distance (0 for equal histograms, 1 for disjoint ones) and is judged by the
closest, so a wrong or missing language label does no harm. Where too little
text bears a document's label to tell what is usual, distances decide nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskmetrics.llm import tables, words

# Kinds of characters, told by the first UTF-8 byte.
KINDS = ("lower", "upper", "digit", "space", "mark", "symbol", "other_mark", "beyond_ascii")
SYMBOLS = b"#*$%&|<>"
CONTINUATION = len(KINDS)


def _kind(byte: int) -> int:
    char = chr(byte)
    if byte >= 0x80:
        return CONTINUATION if byte < 0xC0 else KINDS.index("beyond_ascii")
    if char in " \t\n\v\f\r":
        return KINDS.index("space")
    if char.isalpha():
        return KINDS.index("lower" if char.islower() else "upper")
    if char.isdigit():
        return KINDS.index("digit")
    if byte in SYMBOLS:
        return KINDS.index("symbol")
    return KINDS.index("mark" if char in ".,;:!?'\"()-" else "other_mark")


KIND_OF_BYTE = np.array([_kind(b) for b in range(256)], dtype=np.int32)


@dataclass(frozen=True)
class Limits:
    """What a document may show before it is rejected.

    A short text strays from the usual histogram by chance alone, by about
    ``sqrt(k / (8 n ln 2))`` for n words over k common words. The word limit
    widens by that much, and neither distance is judged below its least
    number of words.
    """

    least_words: int = 10
    repeated_percent: int = 20
    common_words: int = 60
    least_words_for_characters: int = 60
    character_distance: float = 0.27
    least_words_for_vocabulary: int = 100
    vocabulary_distance: float = 0.21
    least_words_for_reference: int = 5000

    def vocabulary_limit(self, n_words: np.ndarray) -> np.ndarray:
        chance = self.common_words / (8 * np.log(2) * np.maximum(1, n_words))
        return np.sqrt(chance + self.vocabulary_distance**2)


def character_counts(texts: pa.Array) -> np.ndarray:
    """Characters of each kind, a row for each text."""
    data, row = words.text_bytes(texts)
    width = len(KINDS) + 1
    counts = np.bincount(row * np.int64(width) + KIND_OF_BYTE[data], minlength=len(texts) * width)
    return counts.reshape(-1, width)[:, : len(KINDS)]


def language_references(docs: DataFrame, limits: Limits) -> list[dict]:
    """Character and common-word counts of each language, over all documents.

    A language needs ``least_words_for_reference`` words, however small a part
    of the corpus they are. One small row for each language reaches the driver.
    """

    def count(batches):
        for batch in words.slices(batches):
            texts = batch.column("text")
            languages = pc.fill_null(batch.column("lang"), "").dictionary_encode()
            language = languages.indices.to_numpy(zero_copy_only=False).astype(np.int64)
            found = words.words(texts)
            chars = character_counts(texts)
            pair = language[found.row] * max(1, len(found.values)) + found.codes
            keys, n = np.unique(pair, return_counts=True)
            names, terms, counts = [keys // max(1, len(found.values))], [found.values.take(keys % max(1, len(found.values)))], [n]
            for i in range(len(languages.dictionary)):
                names.append(np.full(len(KINDS), i))
                terms.append(pa.array([f" {kind}" for kind in KINDS]))
                counts.append(chars[language == i].sum(axis=0))
            yield pa.RecordBatch.from_arrays(
                [
                    languages.dictionary.take(pa.array(np.concatenate(names))),
                    pa.concat_arrays(terms),
                    pa.array(np.concatenate(counts).astype(np.int64)),
                ],
                names=["lang", "term", "n"],
            )

    # Terms of character kinds start with a space, which no word holds.
    counted = tables.map_arrow(docs.select(F.col("text").cast("string"), F.col("lang").cast("string")), count, "lang string, term string, n long")
    totals = tables.saved(counted.groupBy("lang", "term").agg(F.sum("n").alias("n")), "language-terms")
    is_kind = F.col("term").startswith(" ")
    sums = totals.groupBy("lang").agg(
        F.sum(F.when(~is_kind, F.col("n"))).alias("n_words"),
        F.map_from_entries(F.collect_list(F.when(is_kind, F.struct("term", "n")))).alias("kinds"),
    )
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "term")
    common = (
        totals.where(~is_kind)
        .withColumn("place", F.row_number().over(order))
        .where(F.col("place") <= limits.common_words)
        .groupBy("lang")
        .agg(F.sort_array(F.collect_list(F.struct("place", "term", "n"))).alias("common"))
    )
    rows = sums.where(F.col("n_words") >= max(1, limits.least_words_for_reference)).join(common, "lang").orderBy("lang").collect()
    return [
        {
            "lang": r["lang"],
            "characters": [r["kinds"].get(f" {kind}", 0) for kind in KINDS],
            "words": {c["term"]: c["n"] for c in r["common"]},
            "n_words": r["n_words"],
        }
        for r in rows
    ]


def distance(counts: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance of each row of ``counts`` from ``reference``; 0 for a row without counts."""
    total = counts.sum(axis=1, keepdims=True)
    p = counts / np.maximum(1, total)
    q = np.broadcast_to(reference / max(1, reference.sum()), p.shape)
    middle = (p + q) / 2
    safe = np.where(middle > 0, middle, 1)
    gain = np.where(p > 0, p * np.log2(np.where(p > 0, p, 1) / safe), 0) + np.where(q > 0, q * np.log2(np.where(q > 0, q, 1) / safe), 0)
    return np.where(total[:, 0] > 0, np.sqrt(np.clip(gain.sum(axis=1) / 2, 0, 1)), 0.0)


def measure(texts: pa.Array, languages: pa.Array, references: list[dict], limits: Limits) -> dict[str, np.ndarray]:
    """All counts, distances and verdicts of some texts with these language labels."""
    rows = len(texts)
    found = words.words(texts)
    chars = character_counts(texts)
    n_words = found.per_row(rows)

    ids = words.window_ids(found.codes, 5)
    starts = words.window_starts(found.row, 5)
    windows = found.row[starts] * (int(ids.max(initial=0)) + 1) + ids[starts]
    _, which, times = np.unique(windows, return_inverse=True, return_counts=True)
    repeated = words.covered(starts[times[which] > 1], 5, len(found.row))

    lines = words.lines_with_words(texts)
    distinct = np.unique(lines.row * (len(lines.values) + 1) + lines.codes)
    n_lines = lines.per_row(rows)
    n_distinct = np.bincount(distinct // (len(lines.values) + 1), minlength=rows)

    by_characters = np.full(rows, np.inf)
    by_words = np.full(rows, np.inf)
    for reference in references:
        by_characters = np.minimum(by_characters, distance(chars, np.array(reference["characters"], dtype=float)))
        common = pa.array(list(reference["words"]), pa.string())
        width = len(common) + 1
        slot = pc.fill_null(pc.index_in(found.values, common), len(common)).to_numpy(zero_copy_only=False).astype(np.int64)
        counts = np.bincount(found.row * width + slot[found.codes], minlength=rows * width).reshape(-1, width)
        usual = np.array([*reference["words"].values(), 0], dtype=float)
        usual[-1] = reference["n_words"] - usual.sum()
        by_words = np.minimum(by_words, distance(counts, usual))
    if not references:
        by_characters, by_words = np.zeros(rows), np.zeros(rows)

    space = KINDS.index("space")
    out = {
        "n_words": n_words,
        "word_chars": chars.sum(axis=1) - chars[:, space],
        "n_symbols": chars[:, KINDS.index("symbol")],
        "n_dup_lines": n_lines - n_distinct,
        "n_repeat_words": np.bincount(found.row[repeated], minlength=rows),
    }
    failed = (n_words < limits.least_words) | (100 * out["n_repeat_words"] > limits.repeated_percent * n_words)
    strange = (n_words >= limits.least_words_for_characters) & (by_characters > limits.character_distance)
    strange |= (n_words >= limits.least_words_for_vocabulary) & (by_words > limits.vocabulary_limit(n_words))
    known = pa.array([reference["lang"] for reference in references], pa.string())
    strange &= pc.is_in(pc.fill_null(languages.cast(pa.string()), ""), known).to_numpy(zero_copy_only=False)
    return out | {"base_failed": failed, "kept": ~failed & ~strange, "character_distance": by_characters, "vocabulary_distance": by_words}


MEASURES = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, character_distance double, vocabulary_distance double"
)


def judge_documents(docs: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """One row for each document: ``doc_id``, its counts, both distances and whether to keep it.

    ``docs`` needs ``doc_id``, ``text`` and ``lang``; other columns are not
    read. A null text counts as empty and fails for having too few words.
    Repeated rows are judged one by one. A null ``lang`` is a language of its
    own. Documents of a language with too few words for a reference are judged
    by the count-based limits alone.
    """
    references = language_references(docs, limits)

    def judge(batches):
        for batch in words.slices(batches):
            found = measure(batch.column("text"), batch.column("lang"), references, limits)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, found.values())], names=["doc_id", *found])

    return tables.map_arrow(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.col("lang").cast("string")), judge, f"doc_id long, {MEASURES}")


def keep_good_documents(docs: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """The rows of ``docs`` that pass all rules, with all their columns; see :func:`judge_documents`."""
    references = language_references(docs, limits)

    def keep(batches):
        for batch in words.slices(batches):
            yield batch.filter(pa.array(measure(batch.column("text"), batch.column("lang"), references, limits)["kept"]))

    return tables.map_arrow(docs, keep, docs.schema)
