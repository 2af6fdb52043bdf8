"""Spelling variants: words of a corpus that differ by one character, and the common form that each leads to.

Of two words that differ by one inserted, deleted or replaced character, one
half is the same in both. Words are therefore dealt to tasks by their halves.
A task indexes its words by suffix rank (an FM-index over the delimited words) and
searches them for each word: first the exact half, from the word's end on, then
the other half with one error. The same search over the reversed words
covers errors in the second half. A word meets only words that share a half with it,
and each step narrows an interval of suffixes instead of comparing pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskmetrics.llm import tables

SHORTEST = 5
INDEXED = 100_000  # words indexed at once, about; the words that share a half stay together
SEARCHED = 20_000  # words searched for at once
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def word_counts(docs: DataFrame, least: int = 3) -> DataFrame:
    """``word`` and ``n`` for words of at least ``SHORTEST`` characters that occur ``least`` times.

    Words are runs of letters, A-Z in lower case. To have misspellings to
    find, about one word in 97 loses a character, chosen by a checksum of
    document and word.
    """
    runs = docs.select(F.col("doc_id").cast("string").alias("doc"), F.explode(F.regexp_extract_all(F.col("text").cast("string"), F.lit("[A-Za-z\\u00C0-\\u00FF]+"), F.lit(0))).alias("run"))
    # lower() is fast but would also change accented letters.
    plain = F.octet_length("run") == F.length("run")
    lowered = runs.select("doc", F.when(plain, F.lower("run")).otherwise(F.translate("run", UPPER, LOWER)).alias("run"))
    code = F.crc32(F.concat("doc", F.lit(":"), "run").cast("binary"))
    cut = (code % F.length("run")).cast("int")
    word = F.when(code % 97 == 0, F.concat(F.substring("run", F.lit(1), cut), F.substring("run", cut + 2, F.length("run")))).otherwise(F.col("run"))
    return lowered.select(word.alias("word")).where(F.length("word") >= SHORTEST).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least)


class SuffixIndex:
    """Backward search over distinct words.

    Suffixes are ordered up to the end of their word. ``before`` holds the
    character in front of each suffix, 0 at the start of a word.
    """

    def __init__(self, words: np.ndarray, starts: np.ndarray):
        """``words`` holds the characters of all words, numbered from 1, each word followed by a 0."""
        n = len(words)
        self.words, self.starts = words, starts
        ends = np.append(starts[1:], n) - 1
        place = np.arange(n)
        rank = words.astype(np.int64)
        rank[ends] = 0
        step, last = 1, np.repeat(ends, np.diff(np.append(starts, n)))
        while step < int((ends - starts).max()) + 1:
            key = rank * (n + 1) + np.where(place + step <= last, rank[np.minimum(place + step, last)] + 1, 0)
            rank = np.unique(key, return_inverse=True)[1]
            step *= 2
        order = np.lexsort((last, rank))  # equal suffixes by word
        self.word_of = np.searchsorted(starts, order, "right") - 1
        self.before = np.where(order == starts[self.word_of], 0, words[order - 1]).astype(np.int64)
        self.letters = int(words.max())
        self.keys = np.sort(self.before * n + np.arange(n))
        self.n = n
        self.whole = np.flatnonzero(self.before == 0)

    def extend(self, letters: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Intervals of the suffixes that begin with a letter, followed by a suffix of the given interval."""
        base = letters * self.n
        return np.searchsorted(self.keys, base + low), np.searchsorted(self.keys, base + high)

    def letters_before(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each interval with every letter that may stand before its suffixes."""
        size = high - low
        small = np.flatnonzero(size <= self.letters)
        item = np.repeat(small, size[small])
        row = np.arange(len(item)) - np.repeat(np.cumsum(size[small]) - size[small], size[small]) + low[item]
        pairs = np.unique(item * (self.letters + 1) + self.before[row])
        large = np.flatnonzero(size > self.letters)
        item = np.append(pairs // (self.letters + 1), np.repeat(large, self.letters))
        letter = np.append(pairs % (self.letters + 1), np.tile(np.arange(1, self.letters + 1), len(large)))
        return item[letter > 0], letter[letter > 0]

    def one_error(self, asked: np.ndarray, exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of words with one error before their last ``exact`` characters, which are equal.

        ``asked`` are word numbers. Returns the asked word and the found one.
        """
        start = self.starts[asked]
        length = np.append(self.starts[1:], self.n)[asked] - 1 - start
        low, high = np.zeros(len(asked), np.int64), np.full(len(asked), len(self.starts), np.int64)
        for step in range(int(exact.max(initial=0))):
            live = np.flatnonzero(exact > step)
            low[live], high[live] = self.extend(self.words[start[live] + length[live] - 1 - step], low[live], high[live])
        item, left = np.arange(len(asked)), length - exact
        open_: list[tuple[np.ndarray, ...]] = []
        while len(item):
            state, letter = self.letters_before(low, high)
            new_low, new_high = self.extend(letter, low[state], high[state])
            live = new_high > new_low
            state, letter, new_low, new_high = state[live], letter[live], new_low[live], new_high[live]
            more = left[state] > 0
            following = self.words[start[item[state]] + np.maximum(left[state] - 1, 0)]
            open_.append((item[state], new_low, new_high, left[state]))  # one character more
            other = more & (letter != following)
            open_.append((item[state][other], new_low[other], new_high[other], left[state][other] - 1))  # another character
            rest = left > 0
            open_.append((item[rest], low[rest], high[rest], left[rest] - 1))  # one character less
            same = more & (letter == following)
            item, low, high, left = item[state][same], new_low[same], new_high[same], left[state][same] - 1
        item, low, high, left = (np.concatenate(x) for x in zip(*open_)) if open_ else (item, low, high, left)
        found = []
        while len(item):
            done = left == 0
            at, to = np.searchsorted(self.whole, low[done]), np.searchsorted(self.whole, high[done])
            hit = to > at
            found.append((item[done][hit], self.word_of[self.whole[at[hit]]]))
            item, low, high, left = item[~done], low[~done], high[~done], left[~done] - 1
            low, high = self.extend(self.words[start[item] + left], low, high)
            live = high > low
            item, low, high, left = item[live], low[live], high[live], left[live]
        if not found:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        item, word = (np.concatenate(x) for x in zip(*found))
        pairs = np.unique(item * len(self.starts) + word)
        return asked[pairs // len(self.starts)], pairs % len(self.starts)


def starts_equal(words: np.ndarray, a: np.ndarray, b: np.ndarray, length: np.ndarray) -> np.ndarray:
    """True where the words at ``a`` and ``b`` have their first ``length`` characters in common."""
    equal = np.ones(len(a), bool)
    for step in range(int(length.max(initial=0))):
        live = np.flatnonzero(equal & (length > step))
        equal[live] = words[np.minimum(a[live] + step, len(words) - 1)] == words[np.minimum(b[live] + step, len(words) - 1)]
    return equal


def near_in_block(block: pa.Table, reverse: bool) -> pa.RecordBatch | None:
    """For each asked word of a block: how many near words it has, and the most frequent of them."""
    asks = block["asks"].to_numpy()
    encoded = block["word"].combine_chunks().dictionary_encode()
    codes, texts = encoded.indices.to_numpy(), encoded.dictionary
    counts = np.zeros(len(texts), np.int64)
    counts[codes] = block["n"].to_numpy()
    joined = "\0".join(texts.to_pylist()) + "\0"
    letters, words = np.unique(np.frombuffer(joined.encode("utf-32-le"), np.uint32), return_inverse=True)
    ends = np.flatnonzero(words == 0)
    starts = np.append(0, ends[:-1] + 1)
    index = SuffixIndex(words, starts)
    asked = np.unique(codes[asks])
    length = ends - starts
    first, second = [], []
    for at in range(0, len(asked), SEARCHED):
        part = asked[at : at + SEARCHED]
        half = length[part] // 2
        a, b = index.one_error(part, half if reverse else length[part] - half)
        if reverse:  # pairs whose other half is equal as well are found among the words as they are
            new = ~starts_equal(words, starts[a], starts[b], length[a] - length[a] // 2)
            a, b = a[new], b[new]
        first.append(a)
        second.append(b)
    a, b = np.concatenate(first), np.concatenate(second)
    if not len(a):
        return None
    named = pa.array([x[::-1] for x in texts.to_pylist()]) if reverse else texts
    by_name = np.empty(len(texts), np.int64)
    by_name[pc.sort_indices(named.cast(pa.binary())).to_numpy()] = np.arange(len(texts))
    order = np.lexsort((by_name[b], -counts[b], a))
    word, at, near = np.unique(a[order], return_index=True, return_counts=True)
    best = b[order][at]
    return pa.RecordBatch.from_arrays([named.take(pa.array(word)), pa.array(near), named.take(pa.array(best)), pa.array(counts[best])], names=["word", "n_near", "form", "form_n"])


def blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows sorted by half, cut between two halves after about ``INDEXED`` rows."""
    held: list[pa.Table] = []
    for batch in batches:
        held.append(pa.Table.from_batches([batch]))
        if sum(map(len, held)) < INDEXED:
            continue
        table = pa.concat_tables(held).combine_chunks()
        halves = table["half"].to_numpy()
        cut = int(np.searchsorted(halves, halves[-1]))
        if cut:
            yield table.slice(0, cut)
        held = [table.slice(cut)]
    if held and sum(map(len, held)):
        yield pa.concat_tables(held).combine_chunks()


def near_words(vocabulary: DataFrame, reverse: bool) -> DataFrame:
    """``word``, ``n_near``, ``form`` and ``form_n`` for errors before the half that words have in common."""
    word = F.reverse("word") if reverse else F.col("word")

    def exact(length: Column) -> Column:
        half = F.floor(length / 2)
        return (half if reverse else length - half).cast("int")

    length = F.length("word")
    # A word is found by words that are up to one character shorter or longer.
    halves = F.array_distinct(F.array(exact(length), exact(F.greatest(length - 1, F.lit(SHORTEST))), exact(length + 1)))
    rows = vocabulary.select(word.alias("word"), "n", exact(length).alias("own"), F.explode(halves).alias("size"))
    rows = rows.select(F.xxhash64(F.substring("word", -F.col("size"), F.col("size"))).alias("half"), "word", "n", (F.col("own") == F.col("size")).alias("asks"))

    def search(batches):
        for block in blocks(batches):
            if (found := near_in_block(block, reverse)) is not None:
                yield found

    return tables.map_arrow(rows.repartition("half").sortWithinPartitions("half"), search, "word string, n_near long, form string, form_n long")


def last_forms(words: DataFrame) -> DataFrame:
    """``words`` (``word`` and ``form``) with ``root``, the last form that a word leads to.

    Each round moves the words that have not arrived one form further. A form
    is at least twice as frequent as its word, so there are few rounds, and
    fewer words in each.
    """
    forms = words.where("form is not null").select("word", "form")
    following = forms.select(F.col("word").alias("at"), F.col("form").alias("next"))
    roots = words.where("form is null").select("word", F.col("word").alias("root"))
    moving = forms.select("word", F.col("form").alias("at"))
    while not moving.isEmpty():
        moved = tables.saved(moving.join(following, "at", "left"), "forms")
        roots = roots.union(moved.where("next is null").select("word", F.col("at").alias("root")))
        moving = moved.where("next is not null").select("word", F.col("next").alias("at"))
    return words.join(roots, "word")


def spelling_variants(docs: DataFrame) -> DataFrame:
    """``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` for the frequent words of ``docs``.

    ``form`` is the most frequent near word, the first in code-point order among
    equals, if it is at least twice as frequent as the word; ``root`` follows
    the forms to the last. Null and empty texts have no words, repeated rows count each time, other columns are not read.
    """
    vocabulary = tables.saved(word_counts(docs), "vocabulary")
    near = near_words(vocabulary, reverse=False).union(near_words(vocabulary, reverse=True))
    best = near.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("form_n")).alias("rank"), "form")).alias("best"))
    joined = vocabulary.join(best, "word", "left")
    leads = -F.col("best.rank") >= 2 * F.col("n")
    words = joined.select(
        "word",
        F.when(leads, F.col("best.form")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(leads, -F.col("best.rank")).alias("form_n"),
    )
    return last_forms(tables.saved(words, "near-words")).select("word", "form", "root", "n", "n_near", "form_n")
