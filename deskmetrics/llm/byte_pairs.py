"""Byte-level BPE: token numbers of whole texts, and texts from token numbers.

The vocabulary is a file of ranks, one base64 piece and its rank a line. A
text is split into words by the vocabulary's pattern. A word starts as single
bytes, and the first neighbouring pair whose joint bytes have the lowest rank
is merged until no pair has a rank.

Spark does the merging: a fold over the pieces of each distinct word, with the
ranks as a literal in the plan. Words are made distinct within a task, so no
text is shuffled. Words that are common in a sample of the texts are merged
once, before all others, and looked up from then on; this saves time and
changes no result. Inside Spark, bytes are written as the
characters of the same numbers (Latin-1).
"""

from __future__ import annotations

import base64
import heapq
import json
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskmetrics.llm import tables

# How texts are split: contractions, letters, digits, other signs, white space.
PATTERN = r"(?U)'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
TOGETHER = 250_000  # words that are handled at once; a longer text stands alone
REMEMBERED = 300_000  # distinct words that a task remembers beside the common ones before it starts afresh
LONG = 128  # bytes; the fold looks at every pair for every merge, so longer words are merged with a queue
GROUPS = 1 << 14  # small maps that the ranks are dealt to, since Spark searches a map entry by entry
SAMPLE_DOCUMENTS = 40_000  # documents searched for common words, about
COMMON_WORDS = 500_000  # common words kept


class Ranks:
    """A vocabulary of byte strings and their ranks, which are also their token numbers."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks

    @classmethod
    def read(cls, path: str) -> Ranks:
        with open(path, "rb") as file:
            return cls({base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, file)})

    def rank_map(self) -> Column:
        """The ranks as a literal: an array of small maps, each piece in the one that its checksum names."""
        groups: list[dict[str, int]] = [{} for _ in range(GROUPS)]
        for piece, rank in self.ranks.items():
            text = piece.decode("latin-1")
            groups[zlib.crc32(text.encode()) % GROUPS][text] = rank
        return F.from_json(F.lit(json.dumps(groups)), "array<map<string,int>>")

    def piece_list(self) -> Column:
        """The pieces by rank, as a literal."""
        texts: list[str | None] = [None] * (max(self.ranks.values()) + 1)
        for piece, rank in self.ranks.items():
            texts[rank] = piece.decode("latin-1")
        return F.from_json(F.lit(json.dumps(texts)), "array<string>")

    def encode_long(self, word: bytes) -> list[int]:
        """The fold's result for one word, from a queue of pairs by rank and place."""
        ends = list(range(1, len(word) + 1))  # end of the piece that starts at each place; 0 once it is merged away
        before = list(range(-1, len(word) - 1))
        queue: list[tuple[int, int, int]] = []

        def offer(start: int) -> None:
            if start >= 0 and ends[start] < len(word):
                end = ends[ends[start]]
                if (found := self.ranks.get(word[start:end])) is not None:
                    heapq.heappush(queue, (found, start, end))

        for start in range(len(word)):
            offer(start)
        while queue:
            _, start, end = heapq.heappop(queue)
            middle = ends[start]
            if not middle or middle >= len(word) or middle == end or ends[middle] != end:
                continue  # one of the two pieces has changed since
            ends[start], ends[middle] = end, 0
            if end < len(word):
                before[end] = start
            offer(start)
            offer(before[start])
        starts = [i for i, end in enumerate(ends) if end]
        return [self.ranks[word[i : ends[i]]] for i in starts]

    def encode_words(self, words: Column) -> Column:
        """Token numbers of each word of an array; bytes stand as characters."""
        return with_value(self.rank_map(), lambda ranks: F.transform(words, lambda word: encode_word(word, ranks)))

    def decode(self, tokens: Column) -> Column:
        """The bytes that token numbers stand for."""
        return with_value(self.piece_list(), lambda pieces: F.encode(F.array_join(F.transform(tokens, lambda t: F.get(pieces, t)), ""), "ISO-8859-1"))


def with_value(value: Column, use) -> Column:
    """``use(value)`` with ``value`` written into the plan only once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def rank(piece: Column, ranks: Column) -> Column:
    """The rank of a piece, null if it has none."""
    return F.get(ranks, F.crc32(piece.cast("binary")).bitwiseAND(GROUPS - 1).cast("int"))[piece]


def encode_word(word: Column, ranks: Column) -> Column:
    """A fold with a step for each possible merge; the word itself if it has a rank."""
    tokens = F.aggregate(
        F.array_repeat(F.lit(0), F.length(word) - 1),
        F.struct(F.split(word, "").alias("pieces"), F.lit(True).alias("open")),
        lambda state, _: F.when(state["open"], merge_first(state["pieces"], ranks)).otherwise(state),
        lambda state: F.transform(state["pieces"], lambda piece: rank(piece, ranks)),
    )
    return with_value(rank(word, ranks), lambda whole: F.when(whole.isNotNull(), F.array(whole)).otherwise(tokens))


def merge_first(pieces: Column, ranks: Column) -> Column:
    """``pieces`` with the first pair of lowest rank joined, or no longer open if no pair has a rank."""
    pairs = F.transform(pieces, lambda piece, i: F.concat(piece, F.get(pieces, i + 1)))
    found = F.transform(pairs, lambda pair: rank(pair, ranks))

    def join(at: Column) -> Column:
        joined = F.filter(pieces, lambda _, i: i != at)
        merged = F.transform(joined, lambda piece, i: F.when(i == at - 1, F.concat(piece, F.get(pieces, at))).otherwise(piece))
        return F.when(at > 0, F.struct(merged.alias("pieces"), F.lit(True).alias("open"))).otherwise(F.struct(pieces.alias("pieces"), F.lit(False).alias("open")))

    place = with_value(found, lambda found: F.coalesce(F.array_position(found, F.array_min(found)).cast("int"), F.lit(0)))
    return with_value(place, join)


def split_words(text: Column) -> Column:
    return F.regexp_extract_all(F.coalesce(text.cast("string"), F.lit("")), F.lit(PATTERN), F.lit(0))


def as_characters(words: Column) -> Column:
    """Each word with its UTF-8 bytes as characters."""
    return F.transform(words, lambda word: F.decode(word.cast("binary"), "ISO-8859-1"))


def common_words(docs: DataFrame, ranks: Ranks) -> tuple[pa.Array, pa.Array]:
    """The most frequent words of a sample of ``docs`` and their token numbers."""
    share = min(1.0, SAMPLE_DOCUMENTS / max(1, docs.count()))
    words = docs.sample(share, seed=0).select(F.explode(split_words(F.col("text"))).alias("word"))
    counts = words.where(F.octet_length("word") <= LONG).groupBy("word").count().where("count > 1").orderBy(F.desc("count"), "word").limit(COMMON_WORDS)
    encoded = tables.saved(counts.repartition(64).select("word", F.get(ranks.encode_words(as_characters(F.array("word"))), F.lit(0)).alias("ids")), "common-words")
    table = encoded.toArrow().combine_chunks()
    if not len(table):
        return pa.array([], pa.string()), pa.array([], pa.list_(pa.int32()))
    return table["word"].combine_chunks(), table["ids"].combine_chunks()


def by_word_count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Consecutive documents of about ``TOGETHER`` words."""
    for batch in batches:
        ends = np.cumsum(pc.list_value_length(batch.column("words")).to_numpy(zero_copy_only=False))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + TOGETHER, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def encode_documents(docs: DataFrame, rank_file: str, key: str = "doc_id") -> DataFrame:
    """``key`` and ``ids``, the token numbers of the whole text, for each row of ``docs``.

    The numbers are those of the vocabulary without special tokens. A null
    or empty text has none; repeated rows are encoded one by one, other
    columns are not read. The rank file is read on the driver.
    """
    ranks = Ranks.read(rank_file)
    common, common_ids = common_words(docs, ranks)

    def gather(batches):
        """Each word as its place among the common words and those met before in the task; new words as they come."""
        places: dict[str, int] = {}
        for part in by_word_count(batches):
            if restart := not places or len(places) > len(common) + REMEMBERED:
                places = {word: i for i, word in enumerate(common.to_pylist())}
            met = len(places)
            words = part.column("words").flatten().dictionary_encode()
            values = words.dictionary.to_pylist()
            place = np.fromiter((places.setdefault(word, len(places)) for word in values), np.int32, len(values))
            codes = place[words.indices.to_numpy(zero_copy_only=False)]
            columns = [part.column("key"), pc.list_value_length(part.column("words")), pa.array(codes), words.dictionary.filter(pa.array(place >= met))]
            yield pa.RecordBatch.from_arrays(
                [pa.array([restart]), *(pa.ListArray.from_arrays([0, len(x)], x) for x in columns)], names=["restart", "keys", "sizes", "codes", "words"]
            )

    def place(batches):
        """The token numbers of each document, from those of its words; reads what ``gather`` wrote in the same task."""
        known = common_ids
        for row in (batch.slice(i, 1) for batch in batches for i in range(batch.num_rows)):
            keys, sizes, codes, long, ids = (row.column(c).flatten() for c in ("keys", "sizes", "codes", "long", "ids"))
            if long.null_count < len(long):
                found = [x if word is None else ranks.encode_long(word) for word, x in zip(long.to_pylist(), ids.to_pylist())]
                ids = pa.array(found, common_ids.type)
            known = pa.concat_arrays([common_ids if row.column("restart")[0].as_py() else known, ids.cast(common_ids.type)])
            tokens = known.take(codes)
            starts = np.append(0, np.cumsum(sizes.to_numpy(zero_copy_only=False)))
            offsets = tokens.offsets.to_numpy()[starts]
            yield pa.RecordBatch.from_arrays([keys, pa.ListArray.from_arrays(offsets - offsets[0], tokens.flatten())], names=[key, "ids"])

    texts = docs.select(F.col(key).cast("long").alias("key"), split_words(F.col("text")).alias("words"))
    parts = tables.map_arrow(texts, gather, "restart boolean, keys array<long>, sizes array<int>, codes array<int>, words array<string>")
    short = F.transform("words", lambda word: F.when(F.octet_length(word) <= LONG, word).otherwise(""))
    long = F.transform("words", lambda word: F.when(F.octet_length(word) > LONG, word.cast("binary")))
    merged = parts.select("restart", "keys", "sizes", "codes", long.alias("long"), ranks.encode_words(as_characters(short)).alias("ids"))
    return tables.map_arrow(merged, place, f"{key} long, ids array<int>")


def encoding_digests(docs: DataFrame, rank_file: str) -> DataFrame:
    """Encode and decode every text: ``n_tokens`` and checksums of the token numbers and of the decoded bytes."""
    encoded = encode_documents(docs, rank_file)
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(Ranks.read(rank_file).decode(F.col("ids")), 256).alias("decoded_sha256"),
    )
