"""SentencePiece encoding by best paths through each word, and decoding.

With a unigram model, a text is cut into the pieces whose scores add up to the
most, and ties go to the longer last piece. Characters without a piece become
byte tokens.

A model trained by merges scores its pieces by rank only, and its tokens are
those that repeated merging leaves. Merging leaves a row of pieces exactly if
it leaves every two neighbours of the row apart. So the best path may only
step between such neighbours, and just one path does. Which pieces stay apart
is asked of the library once for each pair and remembered.

A task looks at a few megabytes of text at a time. Equal words are encoded
once, and words of equal length advance together, character by character, in
numpy: hashes of all substrings that end at the current character are looked
up among the sorted hashes of the pieces.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskmetrics.llm import tables, words

MARK = "▁"  # stands for a space inside pieces
UNKNOWN_PENALTY = 10.0  # how far an unknown character scores below the worst piece
MULTIPLIER = 0x9E3779B97F4A7C15 | 1
PAIR_BITS = 21
APART = "\ue000"  # a private character, which is in no piece, so nothing merges with it
FILTER_BITS = 22
INVERSE = pow(MULTIPLIER, -1, 1 << 64)


def _scrambled(points: np.ndarray) -> np.ndarray:
    """A well-spread 64-bit number for each code point."""
    x = points.astype(np.uint64) + np.uint64(1)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


class Hashes:
    """Hashes of all substrings of a sequence of code points, each in constant time."""

    def __init__(self, points: np.ndarray):
        self.sums = np.zeros(len(points) + 1, dtype=np.uint64)
        np.cumsum(_scrambled(points) * _powers(MULTIPLIER, len(points)), out=self.sums[1:])
        self.shift = _powers(INVERSE, len(points) + 1)

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return (self.sums[end] - self.sums[start]) * self.shift[start]


def _points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)


class Neighbours:
    """Tells which pieces merging leaves side by side. Remembers a bounded number of answers."""

    def __init__(self, processor: sentencepiece.SentencePieceProcessor, names: list[str]):
        self.processor, self.names = processor, ["", *names]
        self.skipped = len(processor.encode(APART))
        self.pairs = np.full(1 << PAIR_BITS, -1)
        self.answers = np.zeros(1 << PAIR_BITS, dtype=bool)

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether each left piece can come before the right one; a negative number stands for no piece."""
        pair = np.maximum(left + 1, 0) * len(self.names) + right
        slot = (pair.astype(np.uint64) * np.uint64(MULTIPLIER)) >> np.uint64(64 - PAIR_BITS)
        answers, new = self.answers[slot], self.pairs[slot] != pair
        if new.any():
            asked, first, which = np.unique(pair[new], return_index=True, return_inverse=True)
            sides = list(zip(*(x.tolist() for x in np.divmod(asked, len(self.names)))))
            found = self.processor.encode([APART + self.names[a] + self.names[b + 1] for a, b in sides], num_threads=1)
            apart = np.array([tokens[self.skipped :] == ([a - 1, b] if a else [b]) for tokens, (a, b) in zip(found, sides)])
            answers[new] = apart[which]
            slot = slot[new][first]
            self.pairs[slot], self.answers[slot] = asked, apart
        return answers


class Encoder:
    def __init__(self, model: bytes):
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        p, size = self.processor, self.processor.get_piece_size()
        self.names = [p.id_to_piece(i) for i in range(size)]
        usable = [i for i in range(size) if not (p.is_byte(i) or p.is_control(i) or p.is_unknown(i) or p.is_unused(i))]
        texts = [self.names[i] for i in usable]
        self.longest = max(map(len, texts))
        ends = np.cumsum([0, *map(len, texts)])
        keys = Hashes(_points("".join(texts)))(ends[:-1], ends[1:])
        order = np.argsort(keys)
        self.keys, self.ids = keys[order], np.array(usable, dtype=np.int64)[order]
        if (self.keys[1:] == self.keys[:-1]).any():
            raise ValueError("two pieces of the model share a hash")
        self.scores = np.array([p.get_score(int(i)) for i in self.ids])
        by_rank = (self.scores <= 0).all() and (self.scores == np.round(self.scores)).all()
        self.neighbours = Neighbours(p, self.names) if by_rank else None
        self.possible = np.zeros(1 << FILTER_BITS, dtype=bool)
        self.possible[self.keys >> np.uint64(64 - FILTER_BITS)] = True
        self.unknown_score = self.scores.min() - UNKNOWN_PENALTY
        self.byte_ids = np.full(256, p.unk_id(), dtype=np.int64)
        for i in range(size):
            if p.is_byte(i):
                self.byte_ids[int(self.names[i][3:-1], 16)] = i
        # Where no piece reaches across, words can be encoded one by one.
        self.by_word = not any(MARK in text.lstrip(MARK) or "\n" in text for text in texts)
        self.piece_bytes = pa.array([bytes([int(n[3:-1], 16)]) if p.is_byte(i) else b"" if p.is_control(i) else n.replace(MARK, " ").encode() for i, n in enumerate(self.names)], pa.binary())

    def look_up(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token number and score of the piece with each hash; -1 and minus infinity where there is none."""
        ids, scores = np.full(hashes.shape, -1), np.full(hashes.shape, -np.inf)
        maybe = np.nonzero(self.possible[hashes >> np.uint64(64 - FILTER_BITS)])
        wanted = hashes[maybe]
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        found = self.keys[at] == wanted
        ids[maybe] = np.where(found, self.ids[at], -1)
        scores[maybe] = np.where(found, self.scores[at], -np.inf)
        return ids, scores

    def best_paths(self, hashes: Hashes, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Token numbers of words of one length, one word after the other, and how many each has.

        A character without a piece gives ``-1 - position``.
        """
        n = len(starts)
        score = np.zeros((n, length + 1))
        back = np.zeros((n, length + 1), dtype=np.int64)
        token = np.zeros((n, length + 1), dtype=np.int64)
        every = np.arange(n)
        for end in range(1, length + 1):
            begin = np.arange(max(0, end - self.longest), end)  # the longest piece first, so that it wins ties
            ids, scores = self.look_up(hashes(starts[:, None] + begin, (starts + end)[:, None]))
            alone = ids[:, -1] < 0
            scores[alone, -1] = self.unknown_score
            ids[alone, -1] = -1 - (starts[alone] + end - 1)
            if self.neighbours:
                word, option = np.nonzero(ids >= 0)
                apart = self.neighbours(np.where(begin[option] > 0, token[word, begin[option]], -1), ids[word, option])
                scores[word, option] = np.where(apart, 0.0, -np.inf)
            total = score[:, begin] + scores
            best = total.argmax(axis=1)
            score[:, end], back[:, end], token[:, end] = total[every, best], begin[best], ids[every, best]
        steps, at = [], np.full(n, length)
        while (live := at > 0).any():
            steps.append(np.where(live, token[every, at], np.iinfo(np.int64).min))
            at = np.where(live, back[every, at], 0)
        path = np.stack(steps[::-1], axis=1)
        used = path != np.iinfo(np.int64).min
        return path[used], used.sum(axis=1)

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Token numbers of all texts, one text after the other, and how many each text has."""
        ready = [self.processor.normalize(text) if text else "" for text in texts]
        sizes = np.array([len(text) for text in ready], dtype=np.int64)
        points = _points("".join(ready))
        if not len(points):
            return np.zeros(0, dtype=np.int32), np.zeros(len(texts), dtype=np.int64)
        first = np.zeros(len(points), dtype=bool)
        first[(np.cumsum(sizes) - sizes)[sizes > 0]] = True
        if self.by_word:
            mark, feed = points == ord(MARK), points == ord("\n")
            first |= feed
            first[1:] |= feed[:-1] | (mark[1:] & ~mark[:-1])
        starts = np.flatnonzero(first)
        length = np.diff(np.append(starts, len(points)))
        hashes = Hashes(points)
        _, one, which = np.unique(hashes(starts, starts + length), return_index=True, return_inverse=True)

        tokens, counts = [], np.zeros(len(one), dtype=np.int64)
        order = np.argsort(length[one], kind="stable")
        for group in np.split(order, np.flatnonzero(np.diff(length[one][order])) + 1):
            path, n = self.best_paths(hashes, starts[one[group]], int(length[one[group[0]]]))
            tokens.append(path)
            counts[group] = n
        flat, counts_in_order = self._with_bytes(np.concatenate(tokens), counts[order], points)
        counts[order] = counts_in_order
        offset = np.zeros(len(one), dtype=np.int64)
        offset[order] = np.cumsum(counts_in_order) - counts_in_order

        n = counts[which]
        begin = np.cumsum(n) - n
        out = flat[np.arange(n.sum()) + np.repeat(offset[which] - begin, n)].astype(np.int32)
        text_of_word = np.searchsorted(np.cumsum(sizes), starts, "right")
        return out, np.bincount(text_of_word, weights=n, minlength=len(texts)).astype(np.int64)

    def _with_bytes(self, tokens: np.ndarray, counts: np.ndarray, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Put the byte tokens of its UTF-8 form in place of each character without a piece."""
        unknown = np.flatnonzero(tokens < 0)
        if not len(unknown):
            return tokens, counts
        forms = [chr(p).encode("utf-8", "replace") for p in points[-1 - tokens[unknown]]]
        width = np.ones(len(tokens), dtype=np.int64)
        width[unknown] = [len(form) for form in forms]
        word = np.repeat(np.arange(len(counts)), counts)
        out = np.repeat(tokens, width)
        out[out < 0] = self.byte_ids[np.frombuffer(b"".join(forms), dtype=np.uint8)]
        return out, np.bincount(word, weights=width, minlength=len(counts)).astype(np.int64)

    def decode(self, tokens: pa.Array) -> list[str]:
        """Texts of lists of token numbers; broken byte sequences give replacement characters."""
        pieces = pa.ListArray.from_arrays(_offsets(tokens), self.piece_bytes.take(tokens.flatten()))
        texts = [(x or b"").decode("utf-8", "replace") for x in pc.binary_join(pieces, b"").to_pylist()]
        return [text[1:] if text.startswith(" ") else text for text in texts]


def _offsets(lists: pa.Array) -> pa.Array:
    sizes = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
    return pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32))


def _read(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def encode_documents(docs: DataFrame, model_path: str) -> DataFrame:
    """``doc_id``, ``tokens``, ``n_tokens`` and ``restored`` for each row of ``docs``.

    ``restored`` says whether decoding the tokens gives the text back. It does
    for every text that the model's own normalization leaves alone; the space
    mark itself, written in a text, comes back as a space. Null and empty
    texts have no tokens. Repeated rows are encoded one by one; other columns
    are not read.
    """
    model = _read(model_path)

    def encode(batches):
        encoder = Encoder(model)
        for batch in words.slices(batches):
            texts = batch.column("text").to_pylist()
            tokens, counts = encoder.encode(texts)
            lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)), pa.array(tokens))
            restored = [text == (given or "") for text, given in zip(encoder.decode(lists), texts)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), lists, pa.array(counts), pa.array(restored, pa.bool_())],
                names=["doc_id", "tokens", "n_tokens", "restored"],
            )

    return tables.map_arrow(
        docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), encode, "doc_id long, tokens array<int>, n_tokens long, restored boolean"
    )


def decode_documents(encoded: DataFrame, model_path: str) -> DataFrame:
    """``doc_id`` and ``text`` for each row of ``doc_id`` and ``tokens``; null tokens give an empty text."""
    model = _read(model_path)

    def decode(batches):
        encoder = Encoder(model)
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(encoder.decode(batch.column("tokens")), pa.string())], names=["doc_id", "text"])

    return tables.map_arrow(encoded.select(F.col("doc_id").cast("long"), F.col("tokens").cast("array<int>")), decode, "doc_id long, text string")
