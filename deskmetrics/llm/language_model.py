"""Document scores from a context mixing model, beside a word-frequency baseline.

The model reads texts in order and predicts them one binary decision at a time.
Several predictors each look up how often a decision came out as one after
their context, in tables indexed by hashes. A set of weights, chosen by how
well the longest contexts are known, mixes their predictions in the logistic
domain. The weights are learnt online while each task passes over its share of
the training texts, and a last table corrects mixed predictions that turn out
too high or too low. While learning, each decision is predicted before it is
counted, so the mixer learns to handle what is new.

Two such models work together. One predicts which word comes next, from the
words before it; the decisions are the bits of a code that is short for common
words. Words that are not among the common ones share one code, and the other
model spells them, letter by letter, from the letters before. It learns from
each distinct word once, and spells it once, however often texts hold it.
"""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskmetrics.llm import tables, words

COMMON = (1 << 14) - 1  # words with a code of their own; all others are spelled
COMMON_BYTES = 256  # longer words are always spelled
FREQUENT = 24  # words so common that the last of them tells the language
LETTERS = (1, 2, 3, 5, 4)  # bytes of context within the word
LEAST_SLOTS, MOST_SLOTS = 1 << 16, 1 << 21  # of a predictor's table, which holds a slot for each symbol learnt from within these bounds
CHUNK = 1 << 14  # slots that are summed together
NODE_STEP = 40503  # odd, so that the decisions of one context never share a slot
KNOWN = 6  # steps of how often a context was seen
GATES = KNOWN * KNOWN
LEVELS = 24  # steps of the correction table, from certain zero to certain one
STEP = 1 << 10  # symbols between two changes of the weights, few enough to stay in the processor's cache
RATE = 0.2
ODDS = 12  # steps of the tables for each unit of log odds
WORD_PART = 2000  # words spelled at a time
END = b""  # the token that ends a text
FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * FACTOR
    return x ^ (x >> np.uint64(29))


@dataclass(frozen=True)
class Code:
    """For each symbol the decisions that lead to it, fewer for frequent symbols (a Huffman code)."""

    path: np.ndarray  # twice the number of each decision plus its bit, for all symbols one after the other
    ends: np.ndarray

    @classmethod
    def of(cls, weights: Iterable[int]) -> Code:
        heap = [(int(weight), symbol) for symbol, weight in enumerate(weights)]
        size = len(heap)
        parent, side = np.zeros((2, 2 * size), dtype=np.int64)
        heapq.heapify(heap)
        for node in range(size, 2 * size - 1):
            (a, i), (b, j) = heapq.heappop(heap), heapq.heappop(heap)
            parent[i] = parent[j] = node
            side[j] = 1
            heapq.heappush(heap, (a + b, node))
        symbol = at = np.arange(size)
        steps = []
        while len(at := at[(below := at != 2 * size - 2)]):
            symbol = symbol[below]
            steps.append((symbol, parent[at] - size, side[at]))
            at = parent[at]
        symbol, nodes, bits = np.concatenate(steps, axis=1) if steps else np.zeros((3, 0), dtype=np.int64)
        order = np.argsort(symbol, kind="stable")
        return cls((2 * nodes + bits)[order].astype(np.int32), np.searchsorted(symbol[order], np.arange(size + 1)))

    def decisions(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The place in ``symbols``, node and bit of each decision."""
        start = self.ends[symbols]
        sizes = self.ends[symbols + 1] - start
        ends = np.cumsum(sizes)
        place = np.repeat(np.arange(len(symbols)), sizes)
        at = (start - ends + sizes).take(place) + np.arange(len(place))
        path = self.path.take(at)
        return place, path >> 1, path & 1


@dataclass(frozen=True)
class Sequence:
    """Symbols in order, a row of context hashes for each predictor, and the text or word each symbol belongs to."""

    symbols: np.ndarray
    contexts: np.ndarray
    owner: np.ndarray

    def steps(self, code: Code, slots: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Slots (a row for each predictor), bits and owners of the decisions, some symbols at a time."""
        starts = (self.contexts & np.uint64(slots - 1)).astype(np.int64)
        for i in range(0, len(self.symbols), STEP):
            place, node, bits = code.decisions(self.symbols[i : i + STEP])
            at = np.stack([row[i : i + STEP].take(place) for row in starts])
            at += node * np.int64(NODE_STEP)
            at &= slots - 1
            yield at, bits, self.owner[i : i + STEP].take(place)


@dataclass(frozen=True)
class Model:
    """The last two predictors, those of the longest contexts, choose the weights."""

    code: Code
    odds: np.ndarray  # log odds of a one in each slot, a row for each predictor
    known: np.ndarray  # how often the slots of the last two predictors were seen, in ``KNOWN`` steps
    weights: np.ndarray
    seen: np.ndarray  # correction: ones and all decisions by gate and level
    all: np.ndarray

    def scores(self, sequence: Sequence, owners: int) -> np.ndarray:
        """Log10 probability of the symbols of each owner."""
        total, weights = np.zeros(owners), self.weights.astype(np.float32)
        correct = ((self.seen + 0.5) / (self.all + 1)).astype(np.float32)
        trust = (self.all / (self.all + 50) / 2).astype(np.float32)
        for slots, bits, owner in sequence.steps(self.code, self.odds.shape[1]):
            x = np.stack([row.take(at) for row, at in zip(self.odds, slots)]) * np.float32(1 / ODDS)
            gate = _gate(self.known[0].take(slots[-2]), self.known[1].take(slots[-1]))
            z = _mix(weights, x, gate)
            p, cell = 1 / (1 + np.exp(-z)), gate * LEVELS + _level(z)
            p += trust.take(cell) * (correct.take(cell) - p)
            p = np.log(np.clip(np.abs(bits.astype(np.float32) - 1 + p), np.float32(1e-7), 1))
            first = owner[0] if len(owner) else 0
            sums = np.bincount(owner - first, weights=p)
            total[first : first + len(sums)] += sums
        return total / np.log(10)


def _mix(weights: np.ndarray, x: np.ndarray, gate: np.ndarray) -> np.ndarray:
    return np.clip(sum(own.take(gate) * odds for own, odds in zip(weights, x)), -16, 16)


def _level(z: np.ndarray) -> np.ndarray:
    return np.clip((z + 8) * (LEVELS / 16), 0, LEVELS - 1).astype(np.int64)


def _log_odds(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    return np.log((ones + np.float32(0.4)) / (zeros + np.float32(0.4)))


def _known(total: np.ndarray) -> np.ndarray:
    """The whole part of log2(total + 1), which is the exponent of that number, up to the last step."""
    return np.minimum(((total + np.float32(1)).view(np.int32) >> 23) - 127, KNOWN - 1).astype(np.uint8)


def _gate(longest: np.ndarray, last: np.ndarray) -> np.ndarray:
    return longest * np.int64(KNOWN) + last


def train(rows: DataFrame, read: Callable[[Iterable[pa.RecordBatch]], Iterator[Sequence]], code: Code, predictors: int, symbols: int) -> Model:
    """A model of the sequences that ``read`` finds in ``rows``, about ``symbols`` long in all.

    Each task predicts its share from what it has counted so far, corrects its
    weights, and counts on. Counts are then added up, and weights averaged.
    Tasks send sums of bounded size.
    """
    spark = rows.sparkSession
    slots = min(MOST_SLOTS, max(LEAST_SLOTS, 1 << symbols.bit_length()))
    cells = GATES * LEVELS

    def learn(batches):
        counts = np.zeros((predictors, slots, 2), np.uint32)
        both = counts.view(np.uint64)[:, :, 0]  # zeros and ones of a slot, read and written at once
        weights, seen, sums = np.full((predictors, GATES), 1.2 / predictors, np.float32), 0, np.zeros((2, cells))
        for sequence in read(batches):
            for at, bits, _ in sequence.steps(code, slots):
                found = np.stack([row.take(i) for row, i in zip(both, at)]).view(np.uint32).reshape(predictors, -1, 2).astype(np.float32)
                x, gate = _log_odds(found[:, :, 0], found[:, :, 1]), _gate(*_known(found[-2:, :, 0] + found[-2:, :, 1]))
                z = _mix(weights, x, gate)
                cell = gate * LEVELS + _level(z)
                sums += [np.bincount(cell, weights=bits, minlength=cells), np.bincount(cell, minlength=cells)]
                error, mass = bits - 1 / (1 + np.exp(-z)), np.bincount(gate, minlength=GATES) + 100
                one = np.where(bits == 1, np.uint64(1 << 32), np.uint64(1))
                for k in range(predictors):
                    weights[k] += RATE * np.bincount(gate, weights=error * x[k], minlength=GATES) / mass
                    np.add.at(both[k], at[k], one)
                seen += len(bits)
        if seen:
            learnt = np.concatenate([[seen], seen * weights.ravel(), sums.ravel()])
            yield pa.RecordBatch.from_arrays([pa.array([-1]), pa.array([learnt.tobytes()])], names=["chunk", "sums"])
        for i, part in enumerate(counts.reshape(-1, 2 * CHUNK)):
            if part.any():  # bytes of equal weight side by side, as most counts are small and then pack well
                yield pa.RecordBatch.from_arrays([pa.array([i]), pa.array([part.view(np.uint8).reshape(-1, 4).T.tobytes()])], names=["chunk", "sums"])

    def add(batches):
        for group in tables.grouped(batches, "chunk"):
            chunk, parts = group.column("chunk")[0].as_py(), [np.frombuffer(x.as_buffer(), np.uint8) for x in group.column("sums")]
            if chunk < 0:
                found = sum(x.view(float) for x in parts), np.zeros(0)
            else:
                zeros, ones = sum(np.ascontiguousarray(x.reshape(4, -1).T).view(np.uint32).astype(np.int64) for x in parts).reshape(-1, 2).T.astype(np.float32)
                found = np.clip(np.rint(ODDS * _log_odds(zeros, ones)), -127, 127).astype(np.int8), _known(zeros + ones)
            yield pa.RecordBatch.from_arrays([pa.array([chunk]), *[pa.array([x.tobytes()]) for x in found]], names=["chunk", "first", "second"])

    tasks = max(12, int(spark.conf.get("spark.sql.shuffle.partitions")) // 8)
    partial = tables.map_arrow(rows.coalesce(tasks), learn, "chunk long, sums binary")
    found = tables.map_arrow(partial.repartition("chunk").sortWithinPartitions("chunk"), add, "chunk long, first binary, second binary").toArrow()  # a row for each chunk of the tables
    odds, known = np.zeros((predictors * slots // CHUNK, CHUNK), np.int8), np.zeros((predictors * slots // CHUNK, CHUNK), np.uint8)
    learnt = np.concatenate([[1], np.full(predictors * GATES, 1.2 / predictors), np.zeros(2 * cells)])
    for chunk, first, second in zip(found["chunk"].to_pylist(), found["first"], found["second"]):
        if chunk < 0:
            learnt = np.frombuffer(first.as_py())
        else:
            odds[chunk], known[chunk] = np.frombuffer(first.as_py(), np.int8), np.frombuffer(second.as_py(), np.uint8)
    weights, seen, every = np.split(learnt[1:], [predictors * GATES, predictors * GATES + cells])
    return Model(code, odds.reshape(predictors, slots), known.reshape(predictors, slots)[-2:], weights.reshape(predictors, GATES) / learnt[0], seen, every)


def held_out(doc_ids: list[int | None]) -> np.ndarray:
    """A fifth of the documents, by the checksum of their number; these are not learnt from."""
    return np.array([i is not None and zlib.crc32(str(i).encode()) % 5 == 1 for i in doc_ids], dtype=bool)


def _tokens(part: pa.RecordBatch) -> words.Tokens:
    """The words of each text in lower case and in order, with an end behind each text."""
    found = words.words(words.lower_ascii(part.column("text")))
    row = np.concatenate([found.row, np.arange(part.num_rows)])
    order = np.argsort(row, kind="stable")
    codes = np.concatenate([found.codes, np.full(part.num_rows, len(found.values))])
    return words.Tokens(codes[order], row[order], pa.concat_arrays([found.values.cast(pa.binary()), pa.array([END], pa.binary())]))


def text_sequence(tokens: words.Tokens, common: pa.Array) -> Sequence:
    """Words by their place in ``common``, or behind its end for all others.

    Their contexts are none, the last very common word, the two words before,
    and the word before.
    """
    place = pc.fill_null(pc.index_in(tokens.values, common), len(common)).to_numpy(zero_copy_only=False).astype(np.int64)
    symbols, end = place[tokens.codes], tokens.codes == len(tokens.values) - 1
    hashes = np.fromiter((xxhash.xxh64_intdigest(word) for word in tokens.values.to_pylist()), dtype=np.uint64, count=len(tokens.values))
    start = hashes[-1:]
    before = np.concatenate([start, hashes[tokens.codes[:-1]]])[: len(symbols)]
    second = np.where(np.concatenate([[True], end[:-1]])[: len(symbols)], start, np.concatenate([start, before[:-1]]))
    marks = np.maximum.accumulate(np.where((symbols < FREQUENT) | end, np.arange(1, len(symbols) + 1), 0))
    frequent = np.concatenate([start, hashes[tokens.codes]])[np.concatenate([[0], marks[:-1]])[: len(symbols)]]
    one = np.uint64(1)
    return Sequence(symbols, np.stack([np.zeros_like(before), _mixed(frequent + one), _mixed(_mixed(before) + second), _mixed(before)]), tokens.row)


def spelling_sequence(found: list[bytes]) -> Sequence:
    """The bytes of words, each with an end; the contexts are up to five bytes before, within the word."""
    spelled = [word + b" " if word else b"\n" for word in found]
    data = np.frombuffer(b"".join(spelled), dtype=np.uint8)
    sizes = np.array([len(x) for x in spelled], dtype=np.int64)
    place = np.arange(len(data)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    context, by_length = np.ones(len(data), dtype=np.uint64), {}
    for i in range(1, max(LETTERS) + 1):
        before = np.concatenate([np.zeros(i, np.uint8), data[:-i]])[: len(data)].astype(np.uint64)
        context = context * FACTOR + np.where(place >= i, before + np.uint64(1), np.uint64(0))
        by_length[i] = _mixed(_mixed(context))
    return Sequence(data.astype(np.int64), np.stack([by_length[i] for i in LETTERS]), np.repeat(np.arange(len(found)), sizes))


def score_documents(docs: DataFrame) -> DataFrame:
    """Scores of all rows of ``docs``, from what the training documents among them teach.

    Gives ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens that
    training documents hold), ``train_tokens``, ``base_score`` (by smoothed
    word frequency), ``score`` (by the model), both log10 probabilities, and
    ``bits_per_byte`` of the model. Null texts count as empty and have the end
    token alone. Rows that share a ``doc_id`` are scored as one document; those
    without one are learnt from and scored together.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    spark = docs.sparkSession

    def vocabulary(batches):
        for part in words.slices(batches):
            tokens = _tokens(part)
            train = ~held_out(part.column("doc_id").to_pylist())[tokens.row]
            yield pa.RecordBatch.from_arrays([tokens.values, pa.array(np.bincount(tokens.codes[train], minlength=len(tokens.values)))], names=["word", "n"])

    counted = tables.saved(tables.map_arrow(docs, vocabulary, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n")), "vocabulary")
    known = counted.where("n > 0").agg(F.coalesce(F.sum("n"), F.lit(0)).alias("tokens"), F.count("*").alias("words"), F.count_if(F.col("n") == 1).alias("once"), F.count_if(F.col("n") == 2).alias("twice")).first()
    all_tokens, distinct = known["tokens"], known["words"]
    top = counted.where((F.col("n") > 1) & (F.octet_length("word") <= COMMON_BYTES)).orderBy(F.desc("n"), "word").limit(COMMON).toArrow()
    common, common_n = top["word"].combine_chunks().cast(pa.binary()), top["n"].to_numpy()
    rare_tokens = all_tokens - int(common_n.sum())
    # Each spelled word gives this part of one occurrence to words not seen yet (absolute discounting).
    discount = (known["once"] + 1) / (known["once"] + 2 * known["twice"] + 2)
    new = (discount * (distinct - len(common)) + 1e-6) / (rare_tokens + 1e-6)
    letters = np.bincount(np.frombuffer(b" ".join([*common.to_pylist(), b"\n"]), dtype=np.uint8), minlength=256) + 1
    shared = spark.sparkContext.broadcast(common)

    def training_texts(batches):
        for part in words.slices(batches):
            part = part.filter(pa.array(~held_out(part.column("doc_id").to_pylist())))
            if part.num_rows:
                yield text_sequence(_tokens(part), shared.value)

    def training_words(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, WORD_PART):
                yield spelling_sequence(batch.column("word").slice(start, WORD_PART).to_pylist())

    next_word = spark.sparkContext.broadcast(train(docs, training_texts, Code.of([*common_n, rare_tokens + 1]), 4, all_tokens))
    speller = spark.sparkContext.broadcast(train(counted.where("n > 0").select("word"), training_words, Code.of(letters), len(LETTERS), 8 * distinct))

    def base(n: np.ndarray) -> np.ndarray:
        return np.log10((n + 0.5) / (all_tokens + 0.5 * (distinct + 1)))

    def spelling(batches):
        """What each spelled word adds to the values of its documents."""
        for batch in batches:
            for start in range(0, batch.num_rows, WORD_PART):
                part = batch.slice(start, WORD_PART)
                part = part.filter(pc.is_null(pc.index_in(part.column("word"), shared.value)))
                n = part.column("n").to_numpy()
                spelled = speller.value.scores(spelling_sequence(part.column("word").to_pylist()), len(n))
                with np.errstate(divide="ignore"):  # a word never counted has its spelling alone
                    score = np.logaddexp2((spelled + np.log10(new)) / np.log10(2), np.log2(np.maximum(0, n - discount) / max(1, rare_tokens))) * np.log10(2)
                yield pa.RecordBatch.from_arrays([part.column("word"), pa.array((n > 0).astype(float)), pa.array(base(n)), pa.array(score)], names=["word", *names])

    def reading(batches):
        """What the common words, and the places of all others, add to each text."""
        n = np.append(common_n, 0)
        for part in words.slices(batches):
            tokens = _tokens(part)
            sequence = text_sequence(tokens, shared.value)
            coded = sequence.symbols < len(common_n)
            sums = [np.bincount(tokens.row, weights=x, minlength=part.num_rows) for x in (np.ones(len(coded)), coded, np.where(coded, base(n)[sequence.symbols], 0))]
            sums.insert(1, words.lengths(part.column("text")) + 1)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), *map(pa.array, sums), pa.array(next_word.value.scores(sequence, part.num_rows))], names=["doc_id", "n", "bytes", *names])

    def rare_places(batches):
        """For each spelled word, the documents it stands in and how often."""
        for part in words.slices(batches):
            tokens = _tokens(part)
            rare = pc.is_null(pc.index_in(tokens.values, shared.value)).to_numpy(zero_copy_only=False)[tokens.codes]
            found, times = np.unique(tokens.codes[rare] * part.num_rows + tokens.row[rare], return_counts=True)
            code, row = np.divmod(found, part.num_rows)
            yield pa.RecordBatch.from_arrays([tokens.values.take(pa.array(code)), part.column("doc_id").take(pa.array(row)), pa.array(times)], names=["word", "doc_id", "times"])

    names = ["known", "base", "score"]
    doubles = ", ".join(f"{c} double" for c in names)
    spelled = tables.saved(tables.map_arrow(counted, spelling, f"word binary, {doubles}"), "spelling")
    found = tables.map_arrow(docs, rare_places, "word binary, doc_id long, times long").join(spelled.hint("shuffle_hash"), "word")  # each word once, so no key outgrows a task
    sums = found.select("doc_id", F.lit(0.0).alias("n"), F.lit(0).cast("long").alias("bytes"), *[(F.col(c) * F.col("times")).alias(c) for c in names])
    sums = tables.map_arrow(docs, reading, f"doc_id long, n double, bytes long, {doubles}").unionByName(sums)
    return sums.groupBy("doc_id").agg(*[F.sum(c).alias(c) for c in ("n", "bytes", *names)]).select(
        "doc_id",
        F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(5)) == 1, F.lit(False)).alias("held_out"),
        F.col("n").cast("long").alias("n_tokens"),
        F.col("known").cast("long").alias("n_known"),
        F.lit(all_tokens).cast("long").alias("train_tokens"),
        F.col("base").alias("base_score"),
        "score",
        (-F.col("score") / float(np.log10(2)) / F.col("bytes")).alias("bits_per_byte"),
    )
