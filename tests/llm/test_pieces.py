import numpy as np
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from deskmetrics.llm import pieces
from tests.llm.helpers import DOCUMENTS, by_id, documents, piece_model

ODD = ["a", "the", "ing", "tion", " ", "  ", "\n", "\t", "é", "①", "😀", "▁", "<s>", "<0x0A>", "\0", "running"]
TEXTS = st.lists(st.none() | st.lists(st.sampled_from(ODD), max_size=12).map("".join), min_size=1, max_size=6)


@pytest.fixture(scope="module")
def encoder():
    with open(piece_model(), "rb") as file:
        return pieces.Encoder(file.read())


@pytest.fixture(scope="module")
def unigram():
    """The same pieces with scores of a unigram model, falling with their rank."""
    with open(piece_model(), "rb") as file:
        encoder = pieces.Encoder(file.read())
    encoder.neighbours, encoder.scores = None, -np.log(100 - encoder.scores)
    encoder.unknown_score = encoder.scores.min() - pieces.UNKNOWN_PENALTY
    return encoder


def split(encoder, texts):
    tokens, counts = encoder.encode(texts)
    return [part.tolist() for part in np.split(tokens, np.cumsum(counts)[:-1])]


def best_score(encoder, text):
    """The greatest total score of any way to cut the text, found piece by piece."""
    scores = {encoder.names[i]: s for i, s in zip(encoder.ids, encoder.scores)}
    text = encoder.processor.normalize(text)
    best = [0.0]
    for end in range(1, len(text) + 1):
        options = [best[b] + scores[text[b:end]] for b in range(max(0, end - encoder.longest), end) if text[b:end] in scores]
        if text[end - 1 : end] not in scores:
            options.append(best[end - 1] + encoder.unknown_score)
        best.append(max(options))
    return best[-1]


def score(encoder, text, tokens):
    scores = dict(zip(encoder.ids.tolist(), encoder.scores))
    unknown = sum(c not in {encoder.names[i] for i in encoder.ids} for c in encoder.processor.normalize(text))
    return sum(scores.get(t, 0.0) for t in tokens) + unknown * encoder.unknown_score


@settings(max_examples=60, deadline=None)
@given(TEXTS)
def test_segmentation_has_the_best_total_score(unigram, texts):
    for text, tokens in zip(texts, split(unigram, texts)):
        if text:
            assert score(unigram, text, tokens) == pytest.approx(best_score(unigram, text))
        else:
            assert tokens == []


def test_same_as_the_library_on_a_unigram_model(unigram):
    pb = pytest.importorskip("sentencepiece.sentencepiece_model_pb2")
    model = pb.ModelProto()
    with open(piece_model(), "rb") as file:
        model.ParseFromString(file.read())
    model.trainer_spec.model_type = pb.TrainerSpec.UNIGRAM
    for i, s in zip(unigram.ids.tolist(), unigram.scores):
        model.pieces[i].score = s
    library = sentencepiece.SentencePieceProcessor(model_proto=model.SerializeToString())
    texts = ["The quick brown fox jumps over the lazy dog.", "internationalization", "naïve café 😀", "a\nb  c"]
    for text, tokens in zip(texts, split(unigram, texts)):
        lattice = library.nbest_encode(text, 2)[0]
        assert tokens == [t for t in lattice if t != library.bos_id()]


@settings(max_examples=150, deadline=None)
@given(st.lists(st.none() | st.text(max_size=30) | st.text("abehinorst ", max_size=40) | st.lists(st.sampled_from(ODD), max_size=12).map("".join), min_size=1, max_size=6))
def test_same_tokens_as_the_library(encoder, texts):
    assert split(encoder, texts) == encoder.processor.encode([text or "" for text in texts])


def test_same_tokens_as_the_library_on_whole_documents(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    with open(piece_model(), "rb") as file:
        library = sentencepiece.SentencePieceProcessor(model_proto=file.read())
    assert {r.doc_id: r.tokens for r in pieces.encode_documents(docs, piece_model()).collect()} == {i: library.encode(text) for i, text in texts.items()}


def test_forgotten_pairs_are_asked_again(encoder, monkeypatch):
    monkeypatch.setattr(pieces, "PAIR_BITS", 3)
    monkeypatch.setattr(encoder, "neighbours", pieces.Neighbours(encoder.processor, encoder.names))
    texts = ["invented wordlings unbelong hereafterly", "aaaaaaa bananananas"]
    assert split(encoder, texts) == encoder.processor.encode(texts)


def test_round_trip_through_tables(spark):
    texts = {1: "Round  trip\n\n with é, ① and 😀 ", 2: None, 3: "", 4: " lead", 5: "x" * 30_000, 6: "tail\n"}
    docs = documents(spark, texts).selectExpr("*", "1 as tokens")
    encoded = pieces.encode_documents(docs, piece_model())
    assert all(r.restored and r.n_tokens == len(r.tokens) for r in encoded.collect())
    decoded = by_id(pieces.decode_documents(encoded, piece_model()))
    assert {i: r.text for i, r in decoded.items()} == {i: text or "" for i, text in texts.items()}
    assert pieces.encode_documents(spark.createDataFrame([], DOCUMENTS), piece_model()).count() == 0
