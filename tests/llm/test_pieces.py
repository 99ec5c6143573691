"""Piece encoding against SentencePiece's own unigram encoder, and round trips."""

import hashlib
import tracemalloc

import numpy as np
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import sentencepiece_model_pb2 as formats

from shoplake.llm import pieces as p

TEXTS = ["Hello  world", " leading", "trailing  ", "naïve café ▁ marker", "日本語 テキスト", "a\n\tb\r\n", "x" * 300,
         "\x00 zero", "😀 emoji 👩‍👩‍👧", "", None, " ", "   ", "THE the ThE", "1234567890.55"]


@pytest.fixture(scope="module")
def table():
    return p.load_pieces(p.default_model_path())


@pytest.fixture(scope="module")
def unigram():
    """The same pieces in a unigram model with the log scores that the library derives."""
    model = formats.ModelProto()
    with open(p.default_model_path(), "rb") as file:
        model.ParseFromString(file.read())
    model.trainer_spec.model_type = formats.TrainerSpec.UNIGRAM
    normal = [x for x in model.pieces if x.type == x.NORMAL or x.type == x.USER_DEFINED]
    for piece, score in zip(normal, p.log_scores([x.score for x in normal])):
        piece.type, piece.score = piece.NORMAL, score
    return sentencepiece.SentencePieceProcessor(model_proto=model.SerializeToString())


def spelled(text, table):
    ids, counts = p.encode_texts([text], table)
    assert counts.tolist() == [len(ids)]
    return ids


def test_scores_equal_sentencepiece(table, unigram):
    for text in filter(None, TEXTS):
        if "▁" in text:
            continue
        ours, theirs = spelled(text, table), np.array(unigram.encode(text))
        assert len(ours) == len(theirs) or table.scores[ours].sum() == pytest.approx(table.scores[theirs].sum())
        known = ~np.isin(ours, table.byte_ids), ~np.isin(theirs, table.byte_ids)
        assert table.scores[ours[known[0]]].sum() == pytest.approx(table.scores[theirs[known[1]]].sum(), abs=1e-3)
        assert unigram.decode(ours.tolist()) == text


@settings(max_examples=150, deadline=None)
@given(st.lists(st.text(), max_size=4))
def test_round_trip(texts):
    table = p.load_pieces(p.default_model_path()) if not hasattr(test_round_trip, "t") else test_round_trip.t
    test_round_trip.t = table
    ids, counts = p.encode_texts(texts, table)
    parts = np.split(ids, np.cumsum(counts)[:-1]) if texts else []
    assert [p.decode_ids(x, table).decode() for x in parts] == texts


def test_documents(spark, table):
    rows = [(i, t, "other") for i, t in enumerate(TEXTS)] + [(None, "no id", "x"), (3, TEXTS[3], "again")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, token_ids string")
    encoded = p.encode_documents(documents, table).cache()
    assert sorted((r.doc_id or 0, r.decoded_sha256) for r in encoded.collect()) == sorted(
        (r[0] or 0, hashlib.sha256((r[1] or "").encode()).hexdigest()) for r in rows)
    assert all(r.n_tokens == len(r.token_ids) for r in encoded.collect())
    decoded = p.decode_documents(encoded, table)
    assert sorted((r.doc_id or 0, r.text) for r in decoded.collect()) == sorted((r[0] or 0, r[1] or "") for r in rows)
    assert p.encode_documents(documents.limit(0), table).count() == 0


def test_memory_stays_near_the_size_of_the_ids(table):
    texts = [" ".join(["\U00013000" * 16] * 40)] * 800
    tracemalloc.start()
    ids, counts = p.encode_texts(texts, table)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(ids) == counts.sum() > 2_000_000
    assert peak < 16 * len(ids)
