"""Piece ids equal those of the sentencepiece library on any text, and decode to what it decodes."""

from __future__ import annotations

import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from biblioflat.llm.sentence_pieces import encode_pieces, piece_encoder

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")

ODD = ["", " ", "   ", "▁", "a▁b ▁", "\n\n x\t", "x" * 5000, "-" * 999, "中文字" * 200, "<s> </s> <unk> <0x41>",
       "a\x00b", "é é", " a b", "\U0001f3f3️‍\U0001f308", "the cat " * 3000, "don't 12345 ..."]


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=MODEL)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(st.characters(exclude_categories=["Cs"])), max_size=4))
def test_any_text_equals_the_library(texts):
    found = piece_encoder(MODEL)
    assert found.encode_batch(texts) == found.library.encode(texts)


def test_documents_equal_the_library(spark, library):
    rows = [(i, t, "x") for i, t in enumerate(ODD)] + [(None, "null id", "x"), (3, ODD[3], "x"), (90, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    got = [(r.doc_id, r.ids, r.decoded) for r in encode_pieces(docs, MODEL).collect()]
    want = [(i, ids := library.encode(t or ""), library.decode(ids) if ids else "") for i, t, _ in rows]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    assert encode_pieces(docs.limit(0), MODEL).collect() == []


def test_memory_is_bounded_without_changing_ids(monkeypatch, library):
    monkeypatch.setattr("biblioflat.llm.sentence_pieces.REMEMBERED", 3)
    found = piece_encoder(MODEL)
    texts = [f"word{i} other{i % 7}, again" for i in range(50)]
    assert [found.encode_batch([t])[0] for t in texts] == library.encode(texts)
    assert len(found.joined) <= 3 or len(found.known) <= 6


def test_a_difference_from_the_library_fails(monkeypatch):
    found = piece_encoder(MODEL)
    monkeypatch.setattr(found, "_word", lambda word: (5,))
    with pytest.raises(ValueError, match="the library encodes"):
        found.encode_batch(["unseenwordforthistest"])
