"""Packed sequences hold every token once, without gaps, next to related documents."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from biblioflat.llm.encoding import tokenizer_path
from biblioflat.llm.packing import pack_documents

NAME = "word_bpe_49k.json"


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    topics = [["river", "boat", "fish", "water"], ["stone", "wall", "house", "brick"], ["piano", "violin", "song", "music"]]
    out = [(1000 + i, t) for i, t in enumerate(["", None, "x", "long " * 7000])]
    return out + [(i, " ".join(rng.choices(topics[i % 3], k=rng.randint(20, 60)))) for i in range(300)]


def test_every_token_once(spark, rows, monkeypatch):
    docs = spark.createDataFrame([(d, t, 5) for d, t in rows], "doc_id long, text string, length int").repartition(3)
    pieces = pack_documents(docs, tokenizer_path(NAME), 1, length=256).collect()
    plain, found, sequences = Tokenizer.from_file(tokenizer_path(NAME)), defaultdict(list), defaultdict(list)
    for p in pieces:
        assert p.length == len(p.ids) // 4 > 0
        found[p.doc_id].append(p)
        sequences[p.sequence_id].append(p)
    for doc, text in rows:
        own = sorted(found.pop(doc), key=lambda p: p.start)
        want = [*plain.encode(text or "", add_special_tokens=False).ids, 1]
        assert np.frombuffer(b"".join(p.ids for p in own), "<u4").tolist() == want
        assert [p.start for p in own] == np.cumsum([0, *(p.length for p in own)])[:-1].tolist()
        assert {p.doc_tokens for p in own} == {len(want)}
    assert not found
    for own in sequences.values():
        own.sort(key=lambda p: p.offset)
        assert [p.offset for p in own] == np.cumsum([0, *(p.length for p in own)])[:-1].tolist()
        size = sum(p.length for p in own)
        assert size <= 256 and size & (size - 1) == 0
    full = [{p.doc_id % 3 for p in own} for own in sequences.values() if len(own) > 2 and all(p.doc_id < 1000 for p in own)]
    assert sum(len(s) == 1 for s in full) > 0.7 * len(full)


def test_related_documents_of_distant_partitions_meet(spark):
    rng, plain = random.Random(5), Tokenizer.from_file(tokenizer_path(NAME))
    words = [w for w in sorted({"".join(filter(str.isalpha, t)) for t in plain.get_vocab()}) if w.isascii() and w.islower() and len(w) > 3 and w != "long"]
    single = [w for w in rng.sample(words, 5000) if len(plain.encode(f"{w} {w}", add_special_tokens=False).ids) == 2][:600]
    # Documents i and i + 60 share their words with no other one, fill a sequence and lie more than a million tokens apart.
    small = [(i, " ".join(rng.choices(single[i % 60 * 10:i % 60 * 10 + 10], k=31))) for i in range(120)]
    docs = spark.createDataFrame([*small[:60], (1000, " ".join(["long"] * (64 * 17_500 - 1))), *small[60:]], "doc_id long, text string").coalesce(1)
    sequences = defaultdict(set)
    for p in pack_documents(docs, tokenizer_path(NAME), 1, length=64).where("doc_id < 1000").select("doc_id", "sequence_id").collect():
        sequences[p.sequence_id].add(p.doc_id)
    assert sorted(map(sorted, sequences.values())) == [[i, i + 60] for i in range(60)]


def test_empty_table(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string"), tokenizer_path(NAME), 1).collect() == []
