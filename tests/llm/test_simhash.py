"""SimHash groups against a brute-force comparison of every pair."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash

from biblioflat.llm import simhash
from biblioflat.llm.components import connected_components


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(bits, reach=4):
    label = {k: k for k in bits}

    def root(x):
        while label[x] != x:
            x = label[x]
        return x

    ids = sorted(bits)
    for i, x in enumerate(ids):
        for y in ids[i + 1:]:
            if (bits[x] ^ bits[y]).bit_count() <= reach:
                a, b = sorted((root(x), root(y)))
                label[b] = a
    return {k: root(k) for k in ids}


@pytest.fixture
def texts():
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(400)]
    out = ["", None, " \t\n", "one", "One", "ONE two", "É accents Stay", "\x0bfour words only here\x0c"]
    for _ in range(40):
        words = rng.choices(vocabulary, k=rng.randint(30, 400))
        for _ in range(rng.randint(1, 8)):  # copies that differ in a few words
            copy = list(words)
            for _ in range(rng.randint(0, 2)):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            out.append(" ".join(copy))
    return out + [out[10]] * 30


def test_groups_equal_brute_force(spark, texts):
    docs = spark.createDataFrame([(7 * i % 1009, t, "x", 1) for i, t in enumerate(texts)],
                                 "doc_id long, text string, component_id string, fingerprint int").repartition(5)
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_document_groups(docs).collect()}
    bits = {7 * i % 1009: plain_fingerprint(t) for i, t in enumerate(texts)}
    roots = plain_components(bits)
    assert len(set(roots.values())) < len(texts) - 60
    assert got == {k: (f"{v:016x}", roots[k]) for k, v in bits.items()}


def test_every_pair_within_reach_is_linked(spark, monkeypatch):
    rng = np.random.default_rng(3)
    base = rng.integers(0, 1 << 63, 150, dtype=np.uint64)
    rows = {int(b): int(b) for b in base}
    for b in base:
        for distance in range(1, 8):
            x = int(b)
            for k in rng.choice(64, distance, replace=False):
                x ^= 1 << int(k)
            rows[x] = x
    bits = dict(enumerate(rows))
    classes = spark.createDataFrame([(int(np.uint64(v).view(np.int64)), k) for k, v in bits.items()], "fingerprint long, node long")
    want = plain_components(bits)
    for limit in (simhash.HOMES_PER_TASK, 2):  # 2: every anchor with three homes is dealt to a grid
        monkeypatch.setattr(simhash, "HOMES_PER_TASK", limit)
        got = {r.node: r.component for r in connected_components(simhash.links(classes)).collect()}
        assert {k: got.get(k, k) for k in bits} == want


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.near_document_groups(docs).collect() == []


def test_components_of_paths_and_loops(spark):
    edges = [(i, i + 1) for i in range(50)] + [(90, 80), (80, 85), (70, 70), (None, 3), (80, 90)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(51)} | {80: 80, 85: 80, 90: 80}
