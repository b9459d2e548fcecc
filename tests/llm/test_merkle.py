"""Manifests equal trees that are hashed level by level, and proofs lead from each leaf to the root."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from biblioflat.llm import merkle
from biblioflat.llm.merkle import block_log, build_manifest, folded, place_in_log, siblings, siblings_digest

COLUMNS = ["id", "kind", "n", "text"]


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row) -> str:
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:4]])


def levels(nodes: list[str]) -> list[list[str]]:
    out = [nodes]
    while len(out[-1]) > 1:
        out.append([digest(*out[-1][i:i + 2]) for i in range(0, len(out[-1]), 2)])
    return out


def first(value):
    """Sort key: null first, text by its bytes."""
    return value is not None, value.encode() if isinstance(value, str) else value or 0


@pytest.mark.parametrize("leaves", range(1, 20))
def test_log_holds_every_node_at_its_place(leaves):
    nodes = levels([digest(str(i)) for i in range(leaves)])
    height = len(nodes) - 1
    log = block_log(nodes[0], height)
    places = {place_in_log(level, i, leaves): node for level, row in enumerate(nodes) for i, node in enumerate(row)}
    assert sorted(places) == list(range(len(log) // 32))  # no gap, no place taken twice
    assert all(log[32 * p:32 * p + 32].hex() == node for p, node in places.items())
    for i in range(leaves):
        for level, step in enumerate(siblings(log, i, leaves, height)):
            beside = (i >> level) ^ 1
            assert step.strip("<>-") == (nodes[level][beside] if beside < len(nodes[level]) else "")


@pytest.mark.parametrize("block_levels", [12, 2])
def test_manifest_equals_hashing_level_by_level(spark, monkeypatch, block_levels):
    monkeypatch.setattr(merkle, "BLOCK_LEVELS", block_levels)
    kinds = [None, "", "b", "é", "b", "b", "b", "b", "b", "long"]
    rows = [(i, kinds[i % 10], i * 3 if i % 4 else None, "ü" * (i % 5), i) for i in range(37)]
    rows += [(None, "b", 1, None, 0), (7, kinds[7], 21, "ü" * 2, 7), (8, "b", None, "z" * 20_000, 8)]  # null, repeated, long
    docs = spark.createDataFrame(rows, "id long, kind string, n int, text string, leaf int")
    got = build_manifest(docs, COLUMNS, "kind", "id").select(
        "id", "subroot", "root", siblings_digest(F.col("steps")).alias("proof"), folded(F.col("leaf"), F.col("steps")).alias("folded"),
        F.col("leaf")).collect()
    groups = {k: sorted((r for r in rows if r[1] == k), key=lambda r: (first(r[0]), leaf(r))) for k in sorted({r[1] for r in rows}, key=first)}
    trees = {k: levels([leaf(r) for r in members]) for k, members in groups.items()}
    top = levels([t[-1][0] for t in trees.values()])
    want = []
    for at, (kind, tree) in enumerate(trees.items()):
        for i, row in enumerate(groups[kind]):
            path = [level[j] for k, level in enumerate(tree[:-1]) if (j := (i >> k) ^ 1) < len(level)]
            path += [level[j] for k, level in enumerate(top[:-1]) if (j := (at >> k) ^ 1) < len(level)]
            want.append((row[0], tree[-1][0], top[-1][0], digest(*path), top[-1][0], leaf(row)))
    assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "id long, kind string, n int, text string")
    assert build_manifest(docs, COLUMNS, "kind", "id").collect() == []
