"""Hard negatives equal those found by comparing every anchor with every row."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from biblioflat.llm import hard_negatives
from biblioflat.llm.hard_negatives import mine_hard_negatives

SCHEMA = "id long, vec array<float>, label int, parts string"


def compared(rows) -> set[tuple]:
    """All results, by plain comparison; of rows with one id, the smallest label and vector counts."""
    usable = {}
    for i, vector, label, _ in rows:
        if None not in (i, vector, label) and all(x is not None and math.isfinite(x) for x in vector):
            row = (label, [math.floor(256 * x) for x in vector])
            usable[i] = min(usable.get(i, row), row)
    found = set()
    for anchor in (i for i in usable if i % 10 == 0):
        label, vector = usable[anchor]
        ranked = sorted((-sum(a * b for a, b in zip(vector, v)), i) for i, (_, v) in usable.items() if i != anchor)
        for score, positive in [(-s, i) for s, i in ranked if usable[i][0] == label][:5]:
            inside = [(i, -s) for s, i in ranked if usable[i][0] != label and 50 * score <= -100 * s <= 95 * score]
            found |= {(anchor, positive, rank, i, score, s) for rank, (i, s) in enumerate(inside[:3], 1)}
    return found


def mined(spark, rows) -> list[tuple]:
    table = spark.createDataFrame(rows, SCHEMA)
    return [tuple(r) for r in mine_hard_negatives(table, F.col("id") % 10 == 0, "id", "vec", "label").collect()]


@pytest.mark.parametrize("tree_rows, page_rows, anchors", [(8192, 256, 4096), (60, 8, 7)])
def test_equals_comparing_all_rows(spark, monkeypatch, tree_rows, page_rows, anchors):
    monkeypatch.setattr(hard_negatives, "TREE_ROWS", tree_rows)
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", anchors)
    monkeypatch.setattr(hard_negatives.tiles, "__defaults__", (page_rows,))
    make = random.Random(5)
    around = [[make.gauss(0, 1) for _ in range(6)] for _ in range(4)]
    rows = [(i, [float(f"{x + make.gauss(0, .4):.1f}") for x in around[i % 4]], i % 4, "x") for i in range(300)]
    rows += [(1000 + i, rows[8][1], i % 3, None) for i in range(40)]  # one vector many times: ties
    rows += [rows[3], (3, rows[3][1], 0, None), (2000, None, 1, None), (2010, [1.0] * 6, None, None), (None, [1.0] * 6, 1, None),
             (2020, [1.0, None, 1.0, 1.0, 1.0, 1.0], 1, None), (2030, [math.nan] * 6, 1, None), (2040, [math.inf] * 6, 1, None)]
    got = mined(spark, rows)
    assert len(got) == len(set(got)) > 100
    assert set(got) == compared(rows)


def test_large_components_stay_exact(spark):
    rows = [(i, [3e12 + i * 1e6, float(i)], i % 2, None) for i in range(12)]
    rows = [(i, [float(x) for x in spark.createDataFrame([(v,)], "v array<float>").first()[0]], k, n) for i, v, k, n in rows]
    assert all(-2 ** 63 <= score < 2 ** 63 for row in mined(spark, rows) for score in row[4:])


def test_without_anchors_or_rows(spark):
    assert mined(spark, []) == []
    assert mined(spark, [(1, [1.0], 0, None), (2, [1.0], 1, None)]) == []
    assert mined(spark, [(10, [1.0], 0, None)]) == []
