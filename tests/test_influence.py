"""Influence of works against an iteration over the whole graph in plain Python."""

from __future__ import annotations

import pytest

from biblioflat.plans import influence as plan
from biblioflat.plans.flat_tables import flat_table
from biblioflat.plans.influence import DAMPING, TOLERANCE, influence, work_influence
from biblioflat.session import BucketedTables


def exact(ids, links, rounds=400) -> dict:
    cites = {i: set() for i in ids}
    for a, b in links:
        if a in ids and b in ids and a != b:
            cites[a].add(b)
    value = dict.fromkeys(ids, 1 / len(ids))
    for _ in range(rounds):
        idle = sum(v for i, v in value.items() if not cites[i])
        after = dict.fromkeys(ids, 0.15 / len(ids) + 0.85 * idle / len(ids))
        for i, cited in cites.items():
            for b in cited:
                after[b] += 0.85 * value[i] / len(cited)
        value = after
    return value


def agrees(got, want) -> bool:
    return {r.work_id for r in got} == want.keys() and all(abs(r.influence / want[r.work_id] - 1) < 1e-3 for r in got)


def test_snapshot_equals_plain_iteration(spark, odd_root):
    ids = {r.id for r in flat_table(spark, odd_root, "works").select("id").collect()}
    links = {tuple(r) for r in flat_table(spark, odd_root, "works_referenced_works").collect()}
    want = exact(ids, links, 100)
    got = work_influence(spark, odd_root).collect()
    assert agrees(got, want)
    assert sum(r.influence for r in got) == pytest.approx(1)


@pytest.mark.parametrize("links", [
    [("a", "b"), ("b", "a"), ("c", "a"), ("c", "a"), ("a", "a"), ("c", "missing")],  # a cycle converges slowest
    [("a", "b"), ("b", "c")], [("a", None)], []])
def test_small_graphs(spark, links):
    works = spark.createDataFrame([("a",), ("b",), ("c",), ("c",)], "id string")
    got = influence(works, spark.createDataFrame(links, "work_id string, referenced_work_id string")).collect()
    assert agrees(got, exact({"a", "b", "c"}, set(links)))
    assert spark.catalog.listTables() == []


def test_settled_works_pass_nothing_on(spark, monkeypatch):
    unsettled = []

    class Noted(BucketedTables):
        def store(self, df, label):
            table = super().store(df, label)
            if label == "influence":
                unsettled.append(table.where(f"abs(rest) > {TOLERANCE * (1 - DAMPING)}").count())
            return table

    monkeypatch.setattr(plan, "BucketedTables", Noted)
    works = spark.createDataFrame([(i,) for i in "abcde"], "id string")
    links = [("a", "b"), ("b", "a"), ("c", "a"), ("d", "a"), ("e", "b")]  # only a and b are cited
    got = influence(works, spark.createDataFrame(links, "work_id string, referenced_work_id string")).collect()
    assert agrees(got, exact(set("abcde"), set(links)))
    assert unsettled[0] == 5 and max(unsettled[2:]) <= 2 and unsettled[-1] == 0


def test_no_works(spark):
    empty = spark.createDataFrame([], "id string")
    assert influence(empty, spark.createDataFrame([], "work_id string, referenced_work_id string")).collect() == []
