"""Pairs of rows on the same work are counted in the task that makes them, and are never shuffled."""

from __future__ import annotations

from biblioflat import session
from biblioflat.plans.coauthors import author_pairs, institution_pairs
from biblioflat.plans.cocitation import cocited


def test_author_pairs_are_not_shuffled(spark, capsys):
    rows = spark.createDataFrame([("W1", "A1"), ("W1", "A2"), ("W2", "A2"), ("W2", "A1"), ("W2", "A3"), ("W3", None)], "work_id string, author_id string")
    found = author_pairs(rows)
    found.explain()
    assert "Exchange hashpartitioning(author_a" not in (plan := capsys.readouterr().out) and "Join" in plan
    assert plan.count("_a#") == plan.count("author_a#")  # ids aren't replaced by numbers that two more joins resolve
    assert {tuple(r) for r in found.collect()} == {("A1", "A2", 2), ("A1", "A3", 1), ("A2", "A3", 1)}


def test_institution_pairs_are_not_shuffled(spark, capsys):
    rows = spark.createDataFrame([("W1", "I1"), ("W1", "I2"), ("W2", "I2"), ("W2", "I1"), ("W2", None)], "work_id string, institution_id string")
    found = institution_pairs(rows)
    found.explain()
    plan = capsys.readouterr().out
    assert "Exchange hashpartitioning(institution_a" not in plan and plan.count("_a#") == plan.count("institution_a#")
    assert [tuple(r) for r in found.collect()] == [("I1", "I2", 2)]


def test_cocited_pairs_are_ranked_without_storing_them(spark, monkeypatch):
    labels, real = [], session.work_location
    monkeypatch.setattr(session, "work_location", lambda spark, label: labels.append(label) or real(spark, label))
    rows = spark.createDataFrame([("W1", "X"), ("W1", "Y"), ("W2", "Y"), ("W2", "X"), ("W2", "Z")], "work_id string, referenced_work_id string")
    assert {tuple(r) for r in cocited(rows, 1).collect()} == {("X", "Y", 2, 1), ("Y", "X", 2, 1), ("Z", "X", 1, 1)}
    assert "cocited" not in labels
