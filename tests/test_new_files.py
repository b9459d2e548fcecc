"""Reads and writes follow the size of what they handle: new files alone, files of bounded size, tasks of bounded rows."""

from __future__ import annotations

from biblioflat.plans import citations, layout
from biblioflat.sources.records import only_files


def test_listed_files_are_filtered_in_the_scan(spark, tmp_path, capsys):
    spark.range(20).selectExpr("id", "concat('f', id % 5) AS source_file").write.parquet(str(tmp_path / "records"))
    files = spark.createDataFrame([("f1",), ("f3",), (None,)], "path string")
    found = only_files(spark.read.parquet(str(tmp_path / "records")), files)
    found.explain()
    plan = capsys.readouterr().out
    assert "Join" not in plan and "In(source_file" in plan
    assert sorted(r.id % 5 for r in found.collect()) == [1] * 4 + [3] * 4
    assert only_files(found, files.limit(0)).count() == 0


def test_wide_rows_are_spread_over_more_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(layout, "FILE_BYTES", 10_000)
    rows = spark.range(100).selectExpr("format_string('k%03d', id) AS k", "repeat('x', 1000) AS text")
    assert layout.rewrite_sorted(spark, rows, str(tmp_path / "t.parquet"), ["k"], 50, str(tmp_path / "previous")) == 100
    assert len(list((tmp_path / "t.parquet").glob("part-*"))) >= 8


def test_tasks_of_a_hop_follow_the_edges(spark, monkeypatch):
    monkeypatch.setattr(citations, "EDGES_PER_TASK", 10)
    steps, real = [], citations._step
    monkeypatch.setattr(citations, "_step", lambda *args: steps.append(real(*args)) or steps[-1])
    edges = spark.range(95).selectExpr("concat('W', id) AS work_id", "concat('W', id + 1) AS referenced_work_id")
    assert {tuple(r) for r in citations.hops(edges, ["W5"], 2).collect()} == {("W4", 1), ("W6", 1), ("W3", 2), ("W7", 2), ("W5", 2)}
    assert steps[0].rdd.getNumPartitions() == 10
