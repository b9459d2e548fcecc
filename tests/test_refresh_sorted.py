"""A refresh of sorted tables leaves them as a full rebuild would, sorted, and reports what it changed."""

from __future__ import annotations

from collections import Counter

import pyarrow.parquet as pq
import pytest

from biblioflat import catalog
from biblioflat.plans import layout
from biblioflat.plans.layout import apply_layout_plan, clustered, rewrite_sorted
from biblioflat.plans.refresh_sorted import refresh_sorted_tables
from biblioflat.sources.tables_io import finish_publishing, path_exists, rename


def rows_of(df) -> Counter:
    return Counter(map(repr, df.collect()))


def key_ranges(path, keys) -> list[tuple]:
    """Smallest and largest keys of each row group, in file order."""
    out = []
    for file in sorted(path.glob("part-*.parquet")):
        data = pq.ParquetFile(file)
        for group in range(data.num_row_groups):
            rows = data.read_row_group(group, columns=keys).to_pylist()
            values = [tuple((r[k] is None, r[k].encode() if isinstance(r[k], str) else r[k] or 0) for k in keys) for r in rows]
            assert values == sorted(values)
            out += [(values[0], values[-1])] if values else []
    return out


def test_equal_keys_share_a_file_unless_they_overfill_it(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(layout, "ROW_GROUPS_PER_FILE", 1)
    rows = spark.range(400).selectExpr("CASE WHEN id < 150 THEN 'm' ELSE format_string('k%02d', id % 40) END AS k", "id AS v")
    rewrite_sorted(spark, rows, str(tmp_path / "t.parquet"), ["k"], 50, str(tmp_path / "previous"))
    files = [set(pq.read_table(f, partitioning=None)["k"].to_pylist()) for f in sorted((tmp_path / "t.parquet").glob("part-*"))]
    owners = Counter(k for keys in files for k in keys)
    assert owners.pop("m") >= 3 and set(owners.values()) == {1}
    assert clustered(rows, ["k"], 50, 400).count() == 400


def test_different_keys_are_shuffled_only_once(spark, monkeypatch, capsys):
    """Neither a count by key nor a join with the keys that overfill a file comes before the rows are dealt to files."""
    monkeypatch.setattr(layout, "ROW_GROUPS_PER_FILE", 1)
    labels, real = [], layout.stored
    monkeypatch.setattr(layout, "stored", lambda df, label: labels.append(label) or real(df, label))
    rows = spark.range(4000).selectExpr("concat('k', id) AS k", "id AS v")
    found = clustered(rows, ["k"], 500, 4000)
    found.explain()
    plan = capsys.readouterr().out
    assert labels == [] and "Join" not in plan and plan.count("Exchange") == 1
    assert found.count() == 4000


@pytest.mark.parametrize("moved", [True, False])
def test_next_run_finds_a_table_after_a_stop_between_both_moves(spark, tmp_path, moved):
    target = str(tmp_path / "topics.parquet")
    spark.createDataFrame([("T1",)], "id string").write.parquet(target)
    spark.createDataFrame([("T2",)], "id string").write.parquet(f"{target}.staging-1")
    if moved:
        rename(spark, target, str(tmp_path / "_previous" / "topics.parquet"))
    finish_publishing(spark, target)
    assert spark.read.parquet(target).first().id == ("T2" if moved else "T1")


def test_layout_restores_such_a_table_first(spark, tmp_path):
    spark.createDataFrame([("T2", "T1")], "concept_id string, ancestor_id string").write.parquet(
        str(tmp_path / "concepts_ancestors.parquet.staging-1"))
    assert [tuple(r) for r in apply_layout_plan(spark, str(tmp_path)).collect()] == [("concepts_ancestors", "concept_id", 50_000, 1)]
    assert path_exists(spark, str(tmp_path / "concepts_ancestors.parquet"))
