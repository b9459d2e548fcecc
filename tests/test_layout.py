"""Clustered layout: every table keeps its rows, its files and row groups hold
ascending, disjoint key ranges, and row groups respect the row cap."""

from __future__ import annotations

import glob
import os
import tempfile

import pyarrow.parquet as pq
import pytest

from biblioflat import catalog
from biblioflat.plans.flatten import flatten_snapshot
from biblioflat.plans.layout import apply_layout_plan, sort_table
from biblioflat.sources.tables_io import read_table, table_path
from tests.compare import normalised


def _key(values):
    # Ascending text order with nulls last.
    return tuple((v is None, b"" if v is None else v.encode("utf-8") if isinstance(v, str) else v)
                 for v in values)


def _written_keys(path, keys):
    out, groups = [], []
    for f in sorted(glob.glob(os.path.join(path, "part-*.parquet"))):
        pf = pq.ParquetFile(f)
        for i in range(pf.num_row_groups):
            t = pf.read_row_group(i, columns=list(keys))
            groups.append(t.num_rows)
            out.extend(zip(*[t.column(k).to_pylist() for k in keys]))
    return out, groups


@pytest.fixture(scope="module")
def flat_dirs(spark, odd_root):
    base = tempfile.mkdtemp(prefix="layout-")
    before, after = os.path.join(base, "before"), os.path.join(base, "after")
    flatten_snapshot(spark, odd_root, out=before)
    summary = apply_layout_plan(spark, before, after, row_group_rows=40).collect()
    return before, after, {r["table_name"]: r for r in summary}


@pytest.mark.parametrize("name", sorted(catalog.TABLES))
def test_table_is_clustered(spark, flat_dirs, name):
    before, after, summary = flat_dirs
    s = catalog.spec(name)
    keys, groups = _written_keys(table_path(after, name), s.sort_keys)
    assert [_key(k) for k in keys] == sorted(_key(k) for k in keys)
    assert all(0 < g <= 40 for g in groups)
    want = normalised(tuple(r) for r in read_table(spark, before, name).collect())
    assert normalised(tuple(r) for r in read_table(spark, after, name).collect()) == want
    assert summary[name]["n_rows"] == len(want)
    assert summary[name]["sort_keys"] == ",".join(s.sort_keys)


def test_first_key_has_bloom_filter(spark, flat_dirs):
    _, after, _ = flat_dirs
    for name in ("works", "works_authorships", "works_topics", "authors_counts_by_year"):
        key = catalog.spec(name).sort_keys[0]
        for path in glob.glob(os.path.join(table_path(after, name), "part-*.parquet")):
            footer = spark.sparkContext._jvm.org.apache.parquet.hadoop.ParquetFileReader.readFooter(
                spark.sparkContext._jsc.hadoopConfiguration(), spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path))
            for block in footer.getBlocks():
                column = next(c for c in block.getColumns() if c.getPath().toDotString() == key)
                assert column.getBloomFilterOffset() > 0, (name, path)


def test_sort_table_positions_follow_keys(spark, flat_dirs):
    before, _, _ = flat_dirs
    rows = sort_table(spark, before, "works_authorships", row_group_rows=25).collect()
    rows.sort(key=lambda r: r["position"])
    assert [r["position"] for r in rows] == list(range(1, len(rows) + 1))
    keys = [_key((r["work_id"], r["author_id"])) for r in rows]
    assert keys == sorted(keys)


def test_unknown_table_is_an_error(spark, flat_dirs):
    before, _, _ = flat_dirs
    with pytest.raises(ValueError):
        apply_layout_plan(spark, before, only="no_such_table")
