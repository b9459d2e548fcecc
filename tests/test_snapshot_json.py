"""The JSON Lines reader gives back exactly the record rows the files were written from.

The test writes a mirror of gzipped JSON Lines files from the odd snapshot's record
tables (nulls, empty strings, repeated lines and keys), leaving a blank line in
place of a few records to check that blank lines are skipped but still counted.
"""

from __future__ import annotations

import gzip
import json
import os
import tempfile
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from biblioflat import catalog
from biblioflat.operators.tables import build_from_records
from biblioflat.plans.flat_tables import flat_table
from biblioflat.plans.flatten import convert_mirror, flatten_mirror
from biblioflat.sources.records import read_records
from biblioflat.sources.snapshot_json import parse_lines, read_snapshot_json, record_schema
from biblioflat.sources.tables_io import read_table

KV_FIELDS = {"ids", "geo", "biblio", "open_access"}


def _json_record(row: dict) -> dict:
    out = {}
    for k, v in row.items():
        if k in ("source_file", "line_no"):
            continue
        if k in KV_FIELDS and v is not None:
            v = {e["key"]: e["value"] for e in v}
        elif k == "abstract_inverted_index" and v is not None:
            v = {e["word"]: e["positions"] for e in v}
        out[k] = v
    return out


def write_mirror(root: str, records_root: str, entity: str, blank_every: int = 7) -> list[dict]:
    """Write one entity's record table as JSON Lines files; returns the rows kept."""
    rows = pq.read_table(f"{records_root}/{catalog.RECORD_TABLES[entity]}.parquet").to_pylist()
    by_file = defaultdict(list)
    for r in rows:
        by_file[r["source_file"]].append(r)
    kept = []
    for path, file_rows in by_file.items():
        file_rows.sort(key=lambda r: r["line_no"])
        lines = {}
        for r in file_rows:
            lines.setdefault(r["line_no"], r)
        full = os.path.join(root, path)
        os.makedirs(os.path.dirname(full), exist_ok=True)
        with gzip.open(full, "wt", encoding="utf-8") as fh:
            for n in range(1, max(lines) + 1):
                r = lines.get(n)
                if r is None or n % blank_every == 0:
                    fh.write("   \n")
                    continue
                fh.write(json.dumps(_json_record(r), ensure_ascii=False) + "\n")
                kept.append(r)
    return kept


def _canon(row: dict) -> str:
    return json.dumps(row, sort_keys=True, default=str)


@pytest.mark.parametrize("entity", catalog.ENTITIES)
def test_round_trip(spark, odd_root, entity):
    root = tempfile.mkdtemp(prefix="mirror-")
    kept = write_mirror(root, odd_root, entity)
    df = read_snapshot_json(spark, root, entity)
    assert df.columns == record_schema(entity).names + ["source_file", "line_no"]
    got = sorted(_canon(r.asDict(recursive=True)) for r in df.collect())
    want = sorted(_canon(r) for r in kept)
    assert got == want


def test_non_string_values_become_json_text(spark):
    root = tempfile.mkdtemp(prefix="mirror-")
    path = os.path.join(root, "data/authors/updated_date=2024-01-01/part_000000.gz")
    os.makedirs(os.path.dirname(path))
    with gzip.open(path, "wt", encoding="utf-8") as fh:
        fh.write('{"id": "A9", "ids": {"mag": 123, "flag": true, "none": null}}\n')
        fh.write("\n")
        fh.write('{"id": "A10", "ids": {}}\n')
    rows = {r["id"]: r for r in read_snapshot_json(spark, root, "authors").collect()}
    assert [(e["key"], e["value"]) for e in rows["A9"]["ids"]] == [
        ("mag", "123"), ("flag", "true"), ("none", None)]
    assert rows["A10"]["ids"] == []
    assert (rows["A9"]["line_no"], rows["A10"]["line_no"]) == (1, 3)
    assert rows["A9"]["source_file"] == "data/authors/updated_date=2024-01-01/part_000000.gz"


def test_quoted_numbers_are_numbers(spark):
    root = tempfile.mkdtemp(prefix="mirror-")
    path = os.path.join(root, "data/concepts/updated_date=2024-01-01/part_000000.gz")
    os.makedirs(os.path.dirname(path))
    with gzip.open(path, "wt", encoding="utf-8") as fh:
        fh.write('{"id": "C1", "works_count": "7", "level": 2, "related_concepts": [{"id": "C2", "level": "1", "score": "0.5"}]}\n')
    [row] = read_snapshot_json(spark, root, "concepts").collect()
    assert (row["works_count"], row["level"]) == (7, 2)
    assert (row["related_concepts"][0]["level"], row["related_concepts"][0]["score"]) == (1, 0.5)


def test_missing_entity_gives_no_rows(spark):
    root = tempfile.mkdtemp(prefix="mirror-")
    assert read_snapshot_json(spark, root, "topics").count() == 0


@pytest.mark.parametrize("line", ['{"id": ', '{"id": "T4"} trailing', '{"id": "T4"} {"id": "T5"}', '{"id": "T4"}, {"id": "T5"}',
                                  "null", "5", '[{"id": "T4"}]', "] ["])
def test_line_other_than_one_object_fails(spark, line):
    root = tempfile.mkdtemp(prefix="mirror-")
    path = os.path.join(root, "data/topics/updated_date=2024-01-01/part_000000.gz")
    os.makedirs(os.path.dirname(path))
    with gzip.open(path, "wt", encoding="utf-8") as fh:
        fh.write('{"id": "T1"}\n' + line + "\n")
    with pytest.raises(Exception):
        read_snapshot_json(spark, root, "topics").collect()


def test_lines_of_white_space_give_nothing(spark):
    lines = spark.createDataFrame([("data/topics/x", i, text) for i, text in enumerate(["", "\t", " \r", '\t{"id": "T1"}\r'], 1)],
                                  "source_file string, line_no long, line string")
    assert [(r.id, r.line_no) for r in parse_lines(lines, "topics").collect()] == [("T1", 4)]


def test_conversion_of_a_line_table_equals_that_of_its_records(spark, small_root, tmp_path):
    summary = {r.table_name: r for r in flatten_mirror(spark, small_root, str(tmp_path)).collect()}
    assert set(summary) == set(catalog.TABLES)
    lines = spark.read.parquet(f"{small_root}/mirror_lines.parquet").select("source_file", "line_no")
    for name, spec in catalog.TABLES.items():
        records = read_records(spark, small_root, spec.entity).join(lines, ["source_file", "line_no"], "left_semi")
        want = sorted(_canon(r.asDict()) for r in build_from_records(records, name).collect())
        got = [r.asDict() for r in read_table(spark, str(tmp_path), name).collect()]
        assert sorted(map(_canon, got)) == want, name
        assert (summary[name].n_rows, summary[name].n_values) == (len(got), sum(v is not None for r in got for v in r.values()))


def test_split_plain_files_are_numbered_in_order(spark):
    root = tempfile.mkdtemp(prefix="mirror-")
    path = os.path.join(root, "lines.txt")
    with open(path, "w") as fh:
        for i in range(1, 20001):
            fh.write(f"{i}\n")
    from biblioflat.sources.snapshot_json import numbered_lines
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
    try:
        rows = numbered_lines(spark, path).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert all(int(r["value"]) == r["line_no"] for r in rows)
    assert len(rows) == 20000


def test_conversion_of_a_mirror_folder_equals_flatten_of_records(spark, odd_root):
    mirror = tempfile.mkdtemp(prefix="mirror-")
    for entity in catalog.ENTITIES:
        write_mirror(mirror, odd_root, entity, blank_every=10**9)
    out = os.path.join(tempfile.mkdtemp(prefix="flat-"), "tables")
    summary = {r["table_name"]: r["n_rows"] for r in convert_mirror(spark, mirror, out).collect()}
    assert len(summary) == 33
    for name in ("works", "works_authorships", "topics", "institutions_geo", "sources"):
        want = sorted(_canon(r.asDict()) for r in flat_table(spark, odd_root, name).collect())
        got = sorted(_canon(r.asDict()) for r in read_table(spark, out, name).collect())
        assert got == want, name
        assert summary[name] == len(want)
