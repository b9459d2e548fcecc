"""Helpers that compare a Spark result with rows computed another way."""

from __future__ import annotations

import math

import duckdb

RECORD_TABLES = ("work_records", "author_records", "concept_records", "institution_records",
                 "publisher_records", "source_records", "topic_records", "snapshot_files", "work_funders")


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run SQL in DuckDB over the snapshot tables registered as views."""
    con = duckdb.connect()
    for t in RECORD_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 4)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, "" if x is None else repr(x)) for x in row)


def normalised(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def assert_same_rows(spark_df, expected_cols: list[str], expected_rows: list[tuple]) -> None:
    """The DataFrame has the expected columns and the same multiset of rows."""
    assert spark_df.columns == expected_cols
    got = normalised(tuple(r) for r in spark_df.collect())
    want = normalised(expected_rows)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"row {g} != expected {w}"
