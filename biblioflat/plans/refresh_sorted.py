"""Refresh of sorted flat tables: bring them up to date with the mirror, keep them sorted, and report the changes.

Each table's folder also holds the list of snapshot files that its rows come from, published in the same move. A table
therefore always knows what it covers: a run that stopped halfway left some tables new and some old, and the next run
updates just the old ones. Works and authors read only new files, unless a file changed or went away.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from biblioflat import catalog
from biblioflat.catalog import TableSpec
from biblioflat.operators.tables import build, entity_rows
from biblioflat.plans.layout import AUTHOR_SORTED_TABLE, COVERED_FILES, rewrite_sorted
from biblioflat.plans.refresh import APPEND_ONLY, DEFAULT_SINCE, MANIFEST_COLUMNS, diff_files
from biblioflat.session import work_location
from biblioflat.sources.records import only_files, read_files, read_records
from biblioflat.sources.tables_io import finish_publishing, path_exists, previous_location, table_path

SUMMARY = "table_name string, entity string, sort_keys string, n_before bigint, n_after bigint, n_added bigint, n_removed bigint"
_PARALLEL_TABLES = 4


def row_changes(old: DataFrame, new: DataFrame) -> tuple[int, int]:
    """Rows that `new` has and `old` lacks, and the reverse, over all columns; repeated rows count as often as they occur."""
    signed = old.withColumn("_sign", F.lit(-1)).unionByName(new.withColumn("_sign", F.lit(1)))
    net = signed.groupBy(*old.columns).agg(F.sum("_sign").alias("_net"))
    more, fewer = net.agg(F.sum(F.greatest("_net", F.lit(0))), F.sum(F.greatest(-F.col("_net"), F.lit(0)))).first()
    return more or 0, fewer or 0


def _refresh_table(spark: SparkSession, root: str, out: str, files: DataFrame, spec: TableSpec, name: str, keys: list[str],
                   previous_dir: str) -> tuple[int, int, int, int]:
    """Bring one sorted table up to date; returns its rows before and after, and those added and removed."""
    target = table_path(out, name)
    finish_publishing(spark, target)
    old = spark.createDataFrame([], spec.schema)
    covered = files.limit(0)
    if path_exists(spark, f"{target}/{COVERED_FILES}"):
        old, covered = spark.read.schema(spec.schema).parquet(target), spark.read.parquet(f"{target}/{COVERED_FILES}")
    n_before = old.count()
    changes = diff_files(files, covered).where("status <> 'same'").select("path", "status")
    kinds = {r.status for r in changes.select("status").distinct().collect()}
    if not kinds and path_exists(spark, target):
        return n_before, n_before, 0, 0
    if spec.entity in APPEND_ONLY and kinds <= {"new"}:
        new_rows = build(entity_rows(read_records(spark, root, spec.entity, changes.select("path")), spec.entity), spec.name)
        n_after = rewrite_sorted(spark, old.unionByName(new_rows), target, keys, spec.row_group_rows, previous_dir, files)
        return n_before, n_after, n_after - n_before, 0
    rows = build(entity_rows(only_files(read_records(spark, root, spec.entity), files.select("path")), spec.entity), spec.name)
    added, removed = row_changes(old, rows)
    n_after = rewrite_sorted(spark, rows, target, keys, spec.row_group_rows, previous_dir, files)
    return n_before, n_after, added, removed


def refresh_sorted(spark: SparkSession, root: str, out: str, files: DataFrame) -> DataFrame:
    """Bring the 33 sorted tables in `out`, and the author-sorted authorships, up to date with the listed files.

    Absent tables are written in full, so the first call converts the snapshot. Returns one row for each of the 33 tables.
    """
    previous_dir = previous_location(out)

    def one(job: tuple[TableSpec, str, list[str]]) -> tuple:
        spec, name, keys = job
        listed = files.where(F.col("entity") == spec.entity).select(*MANIFEST_COLUMNS)
        return name, spec.entity, ",".join(keys), *_refresh_table(spark, root, out, listed, spec, name, keys, previous_dir)

    jobs = [(s, s.name, list(s.sort_keys)) for s in catalog.TABLES.values()]
    jobs.append((catalog.spec("works_authorships"), AUTHOR_SORTED_TABLE, ["author_id", "work_id"]))
    with ThreadPoolExecutor(_PARALLEL_TABLES) as pool:
        rows = list(pool.map(one, jobs))
    return spark.createDataFrame(rows[:-1], SUMMARY)


def refresh_sorted_tables(spark: SparkSession, root: str, since: dt.datetime = DEFAULT_SINCE, out: str | None = None) -> DataFrame:
    """Write sorted tables of the files that had arrived by `since`, refresh them to all listed files, and report the changes."""
    out = out or work_location(spark, "refresh_sorted_tables")
    files = read_files(spark, root)
    cutoff = F.lit(since).cast(files.schema["added_at"].dataType)
    refresh_sorted(spark, root, out, files.where(F.col("added_at") <= cutoff))
    return refresh_sorted(spark, root, out, files)
