"""Physical layout: rewrite flat tables clustered on their join keys.

Each table is range-partitioned on its plan keys and sorted within partitions
(ascending, nulls last), so its files, and the row groups inside them, cover
disjoint ascending key ranges. Row groups are capped at the plan's row count,
min/max statistics are written for every column and a Bloom filter for the first
key, so filters and joins on the key skip most of the data.

A rewrite is written to a staging folder and published only once complete; the
table it replaces is moved aside (kept, never deleted). A run that stops between these two
moves leaves a complete table in staging, which the next run puts in place first.
"""

from __future__ import annotations

import math
import uuid
from functools import reduce
from operator import add, and_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from biblioflat import catalog
from biblioflat.plans.flat_tables import TABLE_ROWS_SQL
from biblioflat.plans.flatten import write_entity
from biblioflat.session import stored, work_location
from biblioflat.sources.records import read_records
from biblioflat.sources.tables_io import finish_publishing, path_exists, publish, table_path, write_counted

# Row groups per output file: files of about ten row groups keep file counts low
# at scale while letting a task's output stay bounded.
ROW_GROUPS_PER_FILE = 10

# Files of wide rows, such as works with their abstracts, hold fewer rows: about this many bytes before compression.
FILE_BYTES = 512 * 1024 * 1024

# Groups of keys that are counted together for each file, when keys with more rows than a file takes are looked for.
KEY_GROUPS_PER_FILE = 64

LAYOUT_SUMMARY = "table_name string, sort_keys string, row_group_rows int, n_rows bigint"

# Hidden from table readers by its first letter.
COVERED_FILES = "_files"

AUTHOR_SORTED_TABLE = "works_authorships_by_author"


def sort_order(keys: tuple[str, ...] | list[str]):
    return [F.col(k).asc_nulls_last() for k in keys]


def _overfull(df: DataFrame, keys: list[str], most: int, parts: int) -> DataFrame | None:
    """The key values that more than `most` rows share, under the names _k0, _k1, ...; None if there are none.

    Rows are first counted by a short hash of their keys. Only keys whose hash has too many rows are then counted one by
    one, so a table of many different keys isn't shuffled for it.
    """
    group = F.pmod(F.xxhash64(*keys), F.lit(parts * KEY_GROUPS_PER_FILE))
    # At most one group for each file has so many rows.
    crowded = [r[0] for r in df.groupBy(group.alias("_group")).count().where(F.col("count") > most).select("_group").collect()]
    if not crowded:
        return None
    named = [F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)]
    counted = df.where(group.isin(crowded)).groupBy(*named).agg(F.count(F.lit(1)).alias("_n"))
    return stored(counted.where(F.col("_n") > most).drop("_n"), "overfull-keys")


def _rows_and_bytes(df: DataFrame) -> tuple[int, int]:
    """The rows of `df`, and about the bytes of their values."""
    size = reduce(add, [F.coalesce(F.octet_length(c), F.lit(0)) if t == "string" else F.lit(8) for c, t in df.dtypes])
    n_rows, n_bytes = df.agg(F.count(F.lit(1)), F.sum(size.cast("long"))).first()
    return n_rows, n_bytes or 0


def clustered(df: DataFrame, keys: list[str], row_group_rows: int, n_rows: int, n_bytes: int = 0) -> DataFrame:
    """Range-partition on the keys and sort each partition: disjoint ascending key ranges.

    Rows with equal keys stay in one file, ordered by their remaining columns, so a rewrite of
    the same rows always produces the same order. Only a key with more rows than a file takes is
    spread over several files, by those remaining columns.
    """
    most = row_group_rows * ROW_GROUPS_PER_FILE
    parts = max(1, math.ceil(n_rows / most), math.ceil(n_bytes / FILE_BYTES))
    most = min(most, max(1, math.ceil(n_rows / parts)))
    rest = [c for c in df.columns if c not in keys]
    order = sort_order(list(keys) + rest)
    if parts == 1:
        return df.repartition(1).sortWithinPartitions(*order)
    overfull = _overfull(df, keys, most, parts)
    if overfull is None:
        return df.repartitionByRange(parts, *sort_order(keys)).sortWithinPartitions(*order)
    same = reduce(and_, [F.col(k).eqNullSafe(F.col(f"_k{i}")) for i, k in enumerate(keys)])
    marked = df.join(overfull.withColumn("_overfull", F.lit(True)), same, "left")
    ranges = sort_order(keys) + [F.when(F.col("_overfull"), F.col(c)).asc_nulls_last() for c in rest]
    return marked.repartitionByRange(parts, *ranges).select(*df.columns).sortWithinPartitions(*order)


def rewrite_sorted(spark: SparkSession, df: DataFrame, target: str, keys: list[str],
                   row_group_rows: int, previous_dir: str, files: DataFrame | None = None) -> int:
    """Write `df` clustered on `keys` to a staging folder, then publish it at `target`.

    `files`, the snapshot files that the rows come from, are stored inside the table's folder, so
    that both are published in the same move.
    """
    n_rows, n_bytes = _rows_and_bytes(df)
    staged = f"{target.rstrip('/')}.staging-{uuid.uuid4().hex[:12]}"
    if files is not None:
        files.write.parquet(f"{staged}/{COVERED_FILES}")
    written = write_counted(clustered(df, keys, row_group_rows, n_rows, n_bytes), staged, mode="append",
                            row_group_rows=row_group_rows, bloom_column=keys[0])
    publish(spark, staged, target, previous_dir)
    return written


def apply_layout_plan(spark: SparkSession, src: str, dst: str | None = None,
                      only: str | None = None, row_group_rows: int | None = None) -> DataFrame:
    """Rewrite every plan table found under `src` (or only one) clustered, into `dst`.

    `dst` defaults to `src` (in place); replaced tables are kept under
    `<dst>/_previous/<run>/`. Tables absent from `src` are skipped; an unknown
    table name or a missing source folder is an error, raised before any write.
    """
    if not path_exists(spark, src):
        raise FileNotFoundError(f"no table folder at {src}")
    specs = [catalog.spec(only)] if only else list(catalog.TABLES.values())
    dst = dst or src
    previous = f"{dst.rstrip('/')}/_previous/{uuid.uuid4().hex[:12]}"
    rows = []
    for s in specs:
        source = table_path(src, s.name)
        finish_publishing(spark, source)
        if not path_exists(spark, source):
            continue
        rg = row_group_rows or s.row_group_rows
        df = spark.read.parquet(source)
        n = rewrite_sorted(spark, df, table_path(dst, s.name), list(s.sort_keys), rg, previous)
        rows.append((s.name, ",".join(s.sort_keys), rg, n))
    return spark.createDataFrame(rows, LAYOUT_SUMMARY)


def with_written_positions(spark: SparkSession, path: str, name: str = "position") -> DataFrame:
    """Rows of a written clustered table with their 1-based place in file order.

    Files are ordered by their part number (the range partition they came from),
    rows within a file by their row index; only one count per file is aggregated.
    """
    df = spark.read.parquet(path)
    cols = df.columns
    meta = df.select("*", F.col("_metadata.file_name").alias("_file"),
                     F.col("_metadata.row_index").alias("_row"))
    part = F.regexp_extract("_file", r"^part-(\d+)", 1).cast("bigint")
    chunk = F.regexp_extract("_file", r"-c(\d+)", 1).cast("bigint")
    per_file = meta.groupBy("_file").agg(F.count(F.lit(1)).alias("_n")) \
        .withColumn("_p", part).withColumn("_c", chunk)
    before = Window.orderBy("_p", "_c", "_file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_file.select("_file", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    # One row per file: a bounded broadcast.
    return meta.join(F.broadcast(offsets), "_file").select(
        *cols, (F.col("_start") + F.col("_row") + F.lit(1)).alias(name))


def sort_table(spark: SparkSession, directory: str, table: str,
               row_group_rows: int | None = None) -> DataFrame:
    """Re-sort one flat table in place by its plan keys; returns its rows with positions."""
    s = catalog.spec(table)
    apply_layout_plan(spark, directory, only=s.name, row_group_rows=row_group_rows)
    return with_written_positions(spark, table_path(directory, s.name))


def write_author_sorted(spark: SparkSession, directory: str) -> DataFrame:
    """Write a copy of works_authorships clustered by (author_id, work_id) beside it."""
    source = spark.read.parquet(table_path(directory, "works_authorships"))
    target = table_path(directory, AUTHOR_SORTED_TABLE)
    previous = f"{directory.rstrip('/')}/_previous/{uuid.uuid4().hex[:12]}"
    rewrite_sorted(spark, source, target, ["author_id", "work_id"],
                   catalog.spec("works_authorships").row_group_rows, previous)
    return with_written_positions(spark, target)


# ---- queries over a snapshot root --------------------------------------------------

def apply_layout_plan_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Flatten the snapshot under `root` into `out`, then cluster all 33 tables in place."""
    out = out or work_location(spark, "apply_layout_plan")
    for entity in catalog.ENTITIES:
        write_entity(read_records(spark, root, entity), entity, out)
    return apply_layout_plan(spark, out)


def sort_one_table(spark: SparkSession, root: str, table: str = "works_authorships",
                   row_group_rows: int | None = None, out: str | None = None) -> DataFrame:
    """Write one flat table from the snapshot, then re-sort it in place with positions."""
    s = catalog.spec(table)
    out = out or work_location(spark, "sort_one_table")
    write_entity(read_records(spark, root, s.entity), s.entity, out, only=[s.name])
    return sort_table(spark, out, s.name, row_group_rows)


def author_sorted_authorships(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write works_authorships and an author-clustered copy beside it; the copy with positions."""
    out = out or work_location(spark, "author_sorted_authorships")
    write_entity(read_records(spark, root, "works"), "works", out, only=["works_authorships"])
    return write_author_sorted(spark, out)


# ---- the layout summary stated in DuckDB SQL ------------------------------------------

APPLY_LAYOUT_PLAN_SQL = "\nUNION ALL\n".join(
    f"SELECT '{s.name}' AS table_name, '{','.join(s.sort_keys)}' AS sort_keys, "
    f"CAST({s.row_group_rows} AS INTEGER) AS row_group_rows, COUNT(*) AS n_rows "
    f"FROM ({TABLE_ROWS_SQL[s.name]})" for s in catalog.TABLES.values())


def _positions_sql(keys: list[str]) -> str:
    cols = catalog.spec("works_authorships").column_names
    order = ", ".join(f"{c} ASC NULLS LAST" for c in list(keys) + [c for c in cols if c not in keys])
    return f"""
SELECT {", ".join(cols)}, row_number() OVER (ORDER BY {order}) AS position
FROM ({TABLE_ROWS_SQL["works_authorships"]})
"""


SORT_ONE_TABLE_SQL = _positions_sql(["work_id", "author_id"])
AUTHOR_SORTED_AUTHORSHIPS_SQL = _positions_sql(["author_id", "work_id"])
