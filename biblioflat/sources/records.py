"""Readers of the parsed snapshot: the seven record tables and the mirror's file list.

A snapshot root holds one Parquet table per entity (`<root>/work_records.parquet`,
...), one row per JSON line with the line's `source_file` and `line_no`, plus
`snapshot_files.parquet` listing the mirror's files.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from biblioflat import catalog

# A file list longer than this is applied as a semi-join instead of an IN filter.
_MAX_INLINE_FILES = 10_000


def records_path(root: str, entity: str) -> str:
    return f"{root.rstrip('/')}/{catalog.RECORD_TABLES[entity]}.parquet"


def read_records(spark: SparkSession, root: str, entity: str,
                 files: Iterable[str] | DataFrame | None = None) -> DataFrame:
    """Record lines of one entity, optionally only those of the given source files."""
    df = spark.read.parquet(records_path(root, entity))
    return only_files(df, files)


def only_files(records: DataFrame, files: Iterable[str] | DataFrame | None) -> DataFrame:
    """Restrict record lines to a set of source files (pushed to the scan when short, so that it skips other files)."""
    if files is None:
        return records
    if isinstance(files, DataFrame):
        paths = files.select(F.col(files.columns[0]).alias("source_file"))
        short = paths.limit(_MAX_INLINE_FILES + 1).collect()
        if len(short) > _MAX_INLINE_FILES:
            return records.join(paths, "source_file", "left_semi")
        files = [r.source_file for r in short if r.source_file is not None]
    paths = sorted(set(files))
    if len(paths) <= _MAX_INLINE_FILES:
        return records.where(F.col("source_file").isin(paths))
    spark = records.sparkSession
    return records.join(spark.createDataFrame([(p,) for p in paths], "source_file string"),
                        "source_file", "left_semi")


def read_files(spark: SparkSession, root: str) -> DataFrame:
    """The mirror's file list: path, entity, partition_date, n_bytes, added_at."""
    return spark.read.parquet(f"{root.rstrip('/')}/{catalog.FILES_TABLE}.parquet")


def first_files(records: DataFrame, n: int) -> list[str] | None:
    """The first n distinct source files of a record table in path order; None for n = 0.

    Only the source_file column is scanned, and only n paths reach the driver.
    """
    if n <= 0:
        return None
    rows = (records.select("source_file").distinct()
            .orderBy("source_file").limit(n).collect())
    return [r[0] for r in rows]
