"""Reading and writing flat tables as Parquet directories.

A flat table is the directory `<dir>/<table>.parquet` of Snappy Parquet part files
with min/max statistics. A write goes to a fresh staging folder and is then moved
into place; a table it replaces is moved aside, never deleted. An empty result is
still written as a typed, readable table.
"""

from __future__ import annotations

import uuid
from functools import reduce
from operator import add
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from biblioflat import catalog


def table_path(directory: str, table: str) -> str:
    return f"{directory.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, directory: str, table: str) -> DataFrame:
    """A written flat table, in its catalogue schema."""
    return spark.read.schema(catalog.spec(table).schema).parquet(table_path(directory, table))


def _writer(df: DataFrame, row_group_rows: int | None = None, bloom_column: str | None = None):
    w = df.write.option("compression", "snappy")
    if row_group_rows:
        w = w.option("parquet.block.row.count.limit", str(row_group_rows))
    if bloom_column:
        # Parquet leaves the filter out of a column chunk that is wholly dictionary-encoded.
        w = (w.option(f"parquet.bloom.filter.enabled#{bloom_column}", "true")
             .option(f"parquet.enable.dictionary#{bloom_column}", "false"))
    return w


class Written(NamedTuple):
    """What a write stored: its rows, and the cells among them that aren't null."""

    n_rows: int
    n_values: int


def write_measured(df: DataFrame, path: str, mode: str = "errorifexists",
                   row_group_rows: int | None = None, bloom_column: str | None = None) -> Written:
    """Write a DataFrame as Parquet; its rows and values are counted on the way."""
    obs = Observation(f"rows_{uuid.uuid4().hex}")
    values = reduce(add, [F.col(c).isNotNull().cast("int") for c in df.columns])
    counted = df.observe(obs, F.count(F.lit(1)).alias("n_rows"), F.sum(values).alias("n_values"))
    _writer(counted, row_group_rows, bloom_column).mode(mode).parquet(path)
    return Written(int(obs.get["n_rows"]), int(obs.get["n_values"] or 0))


def write_counted(df: DataFrame, path: str, **options) -> int:
    """Write a DataFrame as Parquet and return its row count."""
    return write_measured(df, path, **options).n_rows


def write_replacing(df: DataFrame, target: str, previous_dir: str, **options) -> Written:
    """Write `df` to a fresh staging folder, then publish it at `target`.

    An earlier folder at `target` is kept under `previous_dir`, never deleted.
    """
    staged = f"{target.rstrip('/')}.staging-{uuid.uuid4().hex[:12]}"
    written = write_measured(df, staged, mode="errorifexists", **options)
    publish(df.sparkSession, staged, target, previous_dir)
    return written


def previous_location(directory: str) -> str:
    """Where tables replaced in `directory` during one run are kept."""
    return f"{directory.rstrip('/')}/_previous/{uuid.uuid4().hex[:12]}"


def write_table(df: DataFrame, directory: str, table: str) -> Written:
    """Write one flat table, moving an earlier table of that name aside."""
    return write_replacing(df, table_path(directory, table), previous_location(directory))


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def rename(spark: SparkSession, src: str, dst: str) -> None:
    fs, s = _fs(spark, src)
    _, d = _fs(spark, dst)
    parent = d.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    if not fs.rename(s, d):
        raise OSError(f"could not rename {src} to {dst}")


def finish_publishing(spark: SparkSession, target: str) -> None:
    """Complete a publication that stopped between its two moves, so that a table stands at `target` again.

    Then the earlier version has been moved aside, and the new one lies complete in its staging folder.
    """
    if path_exists(spark, target):
        return
    fs, pattern = _fs(spark, f"{target.rstrip('/')}.staging-*")
    written = sorted((st.getModificationTime(), st.getPath().toString()) for st in fs.globStatus(pattern) or [])
    complete = [path for _, path in written if path_exists(spark, f"{path}/_SUCCESS")]
    if complete:
        rename(spark, complete[-1], target)


def publish(spark: SparkSession, staged: str, target: str, previous_dir: str) -> str | None:
    """Move a fully written staged table into place.

    An existing table at `target` is first moved aside into `previous_dir` and kept
    there; if the second rename fails, it is moved back. After a crash between the two,
    `finish_publishing` completes the step. Returns where the previous version went, if any.
    On object stores, a directory rename is not atomic; there the swap is two
    separate copies and should be run with no concurrent readers.
    """
    moved = None
    if path_exists(spark, target):
        moved = f"{previous_dir.rstrip('/')}/{target.rstrip('/').rsplit('/', 1)[-1]}"
        rename(spark, target, moved)
    try:
        rename(spark, staged, target)
    except Exception:
        if moved is not None:
            rename(spark, moved, target)
        raise
    return moved
