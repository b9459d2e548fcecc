"""Distributed 1-based positions in a total order.

A window without PARTITION BY sends every row to one task. Instead the rows are
range-partitioned on the order (with a deterministic tie-breaker so that a hot
key's rows can still spread over several partitions), sorted within partitions,
and numbered from per-partition offsets; only one small row per partition is
aggregated and broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from biblioflat.session import checkpoint_dir


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def ordered_positions(df: DataFrame, order: list[Column], name: str = "position",
                      partitions: int | None = None) -> DataFrame:
    """Add a bigint column with each row's 1-based place in `order`.

    Rows that tie on `order` take consecutive positions in an unspecified order. The
    sorted rows are checkpointed to the shared checkpoint location so that the
    numbering is computed once and stays stable for every later action.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    tie = F.monotonically_increasing_id().alias("_tie")
    full = [*order, F.col("_tie").asc()]
    ranked = (
        df.select("*", tie)
        .repartitionByRange(_partitions(df, partitions), *full)
        .sortWithinPartitions(*full)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_row", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    per_part = ranked.groupBy("_part").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first")
    )
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select(
        "_part", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start")
    )
    # One row per partition: a bounded broadcast.
    return (
        ranked.join(F.broadcast(offsets), "_part")
        .withColumn(name, F.col("_start") + F.col("_row") - F.col("_first") + F.lit(1))
        .drop("_part", "_row", "_first", "_start", "_tie")
    )


def positions_within(df: DataFrame, groups: list[str], order: list[Column],
                     name: str = "position") -> DataFrame:
    """1-based place of each row inside its group, without one task per group.

    Numbers rows globally in (groups, order), then subtracts each group's first
    position, which a partially aggregated min finds even for a hot group.
    """
    global_order = [F.col(g).asc_nulls_last() for g in groups] + order
    numbered = ordered_positions(df, global_order, "_g")
    starts = numbered.groupBy(*groups).agg(F.min("_g").alias("_g0"))
    return (
        numbered.join(starts, [numbered[g].eqNullSafe(starts[g]) for g in groups])
        .select(numbered["*"], starts["_g0"])
        .withColumn(name, F.col("_g") - F.col("_g0") + F.lit(1))
        .drop("_g", "_g0")
    )


def top_k(df: DataFrame, order: list[Column], k: int, name: str = "rank") -> DataFrame:
    """The first k rows of `order` with their 1-based rank.

    Uses a per-partition top-k followed by a merge of at most k rows per partition,
    so only a bounded number of rows is ranked in one place.
    """
    head = df.orderBy(*order).limit(k)
    return head.withColumn(name, F.row_number().over(Window.orderBy(*order)))
