"""Publisher hierarchy: resolve each publisher to the top of its parent chain.

Pointer jumping: every publisher keeps a pointer along its chain and the number of
links it covers; each round replaces the pointer by the pointer's pointer, so
chains of length L resolve in about log2(L) joins instead of L. A pointer that has
not reached a stopping id after enough rounds to cover every publisher is on or
leads into a cycle.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from biblioflat.plans.flat_tables import first_seen_sql, flat_table
from biblioflat.session import checkpoint_dir


def resolve_roots(publishers: DataFrame) -> DataFrame:
    """publisher_id, root_id, depth; root and depth are NULL for a cycle."""
    spark = publishers.sparkSession
    checkpoint_dir(spark)
    nodes = publishers.select(
        F.col("id").alias("node"),
        F.when(F.col("parent_publisher").isNotNull() & (F.col("parent_publisher") != "")
               & (F.col("parent_publisher") != F.col("id")), F.col("parent_publisher")).alias("parent"),
    ).checkpoint(eager=True)
    n = nodes.count()
    has_parent = nodes.where(F.col("parent").isNotNull()).select(F.col("node").alias("ptr"))
    # A pointer is done when it names an id that is not a publisher with a parent.
    state = (nodes.select("node", F.coalesce("parent", "node").alias("ptr"),
                          F.when(F.col("parent").isNotNull(), 1).otherwise(0).alias("dist"))
             .join(has_parent.withColumn("_open", F.lit(True)), "ptr", "left")
             .select("node", "ptr", "dist",
                     ((F.col("dist") > 0) & F.coalesce("_open", F.lit(False))).alias("open"))
             .checkpoint(eager=True))
    rounds = max(1, math.ceil(math.log2(max(n, 1) + 1)) + 1)
    for _ in range(rounds):
        if state.where("open").isEmpty():
            break
        nxt = state.select(F.col("node").alias("ptr"), F.col("ptr").alias("_ptr"),
                           F.col("dist").alias("_dist"), F.col("open").alias("_open"))
        state = (state.join(nxt, "ptr", "left")
                 .select("node",
                         F.when(F.col("open"), F.col("_ptr")).otherwise(F.col("ptr")).alias("ptr"),
                         F.when(F.col("open"), F.col("dist") + F.col("_dist")).otherwise(F.col("dist")).alias("dist"),
                         F.when(F.col("open"), F.col("_open")).otherwise(F.lit(False)).alias("open"))
                 .checkpoint(eager=True))
    return state.select(
        F.col("node").alias("publisher_id"),
        F.when(~F.col("open"), F.col("ptr")).alias("root_id"),
        F.when(~F.col("open"), F.col("dist")).cast("int").alias("depth"))


def publisher_roots(spark: SparkSession, root: str) -> DataFrame:
    """Each publisher's top ancestor and the number of parent links to it."""
    return resolve_roots(flat_table(spark, root, "publishers"))


# ---- the same resolution stated in DuckDB SQL -----------------------------------------

PUBLISHER_ROOTS_SQL = f"""
WITH RECURSIVE pubs AS ({first_seen_sql("publisher_records")}),
edges AS (
    SELECT id,
           CASE WHEN pp IS NOT NULL AND pp <> '' AND pp <> id THEN pp END AS parent
    FROM (SELECT id,
                 CASE WHEN json_valid(parent_publisher) AND json_type(parent_publisher) = 'OBJECT'
                      THEN json_extract_string(parent_publisher, '$.id')
                      ELSE parent_publisher END AS pp
          FROM pubs)
),
walk(start, cur, depth, path, cyc) AS (
    SELECT id, id, 0, [id], FALSE FROM edges
    UNION ALL
    SELECT w.start, e.parent, w.depth + 1, list_append(w.path, e.parent),
           list_contains(w.path, e.parent)
    FROM walk w JOIN edges e ON e.id = w.cur
    WHERE e.parent IS NOT NULL AND NOT w.cyc
),
final AS (SELECT start, arg_max(cur, depth) AS cur, MAX(depth) AS depth, bool_or(cyc) AS cyc
          FROM walk GROUP BY start)
SELECT start AS publisher_id, CASE WHEN cyc THEN NULL ELSE cur END AS root_id,
       CAST(CASE WHEN cyc THEN NULL ELSE depth END AS INTEGER) AS depth
FROM final
"""
