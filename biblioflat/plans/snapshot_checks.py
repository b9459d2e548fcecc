"""Checks over the raw snapshot: dropped and duplicated records, the file inventory,
and what newly arrived files change.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from biblioflat import catalog
from biblioflat.sources.records import read_files, read_records

DEFAULT_SINCE = dt.datetime(2024, 6, 1)


def _all_records(spark: SparkSession, root: str, cols: list[str]) -> DataFrame:
    out = None
    for entity in catalog.ENTITIES:
        part = read_records(spark, root, entity).select(F.lit(entity).alias("entity"), *cols)
        out = part if out is None else out.unionByName(part)
    return out


def dropped_records(spark: SparkSession, root: str) -> DataFrame:
    """Record lines that conversion drops because their id is null or ''."""
    recs = _all_records(spark, root, ["id", "source_file", "line_no"])
    bad = recs.where(F.col("id").isNull() | (F.col("id") == ""))
    return bad.select(
        "entity", "source_file", "line_no",
        F.when(F.col("id").isNull(), F.lit("null id")).otherwise(F.lit("empty id")).alias("reason"))


def duplicate_records(spark: SparkSession, root: str) -> DataFrame:
    """Ids on two or more record lines, with the line that first-seen dedup keeps."""
    recs = _all_records(spark, root, ["id", "source_file", "line_no"]).where(
        F.col("id").isNotNull() & (F.col("id") != ""))
    per_file = recs.groupBy("entity", "id", "source_file").agg(
        F.count(F.lit(1)).alias("_n"), F.min("line_no").alias("_line"))
    per_id = per_file.groupBy("entity", "id").agg(
        F.sum("_n").alias("n_records"),
        F.count(F.lit(1)).alias("n_files"),
        F.min(F.struct("source_file", "_line")).alias("_first"))
    dedup = F.col("entity").isin(sorted(catalog.DEDUPLICATED))
    return per_id.where(F.col("n_records") >= 2).select(
        "entity", "id", F.col("n_records").cast("bigint").alias("n_records"), "n_files",
        F.col("_first.source_file").alias("first_file"),
        F.col("_first._line").alias("first_line"),
        dedup.alias("deduplicated"))


def _lines_per_file(spark: SparkSession, root: str) -> DataFrame:
    recs = _all_records(spark, root, ["source_file"])
    return recs.groupBy("entity", F.col("source_file").alias("path")).agg(
        F.count(F.lit(1)).alias("n_records"))


def snapshot_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Files, bytes, record lines and arrival times per entity and partition date."""
    files = read_files(spark, root)
    lines = _lines_per_file(spark, root)
    joined = files.join(lines, ["entity", "path"], "left")
    return joined.groupBy("entity", "partition_date").agg(
        F.count(F.lit(1)).alias("n_files"),
        F.sum("n_bytes").alias("n_bytes"),
        F.coalesce(F.sum("n_records"), F.lit(0)).cast("bigint").alias("n_records"),
        F.min("added_at").alias("first_added_at"),
        F.max("added_at").alias("last_added_at"))


def manifest_diff(spark: SparkSession, root: str, since: dt.datetime = DEFAULT_SINCE) -> DataFrame:
    """Files that arrived after `since`, and whether each sorts before files already seen."""
    files = read_files(spark, root)
    cutoff = F.lit(since).cast(files.schema["added_at"].dataType)
    seen_max = (files.where(F.col("added_at") <= cutoff).groupBy("entity")
                .agg(F.max("path").alias("_max_seen")))
    new = files.where(F.col("added_at") > cutoff)
    lines = _lines_per_file(spark, root)
    return (new.join(lines, ["entity", "path"], "left").join(seen_max, "entity", "left")
            .select("path", "entity", "partition_date", "added_at",
                    F.coalesce(F.col("n_records"), F.lit(0)).cast("bigint").alias("n_records"),
                    F.coalesce(F.col("_max_seen") > F.col("path"), F.lit(False)).alias("sorts_before_seen")))


# ---- the same checks stated in DuckDB SQL ---------------------------------------------

_ALL_RECORDS_SQL = " UNION ALL ".join(
    f"SELECT '{e}' AS entity, id, source_file, line_no FROM {catalog.RECORD_TABLES[e]}"
    for e in catalog.ENTITIES)

DROPPED_RECORDS_SQL = f"""
SELECT entity, source_file, line_no,
       CASE WHEN id IS NULL THEN 'null id' ELSE 'empty id' END AS reason
FROM ({_ALL_RECORDS_SQL})
WHERE id IS NULL OR id = ''
"""

_DEDUPLICATED_LIST = ", ".join(f"'{e}'" for e in sorted(catalog.DEDUPLICATED))

DUPLICATE_RECORDS_SQL = f"""
WITH recs AS (SELECT * FROM ({_ALL_RECORDS_SQL}) WHERE id IS NOT NULL AND id <> ''),
g AS (SELECT entity, id, COUNT(*) AS n_records, COUNT(DISTINCT source_file) AS n_files,
             MIN(source_file) AS first_file
      FROM recs GROUP BY 1, 2 HAVING COUNT(*) >= 2)
SELECT g.entity, g.id, g.n_records, g.n_files, g.first_file, MIN(r.line_no) AS first_line,
       g.entity IN ({_DEDUPLICATED_LIST}) AS deduplicated
FROM g JOIN recs r ON r.entity = g.entity AND r.id = g.id AND r.source_file = g.first_file
GROUP BY g.entity, g.id, g.n_records, g.n_files, g.first_file
"""

SNAPSHOT_INVENTORY_SQL = f"""
WITH per_file AS (SELECT entity, source_file, COUNT(*) AS n FROM ({_ALL_RECORDS_SQL}) GROUP BY 1, 2)
SELECT f.entity, f.partition_date, COUNT(*) AS n_files, CAST(SUM(f.n_bytes) AS BIGINT) AS n_bytes,
       CAST(COALESCE(SUM(p.n), 0) AS BIGINT) AS n_records,
       MIN(f.added_at) AS first_added_at, MAX(f.added_at) AS last_added_at
FROM snapshot_files f LEFT JOIN per_file p ON p.entity = f.entity AND p.source_file = f.path
GROUP BY 1, 2
"""

MANIFEST_DIFF_SQL = f"""
WITH per_file AS (SELECT entity, source_file, COUNT(*) AS n FROM ({_ALL_RECORDS_SQL}) GROUP BY 1, 2),
seen AS (SELECT entity, MAX(path) AS max_seen FROM snapshot_files
         WHERE added_at <= TIMESTAMP '{DEFAULT_SINCE:%Y-%m-%d %H:%M:%S}' GROUP BY entity)
SELECT f.path, f.entity, f.partition_date, f.added_at, CAST(COALESCE(p.n, 0) AS BIGINT) AS n_records,
       COALESCE(s.max_seen > f.path, FALSE) AS sorts_before_seen
FROM snapshot_files f
LEFT JOIN per_file p ON p.entity = f.entity AND p.source_file = f.path
LEFT JOIN seen s ON s.entity = f.entity
WHERE f.added_at > TIMESTAMP '{DEFAULT_SINCE:%Y-%m-%d %H:%M:%S}'
"""
