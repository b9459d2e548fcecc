"""Check of the columns that point from one flat table to another."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from biblioflat.plans.flat_tables import flat_table
from biblioflat.session import stored

#: (table, column, the table that the column's values are ids of)
POINTERS = [
    ("works_authorships", "author_id", "authors"),
    ("works_authorships", "institution_id", "institutions"),
    ("institutions_associated_institutions", "associated_institution_id", "institutions"),
    ("authors", "last_known_institution", "institutions"),
    ("works_primary_locations", "source_id", "sources"),
    ("works_locations", "source_id", "sources"),
    ("works_best_oa_locations", "source_id", "sources"),
    ("works_topics", "topic_id", "topics"),
    ("works_concepts", "concept_id", "concepts"),
    ("concepts_ancestors", "ancestor_id", "concepts"),
    ("concepts_related_concepts", "related_concept_id", "concepts"),
    ("works_referenced_works", "referenced_work_id", "works"),
    ("works_related_works", "related_work_id", "works"),
    ("publishers", "parent_publisher", "publishers"),
]


def reference_report(spark: SparkSession, root: str) -> DataFrame:
    """For every pointing column: rows, nulls, rows that lead nowhere, and the distinct ids among those.

    Equal values are counted before they are looked up, so a hot id is looked up once, and each parent table is read once
    for all columns that point to it.
    """
    def values(parent: str) -> DataFrame:
        columns = [(t, c) for t, c, p in POINTERS if p == parent]
        counted = [flat_table(spark, root, t).groupBy(F.col(c).alias("id")).agg(F.count("*").alias("n"))
                   .select(F.lit(t).alias("table_name"), F.lit(c).alias("column_name"), "id", "n") for t, c in columns]
        known = flat_table(spark, root, parent).select("id", F.lit(True).alias("known")).distinct()
        return reduce(DataFrame.unionByName, counted).join(known, "id", "left")

    parents = list(dict.fromkeys(p for _, _, p in POINTERS))
    lost = F.col("id").isNotNull() & F.col("known").isNull()
    found = reduce(DataFrame.unionByName, map(values, parents)).groupBy("table_name", "column_name").agg(
        F.sum("n").alias("n_rows"), F.sum(F.when(F.col("id").isNull(), F.col("n"))).alias("n_null"),
        F.sum(F.when(lost, F.col("n"))).alias("n_dangling"), F.count_if(lost).alias("n_dangling_ids"))
    every = spark.createDataFrame(POINTERS, "table_name string, column_name string, parent_table string")
    return every.join(stored(found, "references"), ["table_name", "column_name"], "left").fillna(0).select(
        "table_name", "column_name", "parent_table", "n_rows", "n_null", "n_dangling", "n_dangling_ids")
