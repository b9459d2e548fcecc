"""Works that are cited together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from biblioflat.operators.pairs import numbered_in_order, pairs_in_cells
from biblioflat.plans.flat_tables import WORKS_REFERENCED_WORKS_SQL, flat_table


def cocited(references: DataFrame, k: int = 10) -> DataFrame:
    """For each referenced work, the k works cited together with it most often.

    Columns: work_id, cocited_id, n_cociting (distinct works that cite both) and rank. Ties are broken by the smaller
    cocited_id. Cited works are numbered in the order of their ids. Each one's task gets the reference lists that name it,
    and makes, counts and ranks its pairs there.
    """
    links, numbers = numbered_in_order(references.select("work_id", "referenced_work_id").distinct(), "referenced_work_id")
    pairs = pairs_in_cells(links.withColumnRenamed("no", "a"), links.withColumnRenamed("no", "b"), "work_id", "a", "b", whole=True)
    counts = pairs.where("a <> b").groupBy("cell", "a", "b").agg(F.count("*").alias("n_cociting"))
    order = Window.partitionBy("cell", "a").orderBy(F.desc("n_cociting"), "b")
    best = counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).drop("cell")
    return (best.join(numbers.select(F.col("no").alias("a"), F.col("referenced_work_id").alias("work_id")), "a")
            .join(numbers.select(F.col("no").alias("b"), F.col("referenced_work_id").alias("cocited_id")), "b")
            .select("work_id", "cocited_id", "n_cociting", "rank"))


def cocited_works(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The k works most often cited together with each cited work of the snapshot."""
    return cocited(flat_table(spark, root, "works_referenced_works"), k)


COCITED_WORKS_SQL = f"""
WITH links AS (SELECT DISTINCT work_id, referenced_work_id AS id FROM ({WORKS_REFERENCED_WORKS_SQL})),
pairs AS (SELECT a.id AS work_id, b.id AS cocited_id, COUNT(*) AS n_cociting
          FROM links a JOIN links b ON a.work_id = b.work_id AND a.id <> b.id GROUP BY 1, 2)
SELECT work_id, cocited_id, n_cociting,
       CAST(row_number() OVER (PARTITION BY work_id ORDER BY n_cociting DESC, cocited_id) AS INTEGER) AS rank
FROM pairs QUALIFY rank <= 10
"""
