"""Two-year impact factors of journals and repositories, from the citations inside the snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from biblioflat.functions.fields import nonempty
from biblioflat.operators.records import first_seen
from biblioflat.plans.flat_tables import first_seen_sql, flat_table
from biblioflat.session import stored
from biblioflat.sources.records import read_records


def impact_factors(works: DataFrame) -> DataFrame:
    """source_id, year, n_items, n_citations, impact_factor and rank, from one row for each work.

    A source's items of a year are its works of the two years before. Only years with works of any source count.
    """
    dated = works.where("publication_year IS NOT NULL").select(
        "id", F.col("publication_year").alias("published"), F.col("primary_location.source.id").alias("source_id"), "referenced_works")
    dated = stored(dated, "dated-works")
    items = dated.where(nonempty(F.col("source_id"))).select("id", "published", "source_id")
    years = dated.select(F.col("published").alias("year")).distinct()
    counted = (items.groupBy("source_id", "published").agg(F.count("*").alias("n"))
               .select("source_id", "n", F.explode(F.array(F.col("published") + 1, F.col("published") + 2)).alias("year"))
               .groupBy("source_id", "year").agg(F.sum("n").alias("n_items")).join(years, "year", "left_semi"))
    citing = dated.select(F.col("published").alias("year"), F.explode(F.array_distinct("referenced_works")).alias("id"))
    cited = (citing.join(items, "id").where((F.col("year") - F.col("published")).isin(1, 2))
             .groupBy("source_id", "year").agg(F.count("*").alias("n_citations")))
    found = (counted.join(cited, ["source_id", "year"], "left").fillna(0, ["n_citations"])
             .withColumn("impact_factor", F.col("n_citations") / F.col("n_items")))
    # One row for each source and year; a year has as many as there are sources.
    order = Window.partitionBy("year").orderBy(F.desc("impact_factor"))
    return found.withColumn("rank", F.rank().over(order))


def journal_impact_factor(spark: SparkSession, root: str) -> DataFrame:
    """Impact factor and rank of every source in every year."""
    works = first_seen(read_records(spark, root, "works").select(
        "id", "publication_year", "primary_location", "referenced_works", "source_file", "line_no"))
    names = flat_table(spark, root, "sources").select(F.col("id").alias("source_id"), "display_name")
    return impact_factors(works).join(names, "source_id", "left").select(
        "source_id", "year", "display_name", "n_items", "n_citations", "impact_factor", "rank")


JOURNAL_IMPACT_FACTOR_SQL = f"""
WITH works AS (SELECT id, publication_year AS y, primary_location.source.id AS source_id, referenced_works
               FROM ({first_seen_sql("work_records")}) WHERE publication_year IS NOT NULL),
years AS (SELECT DISTINCT y FROM works),
items AS (SELECT years.y AS year, source_id, id FROM works JOIN years ON years.y - works.y IN (1, 2) WHERE source_id <> ''),
cites AS (SELECT DISTINCT id AS citing, y AS year, UNNEST(referenced_works) AS id FROM works),
counts AS (SELECT source_id, year, COUNT(DISTINCT items.id) AS n_items, COUNT(citing) AS n_citations
           FROM items LEFT JOIN cites USING (year, id) GROUP BY 1, 2)
SELECT source_id, year, s.display_name, n_items, n_citations, n_citations / n_items AS impact_factor,
       CAST(RANK() OVER (PARTITION BY year ORDER BY n_citations / n_items DESC) AS INTEGER) AS rank
FROM counts LEFT JOIN ({first_seen_sql("source_records")}) s ON s.id = source_id
"""
