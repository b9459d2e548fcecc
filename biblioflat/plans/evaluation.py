"""Research evaluation: impact of institutions, and profiles of authors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from biblioflat.operators.records import first_seen
from biblioflat.operators.tables import build
from biblioflat.plans.flat_tables import TOPICS_SQL, WORKS_AUTHORSHIPS_SQL, WORKS_OPEN_ACCESS_SQL, WORKS_SQL, first_seen_sql, flat_table
from biblioflat.plans.flatten import write_entity
from biblioflat.plans.layout import AUTHOR_SORTED_TABLE, write_author_sorted
from biblioflat.session import stored, work_location
from biblioflat.sources.records import read_records
from biblioflat.sources.tables_io import read_table, table_path

#: A top work has fewer than one in this many peers above it.
TOP_SHARE = 10


# ---- institutions ----------------------------------------------------------------------

def work_fields(works: DataFrame, topics: DataFrame) -> DataFrame:
    """id and field_id of each work: the field of its best-scored topic that has one (ties: the smaller topic id)."""
    listed = works.select("id", F.explode("topics").alias("t")).select("id", F.col("t.id").alias("topic_id"), F.col("t.score").alias("score"))
    with_field = listed.join(topics.where("field_id IS NOT NULL").select(F.col("id").alias("topic_id"), "field_id"), "topic_id")
    best = F.struct(F.col("score").isNull(), -F.col("score"), "topic_id")
    return with_field.groupBy("id").agg(F.min_by("field_id", best).alias("field_id"))


def normalised_impact(cited: DataFrame) -> DataFrame:
    """id, impact and top of works (id, field_id, publication_year, c) among those of the same field and year.

    impact is c divided by the peers' mean. Peers are counted by their number of citations first, so a large field is
    ranked over its few distinct numbers and not work by work.
    """
    group = ["field_id", "publication_year"]
    counts = cited.groupBy(*group, "c").agg(F.count("*").alias("n"))
    peers, above = Window.partitionBy(*group), Window.partitionBy(*group).orderBy(F.desc("c"))
    n_peers, mean = F.sum("n").over(peers), F.sum(F.col("c").cast("double") * F.col("n")).over(peers) / F.sum("n").over(peers)
    scored = counts.select(*group, "c", F.when(mean > 0, F.col("c") / mean).otherwise(0.0).alias("impact"),
                           ((F.sum("n").over(above) - F.col("n")) * TOP_SHARE < n_peers).alias("top"))
    return cited.join(scored, [*group, "c"]).select("id", "impact", "top")


def institution_impact(spark: SparkSession, root: str) -> DataFrame:
    """Works, mean normalised impact and share of top works of every institution; a work counts once for each."""
    works = stored(first_seen(read_records(spark, root, "works")).select(
        "id", "publication_year", "cited_by_count", "topics", "authorships"), "works")
    cited = (works.where("publication_year IS NOT NULL").join(work_fields(works, flat_table(spark, root, "topics")), "id")
             .select("id", "field_id", "publication_year", F.coalesce("cited_by_count", F.lit(0)).alias("c")))
    impact = normalised_impact(stored(cited, "cited-works"))
    listed = build(works, "works_authorships").where("institution_id IS NOT NULL").select(F.col("work_id").alias("id"), "institution_id").distinct()
    found = listed.join(impact, "id").groupBy("institution_id").agg(
        F.count("*").alias("n_works"), F.avg("impact").alias("mean_impact"), F.avg(F.col("top").cast("int")).alias("top_share"))
    names = flat_table(spark, root, "institutions").select(F.col("id").alias("institution_id"), "display_name")
    return found.join(names, "institution_id", "left").select("institution_id", "display_name", "n_works", "mean_impact", "top_share")


INSTITUTION_IMPACT_SQL = f"""
WITH fs AS ({first_seen_sql("work_records")}),
fields AS (SELECT w.id, t.field_id FROM (SELECT id, UNNEST(topics) AS e FROM fs) w
           JOIN ({TOPICS_SQL}) t ON t.id = w.e.id AND t.field_id IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY w.id ORDER BY w.e.score DESC NULLS LAST, t.id) = 1),
cited AS (SELECT fs.id, field_id, publication_year AS y, COALESCE(cited_by_count, 0) AS c, authorships
          FROM fs JOIN fields USING (id) WHERE publication_year IS NOT NULL),
impact AS (SELECT *, CASE WHEN AVG(c) OVER p > 0 THEN c / AVG(c) OVER p ELSE 0 END AS impact,
                  (RANK() OVER (PARTITION BY field_id, y ORDER BY c DESC) - 1) * 10 < COUNT(*) OVER p AS top
           FROM cited WINDOW p AS (PARTITION BY field_id, y)),
listed AS (SELECT DISTINCT id, i.id AS institution_id FROM (
               SELECT id, UNNEST(a.institutions) AS i FROM (SELECT id, UNNEST(authorships) AS a FROM fs) WHERE a.author.id <> '')
           WHERE i.id <> '')
SELECT institution_id, ANY_VALUE(n.display_name) AS display_name, COUNT(*) AS n_works, AVG(impact) AS mean_impact,
       AVG(CAST(top AS INTEGER)) AS top_share
FROM listed JOIN impact USING (id) LEFT JOIN ({first_seen_sql("institution_records")}) n ON n.id = institution_id GROUP BY 1
"""


# ---- authors ---------------------------------------------------------------------------

def profiles(authorships: DataFrame, works: DataFrame, open_access: DataFrame) -> DataFrame:
    """One row for each author: works, citations, h-index, open-access works, first and last year.

    The h-index is the largest minimum of a number of citations and the works with at least as many. It is found
    over an author's distinct numbers, so an author of very many works isn't ranked work by work.
    """
    known = works.groupBy(F.col("id").alias("work_id")).agg(
        F.coalesce(F.max("cited_by_count"), F.lit(0)).alias("c"), F.min("publication_year").alias("y0"), F.max("publication_year").alias("y1"))
    free = open_access.where("is_oa").select("work_id", F.lit(1).alias("free")).distinct()
    rows = authorships.select("author_id", "work_id").distinct().join(known, "work_id", "left").join(free, "work_id", "left")
    counts = rows.groupBy("author_id", F.coalesce("c", F.lit(0)).alias("c")).agg(
        F.count("*").alias("n"), F.count("free").alias("n_free"), F.min("y0").alias("y0"), F.max("y1").alias("y1"))
    at_least = F.sum("n").over(Window.partitionBy("author_id").orderBy(F.desc("c")))
    return counts.withColumn("h", F.least("c", at_least)).groupBy("author_id").agg(
        F.sum("n").alias("n_works"), F.sum(F.col("n") * F.col("c")).alias("n_citations"), F.greatest(F.max("h"), F.lit(0)).cast("int").alias("h_index"),
        F.sum("n_free").alias("n_open_access"), F.min("y0").alias("first_year"), F.max("y1").alias("last_year"))


def profiles_of_tables(spark: SparkSession, tables: str, author: str | None = None) -> DataFrame:
    """Profiles from a folder of written flat tables, of all authors or of one.

    One author's works are found in the author-sorted copy of works_authorships, where a filter on the author skips all
    other row groups, and the tables of works are then read for these works only.
    """
    works, free = read_table(spark, tables, "works"), read_table(spark, tables, "works_open_access")
    if author is None:
        return profiles(read_table(spark, tables, "works_authorships"), works, free)
    own = spark.read.parquet(table_path(tables, AUTHOR_SORTED_TABLE)).where(F.col("author_id") == author)
    ids = stored(own.select("work_id").distinct(), "works-of-author")
    return profiles(own, works.join(ids.withColumnRenamed("work_id", "id"), "id", "left_semi"), free.join(ids, "work_id", "left_semi"))


def author_profiles(spark: SparkSession, root: str, author: str | None = None, out: str | None = None) -> DataFrame:
    """Write the tables that profiles need, with the author-sorted copy, and answer from them."""
    out = out or work_location(spark, "author_profiles")
    write_entity(read_records(spark, root, "works"), "works", out, only=["works_authorships", "works", "works_open_access"])
    if author is not None:
        write_author_sorted(spark, out)
    return profiles_of_tables(spark, out, author)


AUTHOR_PROFILES_SQL = f"""
WITH known AS (SELECT id, COALESCE(MAX(cited_by_count), 0) AS c, MIN(publication_year) AS y0, MAX(publication_year) AS y1
               FROM ({WORKS_SQL}) GROUP BY 1),
free AS (SELECT DISTINCT work_id AS id FROM ({WORKS_OPEN_ACCESS_SQL}) WHERE is_oa),
own AS (SELECT DISTINCT author_id, work_id AS id FROM ({WORKS_AUTHORSHIPS_SQL})),
ranked AS (SELECT *, row_number() OVER (PARTITION BY author_id ORDER BY c DESC) AS place, id IN (SELECT id FROM free) AS oa
           FROM own JOIN known USING (id))
SELECT author_id, COUNT(*) AS n_works, SUM(c) AS n_citations, CAST(COUNT(*) FILTER (c >= place) AS INTEGER) AS h_index,
       COUNT(*) FILTER (oa) AS n_open_access, MIN(y0) AS first_year, MAX(y1) AS last_year
FROM ranked GROUP BY 1
"""
