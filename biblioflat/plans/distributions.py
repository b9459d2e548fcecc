"""Profiles of the snapshot: topic, concept and subject distributions, open-access
figures, journal contents and yearly time series.

Distinct counts are computed as a deduplication followed by a plain count, each
step partially aggregated, and small dimension tables (topics, concepts, sources)
are joined after aggregation, when both sides are at their smallest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from biblioflat.operators.ranking import positions_within
from biblioflat.operators.records import latest
from biblioflat.operators.tables import build, entity_rows
from biblioflat.plans import flat_tables
from biblioflat.plans.flat_tables import flat_table
from biblioflat.sources.records import read_records


def _count_distinct_works(df: DataFrame, keys: list[str]) -> DataFrame:
    return (df.select(*keys, "work_id").distinct()
            .groupBy(*keys).agg(F.count(F.lit(1)).alias("n_works")))


def topic_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Works per topic with the topic's subfield, field and domain names."""
    counts = _count_distinct_works(flat_table(spark, root, "works_topics"), ["topic_id"])
    topics = flat_table(spark, root, "topics").select(
        F.col("id").alias("topic_id"), "display_name", "subfield_display_name",
        "field_display_name", "domain_display_name")
    return counts.join(topics, "topic_id", "left").select(
        "topic_id", "display_name", "subfield_display_name", "field_display_name",
        "domain_display_name", "n_works")


def domain_field_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Works per (domain, field) of the topic hierarchy; a work counts once per field."""
    topics = flat_table(spark, root, "topics").select(
        F.col("id").alias("topic_id"), "domain_display_name", "field_display_name")
    tagged = flat_table(spark, root, "works_topics").select("work_id", "topic_id").distinct()
    joined = tagged.join(topics, "topic_id", "left")
    return _count_distinct_works(joined, ["domain_display_name", "field_display_name"])


def concept_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Works tagged with each concept, with its name and level."""
    counts = _count_distinct_works(flat_table(spark, root, "works_concepts"), ["concept_id"])
    concepts = flat_table(spark, root, "concepts").select(
        F.col("id").alias("concept_id"), "display_name", "level")
    return counts.join(concepts, "concept_id", "left").select(
        "concept_id", "display_name", "level", "n_works")


def mesh_descriptor_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per subject heading: its name, works, and works where it is a major topic."""
    mesh = flat_table(spark, root, "works_mesh").where(F.col("descriptor_ui").isNotNull())
    per_work = mesh.groupBy("descriptor_ui", "work_id").agg(
        F.min("descriptor_name").alias("name"),
        F.max(F.coalesce(F.col("is_major_topic"), F.lit(False))).alias("major"))
    return per_work.groupBy("descriptor_ui").agg(
        F.min("name").alias("descriptor_name"),
        F.count(F.lit(1)).alias("n_works"),
        F.count(F.when(F.col("major"), F.lit(1))).alias("n_major_works"))


def oa_status_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Works per publication year and open-access status."""
    years = flat_table(spark, root, "works").select(
        F.col("id").alias("work_id"), "publication_year").distinct()
    statuses = flat_table(spark, root, "works_open_access").select("work_id", "oa_status").distinct()
    combos = years.join(statuses, "work_id", "left")
    return _count_distinct_works(combos, ["publication_year", "oa_status"])


def open_access_works(spark: SparkSession, root: str, status: str = "gold") -> DataFrame:
    """Works that are open access with the given status, with their smallest OA URL."""
    oa = flat_table(spark, root, "works_open_access").where(
        (F.col("is_oa") == F.lit(True)) & (F.col("oa_status") == status))
    return oa.groupBy("work_id").agg(F.min("oa_url").alias("oa_url"))


def source_oa_share(spark: SparkSession, root: str) -> DataFrame:
    """Per primary source: its works, how many are open access, and the share."""
    primary = flat_table(spark, root, "works_primary_locations").select("source_id", "work_id").distinct()
    oa_ids = (flat_table(spark, root, "works_open_access").where(F.col("is_oa") == F.lit(True))
              .select("work_id").distinct().withColumn("_oa", F.lit(1)))
    per_source = primary.join(oa_ids, "work_id", "left").groupBy("source_id").agg(
        F.count(F.lit(1)).alias("n_works"), F.count("_oa").alias("n_oa_works"))
    names = flat_table(spark, root, "sources").select(F.col("id").alias("source_id"), "display_name")
    return per_source.join(names, "source_id", "left").select(
        "source_id", "display_name", "n_works", "n_oa_works",
        (F.col("n_oa_works").cast("double") / F.col("n_works").cast("double")).alias("oa_share"))


def oa_full_text_links(spark: SparkSession, root: str) -> DataFrame:
    """Per work: its distinct open-access PDF links and the number of sources offering them."""
    locs = flat_table(spark, root, "works_locations").where(
        (F.col("is_oa") == F.lit(True)) & F.col("pdf_url").isNotNull())
    return locs.groupBy("work_id").agg(
        F.array_sort(F.collect_set("pdf_url")).alias("pdf_urls"),
        F.count_distinct("source_id").alias("n_sources"))


def journal_issue_contents(spark: SparkSession, root: str) -> DataFrame:
    """Table of contents of every journal issue, in page order.

    Issues are numbered with a distributed ordering, so a repository whose
    "issue" holds a large share of all works is not sorted inside one task.
    """
    primary = (flat_table(spark, root, "works_primary_locations")
               .select("work_id", "source_id").where(F.col("source_id").isNotNull()).distinct())
    biblio = (flat_table(spark, root, "works_biblio")
              .where(F.col("volume").isNotNull() & F.col("issue").isNotNull())
              .groupBy("work_id", "volume", "issue")
              .agg(F.min("first_page").alias("first_page"), F.min("last_page").alias("last_page")))
    titles = flat_table(spark, root, "works").groupBy(F.col("id").alias("work_id")).agg(
        F.min("title").alias("title"))
    rows = primary.join(biblio, "work_id").join(titles, "work_id", "left")
    numeric = F.col("first_page").rlike(r"^[0-9]+\z")
    # Numbers of any length: fewer digits come first, then the digits as text.
    digits = F.when(numeric, F.regexp_replace("first_page", "^0+", ""))
    page_key = F.struct(F.length(digits).alias("n"), digits.alias("digits"))
    ordered = rows.withColumn("_num", page_key).withColumn("_other", ~F.coalesce(numeric, F.lit(False)))
    placed = positions_within(
        ordered, ["source_id", "volume", "issue"],
        [F.col("_other").asc(), F.col("_num").asc_nulls_last(), F.col("work_id").asc()],
        "page_order")
    return placed.select("source_id", "volume", "issue", "work_id", "first_page", "last_page",
                         "title", F.col("page_order").cast("int").alias("page_order"))


def _latest_counts(records: DataFrame, key: str) -> DataFrame:
    rows = latest(records.select("id", "counts_by_year", "source_file", "line_no"))
    return rows.select(F.col("id").alias(key), F.explode(
        F.filter(F.col("counts_by_year"), lambda e: e.isNotNull())).alias("e"))


def author_yearly_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per-author yearly works and citations from each author's latest record."""
    return _latest_counts(read_records(spark, root, "authors"), "author_id").select(
        "author_id", "e.year", "e.works_count", "e.cited_by_count", "e.oa_works_count")


def country_yearly_output(spark: SparkSession, root: str) -> DataFrame:
    """Upstream yearly work and citation counts summed over each country's institutions.

    The country and the yearly counts come from the same first-seen institution record.
    """
    parents = entity_rows(read_records(spark, root, "institutions"), "institutions")
    yearly = build(parents, "institutions_counts_by_year")
    country = parents.select(F.col("id").alias("institution_id"), "country_code")
    rows = yearly.join(country, "institution_id")
    return rows.groupBy("country_code", "year").agg(
        F.sum(F.col("works_count").cast("bigint")).alias("works_count"),
        F.sum(F.col("cited_by_count").cast("bigint")).alias("cited_by_count"),
        F.count_distinct("institution_id").alias("n_institutions"))


def author_yearly_count_check(spark: SparkSession, root: str) -> DataFrame:
    """Stored yearly work counts of each author against works found in the snapshot."""
    stored = (_latest_counts(read_records(spark, root, "authors"), "author_id")
              .groupBy("author_id", F.col("e.year").alias("year"))
              .agg(F.max("e.works_count").alias("stored_works")))
    links = flat_table(spark, root, "works_authorships").select("author_id", "work_id").distinct()
    years = (flat_table(spark, root, "works").where(F.col("publication_year").isNotNull())
             .select(F.col("id").alias("work_id"), F.col("publication_year").alias("year")).distinct())
    computed = (links.join(years, "work_id").groupBy("author_id", "year")
                .agg(F.count(F.lit(1)).alias("computed_works")))
    both = stored.join(computed, ["author_id", "year"], "full")
    return both.select(
        "author_id", F.col("year").cast("int").alias("year"), "stored_works", "computed_works",
        (F.col("stored_works").cast("bigint") - F.col("computed_works")).alias("difference"))


# ---- the same profiles stated in DuckDB SQL -------------------------------------------

TOPIC_DISTRIBUTION_SQL = f"""
WITH works_topics AS ({flat_tables.WORKS_TOPICS_SQL}), topics AS ({flat_tables.TOPICS_NAMES_SQL})
SELECT wt.topic_id, t.display_name, t.subfield_display_name, t.field_display_name,
       t.domain_display_name, COUNT(DISTINCT wt.work_id) AS n_works
FROM works_topics wt LEFT JOIN topics t ON t.id = wt.topic_id
GROUP BY 1, 2, 3, 4, 5
"""

DOMAIN_FIELD_DISTRIBUTION_SQL = f"""
WITH works_topics AS ({flat_tables.WORKS_TOPICS_SQL}), topics AS ({flat_tables.TOPICS_NAMES_SQL})
SELECT t.domain_display_name, t.field_display_name, COUNT(DISTINCT wt.work_id) AS n_works
FROM works_topics wt LEFT JOIN topics t ON t.id = wt.topic_id
GROUP BY 1, 2
"""

CONCEPT_DISTRIBUTION_SQL = f"""
WITH works_concepts AS ({flat_tables.WORKS_CONCEPTS_SQL}),
concepts AS ({flat_tables.CONCEPTS_NAMES_SQL})
SELECT wc.concept_id, c.display_name, c.level, COUNT(DISTINCT wc.work_id) AS n_works
FROM works_concepts wc LEFT JOIN concepts c ON c.id = wc.concept_id
GROUP BY 1, 2, 3
"""

MESH_DESCRIPTOR_COUNTS_SQL = f"""
WITH works_mesh AS ({flat_tables.WORKS_MESH_SQL})
SELECT descriptor_ui, MIN(descriptor_name) AS descriptor_name,
       COUNT(DISTINCT work_id) AS n_works,
       COUNT(DISTINCT work_id) FILTER (WHERE is_major_topic) AS n_major_works
FROM works_mesh WHERE descriptor_ui IS NOT NULL
GROUP BY descriptor_ui
"""

OA_STATUS_BY_YEAR_SQL = f"""
WITH works AS ({flat_tables.WORKS_SQL}), oa AS ({flat_tables.WORKS_OPEN_ACCESS_STATUS_SQL}),
years AS (SELECT DISTINCT id, publication_year FROM works),
statuses AS (SELECT DISTINCT w.id, oa.oa_status
             FROM (SELECT DISTINCT id FROM works) w LEFT JOIN oa ON oa.work_id = w.id)
SELECT y.publication_year, s.oa_status, COUNT(DISTINCT y.id) AS n_works
FROM years y JOIN statuses s ON s.id = y.id
GROUP BY 1, 2
"""

AUTHOR_YEARLY_COUNTS_SQL = f"""
SELECT author_id, e.year AS year, e.works_count, e.cited_by_count, e.oa_works_count
FROM (SELECT id AS author_id, UNNEST(counts_by_year) AS e
      FROM ({flat_tables.latest_sql("author_records")}))
WHERE e IS NOT NULL
"""

COUNTRY_YEARLY_OUTPUT_SQL = f"""
WITH inst AS ({flat_tables.first_seen_sql("institution_records")}),
yearly AS (SELECT institution_id, e.year AS year, e.works_count, e.cited_by_count
           FROM (SELECT id AS institution_id, UNNEST(counts_by_year) AS e FROM inst)
           WHERE e IS NOT NULL)
SELECT i.country_code, y.year, CAST(SUM(y.works_count) AS BIGINT) AS works_count,
       CAST(SUM(y.cited_by_count) AS BIGINT) AS cited_by_count,
       COUNT(DISTINCT y.institution_id) AS n_institutions
FROM yearly y JOIN inst i ON i.id = y.institution_id
GROUP BY 1, 2
"""

AUTHOR_YEARLY_COUNT_CHECK_SQL = f"""
WITH works_authorships AS ({flat_tables.WORKS_AUTHORSHIPS_SQL}), works AS ({flat_tables.WORKS_SQL}),
stored AS (SELECT author_id, e.year AS year, MAX(e.works_count) AS stored_works
           FROM (SELECT id AS author_id, UNNEST(counts_by_year) AS e
                 FROM ({flat_tables.latest_sql("author_records")}))
           WHERE e IS NOT NULL GROUP BY 1, 2),
computed AS (SELECT wa.author_id, w.publication_year AS year, COUNT(DISTINCT wa.work_id) AS computed_works
             FROM works_authorships wa JOIN works w ON w.id = wa.work_id
             WHERE w.publication_year IS NOT NULL GROUP BY 1, 2)
SELECT COALESCE(s.author_id, c.author_id) AS author_id,
       CAST(COALESCE(s.year, c.year) AS INTEGER) AS year, s.stored_works, c.computed_works,
       CAST(s.stored_works AS BIGINT) - c.computed_works AS difference
FROM stored s FULL OUTER JOIN computed c ON s.author_id = c.author_id AND s.year = c.year
"""

SOURCE_OA_SHARE_SQL = f"""
WITH primary_locations AS ({flat_tables.WORKS_PRIMARY_LOCATIONS_SQL}),
oa AS ({flat_tables.WORKS_OPEN_ACCESS_SQL}),
src AS ({flat_tables.first_seen_sql("source_records")}),
per AS (SELECT p.source_id, COUNT(DISTINCT p.work_id) AS n_works,
               COUNT(DISTINCT p.work_id) FILTER (WHERE o.work_id IS NOT NULL) AS n_oa_works
        FROM primary_locations p
        LEFT JOIN (SELECT DISTINCT work_id FROM oa WHERE is_oa) o ON o.work_id = p.work_id
        GROUP BY 1)
SELECT per.source_id, s.display_name, n_works, n_oa_works,
       CAST(n_oa_works AS DOUBLE) / n_works AS oa_share
FROM per LEFT JOIN src s ON s.id = per.source_id
"""

OPEN_ACCESS_WORKS_SQL = f"""
SELECT work_id, MIN(oa_url) AS oa_url
FROM ({flat_tables.WORKS_OPEN_ACCESS_SQL})
WHERE is_oa AND oa_status = 'gold'
GROUP BY work_id
"""

OA_FULL_TEXT_LINKS_SQL = f"""
SELECT work_id, list_sort(list_distinct(list(pdf_url))) AS pdf_urls,
       COUNT(DISTINCT source_id) AS n_sources
FROM ({flat_tables.WORKS_LOCATIONS_SQL})
WHERE is_oa AND pdf_url IS NOT NULL
GROUP BY work_id
"""

JOURNAL_ISSUE_CONTENTS_SQL = f"""
WITH works AS ({flat_tables.WORKS_SQL}),
pl AS (SELECT DISTINCT work_id, source_id FROM ({flat_tables.WORKS_PRIMARY_LOCATIONS_SQL})),
bib AS (SELECT work_id, volume, issue, MIN(first_page) AS first_page, MIN(last_page) AS last_page
        FROM ({flat_tables.WORKS_BIBLIO_SQL})
        WHERE volume IS NOT NULL AND issue IS NOT NULL GROUP BY 1, 2, 3),
t AS (SELECT id AS work_id, MIN(title) AS title FROM works GROUP BY id),
issue_rows AS (SELECT pl.source_id, bib.volume, bib.issue, pl.work_id, bib.first_page,
                      bib.last_page, t.title,
                      COALESCE(regexp_full_match(bib.first_page, '[0-9]+'), FALSE) AS numeric
               FROM pl JOIN bib ON bib.work_id = pl.work_id LEFT JOIN t ON t.work_id = pl.work_id)
SELECT source_id, volume, issue, work_id, first_page, last_page, title,
       CAST(row_number() OVER (PARTITION BY source_id, volume, issue
                               ORDER BY NOT numeric,
                                        CASE WHEN numeric THEN CAST(first_page AS DECIMAL(38, 0)) END
                                            NULLS LAST,
                                        work_id) AS INTEGER) AS page_order
FROM issue_rows
"""
