"""Identifier lookups: DOIs, PubMed ids and ISSNs resolved to graph ids.

Query sets are DataFrames (by default derived from the records themselves, so the
work grows with the data) or Python lists; the match is an equi-join on a
normalised key, never a scan per query.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from biblioflat.operators.records import first_seen
from biblioflat.plans import flat_tables
from biblioflat.plans.flat_tables import flat_table
from biblioflat.sources.records import read_records

Queries = Iterable[str] | DataFrame | None


def _queries(spark: SparkSession, given: Queries, default: DataFrame, name: str) -> DataFrame:
    if given is None:
        q = default
    elif isinstance(given, DataFrame):
        q = given.select(F.col(given.columns[0]))
    else:
        q = spark.createDataFrame([(v,) for v in given], "q string")
    return q.toDF(name).where(F.col(name).isNotNull()).distinct()


def doi_lookup(spark: SparkSession, root: str, dois: Queries = None) -> DataFrame:
    """Work ids whose identifier DOI equals a query DOI, ignoring case."""
    default = read_records(spark, root, "works").select("doi")
    q = _queries(spark, dois, default, "query_doi")
    ids = flat_table(spark, root, "works_ids").where(F.col("doi").isNotNull()).select(
        F.lower("doi").alias("_k"), "work_id")
    return (q.join(ids, F.lower(q["query_doi"]) == ids["_k"])
            .select("query_doi", "work_id").distinct())


def pmid_lookup(spark: SparkSession, root: str, pmids: Queries = None) -> DataFrame:
    """Work ids whose PubMed id equals a query exactly."""
    listed = F.filter(F.col("ids"), lambda e: e["key"] == F.lit("pmid"))
    default = read_records(spark, root, "works").select(
        F.explode(F.transform(listed, lambda e: e["value"])))
    q = _queries(spark, pmids, default, "query_pmid")
    ids = flat_table(spark, root, "works_ids").select(F.col("pmid").alias("query_pmid"), "work_id")
    return q.join(ids, "query_pmid").select("query_pmid", "work_id").distinct()


def issn_lookup(spark: SparkSession, root: str, issns: Queries = None) -> DataFrame:
    """Sources whose linking ISSN or any listed ISSN equals a query, ignoring letter case."""
    recs = read_records(spark, root, "sources")
    default = recs.select(F.explode(F.col("issn")))
    q = _queries(spark, issns, default, "query_issn")
    src = first_seen(recs.select("id", "issn_l", "issn", "display_name", "source_file", "line_no"))
    keys = src.select(
        F.col("id").alias("source_id"), "display_name",
        F.explode(F.array_distinct(F.concat(F.array(F.col("issn_l")),
                                            F.coalesce(F.col("issn"), F.array().cast("array<string>")))
                                   )).alias("_issn"),
    ).where(F.col("_issn").isNotNull()).select(F.lower("_issn").alias("_k"), "source_id", "display_name")
    return (q.join(keys, F.lower(q["query_issn"]) == keys["_k"])
            .select("query_issn", "source_id", "display_name").distinct())


# ---- the same lookups stated in DuckDB SQL -------------------------------------------

DOI_LOOKUP_SQL = f"""
WITH works_ids AS ({flat_tables.WORKS_IDS_SQL}),
q AS (SELECT DISTINCT doi AS query_doi FROM work_records WHERE doi IS NOT NULL)
SELECT DISTINCT q.query_doi, i.work_id
FROM q JOIN works_ids i ON lower(i.doi) = lower(q.query_doi)
"""

PMID_LOOKUP_SQL = f"""
WITH works_ids AS ({flat_tables.WORKS_IDS_SQL}),
q AS (SELECT DISTINCT e.value AS query_pmid
      FROM (SELECT UNNEST(ids) AS e FROM work_records) WHERE e.key = 'pmid' AND e.value IS NOT NULL)
SELECT DISTINCT q.query_pmid, i.work_id
FROM q JOIN works_ids i ON i.pmid = q.query_pmid
"""

ISSN_LOOKUP_SQL = f"""
WITH src AS ({flat_tables.first_seen_sql("source_records")}),
q AS (SELECT DISTINCT x AS query_issn FROM (SELECT UNNEST(issn) AS x FROM source_records)
      WHERE x IS NOT NULL),
issn_keys AS (SELECT id, display_name, issn_l AS k FROM src
              UNION ALL SELECT id, display_name, UNNEST(issn) FROM src)
SELECT DISTINCT q.query_issn, k.id AS source_id, k.display_name
FROM q JOIN issn_keys k ON lower(k.k) = lower(q.query_issn)
"""
