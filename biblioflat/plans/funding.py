"""What each funder's money produced, from a list of (work_id, funder) kept outside the snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from biblioflat.functions.fields import entry
from biblioflat.operators.records import first_seen
from biblioflat.plans.duplicates import plain_text
from biblioflat.plans.flat_tables import first_seen_sql
from biblioflat.session import stored
from biblioflat.sources.records import read_records

FUNDERS_TABLE = "work_funders"


def outputs_by_funder(funders: DataFrame, works: DataFrame) -> DataFrame:
    """Works, citations and open access for each funder and publication year.

    `works` has one row for each work id. Names differing in case or spaces are one funder, a work counts once for each
    funder, and rows of unknown works or without a name are left out.
    """
    known = works.select(F.col("id").alias("work_id"), "publication_year", F.coalesce("cited_by_count", F.lit(0)).alias("citations"),
                         F.coalesce(entry(F.col("open_access"), "is_oa").cast("boolean"), F.lit(False)).alias("free"))
    paid = stored(funders.select("work_id", plain_text(F.col("funder")).alias("funder")).dropna().distinct(), "paid")
    shared = paid.groupBy("work_id").agg((F.count("*") > 1).alias("cofunded"))
    return (paid.join(shared, "work_id").join(known, "work_id").groupBy("funder", "publication_year").agg(
        F.count("*").alias("n_works"), F.sum("citations").alias("n_citations"), F.count_if("free").alias("n_open_access"),
        F.avg(F.col("free").cast("int")).alias("oa_share"), F.count_if("cofunded").alias("n_cofunded")))


def funder_outputs(spark: SparkSession, root: str, works: DataFrame | None = None) -> DataFrame:
    """The funder report over all works, or over those whose ids are the first column of `works`."""
    known = first_seen(read_records(spark, root, "works").select(
        "id", "publication_year", "cited_by_count", "open_access", "source_file", "line_no"))
    if works is not None:
        known = known.join(works.select(F.col(works.columns[0]).alias("id")).distinct(), "id", "left_semi")
    return outputs_by_funder(spark.read.parquet(f"{root.rstrip('/')}/{FUNDERS_TABLE}.parquet"), known)


FUNDER_OUTPUTS_SQL = f"""
WITH paid AS (SELECT DISTINCT work_id AS id, trim(regexp_replace(lower(funder), '\\s+', ' ', 'g')) AS funder
              FROM {FUNDERS_TABLE} WHERE trim(regexp_replace(funder, '\\s+', ' ', 'g')) <> ''),
known AS (SELECT id, publication_year, COALESCE(cited_by_count, 0) AS c,
                 COALESCE(list_filter(open_access, lambda e: e.key = 'is_oa')[1].value = 'true', FALSE) AS oa
          FROM ({first_seen_sql("work_records")}))
SELECT funder, publication_year, COUNT(*) AS n_works, SUM(c) AS n_citations, COUNT(*) FILTER (oa) AS n_open_access,
       AVG(CAST(oa AS INTEGER)) AS oa_share, COUNT(*) FILTER ((SELECT COUNT(*) FROM paid p WHERE p.id = k.id) > 1) AS n_cofunded
FROM paid JOIN known k USING (id) GROUP BY 1, 2
"""
