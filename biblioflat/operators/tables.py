"""Builders of the 33 flat tables from parsed entity records.

Each builder takes the entity's parent rows (usable ids; first-seen only for the
deduplicated entities, see `entity_rows`) and returns the table in its catalogue
schema. Builders are plain projections, filters and explodes, so Catalyst prunes
the record columns each table needs down to the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from biblioflat import catalog
from biblioflat.functions.fields import (
    entry,
    first_nonempty_array,
    first_nonempty_string,
    has_entries,
    id_or_text,
    join_keywords,
    nonempty,
    strict_bigint,
)
from biblioflat.functions.json_text import (
    inverted_index_json,
    json_list_text,
    json_text,
)
from biblioflat.operators.records import first_seen, require_id


def entity_rows(records: DataFrame, entity: str) -> DataFrame:
    """Parent rows of an entity: every usable record, or the first-seen one per id."""
    if entity in catalog.DEDUPLICATED:
        return first_seen(records)
    return require_id(records)


def conform(df: DataFrame, table: str) -> DataFrame:
    """Select the table's columns in catalogue order with catalogue types."""
    spec = catalog.spec(table)
    return df.select(*[F.col(c).cast(t).alias(c) for c, t in spec.columns])


def _children(parent: DataFrame, parent_key: str, arr: str, keep: Callable[[Column], Column] | None = None):
    """One row per element of a list column, with the parent id; null lists and elements give nothing."""
    elements = F.filter(F.col(arr), keep) if keep else F.filter(F.col(arr), lambda e: e.isNotNull())
    return parent.select(F.col("id").alias(parent_key), F.explode(elements).alias("e"))


def _with_id(e: Column) -> Column:
    return e.isNotNull() & nonempty(e["id"])


def _counts_by_year(parent: DataFrame, key: str) -> DataFrame:
    return _children(parent, key, "counts_by_year").select(
        key, "e.year", "e.works_count", "e.cited_by_count", "e.oa_works_count"
    )


def _kv_table(parent: DataFrame, key: str, obj: str, fields: dict[str, Column | None]) -> DataFrame:
    """One row per parent whose key/value object has at least one key."""
    kv = F.col(obj)
    cols = [F.col("id").alias(key)]
    for name, expr in fields.items():
        cols.append((expr if expr is not None else entry(kv, name)).alias(name))
    return parent.where(has_entries(kv)).select(*cols)


def _location(parent: DataFrame, loc: Column) -> DataFrame:
    return parent.select(F.col("id").alias("work_id"), loc.alias("l")).where(
        F.col("l").isNotNull() & nonempty(F.col("l.source.id"))
    ).select(
        "work_id",
        F.col("l.source.id").alias("source_id"),
        "l.landing_page_url", "l.pdf_url", "l.is_oa", "l.version", "l.license",
    )


# ---- authors -------------------------------------------------------------------

def authors(p: DataFrame) -> DataFrame:
    return p.select(
        "id", "orcid", "display_name",
        json_text(F.col("display_name_alternatives")).alias("display_name_alternatives"),
        "works_count", "cited_by_count",
        F.col("last_known_institution.id").alias("last_known_institution"),
        "works_api_url", "updated_date",
    )


def authors_ids(p: DataFrame) -> DataFrame:
    ids = F.col("ids")
    return _kv_table(p, "author_id", "ids", {
        "graph_id": None, "orcid": None, "scopus": None, "twitter": None, "wikipedia": None,
        "mag": strict_bigint(entry(ids, "mag")),
    })


def authors_counts_by_year(p: DataFrame) -> DataFrame:
    return _counts_by_year(p, "author_id")


# ---- topics --------------------------------------------------------------------

def topics(p: DataFrame) -> DataFrame:
    siblings = F.transform(
        F.filter(F.col("siblings"), lambda s: s.isNotNull()),
        lambda s: F.struct(s["id"].alias("id"), s["display_name"].alias("display_name")),
    )
    return p.select(
        "id", "display_name",
        F.col("subfield.id").alias("subfield_id"),
        F.col("subfield.display_name").alias("subfield_display_name"),
        F.col("field.id").alias("field_id"),
        F.col("field.display_name").alias("field_display_name"),
        F.col("domain.id").alias("domain_id"),
        F.col("domain.display_name").alias("domain_display_name"),
        "description",
        join_keywords(F.col("keywords")).alias("keywords"),
        "works_api_url",
        entry(F.col("ids"), "wikipedia").alias("wikipedia_id"),
        "works_count", "cited_by_count",
        first_nonempty_string(F.col("updated"), F.col("updated_date")).alias("updated_date"),
        json_text(F.when(F.col("siblings").isNotNull(), siblings)).alias("siblings"),
    )


# ---- concepts ------------------------------------------------------------------

def concepts(p: DataFrame) -> DataFrame:
    return p.select(
        "id", "wikidata", "display_name", "level", "description", "works_count",
        "cited_by_count", "image_url", "image_thumbnail_url", "works_api_url", "updated_date",
    )


def concepts_ancestors(p: DataFrame) -> DataFrame:
    return _children(p, "concept_id", "ancestors", _with_id).select(
        "concept_id", F.col("e.id").alias("ancestor_id")
    )


def concepts_counts_by_year(p: DataFrame) -> DataFrame:
    return _counts_by_year(p, "concept_id")


def concepts_ids(p: DataFrame) -> DataFrame:
    ids = F.col("ids")
    return _kv_table(p, "concept_id", "ids", {
        "graph_id": None, "wikidata": None, "wikipedia": None,
        "umls_aui": json_list_text(entry(ids, "umls_aui")),
        "umls_cui": json_list_text(entry(ids, "umls_cui")),
        "mag": strict_bigint(entry(ids, "mag")),
    })


def concepts_related_concepts(p: DataFrame) -> DataFrame:
    return _children(p, "concept_id", "related_concepts", _with_id).select(
        "concept_id", F.col("e.id").alias("related_concept_id"),
        F.col("e.score").cast("float").alias("score"),
    )


# ---- institutions --------------------------------------------------------------

def institutions(p: DataFrame) -> DataFrame:
    return p.select(
        "id", "ror", "display_name", "country_code", "type", "homepage_url", "image_url",
        "image_thumbnail_url",
        json_text(F.col("display_name_acronyms")).alias("display_name_acronyms"),
        json_text(F.col("display_name_alternatives")).alias("display_name_alternatives"),
        "works_count", "cited_by_count", "works_api_url", "updated_date",
    )


def institutions_ids(p: DataFrame) -> DataFrame:
    ids = F.col("ids")
    return _kv_table(p, "institution_id", "ids", {
        "graph_id": None, "ror": None, "grid": None, "wikipedia": None, "wikidata": None,
        "mag": strict_bigint(entry(ids, "mag")),
    })


def institutions_geo(p: DataFrame) -> DataFrame:
    geo = F.col("geo")
    return _kv_table(p, "institution_id", "geo", {
        "city": None, "geonames_city_id": None, "region": None, "country_code": None,
        "country": None,
        "latitude": entry(geo, "latitude").cast("float"),
        "longitude": entry(geo, "longitude").cast("float"),
    })


def institutions_associated_institutions(p: DataFrame) -> DataFrame:
    used = first_nonempty_array(F.col("associated_institutions"), F.col("associated_insitutions"))
    return (
        p.select("id", used.alias("_assoc"))
        .transform(lambda d: _children(d, "institution_id", "_assoc", _with_id))
        .select("institution_id", F.col("e.id").alias("associated_institution_id"),
                F.col("e.relationship").alias("relationship"))
    )


def institutions_counts_by_year(p: DataFrame) -> DataFrame:
    return _counts_by_year(p, "institution_id")


# ---- publishers ----------------------------------------------------------------

def publishers(p: DataFrame) -> DataFrame:
    return p.select(
        "id", "display_name",
        json_text(F.col("alternate_titles")).alias("alternate_titles"),
        json_text(F.col("country_codes")).alias("country_codes"),
        "hierarchy_level",
        id_or_text(F.col("parent_publisher")).alias("parent_publisher"),
        "works_count", "cited_by_count", "sources_api_url", "updated_date",
    )


def publishers_ids(p: DataFrame) -> DataFrame:
    return _kv_table(p, "publisher_id", "ids", {"graph_id": None, "ror": None, "wikidata": None})


def publishers_counts_by_year(p: DataFrame) -> DataFrame:
    return _counts_by_year(p, "publisher_id")


# ---- sources -------------------------------------------------------------------

def sources(p: DataFrame) -> DataFrame:
    return p.select(
        "id", "issn_l",
        json_text(F.col("issn"), ascii_only=True).alias("issn"),
        "display_name", "publisher", "works_count", "cited_by_count", "is_oa", "is_in_doaj",
        "homepage_url", "works_api_url", "updated_date",
    )


def sources_ids(p: DataFrame) -> DataFrame:
    ids = F.col("ids")
    return _kv_table(p, "source_id", "ids", {
        "graph_id": None, "issn_l": None,
        "issn": json_list_text(entry(ids, "issn"), ascii_only=True),
        "mag": strict_bigint(entry(ids, "mag")),
        "wikidata": None, "fatcat": None,
    })


def sources_counts_by_year(p: DataFrame) -> DataFrame:
    return _counts_by_year(p, "source_id")


# ---- works ---------------------------------------------------------------------

def works(p: DataFrame) -> DataFrame:
    return p.select(
        "id", "doi", "title", "display_name", "publication_year", "publication_date", "type",
        "cited_by_count", "is_retracted", "is_paratext", "cited_by_api_url",
        inverted_index_json(F.col("abstract_inverted_index")).alias("abstract_inverted_index"),
        "language",
    )


def works_primary_locations(p: DataFrame) -> DataFrame:
    return _location(p, F.col("primary_location"))


def works_best_oa_locations(p: DataFrame) -> DataFrame:
    return _location(p, F.col("best_oa_location"))


def works_locations(p: DataFrame) -> DataFrame:
    return _location(
        p.select("id", F.explode(F.col("locations")).alias("_loc")), F.col("_loc")
    )


def _with_author(a: Column) -> Column:
    return a.isNotNull() & nonempty(a["author"]["id"])


def works_authorships(p: DataFrame) -> DataFrame:
    rows = _children(p, "work_id", "authorships", _with_author)
    institutions = F.filter(F.col("e.institutions"), _with_id)
    return rows.select(
        "work_id",
        F.col("e.author_position").alias("author_position"),
        F.col("e.author.id").alias("author_id"),
        F.explode_outer(institutions).alias("i"),
        F.col("e.raw_affiliation_string").alias("raw_affiliation_string"),
    ).select("work_id", "author_position", "author_id",
             F.col("i.id").alias("institution_id"), "raw_affiliation_string")


def works_biblio(p: DataFrame) -> DataFrame:
    return _kv_table(p, "work_id", "biblio",
                     {"volume": None, "issue": None, "first_page": None, "last_page": None})


def works_topics(p: DataFrame) -> DataFrame:
    return _children(p, "work_id", "topics", _with_id).select(
        "work_id", F.col("e.id").alias("topic_id"), F.col("e.score").cast("float").alias("score")
    )


def works_concepts(p: DataFrame) -> DataFrame:
    return _children(p, "work_id", "concepts", _with_id).select(
        "work_id", F.col("e.id").alias("concept_id"), F.col("e.score").cast("float").alias("score")
    )


def works_ids(p: DataFrame) -> DataFrame:
    ids = F.col("ids")
    return _kv_table(p, "work_id", "ids", {
        "graph_id": None, "doi": None,
        "mag": strict_bigint(entry(ids, "mag")),
        "pmid": None, "pmcid": None,
    })


def works_mesh(p: DataFrame) -> DataFrame:
    return _children(p, "work_id", "mesh").select(
        "work_id", "e.descriptor_ui", "e.descriptor_name", "e.qualifier_ui", "e.qualifier_name",
        "e.is_major_topic",
    )


def works_open_access(p: DataFrame) -> DataFrame:
    oa = F.col("open_access")
    return _kv_table(p, "work_id", "open_access", {
        "is_oa": entry(oa, "is_oa").cast("boolean"),
        "oa_status": None, "oa_url": None,
        "any_repository_has_fulltext": entry(oa, "any_repository_has_fulltext").cast("boolean"),
    })


def _id_edges(p: DataFrame, arr: str, target: str) -> DataFrame:
    return p.select(F.col("id").alias("work_id"), F.explode(F.col(arr)).alias(target)).where(
        nonempty(F.col(target))
    )


def works_referenced_works(p: DataFrame) -> DataFrame:
    return _id_edges(p, "referenced_works", "referenced_work_id")


def works_related_works(p: DataFrame) -> DataFrame:
    return _id_edges(p, "related_works", "related_work_id")


BUILDERS: dict[str, Callable[[DataFrame], DataFrame]] = {
    name: globals()[name] for name in catalog.TABLES
}


def build(parent_rows: DataFrame, table: str) -> DataFrame:
    """Build one flat table from its entity's parent rows, in catalogue schema."""
    return conform(BUILDERS[table](parent_rows), table)


def build_from_records(records: DataFrame, table: str) -> DataFrame:
    """Build one flat table straight from the entity's record lines."""
    spec = catalog.spec(table)
    return build(entity_rows(records, spec.entity), table)
