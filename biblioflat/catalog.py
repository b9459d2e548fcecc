"""The table catalogue: every flat table's entity, schema, sort keys and row-group size.

One declarative list drives flattening, writing, layout and refresh, so a table is
described in exactly one place.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# Entity names as they appear in snapshot paths (data/<entity>/...) and the record
# table that holds each entity's parsed lines.
ENTITIES = ("works", "authors", "concepts", "institutions", "publishers", "sources", "topics")

RECORD_TABLES = {
    "works": "work_records",
    "authors": "author_records",
    "concepts": "concept_records",
    "institutions": "institution_records",
    "publishers": "publisher_records",
    "sources": "source_records",
    "topics": "topic_records",
}

# Entities whose flat tables keep only the first-seen record per id. Works and
# authors keep every record line.
DEDUPLICATED = frozenset({"concepts", "institutions", "publishers", "sources", "topics"})

FILES_TABLE = "snapshot_files"

_TYPES = {
    "string": T.StringType(),
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "float": T.FloatType(),
    "boolean": T.BooleanType(),
}


@dataclass(frozen=True)
class TableSpec:
    name: str
    entity: str
    columns: tuple[tuple[str, str], ...]
    sort_keys: tuple[str, ...]
    row_group_rows: int

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c, _TYPES[t], True) for c, t in self.columns])

    @property
    def column_names(self) -> list[str]:
        return [c for c, _ in self.columns]


def _cols(spec: str) -> tuple[tuple[str, str], ...]:
    out = []
    for part in spec.split(","):
        bits = part.split()
        out.append((bits[0], bits[1] if len(bits) > 1 else "string"))
    return tuple(out)


_COUNTS = "year int, works_count int, cited_by_count int, oa_works_count int"
_LOCATION = "source_id, landing_page_url, pdf_url, is_oa boolean, version, license"

# (name, entity, columns, sort keys, rows per row group); a column without a type is a string.
_PLAN = [
    ("authors", "authors",
     "id, orcid, display_name, display_name_alternatives, works_count int, cited_by_count int, "
     "last_known_institution, works_api_url, updated_date", "id", 100_000),
    ("authors_ids", "authors",
     "author_id, graph_id, orcid, scopus, twitter, wikipedia, mag bigint", "author_id", 50_000),
    ("authors_counts_by_year", "authors", "author_id, " + _COUNTS, "author_id,year", 50_000),
    ("topics", "topics",
     "id, display_name, subfield_id, subfield_display_name, field_id, field_display_name, "
     "domain_id, domain_display_name, description, keywords, works_api_url, wikipedia_id, "
     "works_count int, cited_by_count int, updated_date, siblings", "id", 50_000),
    ("concepts", "concepts",
     "id, wikidata, display_name, level int, description, works_count int, cited_by_count int, "
     "image_url, image_thumbnail_url, works_api_url, updated_date", "id", 50_000),
    ("concepts_ancestors", "concepts", "concept_id, ancestor_id", "concept_id", 50_000),
    ("concepts_counts_by_year", "concepts", "concept_id, " + _COUNTS, "concept_id,year", 50_000),
    ("concepts_ids", "concepts",
     "concept_id, graph_id, wikidata, wikipedia, umls_aui, umls_cui, mag bigint", "concept_id", 50_000),
    ("concepts_related_concepts", "concepts",
     "concept_id, related_concept_id, score float", "concept_id", 50_000),
    ("institutions", "institutions",
     "id, ror, display_name, country_code, type, homepage_url, image_url, image_thumbnail_url, "
     "display_name_acronyms, display_name_alternatives, works_count int, cited_by_count int, "
     "works_api_url, updated_date", "id", 50_000),
    ("institutions_ids", "institutions",
     "institution_id, graph_id, ror, grid, wikipedia, wikidata, mag bigint", "institution_id", 50_000),
    ("institutions_geo", "institutions",
     "institution_id, city, geonames_city_id, region, country_code, country, latitude float, "
     "longitude float", "institution_id", 50_000),
    ("institutions_associated_institutions", "institutions",
     "institution_id, associated_institution_id, relationship", "institution_id", 50_000),
    ("institutions_counts_by_year", "institutions", "institution_id, " + _COUNTS,
     "institution_id,year", 50_000),
    ("publishers", "publishers",
     "id, display_name, alternate_titles, country_codes, hierarchy_level int, parent_publisher, "
     "works_count int, cited_by_count int, sources_api_url, updated_date", "id", 50_000),
    ("publishers_ids", "publishers", "publisher_id, graph_id, ror, wikidata", "publisher_id", 50_000),
    ("publishers_counts_by_year", "publishers", "publisher_id, " + _COUNTS,
     "publisher_id,year", 50_000),
    ("sources", "sources",
     "id, issn_l, issn, display_name, publisher, works_count int, cited_by_count int, "
     "is_oa boolean, is_in_doaj boolean, homepage_url, works_api_url, updated_date", "id", 50_000),
    ("sources_ids", "sources",
     "source_id, graph_id, issn_l, issn, mag bigint, wikidata, fatcat", "source_id", 50_000),
    ("sources_counts_by_year", "sources", "source_id, " + _COUNTS, "source_id,year", 50_000),
    ("works", "works",
     "id, doi, title, display_name, publication_year int, publication_date, type, "
     "cited_by_count int, is_retracted boolean, is_paratext boolean, cited_by_api_url, "
     "abstract_inverted_index, language", "id", 100_000),
    ("works_primary_locations", "works", "work_id, " + _LOCATION, "work_id", 100_000),
    ("works_locations", "works", "work_id, " + _LOCATION, "work_id", 100_000),
    ("works_best_oa_locations", "works", "work_id, " + _LOCATION, "work_id", 100_000),
    ("works_authorships", "works",
     "work_id, author_position, author_id, institution_id, raw_affiliation_string",
     "work_id,author_id", 100_000),
    ("works_biblio", "works", "work_id, volume, issue, first_page, last_page", "work_id", 100_000),
    ("works_topics", "works", "work_id, topic_id, score float", "work_id", 100_000),
    ("works_concepts", "works", "work_id, concept_id, score float", "work_id", 100_000),
    ("works_ids", "works", "work_id, graph_id, doi, mag bigint, pmid, pmcid", "work_id", 100_000),
    ("works_mesh", "works",
     "work_id, descriptor_ui, descriptor_name, qualifier_ui, qualifier_name, "
     "is_major_topic boolean", "work_id", 100_000),
    ("works_open_access", "works",
     "work_id, is_oa boolean, oa_status, oa_url, any_repository_has_fulltext boolean",
     "work_id", 100_000),
    ("works_referenced_works", "works", "work_id, referenced_work_id", "work_id", 100_000),
    ("works_related_works", "works", "work_id, related_work_id", "work_id", 100_000),
]

TABLES: dict[str, TableSpec] = {
    name: TableSpec(name, entity, _cols(cols), tuple(keys.split(",")), rows)
    for name, entity, cols, keys, rows in _PLAN
}


def tables_of(entity: str) -> list[TableSpec]:
    """Flat tables built from one entity, in catalogue order."""
    if entity not in ENTITIES:
        raise ValueError(f"unknown entity {entity!r}")
    return [t for t in TABLES.values() if t.entity == entity]


def spec(name: str) -> TableSpec:
    try:
        return TABLES[name]
    except KeyError:
        raise ValueError(f"unknown table {name!r}") from None
