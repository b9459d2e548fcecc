"""Each flat table as a query over a snapshot root: read the entity records, build the table.

These are the per-table entry points; `plans.flatten` writes the same tables to disk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from biblioflat import catalog
from biblioflat.operators.tables import build_from_records
from biblioflat.sources.records import read_records


def flat_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    """One flat table built from its entity's record lines under `root`."""
    return build_from_records(read_records(spark, root, catalog.spec(table).entity), table)


def authors(spark: SparkSession, root: str) -> DataFrame:
    return flat_table(spark, root, "authors")


def authors_ids(spark: SparkSession, root: str) -> DataFrame:
    return flat_table(spark, root, "authors_ids")


def authors_counts_by_year(spark: SparkSession, root: str) -> DataFrame:
    return flat_table(spark, root, "authors_counts_by_year")


def topics(spark: SparkSession, root: str) -> DataFrame:
    return flat_table(spark, root, "topics")


def concepts(spark: SparkSession, root: str) -> DataFrame:
    return flat_table(spark, root, "concepts")


def concepts_ancestors(spark: SparkSession, root: str) -> DataFrame:
    return flat_table(spark, root, "concepts_ancestors")


def concepts_counts_by_year(spark: SparkSession, root: str) -> DataFrame:
    return flat_table(spark, root, "concepts_counts_by_year")


def concepts_ids(spark: SparkSession, root: str) -> DataFrame:
    return flat_table(spark, root, "concepts_ids")


def concepts_related_concepts(spark: SparkSession, root: str) -> DataFrame:
    return flat_table(spark, root, "concepts_related_concepts")


def institutions(spark: SparkSession, root: str) -> DataFrame:
    return flat_table(spark, root, "institutions")


def institutions_ids(spark: SparkSession, root: str) -> DataFrame:
    return flat_table(spark, root, "institutions_ids")


def institutions_geo(spark: SparkSession, root: str) -> DataFrame:
    return flat_table(spark, root, "institutions_geo")


def institutions_associated_institutions(spark: SparkSession, root: str) -> DataFrame:
    return flat_table(spark, root, "institutions_associated_institutions")


def institutions_counts_by_year(spark: SparkSession, root: str) -> DataFrame:
    return flat_table(spark, root, "institutions_counts_by_year")


def publishers(spark: SparkSession, root: str) -> DataFrame:
    return flat_table(spark, root, "publishers")


def publishers_ids(spark: SparkSession, root: str) -> DataFrame:
    return flat_table(spark, root, "publishers_ids")


def publishers_counts_by_year(spark: SparkSession, root: str) -> DataFrame:
    return flat_table(spark, root, "publishers_counts_by_year")


def sources(spark: SparkSession, root: str) -> DataFrame:
    return flat_table(spark, root, "sources")


def sources_ids(spark: SparkSession, root: str) -> DataFrame:
    return flat_table(spark, root, "sources_ids")


def sources_counts_by_year(spark: SparkSession, root: str) -> DataFrame:
    return flat_table(spark, root, "sources_counts_by_year")


def works(spark: SparkSession, root: str) -> DataFrame:
    return flat_table(spark, root, "works")


def works_primary_locations(spark: SparkSession, root: str) -> DataFrame:
    return flat_table(spark, root, "works_primary_locations")


def works_locations(spark: SparkSession, root: str) -> DataFrame:
    return flat_table(spark, root, "works_locations")


def works_best_oa_locations(spark: SparkSession, root: str) -> DataFrame:
    return flat_table(spark, root, "works_best_oa_locations")


def works_authorships(spark: SparkSession, root: str) -> DataFrame:
    return flat_table(spark, root, "works_authorships")


def works_biblio(spark: SparkSession, root: str) -> DataFrame:
    return flat_table(spark, root, "works_biblio")


def works_topics(spark: SparkSession, root: str) -> DataFrame:
    return flat_table(spark, root, "works_topics")


def works_concepts(spark: SparkSession, root: str) -> DataFrame:
    return flat_table(spark, root, "works_concepts")


def works_ids(spark: SparkSession, root: str) -> DataFrame:
    return flat_table(spark, root, "works_ids")


def works_mesh(spark: SparkSession, root: str) -> DataFrame:
    return flat_table(spark, root, "works_mesh")


def works_open_access(spark: SparkSession, root: str) -> DataFrame:
    return flat_table(spark, root, "works_open_access")


def works_referenced_works(spark: SparkSession, root: str) -> DataFrame:
    return flat_table(spark, root, "works_referenced_works")


def works_related_works(spark: SparkSession, root: str) -> DataFrame:
    return flat_table(spark, root, "works_related_works")


# ---- the same tables stated in DuckDB SQL ------------------------------------------
# Each constant is a SELECT over the record tables registered as views under their
# names; the test suite compares the Spark builders with them.

_USABLE_WORKS = "SELECT * FROM work_records WHERE id IS NOT NULL AND id <> ''"

WORKS_SQL = f"""
SELECT id, doi, title, display_name, publication_year, publication_date, type,
       cited_by_count, is_retracted, is_paratext, cited_by_api_url, language
FROM ({_USABLE_WORKS})
"""

AUTHORS_NAMES_SQL = """
SELECT id, display_name FROM author_records WHERE id IS NOT NULL AND id <> ''
"""

WORKS_AUTHORSHIPS_SQL = f"""
WITH wa_elem AS (
    SELECT id AS work_id, UNNEST(authorships) AS au FROM ({_USABLE_WORKS})
), wa_auth AS (
    SELECT work_id, au.author_position AS author_position, au.author.id AS author_id,
           au.raw_affiliation_string AS raw_affiliation_string,
           list_filter(au.institutions, lambda x: x IS NOT NULL AND x.id IS NOT NULL AND x.id <> '') AS insts
    FROM wa_elem
    WHERE au IS NOT NULL AND au.author IS NOT NULL
      AND au.author.id IS NOT NULL AND au.author.id <> ''
), wa_inst AS (
    SELECT work_id, author_position, author_id, raw_affiliation_string, UNNEST(insts) AS inst
    FROM wa_auth WHERE len(insts) > 0
)
SELECT work_id, author_position, author_id, inst.id AS institution_id, raw_affiliation_string
FROM wa_inst
UNION ALL
SELECT work_id, author_position, author_id, CAST(NULL AS VARCHAR), raw_affiliation_string
FROM wa_auth WHERE insts IS NULL OR len(insts) = 0
"""

WORKS_REFERENCED_WORKS_SQL = f"""
SELECT work_id, ref AS referenced_work_id
FROM (SELECT id AS work_id, UNNEST(referenced_works) AS ref FROM ({_USABLE_WORKS}))
WHERE ref IS NOT NULL AND ref <> ''
"""

WORKS_RELATED_WORKS_SQL = f"""
SELECT work_id, rel AS related_work_id
FROM (SELECT id AS work_id, UNNEST(related_works) AS rel FROM ({_USABLE_WORKS}))
WHERE rel IS NOT NULL AND rel <> ''
"""

WORKS_TOPICS_SQL = f"""
SELECT work_id, e.id AS topic_id, CAST(e.score AS FLOAT) AS score
FROM (SELECT id AS work_id, UNNEST(topics) AS e FROM ({_USABLE_WORKS}))
WHERE e IS NOT NULL AND e.id IS NOT NULL AND e.id <> ''
"""

WORKS_CONCEPTS_SQL = f"""
SELECT work_id, e.id AS concept_id, CAST(e.score AS FLOAT) AS score
FROM (SELECT id AS work_id, UNNEST(concepts) AS e FROM ({_USABLE_WORKS}))
WHERE e IS NOT NULL AND e.id IS NOT NULL AND e.id <> ''
"""

WORKS_MESH_SQL = f"""
SELECT work_id, e.descriptor_ui, e.descriptor_name, e.qualifier_ui, e.qualifier_name,
       e.is_major_topic
FROM (SELECT id AS work_id, UNNEST(mesh) AS e FROM ({_USABLE_WORKS}))
WHERE e IS NOT NULL
"""

WORKS_LOCATIONS_SQL = f"""
SELECT work_id, l.source.id AS source_id, l.landing_page_url, l.pdf_url, l.is_oa,
       l.version, l.license
FROM (SELECT id AS work_id, UNNEST(locations) AS l FROM ({_USABLE_WORKS}))
WHERE l IS NOT NULL AND l.source.id IS NOT NULL AND l.source.id <> ''
"""


def _single_location_sql(column: str) -> str:
    return f"""
SELECT id AS work_id, {column}.source.id AS source_id, {column}.landing_page_url,
       {column}.pdf_url, {column}.is_oa, {column}.version, {column}.license
FROM ({_USABLE_WORKS})
WHERE {column}.source.id IS NOT NULL AND {column}.source.id <> ''
"""


WORKS_PRIMARY_LOCATIONS_SQL = _single_location_sql("primary_location")
WORKS_BEST_OA_LOCATIONS_SQL = _single_location_sql("best_oa_location")

WORKS_IDS_SQL = f"""
SELECT id AS work_id,
       list_filter(ids, lambda e: e.key = 'graph_id')[1].value AS graph_id,
       list_filter(ids, lambda e: e.key = 'doi')[1].value AS doi,
       CAST(list_filter(ids, lambda e: e.key = 'mag')[1].value AS BIGINT) AS mag,
       list_filter(ids, lambda e: e.key = 'pmid')[1].value AS pmid,
       list_filter(ids, lambda e: e.key = 'pmcid')[1].value AS pmcid
FROM ({_USABLE_WORKS})
WHERE len(ids) > 0
"""

WORKS_OPEN_ACCESS_STATUS_SQL = f"""
SELECT id AS work_id, list_filter(open_access, lambda e: e.key = 'oa_status')[1].value AS oa_status
FROM ({_USABLE_WORKS})
WHERE len(open_access) > 0
"""

AUTHORS_COUNTS_BY_YEAR_SQL = """
SELECT author_id, e.year AS year, e.works_count, e.cited_by_count, e.oa_works_count
FROM (SELECT id AS author_id, UNNEST(counts_by_year) AS e
      FROM author_records WHERE id IS NOT NULL AND id <> '')
WHERE e IS NOT NULL
"""


def first_seen_sql(records: str) -> str:
    """DuckDB SQL for the first-seen line of each usable id of a record table."""
    return f"""
SELECT * FROM {records} WHERE id IS NOT NULL AND id <> ''
QUALIFY row_number() OVER (PARTITION BY id ORDER BY source_file, line_no) = 1
"""


TOPICS_NAMES_SQL = f"""
SELECT id, display_name, subfield.display_name AS subfield_display_name,
       field.display_name AS field_display_name, domain.display_name AS domain_display_name
FROM ({first_seen_sql("topic_records")})
"""

CONCEPTS_NAMES_SQL = f"""
SELECT id, display_name, level FROM ({first_seen_sql("concept_records")})
"""

_OA_FLAG = "CASE list_filter(open_access, lambda e: e.key = '{k}')[1].value " \
           "WHEN 'true' THEN TRUE WHEN 'false' THEN FALSE END"

WORKS_OPEN_ACCESS_SQL = f"""
SELECT id AS work_id, {_OA_FLAG.format(k="is_oa")} AS is_oa,
       list_filter(open_access, lambda e: e.key = 'oa_status')[1].value AS oa_status,
       list_filter(open_access, lambda e: e.key = 'oa_url')[1].value AS oa_url,
       {_OA_FLAG.format(k="any_repository_has_fulltext")} AS any_repository_has_fulltext
FROM ({_USABLE_WORKS})
WHERE len(open_access) > 0
"""


def latest_sql(records: str) -> str:
    """DuckDB SQL for the latest line of each usable id of a record table."""
    return f"""
SELECT * FROM {records} WHERE id IS NOT NULL AND id <> ''
QUALIFY row_number() OVER (PARTITION BY id ORDER BY source_file DESC, line_no DESC) = 1
"""

WORKS_BIBLIO_SQL = f"""
SELECT id AS work_id,
       list_filter(biblio, lambda e: e.key = 'volume')[1].value AS volume,
       list_filter(biblio, lambda e: e.key = 'issue')[1].value AS issue,
       list_filter(biblio, lambda e: e.key = 'first_page')[1].value AS first_page,
       list_filter(biblio, lambda e: e.key = 'last_page')[1].value AS last_page
FROM ({_USABLE_WORKS})
WHERE len(biblio) > 0
"""


def counts_by_year_sql(records: str, key: str) -> str:
    """DuckDB SQL for the yearly counts of each first-seen record."""
    return f"""
SELECT {key}, e.year AS year, e.works_count, e.cited_by_count, e.oa_works_count
FROM (SELECT id AS {key}, UNNEST(counts_by_year) AS e FROM ({first_seen_sql(records)}))
WHERE e IS NOT NULL
"""


def listed_ids_sql(records: str, key: str, array: str, element_key: str, extra: str = "") -> str:
    """DuckDB SQL for one row per element with a usable id of a first-seen record's list."""
    return f"""
SELECT {key}, e.id AS {element_key}{extra}
FROM (SELECT id AS {key}, UNNEST({array}) AS e FROM ({first_seen_sql(records)}))
WHERE e IS NOT NULL AND e.id IS NOT NULL AND e.id <> ''
"""


CONCEPTS_SQL = f"""
SELECT id, wikidata, display_name, level, description, works_count, cited_by_count, image_url,
       image_thumbnail_url, works_api_url, updated_date
FROM ({first_seen_sql("concept_records")})
"""

CONCEPTS_ANCESTORS_SQL = listed_ids_sql("concept_records", "concept_id", "ancestors", "ancestor_id")
CONCEPTS_RELATED_CONCEPTS_SQL = listed_ids_sql(
    "concept_records", "concept_id", "related_concepts", "related_concept_id",
    ", CAST(e.score AS FLOAT) AS score")

INSTITUTIONS_ASSOCIATED_INSTITUTIONS_SQL = f"""
SELECT institution_id, e.id AS associated_institution_id, e.relationship
FROM (SELECT id AS institution_id,
             UNNEST(CASE WHEN len(associated_institutions) > 0 THEN associated_institutions
                         ELSE associated_insitutions END) AS e
      FROM ({first_seen_sql("institution_records")}))
WHERE e IS NOT NULL AND e.id IS NOT NULL AND e.id <> ''
"""

CONCEPTS_COUNTS_BY_YEAR_SQL = counts_by_year_sql("concept_records", "concept_id")
INSTITUTIONS_COUNTS_BY_YEAR_SQL = counts_by_year_sql("institution_records", "institution_id")
PUBLISHERS_COUNTS_BY_YEAR_SQL = counts_by_year_sql("publisher_records", "publisher_id")
SOURCES_COUNTS_BY_YEAR_SQL = counts_by_year_sql("source_records", "source_id")


def _with_entries_sql(records: str, obj: str, first: bool) -> str:
    rows = first_seen_sql(records) if first else f"SELECT * FROM {records} WHERE id IS NOT NULL AND id <> ''"
    return f"SELECT id FROM ({rows}) WHERE len({obj}) > 0"


# The rows of every flat table, stated in DuckDB SQL (only their number matters to
# the job summaries built from them).
TABLE_ROWS_SQL = {
    "authors": AUTHORS_NAMES_SQL,
    "authors_ids": _with_entries_sql("author_records", "ids", False),
    "authors_counts_by_year": AUTHORS_COUNTS_BY_YEAR_SQL,
    "topics": first_seen_sql("topic_records"),
    "concepts": CONCEPTS_SQL,
    "concepts_ancestors": CONCEPTS_ANCESTORS_SQL,
    "concepts_counts_by_year": CONCEPTS_COUNTS_BY_YEAR_SQL,
    "concepts_ids": _with_entries_sql("concept_records", "ids", True),
    "concepts_related_concepts": CONCEPTS_RELATED_CONCEPTS_SQL,
    "institutions": first_seen_sql("institution_records"),
    "institutions_ids": _with_entries_sql("institution_records", "ids", True),
    "institutions_geo": _with_entries_sql("institution_records", "geo", True),
    "institutions_associated_institutions": INSTITUTIONS_ASSOCIATED_INSTITUTIONS_SQL,
    "institutions_counts_by_year": INSTITUTIONS_COUNTS_BY_YEAR_SQL,
    "publishers": first_seen_sql("publisher_records"),
    "publishers_ids": _with_entries_sql("publisher_records", "ids", True),
    "publishers_counts_by_year": PUBLISHERS_COUNTS_BY_YEAR_SQL,
    "sources": first_seen_sql("source_records"),
    "sources_ids": _with_entries_sql("source_records", "ids", True),
    "sources_counts_by_year": SOURCES_COUNTS_BY_YEAR_SQL,
    "works": WORKS_SQL,
    "works_primary_locations": WORKS_PRIMARY_LOCATIONS_SQL,
    "works_locations": WORKS_LOCATIONS_SQL,
    "works_best_oa_locations": WORKS_BEST_OA_LOCATIONS_SQL,
    "works_authorships": WORKS_AUTHORSHIPS_SQL,
    "works_biblio": WORKS_BIBLIO_SQL,
    "works_topics": WORKS_TOPICS_SQL,
    "works_concepts": WORKS_CONCEPTS_SQL,
    "works_ids": WORKS_IDS_SQL,
    "works_mesh": WORKS_MESH_SQL,
    "works_open_access": WORKS_OPEN_ACCESS_SQL,
    "works_referenced_works": WORKS_REFERENCED_WORKS_SQL,
    "works_related_works": WORKS_RELATED_WORKS_SQL,
}


def table_summary_sql(tables: list[str]) -> str:
    """DuckDB SQL for the (table_name, entity, n_rows) summary a conversion returns."""
    return "\nUNION ALL\n".join(
        f"SELECT '{t}' AS table_name, '{catalog.spec(t).entity}' AS entity, COUNT(*) AS n_rows "
        f"FROM ({TABLE_ROWS_SQL[t]})" for t in tables)


def _entry_sql(obj: str, key: str) -> str:
    return f"list_filter({obj}, lambda e: e.key = '{key}')[1].value"


def _json_list_sql(col: str) -> str:
    """JSON text of a list of strings with ', ' separators; 'null' for a null list."""
    return (f"CASE WHEN {col} IS NULL THEN 'null' ELSE '[' || array_to_string("
            f"list_transform({col}, lambda x: COALESCE(CAST(to_json(x) AS VARCHAR), 'null')), ', ') || ']' END")


def _ids_sql(records: str, key: str, obj: str, fields: list[str], first: bool = True) -> str:
    rows = first_seen_sql(records) if first else f"SELECT * FROM {records} WHERE id IS NOT NULL AND id <> ''"
    cols = ", ".join(f"CAST({_entry_sql(obj, f)} AS BIGINT) AS mag" if f == "mag"
                     else f"{_entry_sql(obj, f)} AS {f}" for f in fields)
    return f"SELECT id AS {key}, {cols} FROM ({rows}) WHERE len({obj}) > 0"


AUTHORS_IDS_SQL = _ids_sql("author_records", "author_id", "ids",
                           ["graph_id", "orcid", "scopus", "twitter", "wikipedia", "mag"], first=False)
INSTITUTIONS_IDS_SQL = _ids_sql("institution_records", "institution_id", "ids",
                                ["graph_id", "ror", "grid", "wikipedia", "wikidata", "mag"])
PUBLISHERS_IDS_SQL = _ids_sql("publisher_records", "publisher_id", "ids", ["graph_id", "ror", "wikidata"])

INSTITUTIONS_GEO_SQL = f"""
SELECT id AS institution_id, {_entry_sql("geo", "city")} AS city,
       {_entry_sql("geo", "geonames_city_id")} AS geonames_city_id, {_entry_sql("geo", "region")} AS region,
       {_entry_sql("geo", "country_code")} AS country_code, {_entry_sql("geo", "country")} AS country,
       CAST({_entry_sql("geo", "latitude")} AS FLOAT) AS latitude,
       CAST({_entry_sql("geo", "longitude")} AS FLOAT) AS longitude
FROM ({first_seen_sql("institution_records")})
WHERE len(geo) > 0
"""

AUTHORS_SQL = f"""
SELECT id, orcid, display_name, {_json_list_sql("display_name_alternatives")} AS display_name_alternatives,
       works_count, cited_by_count, last_known_institution.id AS last_known_institution,
       works_api_url, updated_date
FROM author_records WHERE id IS NOT NULL AND id <> ''
"""

INSTITUTIONS_SQL = f"""
SELECT id, ror, display_name, country_code, type, homepage_url, image_url, image_thumbnail_url,
       {_json_list_sql("display_name_acronyms")} AS display_name_acronyms,
       {_json_list_sql("display_name_alternatives")} AS display_name_alternatives,
       works_count, cited_by_count, works_api_url, updated_date
FROM ({first_seen_sql("institution_records")})
"""

PUBLISHERS_SQL = f"""
SELECT id, display_name, {_json_list_sql("alternate_titles")} AS alternate_titles,
       {_json_list_sql("country_codes")} AS country_codes, hierarchy_level,
       CASE WHEN json_valid(parent_publisher) AND json_type(parent_publisher) = 'OBJECT'
            THEN json_extract_string(parent_publisher, '$.id') ELSE parent_publisher END AS parent_publisher,
       works_count, cited_by_count, sources_api_url, updated_date
FROM ({first_seen_sql("publisher_records")})
"""

_SIBLING_JSON = ("'{\"id\": ' || COALESCE(CAST(to_json(s.id) AS VARCHAR), 'null') || ', \"display_name\": ' "
                 "|| COALESCE(CAST(to_json(s.display_name) AS VARCHAR), 'null') || '}'")

TOPICS_SQL = f"""
SELECT id, display_name, subfield.id AS subfield_id, subfield.display_name AS subfield_display_name,
       field.id AS field_id, field.display_name AS field_display_name, domain.id AS domain_id,
       domain.display_name AS domain_display_name, description,
       COALESCE(array_to_string(list_filter(keywords, lambda k: k IS NOT NULL), '; '), '') AS keywords,
       works_api_url, {_entry_sql("ids", "wikipedia")} AS wikipedia_id, works_count, cited_by_count,
       CASE WHEN updated IS NOT NULL AND updated <> '' THEN updated ELSE updated_date END AS updated_date,
       CASE WHEN siblings IS NULL THEN 'null' ELSE '[' || array_to_string(list_transform(siblings,
            lambda s: CASE WHEN s IS NULL THEN 'null' ELSE {_SIBLING_JSON} END), ', ') || ']' END AS siblings
FROM ({first_seen_sql("topic_records")})
"""

_ABSTRACT_ENTRY = ("COALESCE(CAST(to_json(e.word) AS VARCHAR), 'null') || ': ' || CASE WHEN e.positions IS NULL "
                   "THEN 'null' ELSE '[' || array_to_string(e.positions, ', ') || ']' END")

WORKS_FULL_SQL = f"""
SELECT id, doi, title, display_name, publication_year, publication_date, type, cited_by_count,
       is_retracted, is_paratext, cited_by_api_url,
       CASE WHEN abstract_inverted_index IS NULL THEN NULL ELSE '{{' || array_to_string(
            list_transform(abstract_inverted_index, lambda e: {_ABSTRACT_ENTRY}), ', ') || '}}' END
           AS abstract_inverted_index,
       language
FROM ({_USABLE_WORKS})
"""


def _json_list_rewrite_sql(obj: str, key: str) -> str:
    parsed = f"from_json({_entry_sql(obj, key)}, '[\"VARCHAR\"]')"
    return f"CASE WHEN {_entry_sql(obj, key)} IS NULL THEN 'null' ELSE {_json_list_sql(parsed)} END"


CONCEPTS_IDS_SQL = f"""
SELECT id AS concept_id, {_entry_sql("ids", "graph_id")} AS graph_id,
       {_entry_sql("ids", "wikidata")} AS wikidata, {_entry_sql("ids", "wikipedia")} AS wikipedia,
       {_json_list_rewrite_sql("ids", "umls_aui")} AS umls_aui,
       {_json_list_rewrite_sql("ids", "umls_cui")} AS umls_cui,
       CAST({_entry_sql("ids", "mag")} AS BIGINT) AS mag
FROM ({first_seen_sql("concept_records")})
WHERE len(ids) > 0
"""


def _ascii_sql(text: str) -> str:
    """Text with every non-ASCII character written as a \\uXXXX escape (surrogate pairs above U+FFFF)."""
    cp = "unicode(c)"
    hi = f"upper(to_hex(55296 + (({cp} - 65536) >> 10)))"
    lo = f"upper(to_hex(56320 + (({cp} - 65536) & 1023)))"
    return (f"array_to_string(list_transform(string_split({text}, ''), lambda c: CASE "
            f"WHEN {cp} < 128 THEN c "
            f"WHEN {cp} < 65536 THEN '\\u' || lpad(upper(to_hex({cp})), 4, '0') "
            f"ELSE '\\u' || {hi} || '\\u' || {lo} END), '')")


SOURCES_SQL = f"""
SELECT id, issn_l, {_ascii_sql(_json_list_sql("issn"))} AS issn, display_name, publisher, works_count,
       cited_by_count, is_oa, is_in_doaj, homepage_url, works_api_url, updated_date
FROM ({first_seen_sql("source_records")})
"""

SOURCES_IDS_SQL = f"""
SELECT id AS source_id, {_entry_sql("ids", "graph_id")} AS graph_id, {_entry_sql("ids", "issn_l")} AS issn_l,
       {_ascii_sql(_json_list_rewrite_sql("ids", "issn"))} AS issn,
       CAST({_entry_sql("ids", "mag")} AS BIGINT) AS mag, {_entry_sql("ids", "wikidata")} AS wikidata,
       {_entry_sql("ids", "fatcat")} AS fatcat
FROM ({first_seen_sql("source_records")})
WHERE len(ids) > 0
"""
