"""DuckDB SQL that states, independently of Spark, what a query returns.

The SQL reads the snapshot record tables as views named after them (work_records,
author_records, topic_records, concept_records, ...). Each statement sits beside
the query it describes; this module gathers them under the query names.
"""

from __future__ import annotations

from biblioflat.plans import (
    citations,
    coauthors,
    cocitation,
    distributions,
    evaluation,
    flat_tables,
    flatten,
    funding,
    hierarchy,
    journals,
    layout,
    lookups,
    snapshot_checks,
)


def expected_sql() -> dict[str, str]:
    """Query name -> DuckDB SQL text, for every query whose result SQL can state."""
    return {
        "works_authorships": flat_tables.WORKS_AUTHORSHIPS_SQL,
        "works_referenced_works": flat_tables.WORKS_REFERENCED_WORKS_SQL,
        "works_related_works": flat_tables.WORKS_RELATED_WORKS_SQL,
        "works_topics": flat_tables.WORKS_TOPICS_SQL,
        "works_concepts": flat_tables.WORKS_CONCEPTS_SQL,
        "works_mesh": flat_tables.WORKS_MESH_SQL,
        "works_locations": flat_tables.WORKS_LOCATIONS_SQL,
        "works_primary_locations": flat_tables.WORKS_PRIMARY_LOCATIONS_SQL,
        "works_best_oa_locations": flat_tables.WORKS_BEST_OA_LOCATIONS_SQL,
        "works_ids": flat_tables.WORKS_IDS_SQL,
        "authors_counts_by_year": flat_tables.AUTHORS_COUNTS_BY_YEAR_SQL,
        "author_works": coauthors.AUTHOR_WORKS_SQL,
        "coauthor_pairs": coauthors.COAUTHOR_PAIRS_SQL,
        "institution_collaborations": coauthors.INSTITUTION_COLLABORATIONS_SQL,
        "author_affiliations": coauthors.AUTHOR_AFFILIATIONS_SQL,
        "citing_works": citations.CITING_WORKS_SQL,
        "cited_works": citations.CITED_WORKS_SQL,
        "citation_network": citations.CITATION_NETWORK_SQL,
        "citation_network_hops": citations.CITATION_NETWORK_HOPS_SQL,
        "retracted_works": citations.RETRACTED_WORKS_SQL,
        "citation_edge_checks": citations.CITATION_EDGE_CHECKS_SQL,
        "dangling_references": citations.DANGLING_REFERENCES_SQL,
        "citation_count_check": citations.CITATION_COUNT_CHECK_SQL,
        "top_cited_works": citations.TOP_CITED_WORKS_SQL,
        "topic_distribution": distributions.TOPIC_DISTRIBUTION_SQL,
        "domain_field_distribution": distributions.DOMAIN_FIELD_DISTRIBUTION_SQL,
        "concept_distribution": distributions.CONCEPT_DISTRIBUTION_SQL,
        "mesh_descriptor_counts": distributions.MESH_DESCRIPTOR_COUNTS_SQL,
        "oa_status_by_year": distributions.OA_STATUS_BY_YEAR_SQL,
        "doi_lookup": lookups.DOI_LOOKUP_SQL,
        "pmid_lookup": lookups.PMID_LOOKUP_SQL,
        "works_open_access": flat_tables.WORKS_OPEN_ACCESS_SQL,
        "author_yearly_counts": distributions.AUTHOR_YEARLY_COUNTS_SQL,
        "country_yearly_output": distributions.COUNTRY_YEARLY_OUTPUT_SQL,
        "author_yearly_count_check": distributions.AUTHOR_YEARLY_COUNT_CHECK_SQL,
        "source_oa_share": distributions.SOURCE_OA_SHARE_SQL,
        "open_access_works": distributions.OPEN_ACCESS_WORKS_SQL,
        "oa_full_text_links": distributions.OA_FULL_TEXT_LINKS_SQL,
        "related_works_for": citations.RELATED_WORKS_FOR_SQL,
        "issn_lookup": lookups.ISSN_LOOKUP_SQL,
        "dropped_records": snapshot_checks.DROPPED_RECORDS_SQL,
        "duplicate_records": snapshot_checks.DUPLICATE_RECORDS_SQL,
        "snapshot_inventory": snapshot_checks.SNAPSHOT_INVENTORY_SQL,
        "manifest_diff": snapshot_checks.MANIFEST_DIFF_SQL,
        "publisher_roots": hierarchy.PUBLISHER_ROOTS_SQL,
        "journal_issue_contents": distributions.JOURNAL_ISSUE_CONTENTS_SQL,
        "works_biblio": flat_tables.WORKS_BIBLIO_SQL,
        "concepts": flat_tables.CONCEPTS_SQL,
        "concepts_ancestors": flat_tables.CONCEPTS_ANCESTORS_SQL,
        "concepts_related_concepts": flat_tables.CONCEPTS_RELATED_CONCEPTS_SQL,
        "institutions_associated_institutions": flat_tables.INSTITUTIONS_ASSOCIATED_INSTITUTIONS_SQL,
        "concepts_counts_by_year": flat_tables.CONCEPTS_COUNTS_BY_YEAR_SQL,
        "institutions_counts_by_year": flat_tables.INSTITUTIONS_COUNTS_BY_YEAR_SQL,
        "publishers_counts_by_year": flat_tables.PUBLISHERS_COUNTS_BY_YEAR_SQL,
        "sources_counts_by_year": flat_tables.SOURCES_COUNTS_BY_YEAR_SQL,
        "authors": flat_tables.AUTHORS_SQL,
        "sources": flat_tables.SOURCES_SQL,
        "sources_ids": flat_tables.SOURCES_IDS_SQL,
        "concepts_ids": flat_tables.CONCEPTS_IDS_SQL,
        "authors_ids": flat_tables.AUTHORS_IDS_SQL,
        "institutions": flat_tables.INSTITUTIONS_SQL,
        "institutions_ids": flat_tables.INSTITUTIONS_IDS_SQL,
        "institutions_geo": flat_tables.INSTITUTIONS_GEO_SQL,
        "publishers": flat_tables.PUBLISHERS_SQL,
        "publishers_ids": flat_tables.PUBLISHERS_IDS_SQL,
        "topics": flat_tables.TOPICS_SQL,
        "works": flat_tables.WORKS_FULL_SQL,
        "flatten_snapshot": flatten.FLATTEN_SNAPSHOT_SQL,
        "flatten_first_files": flatten.FLATTEN_FIRST_FILES_SQL,
        "flatten_works": flatten.FLATTEN_WORKS_SQL,
        "flatten_authors": flatten.FLATTEN_AUTHORS_SQL,
        "flatten_concepts": flatten.FLATTEN_CONCEPTS_SQL,
        "flatten_institutions": flatten.FLATTEN_INSTITUTIONS_SQL,
        "flatten_publishers": flatten.FLATTEN_PUBLISHERS_SQL,
        "flatten_sources": flatten.FLATTEN_SOURCES_SQL,
        "flatten_topics": flatten.FLATTEN_TOPICS_SQL,
        "refresh_snapshot": flatten.FLATTEN_SNAPSHOT_SQL,
        "stream_ingest_snapshot": flatten.FLATTEN_SNAPSHOT_SQL,
        "apply_layout_plan": layout.APPLY_LAYOUT_PLAN_SQL,
        "sort_one_table": layout.SORT_ONE_TABLE_SQL,
        "author_sorted_authorships": layout.AUTHOR_SORTED_AUTHORSHIPS_SQL,
        "abstract_text": citations.ABSTRACT_TEXT_SQL,
        "citation_export": citations.CITATION_EXPORT_SQL,
        "collaborators_nested": coauthors.COLLABORATORS_NESTED_SQL,
        "cocited_works": cocitation.COCITED_WORKS_SQL,
        "institution_impact": evaluation.INSTITUTION_IMPACT_SQL,
        "author_profiles": evaluation.AUTHOR_PROFILES_SQL,
        "funder_outputs": funding.FUNDER_OUTPUTS_SQL,
        "journal_impact_factor": journals.JOURNAL_IMPACT_FACTOR_SQL,
    }
