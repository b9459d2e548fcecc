"""Flat tables that SQL states awkwardly (JSON text, first-seen records, key/value
objects) checked against a plain-Python version over the same record rows."""

from __future__ import annotations

import json
import re

import numpy as np
import pyarrow.parquet as pq
import pytest

from biblioflat.plans.flat_tables import flat_table
from tests.compare import assert_same_rows, normalised


def records(root: str, table: str) -> list[dict]:
    return pq.read_table(f"{root}/{table}.parquet").to_pylist()


def usable(rows):
    return [r for r in rows if r["id"] not in (None, "")]


def first_seen(rows):
    best = {}
    for r in usable(rows):
        k = (r["source_file"], r["line_no"])
        if r["id"] not in best or k < (best[r["id"]]["source_file"], best[r["id"]]["line_no"]):
            best[r["id"]] = r
    return list(best.values())


def jtext(v):
    return "null" if v is None else json.dumps(v, ensure_ascii=False)


def jtext_ascii(v):
    return "null" if v is None else json.dumps(v, ensure_ascii=True)


def entry(kv, key):
    for e in kv or []:
        if e["key"] == key:
            return e["value"]
    return None


def as_int(v):
    return None if v is None else int(v)


def f32(v):
    return None if v is None else float(np.float32(float(v)))


def with_kv(rows, obj):
    return [r for r in rows if r[obj]]


def _lower_escapes(s):
    return None if s is None else re.sub(r"\\u([0-9A-Fa-f]{4})", lambda m: "\\u" + m.group(1).lower(), s)


def counts(rows, key_name):
    out = []
    for r in rows:
        for e in r["counts_by_year"] or []:
            if e is not None:
                out.append((r["id"], e["year"], e["works_count"], e["cited_by_count"], e["oa_works_count"]))
    return [key_name, "year", "works_count", "cited_by_count", "oa_works_count"], out


def with_ids(rows, key_name):
    return [(r["id"], e["id"]) for r in rows for e in (r[key_name] or [])
            if e is not None and e["id"] not in (None, "")]


def abstract_json(idx):
    if idx is None:
        return None
    return json.dumps({e["word"]: e["positions"] for e in idx}, ensure_ascii=False)


def expected(root: str, name: str):
    works = usable(records(root, "work_records"))
    authors = usable(records(root, "author_records"))
    topics = first_seen(records(root, "topic_records"))
    concepts = first_seen(records(root, "concept_records"))
    insts = first_seen(records(root, "institution_records"))
    pubs = first_seen(records(root, "publisher_records"))
    srcs = first_seen(records(root, "source_records"))
    if name == "works":
        return None, [(r["id"], r["doi"], r["title"], r["display_name"], r["publication_year"],
                       r["publication_date"], r["type"], r["cited_by_count"], r["is_retracted"],
                       r["is_paratext"], r["cited_by_api_url"], abstract_json(r["abstract_inverted_index"]),
                       r["language"]) for r in works]
    if name == "authors":
        return None, [(r["id"], r["orcid"], r["display_name"], jtext(r["display_name_alternatives"]),
                       r["works_count"], r["cited_by_count"],
                       (r["last_known_institution"] or {}).get("id"), r["works_api_url"],
                       r["updated_date"]) for r in authors]
    if name == "authors_ids":
        return None, [(r["id"], entry(r["ids"], "graph_id"), entry(r["ids"], "orcid"),
                       entry(r["ids"], "scopus"), entry(r["ids"], "twitter"),
                       entry(r["ids"], "wikipedia"), as_int(entry(r["ids"], "mag")))
                      for r in with_kv(authors, "ids")]
    if name == "authors_counts_by_year":
        return counts(authors, "author_id")
    if name == "topics":
        def sub(r, k, f):
            return (r[k] or {}).get(f)
        return None, [(r["id"], r["display_name"], sub(r, "subfield", "id"), sub(r, "subfield", "display_name"),
                       sub(r, "field", "id"), sub(r, "field", "display_name"), sub(r, "domain", "id"),
                       sub(r, "domain", "display_name"), r["description"],
                       "; ".join(k for k in (r["keywords"] or []) if k is not None),
                       r["works_api_url"], entry(r["ids"], "wikipedia"), r["works_count"],
                       r["cited_by_count"], r["updated"] if r["updated"] not in (None, "") else r["updated_date"],
                       jtext(None if r["siblings"] is None else
                             [None if s is None else {"id": s["id"], "display_name": s["display_name"]}
                              for s in r["siblings"]]))
                      for r in topics]
    if name == "concepts":
        return None, [(r["id"], r["wikidata"], r["display_name"], r["level"], r["description"],
                       r["works_count"], r["cited_by_count"], r["image_url"], r["image_thumbnail_url"],
                       r["works_api_url"], r["updated_date"]) for r in concepts]
    if name == "concepts_ids":
        def lst(r, k):
            v = entry(r["ids"], k)
            return "null" if v is None else jtext(json.loads(v))
        return None, [(r["id"], entry(r["ids"], "graph_id"), entry(r["ids"], "wikidata"),
                       entry(r["ids"], "wikipedia"), lst(r, "umls_aui"), lst(r, "umls_cui"),
                       as_int(entry(r["ids"], "mag"))) for r in with_kv(concepts, "ids")]
    if name == "concepts_ancestors":
        return None, with_ids(concepts, "ancestors")
    if name == "concepts_related_concepts":
        return None, [(r["id"], e["id"], f32(e["score"])) for r in concepts
                      for e in (r["related_concepts"] or [])
                      if e is not None and e["id"] not in (None, "")]
    if name == "concepts_counts_by_year":
        return counts(concepts, "concept_id")
    if name == "institutions":
        return None, [(r["id"], r["ror"], r["display_name"], r["country_code"], r["type"],
                       r["homepage_url"], r["image_url"], r["image_thumbnail_url"],
                       jtext(r["display_name_acronyms"]), jtext(r["display_name_alternatives"]),
                       r["works_count"], r["cited_by_count"], r["works_api_url"], r["updated_date"])
                      for r in insts]
    if name == "institutions_ids":
        return None, [(r["id"], entry(r["ids"], "graph_id"), entry(r["ids"], "ror"), entry(r["ids"], "grid"),
                       entry(r["ids"], "wikipedia"), entry(r["ids"], "wikidata"),
                       as_int(entry(r["ids"], "mag"))) for r in with_kv(insts, "ids")]
    if name == "institutions_geo":
        return None, [(r["id"], entry(r["geo"], "city"), entry(r["geo"], "geonames_city_id"),
                       entry(r["geo"], "region"), entry(r["geo"], "country_code"),
                       entry(r["geo"], "country"), f32(entry(r["geo"], "latitude")),
                       f32(entry(r["geo"], "longitude"))) for r in with_kv(insts, "geo")]
    if name == "institutions_associated_institutions":
        out = []
        for r in insts:
            used = r["associated_institutions"] if r["associated_institutions"] else r["associated_insitutions"]
            out += [(r["id"], e["id"], e["relationship"]) for e in (used or [])
                    if e is not None and e["id"] not in (None, "")]
        return None, out
    if name == "institutions_counts_by_year":
        return counts(insts, "institution_id")
    if name == "publishers":
        def parent(v):
            if v is None:
                return None
            try:
                obj = json.loads(v)
            except ValueError:
                return v
            return obj.get("id") if isinstance(obj, dict) else v
        return None, [(r["id"], r["display_name"], jtext(r["alternate_titles"]), jtext(r["country_codes"]),
                       r["hierarchy_level"], parent(r["parent_publisher"]), r["works_count"],
                       r["cited_by_count"], r["sources_api_url"], r["updated_date"]) for r in pubs]
    if name == "publishers_ids":
        return None, [(r["id"], entry(r["ids"], "graph_id"), entry(r["ids"], "ror"),
                       entry(r["ids"], "wikidata")) for r in with_kv(pubs, "ids")]
    if name == "publishers_counts_by_year":
        return counts(pubs, "publisher_id")
    if name == "sources":
        return None, [(r["id"], r["issn_l"], jtext_ascii(r["issn"]), r["display_name"], r["publisher"],
                       r["works_count"], r["cited_by_count"], r["is_oa"], r["is_in_doaj"],
                       r["homepage_url"], r["works_api_url"], r["updated_date"]) for r in srcs]
    if name == "sources_ids":
        def issn(r):
            v = entry(r["ids"], "issn")
            return "null" if v is None else jtext_ascii(json.loads(v))
        return None, [(r["id"], entry(r["ids"], "graph_id"), entry(r["ids"], "issn_l"), issn(r),
                       as_int(entry(r["ids"], "mag")), entry(r["ids"], "wikidata"),
                       entry(r["ids"], "fatcat")) for r in with_kv(srcs, "ids")]
    if name == "sources_counts_by_year":
        return counts(srcs, "source_id")
    if name == "works_biblio":
        return None, [(r["id"], entry(r["biblio"], "volume"), entry(r["biblio"], "issue"),
                       entry(r["biblio"], "first_page"), entry(r["biblio"], "last_page"))
                      for r in with_kv(works, "biblio")]
    if name == "works_open_access":
        def flag(v):
            return {"true": True, "false": False}.get(v)
        return None, [(r["id"], flag(entry(r["open_access"], "is_oa")), entry(r["open_access"], "oa_status"),
                       entry(r["open_access"], "oa_url"),
                       flag(entry(r["open_access"], "any_repository_has_fulltext")))
                      for r in with_kv(works, "open_access")]
    raise KeyError(name)


TABLES = ["works", "authors", "authors_ids", "authors_counts_by_year", "topics", "concepts",
          "concepts_ids", "concepts_ancestors", "concepts_related_concepts", "concepts_counts_by_year",
          "institutions", "institutions_ids", "institutions_geo", "institutions_associated_institutions",
          "institutions_counts_by_year", "publishers", "publishers_ids", "publishers_counts_by_year",
          "sources", "sources_ids", "sources_counts_by_year", "works_biblio", "works_open_access"]


@pytest.mark.parametrize("name", TABLES)
@pytest.mark.parametrize("root_fixture", ["small_root", "odd_root"])
def test_table_matches_python(spark, request, name, root_fixture):
    root = request.getfixturevalue(root_fixture)
    cols, rows = expected(root, name)
    df = flat_table(spark, root, name)
    if name in ("sources", "sources_ids"):
        i = df.columns.index("issn")
        rows = [tuple(_lower_escapes(v) if j == i else v for j, v in enumerate(r)) for r in rows]
        got = [tuple(_lower_escapes(v) if j == i else v for j, v in enumerate(r)) for r in df.collect()]
        assert normalised(got) == normalised(rows)
        return
    assert_same_rows(df, cols or df.columns, rows)
