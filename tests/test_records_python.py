"""Queries over nested records checked against plain-Python versions."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from biblioflat.plans import citations, coauthors
from tests.compare import assert_same_rows

PREFIX = "https://ids.example.org/"


def works(root):
    return pq.read_table(f"{root}/work_records.parquet").to_pylist()


def first_seen(rows):
    best = {}
    for r in rows:
        if r["id"] in (None, ""):
            continue
        if r["id"] not in best or (r["source_file"], r["line_no"]) < (
                best[r["id"]]["source_file"], best[r["id"]]["line_no"]):
            best[r["id"]] = r
    return best


def ranked(counts: dict):
    order = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0] is None, kv[0] or ""))
    return [(name, n, i + 1) for i, (name, n) in enumerate(order)]


def abstract(idx):
    if idx is None:
        return None
    pairs = [(p, i, e["word"]) for i, e in enumerate(idx) if e is not None
             for p in (e["positions"] or []) if p is not None]
    return " ".join(w for _, _, w in sorted(pairs))


@pytest.mark.parametrize("root_fixture", ["small_root", "odd_root"])
def test_collaborators_nested(spark, request, root_fixture):
    root = request.getfixturevalue(root_fixture)
    target = PREFIX + "A1"
    counts = {}
    for w in first_seen(works(root)).values():
        auths = [a for a in (w["authorships"] or []) if a is not None]
        if not any((a["author"] or {}).get("id") == target for a in auths):
            continue
        for a in auths:
            aid = (a["author"] or {}).get("id")
            if aid is None or aid == target:
                continue
            name = a["author"]["display_name"]
            counts[name] = counts.get(name, 0) + 1
    assert_same_rows(coauthors.collaborators_nested(spark, root),
                     ["collaborator", "n_papers", "rank"], ranked(counts))


@pytest.mark.parametrize("root_fixture", ["small_root", "odd_root"])
def test_abstract_text(spark, request, root_fixture):
    root = request.getfixturevalue(root_fixture)
    want = [(w["id"], abstract(w["abstract_inverted_index"])) for w in works(root)
            if w["id"] not in (None, "")]
    assert_same_rows(citations.abstract_text(spark, root), ["id", "abstract"], want)


@pytest.mark.parametrize("root_fixture", ["small_root", "odd_root"])
def test_citation_export(spark, request, root_fixture):
    root = request.getfixturevalue(root_fixture)
    rows = works(root)
    valid = [w for w in rows if w["id"] not in (None, "")]
    seeds = {PREFIX + f"W{i}" for i in range(1, 6)}
    edges = [(w["id"], r) for w in valid for r in (w["referenced_works"] or []) if r not in (None, "")]
    network = {a for a, b in edges if b in seeds} | {b for a, b in edges if a in seeds}
    first = first_seen(rows)
    sources = first_seen(pq.read_table(f"{root}/source_records.parquet").to_pylist())
    want = []
    for wid in network:
        w = first.get(wid)
        cited_by = sorted({a for a, b in edges if b == wid})
        if w is None:
            want.append((wid, None, None, [], None, None, None, cited_by, None, None, None, None,
                         None, None, None, None))
            continue
        authors = sorted({(a["author"] or {}).get("id") for a in (w["authorships"] or [])
                          if a is not None and (a["author"] or {}).get("id") not in (None, "")})
        loc = w["primary_location"]
        sid = ((loc or {}).get("source") or {}).get("id")
        keep = sid not in (None, "")
        oa = {}
        for e in w["open_access"] or []:
            oa.setdefault(e["key"], e["value"])
        src = sources.get(sid) if keep else None
        want.append((wid, w["title"], w["display_name"], authors, abstract(w["abstract_inverted_index"]),
                     w["doi"], w["publication_date"], cited_by, w["type"],
                     loc["pdf_url"] if keep else None, None,
                     {"true": True, "false": False}.get(oa.get("is_oa")), w["language"],
                     oa.get("oa_url"), src["display_name"] if src else None, sid if keep else None))
    df = citations.citation_export(spark, root)
    assert_same_rows(df, df.columns, want)
