"""Literature search against scores computed over all documents in plain Python."""

from __future__ import annotations

import math
from collections import Counter

import pytest
import regex

from biblioflat.plans.search import literature_search, search_index, searchable_works, write_index
from biblioflat.sources.records import read_records


def scored(documents, query) -> dict:
    """work_id -> (title, n_matched, score) of the documents with a term of the query."""
    cut = {i: (title, regex.findall(r"[\p{L}\p{Nd}]+", text.lower())) for i, title, text in documents}
    mean = sum(len(t) for _, t in cut.values()) / len(cut)
    wanted = set(regex.findall(r"[\p{L}\p{Nd}]+", query.lower()))
    holding = Counter(w for _, terms in cut.values() for w in wanted & set(terms))
    found = {}
    for i, (title, terms) in cut.items():
        counts = Counter(t for t in terms if t in wanted)
        if counts:
            found[i] = title, len(counts), sum(
                math.log(1 + (len(cut) - holding[w] + 0.5) / (holding[w] + 0.5)) * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * len(terms) / mean))
                for w, f in counts.items())
    return found


@pytest.mark.parametrize("query", ["quantum climate network", "Editorial, THE the über-2023!"])
def test_snapshot_equals_plain_scores(spark, odd_root, query):
    documents = [tuple(r) for r in searchable_works(read_records(spark, odd_root, "works")).collect()]
    want = scored(documents, query)
    got = {r.work_id: (r.title, r.n_matched, r.score) for r in literature_search(spark, odd_root, query).collect()}
    assert got.keys() == want.keys() and len(want) > 3
    assert all(got[i][:2] == want[i][:2] and got[i][2] == pytest.approx(want[i][2]) for i in want)


def test_search_of_a_written_index_reads_only_its_terms(spark, tmp_path):
    rows = [("W1", "Red fox", "Red fox jumps"), ("W2", None, " "), ("W3", "Fox", "fox fox, FOX"), ("W4", "Ärger 42", "Ärger 42")]
    write_index(spark.createDataFrame(rows, "work_id string, title string, text string"), str(tmp_path / "index"))
    found = search_index(spark, str(tmp_path / "index"), "a FOX, or ärger?")
    assert {(r.work_id, r.title, r.n_matched) for r in found.collect()} == {("W1", "Red fox", 1), ("W3", "Fox", 1), ("W4", "Ärger 42", 1)}
    assert "PushedFilters: [In(term" in found._jdf.queryExecution().toString()
    assert search_index(spark, str(tmp_path / "index"), " ... ").collect() == []
