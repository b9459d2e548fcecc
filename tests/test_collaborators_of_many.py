"""The batch collaborator report gives every target the rows of its own ranking."""

from __future__ import annotations

from biblioflat.plans import coauthors
from biblioflat.plans.flatten import write_entity
from biblioflat.sources.records import read_records
from tests.compare import assert_same_rows

AUTHORS = [coauthors.ID_PREFIX + a for a in ("A1", "A2", "A404", "A3", "A1", "A17")]


def test_many_targets_equal_single_ones(spark, odd_root, tmp_path):
    want = [(a, *r) for a in set(AUTHORS) for r in coauthors.collaborators(spark, odd_root, a).collect()]
    got = coauthors.collaborators_of_many(spark, odd_root, AUTHORS)
    assert_same_rows(got, ["target", "collaborator", "n_papers", "rank"], want)
    for entity, tables in (("works", ["works", "works_authorships"]), ("authors", ["authors"])):
        write_entity(read_records(spark, odd_root, entity), entity, str(tmp_path), only=tables)
    assert_same_rows(coauthors.collaborators_of_many(spark, targets=AUTHORS, tables=str(tmp_path)), got.columns, want)
    assert coauthors.collaborators_of_many(spark, odd_root, []).collect() == []
