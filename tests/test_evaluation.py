"""Profiles of one author, and the check of pointing columns against plain counts."""

from __future__ import annotations

from biblioflat.plans import evaluation
from biblioflat.plans.evaluation import author_profiles
from biblioflat.plans.flat_tables import flat_table
from biblioflat.plans.references import POINTERS, reference_report


def test_one_author_is_read_from_the_author_sorted_copy(spark, odd_root, tmp_path):
    author = "https://ids.example.org/A1"
    one = author_profiles(spark, odd_root, author, str(tmp_path))
    [want] = evaluation.profiles_of_tables(spark, str(tmp_path)).where(f"author_id = '{author}'").collect()
    assert one.collect() == [want]
    read = " ".join(one.inputFiles())
    assert "/works_authorships_by_author.parquet" in read and "/works_authorships.parquet" not in read
    assert "EqualTo(author_id" in one._jdf.queryExecution().toString()


def test_references_equal_plain_counts(spark, odd_root):
    got = {(r.table_name, r.column_name): tuple(r)[2:] for r in reference_report(spark, odd_root).collect()}
    assert len(got) == 14
    ids = {p: {r.id for r in flat_table(spark, odd_root, p).select("id").collect()} for p in {p for _, _, p in POINTERS}}
    for table, column, parent in POINTERS:
        values = [r[0] for r in flat_table(spark, odd_root, table).select(column).collect()]
        lost = [v for v in values if v is not None and v not in ids[parent]]
        assert got[table, column] == (parent, len(values), values.count(None), len(lost), len(set(lost)))
