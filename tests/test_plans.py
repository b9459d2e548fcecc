"""What the plans of selective questions read and shuffle."""

from __future__ import annotations

import re

import pytest

from biblioflat.plans import citations, coauthors, flat_tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_first_seen_reads_only_needed_columns(spark, tiny_root):
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")  # the default cuts the list of columns
    [columns] = set(re.findall(r"ReadSchema: struct<(.*)", _plan(flat_tables.concepts_ancestors(spark, tiny_root))))
    assert set(re.findall(r"(?:^|,)(\w+):", re.sub(r"array<struct<.*?>>", "array", columns))) == {"id", "ancestors", "source_file", "line_no"}


@pytest.mark.parametrize("question", [coauthors.author_works, citations.related_works_for])
def test_small_sets_of_ids_are_broadcast(spark, small_root, question):
    """With a limit far below the large tables' size, which are then only scanned."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "40000")
    try:
        plan = _plan(question(spark, small_root))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    semi = re.findall(r"(\w+Join) .*LeftSemi", plan)
    assert semi and set(semi) == {"BroadcastHashJoin"}
