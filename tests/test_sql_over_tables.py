"""Ad hoc SQL over the registered flat tables: the default statement with a bound year
equals a count in plain Python, and a statement over written tables sees exactly the written rows."""

from __future__ import annotations

import os
import tempfile
from collections import defaultdict

from biblioflat.plans.flat_tables import flat_table
from biblioflat.plans.flatten import flatten_works
from biblioflat.plans.sql import register_written, run_sql, sql_over_tables
from tests.compare import assert_same_rows


def test_default_statement_equals_plain_python(spark, odd_root):
    citing = {r.work_id for r in flat_table(spark, odd_root, "works_referenced_works").select("work_id").collect()}
    want = defaultdict(lambda: [0, 0])
    for w in flat_table(spark, odd_root, "works").select("id", "publication_year", "type").collect():
        if w.publication_year is not None and w.publication_year >= 2010:
            want[w.publication_year, w.type][0] += 1
            want[w.publication_year, w.type][1] += w.id not in citing
    got = sql_over_tables(spark, odd_root, args={"since": 2010})
    assert_same_rows(got, ["publication_year", "type", "n_works", "n_without_references"], [(*k, *v) for k, v in want.items()])


def test_sql_over_written_tables(spark, odd_root):
    out = os.path.join(tempfile.mkdtemp(prefix="sql-"), "flat")
    flatten_works(spark, odd_root, out)
    names = register_written(spark, out)
    assert "works_referenced_works" in names and "authors" not in names
    n = run_sql(spark, "SELECT COUNT(*) AS n FROM works_referenced_works WHERE work_id <> :w",
                {"w": ""}).collect()[0]["n"]
    assert n == flat_table(spark, odd_root, "works_referenced_works").count()
