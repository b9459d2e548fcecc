"""The collaborator ranking against a count in plain Python over the flat tables' rows."""

from __future__ import annotations

from collections import defaultdict

import pytest

from biblioflat.plans import coauthors
from biblioflat.plans.flat_tables import flat_table


@pytest.mark.parametrize("author", ["A1", "A2", "A404"])
def test_ranking_equals_plain_python(spark, odd_root, author):
    target = coauthors.ID_PREFIX + author
    edges = [(r.work_id, r.author_id) for r in flat_table(spark, odd_root, "works_authorships").select("work_id", "author_id").collect()]
    names, titles, papers = defaultdict(set), defaultdict(set), defaultdict(set)
    for r in flat_table(spark, odd_root, "authors").select("id", "display_name").collect():
        names[r.id].add(r.display_name)
    for r in flat_table(spark, odd_root, "works").select("id", "title").collect():
        titles[r.id].add(r.title)
    own = {work for work, writer in edges if writer == target and work is not None}
    for work, writer in edges:
        if work in own and writer is not None and writer != target and work in titles:
            for name in names.get(writer, ()):
                papers[name] |= titles[work] - {None}
    order = sorted(papers, key=lambda n: (-len(papers[n]), n is None, (n or "").encode()))
    want = [(name, len(papers[name]), i) for i, name in enumerate(order, 1)]
    got = coauthors.collaborators(spark, odd_root, target=target)
    assert sorted((tuple(r) for r in got.collect()), key=lambda r: r[2]) == want
    top = coauthors.top_collaborators(spark, odd_root, target=target, k=3)
    assert sorted((tuple(r) for r in top.collect()), key=lambda r: r[2]) == want[:3]
