"""Plain-text abstracts rebuilt from a stored word-position index."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def abstract_text(index: Column) -> Column:
    """Words of a (word, positions) index placed in position order and joined by spaces.

    Every (word, position) pair is emitted once; pairs sort by position, then by the
    word's place in the index. Gaps in positions add nothing. A null index gives
    NULL and an empty one ''.
    """
    def placed(e: Column, i: Column) -> Column:
        positions = F.coalesce(F.filter(e["positions"], lambda p: p.isNotNull()),
                               F.array().cast("array<int>"))
        return F.transform(positions, lambda p: F.struct(p.alias("pos"), i.alias("idx"),
                                                         e["word"].alias("word")))

    entries = F.filter(index, lambda e: e.isNotNull())
    ordered = F.array_sort(F.flatten(F.transform(entries, placed)))
    text = F.array_join(F.transform(ordered, lambda x: x["word"]), " ")
    return F.when(index.isNull(), F.lit(None).cast("string")).otherwise(text)
