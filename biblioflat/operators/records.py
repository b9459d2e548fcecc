"""Record-level operators: usable ids, first-seen and latest versions.

A record line is identified by (source_file, line_no). Several lines can carry the
same id: newer versions in later files, or verbatim repeats within one file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from biblioflat.functions.fields import nonempty

LINE_ORDER = ("source_file", "line_no")


def require_id(records: DataFrame, col: str = "id") -> DataFrame:
    """Keep records whose id is neither NULL nor ''; the others produce no rows anywhere."""
    return records.where(nonempty(F.col(col)))


def _pick(records: DataFrame, key: str, pick) -> DataFrame:
    """The picked line of each key. Every column has its own aggregate, so columns that nobody reads are pruned."""
    line = F.struct(*[F.col(c) for c in LINE_ORDER])
    return (
        records.groupBy(key)
        .agg(*[pick(F.col(c), line).alias(c) for c in records.columns if c != key])
        .select(*records.columns)
    )


def first_seen(records: DataFrame, key: str = "id") -> DataFrame:
    """One row per usable id: the line with the smallest source_file, then line_no.

    Written as a grouped min_by rather than a window, so that partial aggregation
    collapses the versions of a hot id before the shuffle instead of sending them
    all to one task.
    """
    return _pick(require_id(records, key), key, F.min_by)


def latest(records: DataFrame, key: str = "id") -> DataFrame:
    """One row per usable id: the line with the largest source_file, then line_no."""
    return _pick(require_id(records, key), key, F.max_by)


def first_seen_lines(records: DataFrame, key: str = "id") -> DataFrame:
    """(id, source_file, line_no) of each id's first-seen line; narrow, for semi-joins."""
    line = F.struct(*[F.col(c) for c in LINE_ORDER])
    return (
        require_id(records, key)
        .groupBy(key)
        .agg(F.min(line).alias("_l"))
        .select(key, "_l.source_file", "_l.line_no")
    )
