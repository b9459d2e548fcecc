"""Column helpers for the nested record fields.

Objects whose emptiness matters (ids, geo, biblio, open_access) arrive as lists of
(key, value) entries in source key order; values are text, with non-string JSON
values written as JSON text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Prefix that turns a short entity id such as 'A1' into a full graph id.
ID_PREFIX = "https://ids.example.org/"


def nonempty(c: Column) -> Column:
    """True when a string is neither NULL nor ''; NULL compares as not true."""
    return c.isNotNull() & (c != "")


def entry(kv: Column, key: str) -> Column:
    """Value of the first entry with that key, NULL when the key is absent."""
    return F.get(F.filter(kv, lambda e: e["key"] == F.lit(key)), 0)["value"]


def has_entries(kv: Column) -> Column:
    """True when the key/value list has at least one entry (the object was not {})."""
    return F.coalesce(F.size(kv) > 0, F.lit(False))


def strict_bigint(c: Column) -> Column:
    """Integer text as a bigint; any other non-null text fails the job, whatever the ANSI setting."""
    parsed = c.try_cast("bigint")
    bad = c.isNotNull() & parsed.isNull()
    return F.when(bad, F.raise_error(F.concat(F.lit("not an integer: "), c))).otherwise(parsed)


def first_nonempty_string(a: Column, b: Column) -> Column:
    """`a` when it is neither NULL nor '', else `b` as it is."""
    return F.coalesce(F.nullif(a, F.lit("")), b)


def first_nonempty_array(a: Column, b: Column) -> Column:
    """`a` when it has at least one element, else `b`; the two are never merged."""
    return F.when(F.coalesce(F.size(a) > 0, F.lit(False)), a).otherwise(b)


def join_keywords(arr: Column) -> Column:
    """Non-null elements joined by '; '; '' for a null or empty list."""
    return F.coalesce(F.concat_ws("; ", arr), F.lit(""))


def id_or_text(raw: Column) -> Column:
    """For raw JSON text: an object gives its id member (NULL if none); other text passes."""
    is_object = F.json_object_keys(raw).isNotNull()
    return F.when(is_object, F.get_json_object(raw, "$.id")).otherwise(raw)


def entity_url(short_id: Column | str) -> Column:
    """Full graph id of a short id such as 'A1'."""
    c = F.lit(short_id) if isinstance(short_id, str) else short_id
    return F.concat(F.lit(ID_PREFIX), c)
