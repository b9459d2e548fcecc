"""JSON text columns in the conventional human-readable form.

Several flat columns hold a list or object re-serialised as text with ', ' between
items and ': ' after keys (the default separators of Python's json module), with
non-ASCII characters either kept raw or escaped as \\uXXXX. Spark's to_json writes
compact text, so spaces are added after every separator that lies outside a string.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches, from the end of the previous match, a run of string literals and other
# characters up to the next ',' or ':' that is outside any string literal.
_OUTSIDE_SEPARATOR = r'\G((?:"(?:[^"\\]++|\\.)*+"|[^",:])*+[,:])'

# Struct fields that are null are written as "key": null, as a JSON encoder would.
_PLAIN = {"ignoreNullFields": "false"}
_ASCII = {"ignoreNullFields": "false", "writeNonAsciiCharacterAsCodePoint": "true"}


def respace(json_col: Column) -> Column:
    """Insert a space after each structural ',' and ':' of compact JSON text."""
    return F.regexp_replace(json_col, _OUTSIDE_SEPARATOR, "$1 ")


def json_text(c: Column, ascii_only: bool = False) -> Column:
    """JSON text of a list or struct; a null value gives the four-letter string 'null'."""
    j = F.to_json(c, _ASCII if ascii_only else _PLAIN)
    return F.coalesce(respace(j), F.lit("null"))


def json_string(c: Column, ascii_only: bool = False) -> Column:
    """JSON literal of a string value: quoted and escaped, 'null' for NULL."""
    j = F.to_json(F.array(c), _ASCII if ascii_only else _PLAIN)
    return j.substr(F.lit(2), F.length(j) - 2)


def json_string_list(arr: Column, ascii_only: bool = False) -> Column:
    """JSON text of a string list such as ["A, B", "Adé"]; 'null' for a null list."""
    return json_text(arr, ascii_only)


def json_list_text(text: Column, ascii_only: bool = False) -> Column:
    """Rewrite JSON text of a string list in standard form; 'null' when absent or not a list."""
    return json_text(F.from_json(text, "array<string>"), ascii_only)


def inverted_index_json(entries: Column) -> Column:
    """JSON object text of a word index given as a list of (word, positions) entries.

    One member per entry, in list order: {"é": [0, 2], "b": [1]}. A null list stays
    NULL and an empty list gives {}.
    """
    def member(e: Column) -> Column:
        positions = F.concat(
            F.lit("["),
            F.array_join(F.transform(e["positions"], lambda p: F.coalesce(p.cast("string"), F.lit("null"))), ", "),
            F.lit("]"),
        )
        return F.concat(json_string(e["word"]), F.lit(": "), F.coalesce(positions, F.lit("null")))

    kept = F.filter(entries, lambda e: e.isNotNull())
    body = F.array_join(F.transform(kept, member), ", ")
    return F.when(entries.isNull(), F.lit(None).cast("string")).otherwise(
        F.concat(F.lit("{"), body, F.lit("}"))
    )
