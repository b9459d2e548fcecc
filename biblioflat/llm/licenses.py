"""License notices in documents, by a positional index of rare license words.

A template is a short word sequence with a label. The index lists where each template has which word. Words
that occur in few templates are rare and lead to it: each place of such a word in a document proposes a place
for the template. Other words of the document that fit the same place support it, and the notice counts if its
mandatory phrase stands there in full.
"""

from __future__ import annotations

from math import log
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from biblioflat.llm.tables import read_table


class Template(NamedTuple):
    """`words` in order; the first `phrase` of them are mandatory, the others raise the score."""

    label: str
    words: str
    phrase: int


#: Phrases whose every place is reported as a base finding.
BASE = (Template("mit", "mit license", 2), Template("apache", "apache license", 2), Template("gpl", "general public license", 3))
#: Further notices.
MORE = (
    Template("apache-2.0", "apache license version 2 0", 5),
    Template("gpl-2.0", "general public license version 2", 5),
    Template("gpl-3.0", "general public license version 3", 5),
    Template("lgpl", "lesser general public license", 4),
    Template("agpl", "affero general public license", 4),
    Template("mpl", "mozilla public license", 3),
    Template("epl", "eclipse public license", 3),
    Template("bsd", "bsd license", 2),
    Template("isc", "isc license", 2),
    Template("cc-by", "cc by", 2),
    Template("cc-by-nc", "cc by nc", 3),
    Template("cc-by-sa", "cc by sa", 3),
    Template("cc-by-nc-sa", "cc by nc sa", 4),
    Template("creative-commons", "creative commons attribution", 3),
    Template("unlicense", "free and unencumbered software released into the public domain", 4),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software", 7),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted", 8),
)


def _words(text: Column) -> Column:
    """Words of lower-cased letters, digits and everything outside ASCII; an empty array without any."""
    # The Kelvin sign is the only other character whose lower case is an ASCII letter.
    lowered = F.lower(F.replace(text, F.lit("\u212A"), F.lit("\u00B0")))
    spaced = F.trim(F.regexp_replace(lowered, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " "))
    return F.when(spaced == "", F.array().cast("array<string>")).otherwise(F.split(spaced, " "))


def _index(spark: SparkSession, templates: tuple[Template, ...]) -> tuple[DataFrame, list[str], list[str]]:
    """Postings of a few hundred rows, all their words, and the rare words that can lead to a template."""
    split = [t.words.split() for t in templates]
    weight = {w: log((1 + len(split)) / sum(w in s for s in split)) for s in split for w in s}
    rows, leads = [], set()
    for k, (words, t) in enumerate(zip(split, templates)):
        lead = max(range(t.phrase), key=lambda i: (weight[words[i]], len(words[i]), -i))
        leads.add(words[lead])
        rows += [F.struct(F.lit(w).alias("word"), F.lit(k).alias("template"), F.lit(i).alias("place"), F.lit(1 << i).cast("bigint").alias("bit"),
                          F.lit(weight[w]).alias("weight"), F.lit(i == lead).alias("lead")) for i, w in enumerate(words)]
    return spark.range(1).select(F.inline(F.array(*rows))), sorted(weight), sorted(leads)


def find_licenses(docs: DataFrame, base: tuple[Template, ...] = BASE, more: tuple[Template, ...] = MORE,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """License notices in every row of `docs`.

    Columns: doc_id, n_words, n_base (places of base phrases), first_word and last_word (their smallest and
    largest start, from 0, else null), base_labels and labels (sorted arrays), score (weight of the words that fit
    the best notice, as a share of its template, 0 to 1). Null and empty texts have no words. Rows with equal ids
    stay apart; other columns are not read. Templates have at most 60 words.
    """
    templates = base + more
    postings, vocabulary, leads = _index(docs.sparkSession, templates)
    full = F.create_map(*[F.lit(x) for k, t in enumerate(templates) for x in (k, (1 << t.phrase) - 1)])
    whole = F.create_map(*[F.lit(x) for k, w in _totals(templates).items() for x in (k, w)])
    label = F.create_map(*[F.lit(x) for k, t in enumerate(templates) for x in (k, t.label)])

    rows = (docs.select(F.col(id_col).cast("bigint").alias("doc_id"), _words(F.coalesce(F.col(text_col).cast("string"), F.lit(""))).alias("words"))
            .withColumn("row", F.monotonically_increasing_id()))
    known = F.array(*map(F.lit, vocabulary))
    places = F.filter(F.transform("words", lambda w, i: F.when(F.array_contains(known, w), F.struct(w.alias("word"), i.alias("at")))), lambda x: x.isNotNull())
    # A document without any leading word needs no look at its other words.
    placed = rows.select("row", "doc_id", F.size("words").cast("bigint").alias("n_words"), F.explode_outer(
        F.when(F.arrays_overlap("words", F.array(*map(F.lit, leads))), places)).alias("hit"))
    fits = (placed.join(F.broadcast(postings), F.col("hit.word") == F.col("word"), "left")
            .groupBy("row", "doc_id", "n_words", "template", (F.col("hit.at") - F.col("place")).alias("start"))
            .agg(F.bit_or("bit").alias("mask"), F.sum("weight").alias("weight"), F.max("lead").alias("lead")))
    found = F.col("lead") & ((F.col("mask").bitwiseAND(full[F.col("template")])) == full[F.col("template")])
    in_base = found & (F.col("template") < len(base))
    return (fits.groupBy("row", "doc_id", "n_words")
            .agg(F.count_if(in_base).alias("n_base"), F.min(F.when(in_base, F.col("start"))).cast("bigint").alias("first_word"),
                 F.max(F.when(in_base, F.col("start"))).cast("bigint").alias("last_word"),
                 F.sort_array(F.collect_set(F.when(in_base, label[F.col("template")]))).alias("base_labels"),
                 F.sort_array(F.collect_set(F.when(found, label[F.col("template")]))).alias("labels"),
                 F.coalesce(F.max(F.when(found, F.least(F.lit(1.0), F.col("weight") / whole[F.col("template")]))), F.lit(0.0)).alias("score"))
            .drop("row"))


def _totals(templates: tuple[Template, ...]) -> dict[int, float]:
    """The summed word weights of each template."""
    split = [t.words.split() for t in templates]
    return {k: sum(log((1 + len(split)) / sum(w in s for s in split)) for w in words) for k, words in enumerate(split)}


def snapshot_licenses(spark: SparkSession, root: str) -> DataFrame:
    """License notices of all documents of a snapshot folder, labels joined by commas."""
    found = find_licenses(read_table(spark, root, "documents"))
    return found.withColumns({c: F.array_join(c, ",") for c in ("base_labels", "labels")})
