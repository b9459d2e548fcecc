"""Document fingerprints by one-permutation MinHash.

Each shingle of five words is hashed once. The hash's top bits choose one of 256 bins, and every bin keeps
its smallest hash. An empty bin copies a filled one that it finds by its own pseudo-random walk over the
bins, so that equal sets copy alike and different empty bins copy independently. The fingerprint packs the
lowest eight bits of each bin; the estimate of the Jaccard similarity takes off the matches that occur by chance.
"""

from __future__ import annotations

from math import isqrt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from biblioflat.llm.tables import read_table

BINS = 256
BITS = 8
WORDS = 5
#: Steps of an empty bin's walk that are tried one by one before all 256 are looked at.
FIRST_STEPS = 24


def _let(value: Column, body) -> Column:
    """`body` of a value that is computed once and not for every use."""
    return F.transform(F.array(value), body)[0]


def _shingle_hashes(text: Column) -> Column:
    """Hashes of all word shingles, lower-cased; a shorter text is one shingle."""
    words = F.array_remove(F.split(F.lower(text), r"\s+"), "")

    def of_words(w: Column) -> Column:
        shingles = _let(F.transform(w, lambda x: F.xxhash64(x)), lambda h: F.transform(
            F.sequence(F.lit(0), F.size(h) - WORDS), lambda i: F.xxhash64(*[F.get(h, i + k) for k in range(WORDS)])))
        return F.when(F.size(w) >= WORDS, shingles).otherwise(F.array(F.xxhash64(F.array_join(w, " "))))

    return _let(words, of_words)


def minhash_bins(text: Column) -> Column:
    """The fingerprint of a text as an array of 256 tinyints; null counts as empty."""
    bin_of = lambda h: F.shiftrightunsigned(h, 64 - BITS).cast("int")

    def smallest(h: Column) -> Column:  # h is sorted, so each bin's hashes stand together; the sign bit only moves whole bins
        return F.filter(h, lambda x, i: (i == 0) | (bin_of(x) != bin_of(F.get(h, i - 1))))

    def spread(kept: Column) -> Column:
        return _let(F.map_from_arrays(F.transform(kept, bin_of), kept),
                    lambda known: F.transform(F.sequence(F.lit(0), F.lit(BINS - 1)), lambda b: F.try_element_at(known, b)))

    def filled(bins: Column) -> Column:
        def walk(b: Column) -> Column:
            start, step = F.xxhash64(b), F.shiftleft(F.xxhash64(b, b).bitwiseAND(BINS // 2 - 1), 1) + 1  # odd, so the walk meets every bin
            at = lambda t: F.get(bins, (start.bitwiseAND(BINS - 1) + step * t).bitwiseAND(BINS - 1).cast("int"))
            rest = F.get(F.filter(F.transform(F.sequence(F.lit(FIRST_STEPS), F.lit(BINS - 1)), at), lambda x: x.isNotNull()), F.lit(0))
            return F.coalesce(F.get(bins, b), *[at(F.lit(t)) for t in range(FIRST_STEPS)], rest)

        return F.transform(F.sequence(F.lit(0), F.lit(BINS - 1)), lambda b: (walk(b).bitwiseAND((1 << BITS) - 1) - 128).cast("tinyint"))

    hashes = F.sort_array(_shingle_hashes(F.coalesce(text, F.lit(""))))
    return _let(_let(_let(hashes, smallest), spread), filled)


def packed(bins: Column) -> Column:
    """The fingerprint as a string of two hex digits for each bin."""
    return F.lower(F.array_join(F.transform(bins, lambda x: F.lpad(F.hex(x.cast("int") + 128), 2, "0")), ""))


def likeness(a: Column, b: Column) -> Column:
    """Estimated Jaccard similarity, 0 to 1: the share of equal bins without the 1 in 256 that match by chance."""
    equal = F.aggregate(F.zip_with(a, b, lambda x, y: (x == y).cast("int")), F.lit(0), lambda n, x: n + x) / BINS
    chance = 1 / (1 << BITS)
    return F.greatest(F.lit(0.0), (equal - chance) / (1 - chance))


def with_next_row(rows: DataFrame, key: str, columns: list[str], tie: str) -> DataFrame:
    """Adds next_<column> from the row that follows by `key` (then `tie`); the first row follows the last.

    Rows are dealt by quantiles of the key into many blocks, each with a copy of the next block's first rows, so the
    table is shuffled once and no task gets more than a block. Rows with a null key are left out.
    """
    blocks = 4 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = rows.agg(F.min(key), F.percentile_approx(key, [k / blocks for k in range(1, blocks)], 20 * blocks)).first()
    bounds = sorted({found[0], *found[1]}) if found[0] is not None else [0]  # all of them are keys of rows
    width = isqrt(len(bounds)) + 1
    groups = [bounds[i:i + width] for i in range(0, len(bounds), width)]
    longs = lambda values: F.array(*[F.lit(v).cast("bigint") for v in values])
    place = lambda values: F.size(F.filter(values, lambda b: b <= F.col(key))) - 1
    dealt = (rows.where(F.col(key).isNotNull()).withColumn("_group", place(longs([g[0] for g in groups])))
             .withColumn("_bounds", F.get(F.array(*map(longs, groups)), F.col("_group"))).withColumn("_place", place(F.col("_bounds")))
             .withColumn("_block", F.col("_group") * width + F.col("_place")))
    before = F.pmod(F.col("_block") - 1, F.lit(len(bounds)))
    own = F.struct(F.col("_block").alias("block"), F.lit(False).alias("ahead"))
    copies = F.when(F.get("_bounds", F.col("_place")) == F.col(key), F.array(own, F.struct(before.alias("block"), F.lit(True).alias("ahead")))).otherwise(F.array(own))
    order = Window.partitionBy("_to.block").orderBy("_to.ahead", key, tie)
    return (dealt.withColumn("_to", F.explode(copies)).select(*rows.columns, "_to", *[F.lead(c).over(order).alias(f"next_{c}") for c in columns])
            .where(~F.col("_to.ahead")).drop("_to"))


def fingerprint_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Columns doc_id, text (null: empty) and bins for every row of `docs`; other columns are not read."""
    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    return rows.withColumn("bins", minhash_bins(F.col("text")))


def snapshot_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of all documents of a snapshot folder and of an edited copy of each.

    The copy's last half is replaced by the beginning of the next document, which shows how the estimate follows
    a change: near_edited compares a document with its copy, near_next with the next document.
    """
    rows = with_next_row(fingerprint_documents(read_table(spark, root, "documents")), "doc_id", ["text", "bins"], "text")
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring(F.col("text"), F.lit(1), F.length("text") - half), F.substring(F.col("next_text"), F.lit(1), half))
    rows = (rows.select("doc_id", F.length("text").cast("bigint").alias("n_chars"), edited.alias("edited"), "bins", "next_bins")
            .withColumn("edited_bins", minhash_bins(F.col("edited"))))
    return rows.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), packed(F.col("bins")).alias("fingerprint"),
                       packed(F.col("edited_bins")).alias("edited_fingerprint"), likeness(F.col("bins"), F.col("edited_bins")).alias("near_edited"),
                       likeness(F.col("bins"), F.col("next_bins")).alias("near_next"))
