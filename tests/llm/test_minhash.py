"""MinHash estimates against exact Jaccard similarities, and the neighbour of each row."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from biblioflat.llm.minhash import fingerprint_documents, likeness, minhash_bins, packed, with_next_row


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))}


def test_estimates_follow_jaccard(spark):
    rng = random.Random(6)
    pairs = [("", None), ("a b", "A  b\n"), ("one two three four five six", ""), ("x " * 500, "x " * 20)]
    for size in (8, 60, 400, 3000):
        for changed in (0, 1, size // 20, size // 3, size):
            a = [f"w{rng.randrange(5000)}" for _ in range(size)]
            b = list(a)
            start = rng.randrange(size - changed + 1)
            b[start:start + changed] = [f"v{rng.randrange(5000)}" for _ in range(changed)]
            pairs.append((" ".join(a), " ".join(b)))
    rows = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(pairs)], "i int, a string, b string").repartition(4)
    bins = rows.select("i", minhash_bins(F.col("a")).alias("a"), minhash_bins(F.col("b")).alias("b"))
    got = {r.i: r for r in bins.select("i", likeness(F.col("a"), F.col("b")).alias("near"), packed(F.col("a")).alias("p"), packed(F.col("b")).alias("q")).collect()}
    errors = []
    for i, (a, b) in enumerate(pairs):
        x, y = shingles(a), shingles(b)
        errors.append(abs(got[i].near - len(x & y) / len(x | y)))
        assert len(got[i].p) == 512
        assert (got[i].near == 1) == (got[i].p == got[i].q)
        if x == y:
            assert got[i].near == 1
    assert max(errors) < 0.2 and sum(errors) / len(errors) < 0.04


def test_next_row_wraps_around(spark):
    ids = random.Random(1).sample(range(-1000, 100_000), 700)
    rows = spark.createDataFrame([(i, f"t{i}") for i in ids] + [(None, "none")], "doc_id long, text string").repartition(5)
    ids.sort()
    got = {r.doc_id: r.next_text for r in with_next_row(rows, "doc_id", ["text"], "text").collect()}
    assert got == {a: f"t{b}" for a, b in zip(ids, ids[1:] + ids[:1])}
    one = with_next_row(rows.where("doc_id = %d" % ids[3]), "doc_id", ["text"], "text").collect()
    assert [(r.doc_id, r.next_text) for r in one] == [(ids[3], f"t{ids[3]}")]
    assert with_next_row(fingerprint_documents(rows.limit(0)), "doc_id", ["text"], "text").collect() == []
