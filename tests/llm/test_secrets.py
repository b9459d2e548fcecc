"""Secrets are told from look-alikes; all values here are made up for the test."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from biblioflat.llm.secrets import PLACEHOLDER, candidates, find_secrets, frequent_words, label_by_format, redact, sift
from biblioflat.llm.tables import written


def made_up_documents():
    rng = random.Random(3)
    pick = lambda alphabet, n: "".join(rng.choices(alphabet, k=n))
    rows, planted = [], {}
    for i in range(400):
        words = [pick("abcdefghiklmnoprstu", rng.randint(2, 9)) for _ in range(60)]
        if i % 4 == 0:
            value = pick("0123456789abcdef", 40)
            if i % 8:
                words.insert(30, f'token = "{value}"')
            else:
                value = "AKIA" + pick("ABCDEFGHJKLMNPQRSTUVWXYZ234567", 16)
                words.insert(0, value)
            planted[i] = value
        elif i % 4 == 1:
            words.insert(20, pick("0123456789", 16))
        elif i % 4 == 2:
            words.insert(20, f"see-chapter-{rng.randint(1, 99)}-for-details")
        rows.append((i, " ".join(words), "x"))
    return rows + [(400, None, "x"), (401, "", "x")], planted


def test_finds_and_redacts(spark):
    rows, planted = made_up_documents()
    docs = spark.createDataFrame(rows, "doc_id long, text string, secret string").repartition(3)
    found = find_secrets(docs)
    assert {r.doc_id: r["secret"] for r in found.collect()} == planted
    clean = {r.doc_id: r for r in redact(docs, found).collect()}
    assert len(clean) == len(rows)
    for i, text, _ in rows:
        assert clean[i].text == (text.replace(planted[i], PLACEHOLDER) if i in planted else text)
        assert clean[i]["secret"] == "x"


def test_harmless_formats_stay_without_any_secret(spark):
    texts = ["card 4000123412341234 is", "on 2024-01-02-2024-03-04 at", "id 0a1b2c3d-0000-4000-8000-0a1b2c3d4e5f x", "see-chapter-12-for-details"]
    assert find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect() == []


def test_copies_do_not_crowd_out_the_rare_label(spark):
    rows, planted = made_up_documents()
    found = written(label_by_format(candidates(spark.createDataFrame(rows, "doc_id long, text string, x string"), [])), "test")
    copies = found.where("label = 0").limit(1).crossJoin(spark.range(5000).select("id")).withColumn("doc_id", F.col("id") + 1000).drop("id")
    scores = sift(found, found.union(copies), most_labelled=100).where("score >= 0.5").collect()
    assert {r.doc_id: r["secret"] for r in scores} == planted


def test_dictionary_counts_all_documents(spark):
    order = spark.range(5000).orderBy(F.xxhash64("id"), "id").collect()
    rows = [(r.id, "early" if i < 2000 else "later") for i, r in enumerate(order)]
    assert frequent_words(spark.createDataFrame(rows, "doc_id long, text string"), words=1) == ["later"]


def test_empty_table(spark):
    assert find_secrets(spark.createDataFrame([], "doc_id long, text string")).collect() == []
