"""Benchmark overlap against a plain search for every window at every position."""

from __future__ import annotations

import random
import re

from biblioflat.llm.decontaminate import benchmark_overlap

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(docs, items):
    out = {}
    for doc, text in docs:
        words, hit, found = words_of(text), set(), set()
        for item, passage in items:
            w = words_of(passage)
            n = min(10, len(w))
            for i in range(len(w) - n + 1) if n else ():
                for at in range(len(words) - n + 1):
                    if words[at:at + n] == w[i:i + n]:
                        hit.update(range(at, at + n))
                        found.add(item or "")
        out[doc] = (len(words), len(hit), sorted(found))
    return out


def test_equals_plain_search(spark):
    rng = random.Random(1)
    few, many = ["a", "b", "é", "7"], [f"w{i}" for i in range(60)]
    items = [(f"i{k}", " ".join(rng.choices(few if k % 3 else many, k=rng.randint(9, 30)))) for k in range(25)]
    items += [("short", "Rare-Pair"), ("one", "single"), ("none", "?!"), ("null", None), (None, "w1 w2 w3 w4"), items[0]]
    docs = [(0, None), (1, ""), (2, "single"), (3, "A rare, pair. rare single pair"), (4, "x " * 3000)]
    for k in range(5, 60):
        text = rng.choices(few if k % 4 == 0 else many, k=rng.randint(1, 300))
        for _ in range(rng.randint(0, 3)):
            passage = words_of(rng.choice(items)[1])
            at = rng.randrange(len(text))
            text[at:at] = passage[rng.randint(0, 3):]
        docs.append((k, rng.choice([" ", ", ", "\n"]).join(text).upper() if k % 2 else " ".join(text)))
    table = spark.createDataFrame([(d, t, "x") for d, t in docs], "doc_id long, text string, items string").repartition(3)
    got = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in benchmark_overlap(table, spark.createDataFrame(items, "item_id string, text string")).collect()}
    assert got == plain(docs, items)
    assert sum(hit > 0 for _, hit, _ in got.values()) > 20


def test_empty_tables(spark):
    none = spark.createDataFrame([], "item_id string, text string")
    docs = spark.createDataFrame([(1, "a b"), (1, "a b")], "doc_id long, text string")
    assert [tuple(r) for r in benchmark_overlap(docs, none).collect()] == [(1, 2, 0, [])] * 2
    assert benchmark_overlap(docs.limit(0), none).collect() == []
