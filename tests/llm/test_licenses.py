"""License phrases against a plain search over words."""

from __future__ import annotations

import random
import re

from biblioflat.llm.licenses import find_licenses

PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}


def plain(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    places = [(i, label) for phrase, label in PHRASES.items() for i in range(len(words)) if words[i:i + len(phrase.split())] == phrase.split()]
    starts = [i for i, _ in places]
    return len(words), len(places), min(starts, default=None), max(starts, default=None), sorted({label for _, label in places})


def test_base_phrases_equal_plain_search(spark):
    rng = random.Random(8)
    parts = ["MIT", "license", "License,", "apache", "general", "PUBLIC", "the", "of", "\n", "é", "version 3", "cc", "by", "nc", "mİt", "mitK"]
    texts = [None, "", "...", "mit", "MIT-License", "Mit  license " * 700, "general general public license license"]
    texts += [" ".join(rng.choices(parts, k=rng.randint(1, 80))) for _ in range(300)]
    docs = spark.createDataFrame([(i // 2, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, labels string").repartition(4)
    got = sorted((r.doc_id, str((r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels))) for r in find_licenses(docs).collect())
    assert got == sorted((i // 2, str(plain(t))) for i, t in enumerate(texts))


def test_further_notices(spark):
    texts = ["Licensed under CC BY-NC 4.0.", "the GNU Lesser General Public License, version 3.", "a public general notice",
             "Permission is hereby granted, free of charge, to any person"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r["labels"], r.score) for r in find_licenses(docs).collect()}
    assert [got[i][0] for i in range(4)] == [["cc-by", "cc-by-nc"], ["gpl", "gpl-3.0", "lgpl"], [], ["mit"]]
    assert got[2][1] == 0 and got[0][1] == 1 and 0 < got[3][1] < 1
    assert find_licenses(docs.limit(0)).collect() == []
