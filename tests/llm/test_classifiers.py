"""Language, toxicity and URL rules on small made-up inputs."""

from __future__ import annotations

import random

from biblioflat.llm.language import identify_language, fit_language
from biblioflat.llm.toxicity import fit_toxicity, score_toxicity
from biblioflat.llm.url_rules import judge_urls


def test_language_and_toxicity(spark):
    rng = random.Random(9)
    syllables = {"xx": ["ka", "lo", "mi", "ter"], "yy": ["sch", "ung", "ber", "ein"]}
    rows, labels = [], []
    for i in range(600):
        lang = ("xx", "yy")[i % 2]
        words = ["".join(rng.choices(syllables[lang], k=rng.randint(1, 4))) for _ in range(60)]
        if i % 5 == 0:
            words[rng.randrange(60)] = "nastyword"  # made up: the mark of toxic texts here
        rows.append((i, " ".join(words), lang, "x"))
        labels.append((i, int(i % 5 == 0)))
    odd = [(900, None, None, "x"), (901, "", "xx", "x"), (902, "12 ?!", None, "x")]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string, score string")
    languages = {r.doc_id: r for r in identify_language(docs, fit_language(docs)).collect()}
    assert all(languages[i].language == lang for i, _, lang, _ in rows)
    assert all(languages[i].language == "und" and languages[i].score == 0 for i, *_ in odd)
    model = fit_toxicity(docs, spark.createDataFrame(labels + [(1000, None)], "doc_id long, toxic int"))
    scores = {r.doc_id: r.score for r in score_toxicity(docs, model).collect()}
    assert len(scores) == 603 and all((scores[i] >= 0.7) == bool(y) for i, y in labels)


def test_toxicity_scores_do_not_depend_on_the_sample(spark):
    rng = random.Random(2)
    rows = []
    for i in range(900):
        words = ["".join(rng.choices(["ka", "lo", "mi", "ter"], k=3)) for _ in range(40)]
        rows.append((i, " ".join(words + ["nastyword"] * (i % 10 == 0)), int(i % 5 == 0)))  # made up: half of the toxic texts have the mark
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    every, few = fit_toxicity(docs, docs.select("doc_id", "toxic")), fit_toxicity(docs, docs.select("doc_id", "toxic"), ordinary_texts=60)
    assert abs(every.score("kalomi") - few.score("kalomi")) < 0.05 and min(every.score("nastyword"), few.score("nastyword")) > 0.7


def test_toxicity_reads_whole_texts_and_ignores_length(spark):
    rng = random.Random(6)
    clean = lambda n: " ".join("".join(rng.choices(["ka", "lo", "mi", "ter"], k=3)) for _ in range(n))
    # Made up: the mark of toxic texts stands after more than 20,000 characters.
    rows = [(i, clean(3500) + " nastyword" * (i % 4 == 0), int(i % 4 == 0)) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = fit_toxicity(docs, docs.select("doc_id", "toxic"))
    assert all((model.score(text) >= 0.7) == bool(toxic) for _, text, toxic in rows)
    chance = clean(100) + " nastyworka"  # shares only a part of the mark
    assert model.total(chance) > 0 and model.total(" ".join([chance] * 50)) == model.total(chance)


def test_url_rules(spark):
    urls = {"https://A.Example.NET/en/x?q": ("a.example.net", "/en/x", "example.net/en/", "allow"), "http://net/": ("net", "/", "net/", "block"),
            "http://x.net": ("x.net", "", None, "allow"), "//x.net/": ("", "", None, "allow"), None: ("", "", None, "allow"),
            "http://example.com/de/": ("example.com", "/de/", "example.com/de/", "block"), "http://notnet/": ("notnet", "/", None, "allow")}
    pages = spark.createDataFrame([(i, u, "r") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    assert [tuple(r)[1:] for r in sorted(judge_urls(pages).collect())] == list(urls.values())
    assert judge_urls(pages.limit(0)).collect() == []
