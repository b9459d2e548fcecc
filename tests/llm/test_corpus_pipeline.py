"""Every stage of the corpus pipeline judges rows, whatever their ids; all texts are made up for the test."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from biblioflat.llm.secrets import PLACEHOLDER

SCHEMA = "doc_id long, text string, _id int, source string, n_chars int"


def sentence(seed, n=40, words="river stone cloud table paper light green water house apple".split()) -> str:
    make = random.Random(seed)
    return " ".join(f"{make.choice(words)}{make.randint(0, 99)}" for _ in range(n))


@pytest.fixture
def run(spark, tmp_path):
    """Runs one stage over rows of (doc_id, text) and returns what it keeps."""
    labels = [(i, int(i < 100)) for i in range(1000)]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([("b1", sentence("benchmark", 15)), (None, None)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    def stage(function, rows):
        docs = spark.createDataFrame([(i, t, 1, "s", None if t is None else len(t)) for i, t in rows], SCHEMA)
        kept = function(spark, docs, str(tmp_path))
        assert kept.columns == docs.columns
        assert function(spark, docs.limit(0), str(tmp_path)).collect() == []
        return sorted(((r.doc_id, r.text) for r in kept.collect()), key=repr)

    return stage


def test_toxic_rows_go_and_others_with_their_id_stay(run):
    vile = [f"{sentence(i, 10)} grobnik vilethorn {sentence(-i, 10)} grobnik skarnfoul" for i in range(100)]
    rows = [*enumerate(vile), *[(i, sentence(i)) for i in range(100, 400)]]
    extra = [(500, vile[3]), (500, sentence("other")), (None, vile[5]), (None, sentence("null")), (501, None), (501, None)]
    kept = run(corpus_pipeline.drop_toxic, rows + extra)
    assert kept == sorted([r for r in rows[100:] + extra if "grobnik" not in (r[1] or "")], key=repr)


def test_one_of_each_group_stays(run):
    text = sentence("copied")
    rows = [(5, text), (5, text), (5, text), (6, text), (None, text), (7, sentence(7)), (7, sentence(8)), (None, sentence(9)), (8, None), (9, "")]
    kept = run(corpus_pipeline.drop_near_duplicates, rows)
    assert [t for _, t in kept].count(text) == 1
    assert {t for _, t in kept} >= {sentence(7), sentence(8), sentence(9)}
    assert len(kept) == 5 and sum(not t for _, t in kept) == 1


def test_contaminated_rows_go(run):
    leaked = f"before {sentence('benchmark', 15)} after"
    rows = [(1, leaked), (1, sentence(1)), (None, leaked), (None, sentence(2)), (2, None), (3, sentence(3)), (3, sentence(3))]
    assert run(corpus_pipeline.drop_contaminated, rows) == sorted([r for r in rows if r[1] != leaked], key=repr)


def test_secrets_are_redacted_in_every_row(run):
    key = "AKIA" + "QWERTYUIOP234567"
    rows = [(1, f"{key} a"), (None, f"b {key} c {key}"), (2, "harmless"), (3, None), (1, f"{key} a")]
    assert run(corpus_pipeline.redact_secrets, rows) == sorted([(i, t and t.replace(key, PLACEHOLDER)) for i, t in rows], key=repr)
