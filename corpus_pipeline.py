"""Cleans a snapshot's documents and packs them into training sequences.

Each stage takes (spark, docs, root): the documents that the stage before it kept, and the snapshot folder for the
other tables. All but the last return documents with the columns that they were given.

A stage judges rows, not ids: rows that share an id are told apart by their texts, and rows with a null id are judged like
any other. Repeated rows are judged alike, and near-duplicate removal keeps one of them. Null texts count as empty. An
empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from biblioflat.llm.decontaminate import benchmark_overlap
from biblioflat.llm.encoding import tokenizer_path
from biblioflat.llm.packing import pack_documents
from biblioflat.llm.secrets import find_secrets, redact
from biblioflat.llm.simhash import near_document_groups
from biblioflat.llm.tables import read_table, written
from biblioflat.llm.toxicity import fit_toxicity, score_toxicity

TOXIC_FROM = 0.7
END_ID = 1


def _keyed(docs: DataFrame) -> DataFrame:
    """The documents with a 64-bit key of id and text, the same for repeated rows only."""
    return docs.withColumn("_key", F.xxhash64("doc_id", F.coalesce("text", F.lit("")), F.col("doc_id").isNull()))


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents whose keys are not among the rejected ones, given as doc_id."""
    return (_keyed(docs).join(rejected.select(F.col("doc_id").alias("_key")).distinct(), "_key", "left_anti")
            .select(*docs.columns))


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents with a toxicity score below the threshold."""
    model = fit_toxicity(docs, read_table(spark, root, "labels"))
    return _without(docs, written(score_toxicity(_keyed(docs), model, "_key").where(F.col("score") >= TOXIC_FROM), "toxic"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each near-duplicate group, the one with the smallest key."""
    groups = written(near_document_groups(_keyed(docs), id_col="_key").select("doc_id", "component_id"), "near-duplicates")
    kept = _without(docs, groups.where("doc_id <> component_id"))
    repeated = written(groups.groupBy(F.col("doc_id").alias("_key")).count().where("count > 1").select("_key"), "repeated")
    if repeated.isEmpty():
        return kept
    once = _keyed(kept).join(repeated, "_key", "left_semi").dropDuplicates(["_key", "text"])
    return _keyed(kept).join(repeated, "_key", "left_anti").unionByName(once).select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without any passage of a benchmark item."""
    return _without(docs, written(
        benchmark_overlap(_keyed(docs), read_table(spark, root, "benchmark"), id_col="_key").where("n_hit > 0"), "contaminated"))


def redact_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, with secrets replaced by a placeholder and n_chars brought up to date."""
    found = written(find_secrets(docs, path_col="source"), "secrets")
    clean = redact(docs, found)
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else clean


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Full training sequences, as pieces of documents with their token ids."""
    return pack_documents(docs, tokenizer_path("word_bpe_49k.json"), END_ID)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("secrets", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the snapshot's documents; each stage's result is stored before the next reads it."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, root), f"corpus-{name.replace(' ', '-')}")
    return STAGES[-1][1](spark, docs, root)
