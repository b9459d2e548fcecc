"""Secrets in documents: candidate strings, sifted by a random forest.

A candidate is a long run of letters, digits and key characters with a digit or 16 capitals in it. The forest sees its length,
its mix of characters and how often the kind changes from one to the next, how much of it dictionary words cover,
the document's path, and the words beside it. It learns from labelled findings and removes the candidates that
only look like secrets, such as card numbers, dates and identifiers.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from biblioflat.llm.tables import read_table, written

CANDIDATE = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9]|[A-Z]{16})[A-Za-z0-9+/_-]{12,}"
#: Characters on each side of a candidate in which its neighbouring words are looked for.
BESIDE = 32
CREDENTIAL_WORDS = r"(?i)(passw|passphrase|pwd|secret|token|api.?key|access.?key|private.?key|credential|auth)"
#: Formats that providers use for nothing else.
SECRET_FORMATS = r"^(AKIA[0-9A-Z]{16}|gh[pousr]_[A-Za-z0-9]{36}|glpat-[A-Za-z0-9_-]{20}|xox[abprs]-[A-Za-z0-9-]{10,}|sk_live_[A-Za-z0-9]{16,})$"
#: Numbers, dates, UUIDs, and words joined by signs.
OTHER_FORMATS = (r"^([0-9/_-]+|[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}"
                 r"|[A-Za-z]{2,}([/_-]+([A-Za-z]{2,}|[0-9]{1,4}))+|[A-Za-z]+[0-9]{0,4})$")
FEATURES = ["length", "digits", "capitals", "signs", "changes", "distinct", "covered", "assigned", "quoted", "named", "test_path"]
PLACEHOLDER = "<secret>"


def frequent_words(docs: DataFrame, words: int = 500, text_col: str = "text") -> list[str]:
    """The dictionary: words of four letters or more that are in most of the documents."""
    every = docs.select(F.explode(F.array_distinct(
        F.split(F.lower(F.coalesce(F.col(text_col).cast("string"), F.lit(""))), r"[^a-z]+"))).alias("word"))
    common = every.where(F.length("word") >= 4).groupBy("word").count().orderBy(F.desc("count"), "word").limit(words)
    return [r["word"] for r in common.collect()]


def candidates(docs: DataFrame, dictionary: list[str], id_col: str = "doc_id", text_col: str = "text", path_col: str | None = None) -> DataFrame:
    """One row for each distinct candidate of a document: doc_id, secret, position (from 1), and the forest's features."""
    text = F.col("_text")
    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("_text"),
                       (F.col(path_col).cast("string") if path_col else F.lit("")).alias("_path"))

    def described(c: Column) -> Column:
        at = F.position(c, text)
        start = F.greatest(F.lit(1), at - BESIDE)
        return F.struct(c.alias("secret"), at.alias("position"), F.substring(text, start, at - start).alias("before"))

    found = rows.select("doc_id", "_path", F.explode(F.transform(F.array_distinct(F.regexp_extract_all(text, F.lit(CANDIDATE), F.lit(0))), described)).alias("c"))
    found = found.select("doc_id", "_path", "c.*")
    s, length = F.col("secret"), F.length("secret")
    share = lambda pattern: F.regexp_count(s, F.lit(pattern)) / length
    known = F.array(*map(F.lit, dictionary)) if dictionary else F.array().cast("array<string>")
    covered = F.aggregate(F.filter(known, lambda w: F.contains(F.lower(s), w)), F.lit(0), lambda n, w: n + F.length(w))
    return found.select(
        "doc_id", "secret", "position", length.cast("double").alias("length"), share("[0-9]").alias("digits"), share("[A-Z]").alias("capitals"),
        share("[+/_-]").alias("signs"), share("(?<=[a-z])(?=[^a-z])|(?<=[A-Z])(?=[^A-Z])|(?<=[0-9])(?=[^0-9])").alias("changes"),
        (F.size(F.array_distinct(F.split(s, ""))) / length).alias("distinct"), F.least(F.lit(1.0), covered / length).alias("covered"),
        F.col("before").rlike("[=:]\\s*[\"']?$").cast("double").alias("assigned"), F.col("before").rlike("[\"']$").cast("double").alias("quoted"),
        F.col("before").rlike(CREDENTIAL_WORDS).cast("double").alias("named"),
        F.coalesce(F.col("_path").rlike("(?i)(test|example|sample|mock|fixture)"), F.lit(False)).cast("double").alias("test_path"))


def label_by_format(found: DataFrame) -> DataFrame:
    """Adds `label`: 1 for a provider's format or a value assigned to a credential's name, 0 for formats of other things, else null."""
    other = F.col("secret").rlike(OTHER_FORMATS)
    sure = F.col("secret").rlike(SECRET_FORMATS) | ((F.col("assigned") + F.col("named") == 2) & ~other)
    return found.withColumn("label", F.when(sure, 1.0).when(other, 0.0))


def sift(found: DataFrame, labelled: DataFrame, most_labelled: int = 20_000, trees: int = 20, seed: int = 7) -> DataFrame:
    """Columns doc_id, secret, position and score (0 to 1) for every candidate.

    The forest learns from `labelled`, candidates with a `label` of 0 or 1. Each distinct secret counts once for a label, and
    each label gives half of `most_labelled` secrets at most, chosen by a hash and weighted back to the label's true share.
    A provider's own format always has the score 1. With one label only there is nothing to learn: every candidate
    gets the score 1, but without positive labels the formats of other things get 0.
    """
    once = written(labelled.where("label IS NOT NULL").groupBy("label", "secret").agg(F.min(F.struct("doc_id", *FEATURES)).alias("row"))
                   .select("label", "secret", "row.*"), "labelled-findings")
    counts = {r["label"]: r["count"] for r in once.groupBy("label").count().collect()}
    if len(counts) < 2:
        harmless = F.col("secret").rlike(OTHER_FORMATS) & ~F.col("secret").rlike(SECRET_FORMATS) & F.lit(1 not in counts)
        return found.select("doc_id", "secret", "position", F.when(harmless, 0.0).otherwise(1.0).alias("score"))
    most = most_labelled // 2
    negative, positive = (once.where(F.col("label") == label).orderBy(F.xxhash64("secret"), "secret").limit(most)
                          .withColumn("weight", F.lit(max(1.0, counts[label] / most))) for label in (0, 1))
    rows = written(negative.union(positive), "learning-findings")
    certain = F.col("secret").rlike(SECRET_FORMATS)
    join = VectorAssembler(inputCols=FEATURES, outputCol="features")
    forest = RandomForestClassifier(numTrees=trees, maxDepth=5, seed=seed, weightCol="weight").fit(join.transform(rows))
    return forest.transform(join.transform(found)).select("doc_id", "secret", "position", F.when(certain, 1.0).otherwise(vector_to_array("probability")[1]).alias("score"))


def find_secrets(docs: DataFrame, threshold: float = 0.5, labelled: DataFrame | None = None, id_col: str = "doc_id",
                 text_col: str = "text", path_col: str | None = None) -> DataFrame:
    """Secrets in whole texts: doc_id, secret, position (of its first place, from 1), score.

    Each distinct secret of a document gives one row, and documents without any give none. `labelled` holds reviewed findings
    (the columns of `candidates` and `label`); without it, findings whose format leaves no doubt are the labels. Null texts
    count as empty, repeated rows give repeated findings, and an empty table gives an empty result.
    """
    found = written(candidates(docs, frequent_words(docs, text_col=text_col), id_col, text_col, path_col), "secret-candidates")
    return sift(found, label_by_format(found) if labelled is None else labelled).where(F.col("score") >= threshold)


def redact(docs: DataFrame, secrets: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`docs` with every place of a found secret replaced by a placeholder; all rows and columns stay.

    Rows with a null id lose the secrets found in any of them, and rows that share an id lose each other's. Null texts
    stay null, and an empty table gives an empty one.
    """
    own = (secrets.groupBy("doc_id").agg(F.collect_set("secret").alias("secrets"))
           .select("doc_id", F.array_sort("secrets", lambda a, b: F.length(b) - F.length(a)).alias("secrets")))
    column = lambda name: F.col(f"d.`{name}`")
    found = F.coalesce("found.secrets", F.array().cast("array<string>"))
    text = F.aggregate(found, column(text_col), lambda t, s: F.replace(t, s, F.lit(PLACEHOLDER))).alias(text_col)
    return (docs.alias("d").join(own.alias("found"), column(id_col).eqNullSafe(F.col("found.doc_id")), "left")
            .select(*[text if c == text_col else column(c) for c in docs.columns]))


def snapshot_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in all documents of a snapshot folder; the source serves as the path."""
    return find_secrets(read_table(spark, root, "documents"), path_col="source")
