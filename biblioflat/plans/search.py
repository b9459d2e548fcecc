"""Word search over titles and abstracts through a stored inverted index.

`write_index` stores the occurrences of every term, sorted by term, and one row for each document. A search reads only the
row groups that can hold its terms, and the documents that they name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from biblioflat.functions.abstract import abstract_text
from biblioflat.operators.records import first_seen
from biblioflat.session import stored, work_location
from biblioflat.sources.records import read_records

#: The longest runs of letters and digits.
TERM = r"[\p{L}\p{Nd}]+"
DEFAULT_QUERY = "quantum climate network"
#: How strongly repeated terms saturate, and how much a document's length counts.
SATURATION, LENGTH_SHARE = 1.2, 0.75
ROW_GROUP_ROWS = 50_000


def terms_of(text: Column) -> Column:
    """All terms of a text in lower case, in order; none for null."""
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(TERM), F.lit(0))


def write_index(documents: DataFrame, path: str) -> None:
    """Index the rows of `documents` (work_id, title, text) under `path`.

    `terms` holds term, doc, n (occurrences there) and n_terms (the document's length), in ascending order of term.
    `documents` holds doc, work_id, title and n_terms. Documents without any term are counted, but are never found.
    """
    numbered = documents.select(F.monotonically_increasing_id().alias("doc"), "work_id", "title", terms_of(F.col("text")).alias("terms"))
    numbered = stored(numbered, "search-terms")  # so that the numbers stay the same in both tables
    numbered.select("doc", "work_id", "title", F.size("terms").cast("long").alias("n_terms")).sortWithinPartitions("doc") \
        .write.parquet(f"{path}/documents")
    found = (numbered.select("doc", F.size("terms").cast("long").alias("n_terms"), F.explode("terms").alias("term"))
             .groupBy("term", "doc", "n_terms").agg(F.count("*").alias("n")))
    (found.select("term", "doc", "n", "n_terms").repartitionByRange("term", "doc").sortWithinPartitions("term", "doc")
     .write.option("parquet.block.row.count.limit", ROW_GROUP_ROWS).parquet(f"{path}/terms"))


def search_index(spark: SparkSession, path: str, query: str) -> DataFrame:
    """Documents of a written index that hold at least one term of the query, with their relevance.

    Columns: work_id, title, n_matched (query terms in the document) and score. Rare terms and short documents count more,
    repeated occurrences less and less. A query without terms finds nothing.
    """
    wanted = [r.term for r in spark.createDataFrame([(query,)], "query string").select(
        F.explode(F.array_distinct(terms_of(F.col("query")))).alias("term")).collect()]
    documents = spark.read.parquet(f"{path}/documents")
    n_docs, mean_terms = documents.agg(F.count("*"), F.avg("n_terms")).first()
    hits = spark.read.parquet(f"{path}/terms").where(F.col("term").isin(wanted))
    holding = hits.groupBy("term").agg(F.count("*").alias("n_docs"))  # one row for each term of the query
    rarity = F.log1p((F.lit(n_docs) - F.col("n_docs") + 0.5) / (F.col("n_docs") + 0.5))
    length = 1 - LENGTH_SHARE + LENGTH_SHARE * F.col("n_terms") / F.lit(mean_terms or 1.0)
    part = rarity * (SATURATION + 1) * F.col("n") / (F.col("n") + SATURATION * length)
    scores = (hits.join(F.broadcast(holding), "term").groupBy("doc")
              .agg(F.count("*").cast("int").alias("n_matched"), F.sum(part).alias("score")))
    return documents.join(scores, "doc").select("work_id", "title", "n_matched", "score")


def searchable_works(records: DataFrame) -> DataFrame:
    """Title and text of each first-seen work: the title, a space and the abstract, with nothing for null."""
    abstract = F.coalesce(abstract_text(F.col("abstract_inverted_index")), F.lit(""))
    return first_seen(records.select("id", "title", "abstract_inverted_index", "source_file", "line_no")).select(
        F.col("id").alias("work_id"), "title", F.concat(F.coalesce("title", F.lit("")), F.lit(" "), abstract).alias("text"))


def literature_search(spark: SparkSession, root: str, query: str = DEFAULT_QUERY) -> DataFrame:
    """Index the snapshot's works and search their titles and abstracts."""
    path = work_location(spark, "search-index")
    write_index(searchable_works(read_records(spark, root, "works")), path)
    return search_index(spark, path, query)
