"""Reading the corpus tables and keeping intermediate results on shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from biblioflat.session import work_location

#: A to Z in lower case, every other byte as it is; safe on UTF-8, whose other letters use bytes from 0x80.
LOWER_ASCII = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
#: The same, with each ASCII byte that is neither a letter nor a digit turned into a space.
ASCII_WORDS = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in LOWER_ASCII)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The Parquet table `name` of the snapshot folder `root`."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def written(df: DataFrame, label: str) -> DataFrame:
    """`df` written once as Parquet under the shared checkpoint location and read back.

    A lost executor then costs a re-read of files, not the work behind them, and the
    planner sees the table's true size.
    """
    spark = df.sparkSession
    path = work_location(spark, label)
    df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def utf8(text: str | None) -> bytes:
    """The text's UTF-8 bytes; null counts as empty."""
    return (text or "").encode("utf-8", "surrogatepass")


def learning_rows(docs: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The documents that models may learn from: crc32 of the id's text, modulo 3, is not 1."""
    return docs.where(~held_out(id_col))


def held_out(id_col: str = "doc_id"):
    """True for the third of the documents that is kept back to measure accuracy."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 3 == 1, F.lit(False))
