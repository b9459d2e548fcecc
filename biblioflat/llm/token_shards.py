"""Token ids of a corpus in compressed files of wavelet matrices.

A row of the Parquet files is one shard: the ids of consecutive documents, in ascending order of doc_id. It
holds one bit-plane for each bit of an id. In each plane the ids stand stably sorted by the bits before it, so
that rank and select on the planes find the token at a place, count a token, and locate its occurrences
without decoding the shard. The ranks of every 4096th place are stored beside each plane.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from biblioflat.llm.encoding import encoder, tokenizer_path
from biblioflat.llm.tables import read_table
from biblioflat.session import work_location

#: A shard is closed once it has as many tokens; its last document stays whole.
SHARD_TOKENS = 1 << 20
STEP = 4096
SHARD_COLUMNS = ("part int, shard int, doc_ids array<bigint>, lengths array<bigint>, "
                 "planes array<binary>, ranks array<binary>")


class WaveletMatrix:
    """Access, count and occurrence lookup on bit-planes."""

    def __init__(self, planes: list[bytes], ranks: list[bytes], size: int):
        self.size = size
        self.planes = [np.frombuffer(p, np.uint8) for p in planes]
        self.ranks = [np.frombuffer(r, "<u4") for r in ranks]
        self.zeros = [size - self._ones(k, size) for k in range(len(planes))]

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        """From an array of ids; it has as many planes as the largest id has bits."""
        planes, ranks, now = [], [], ids
        for bit in reversed(range(int(ids.max()).bit_length() if len(ids) else 0)):
            ones = (now & now.dtype.type(1 << bit)).astype(bool)
            plane = np.packbits(ones)
            blocks = np.bitwise_count(np.pad(plane, (0, -len(plane) % (STEP // 8)))).reshape(-1, STEP // 8)
            ranks.append(np.r_[0, np.cumsum(blocks.sum(axis=1, dtype=np.int64))].astype("<u4").tobytes())
            planes.append(plane.tobytes())
            # Taking by place is faster than by a mask.
            now = np.concatenate([now.take(np.flatnonzero(~ones)), now.take(np.flatnonzero(ones))])
        return cls(planes, ranks, len(ids))

    def _ones(self, plane: int, at: int) -> int:
        """Set bits before a place."""
        start = at // STEP
        bits = np.unpackbits(self.planes[plane][start * STEP // 8:(at + 7) // 8])[: at - start * STEP]
        return int(self.ranks[plane][start]) + int(np.count_nonzero(bits))

    def __getitem__(self, at: int) -> int:
        """The token at a place."""
        token = 0
        for k, plane in enumerate(self.planes):
            bit = plane[at // 8] >> (7 - at % 8) & 1
            ones = self._ones(k, at)
            at = self.zeros[k] + ones if bit else at - ones
            token = token << 1 | int(bit)
        return token

    def _range(self, token: int) -> tuple[int, int]:
        """Where the token's occurrences stand after the last plane."""
        if token >> len(self.planes):
            return 0, 0
        low, high = 0, self.size
        for k in range(len(self.planes)):
            ones = self._ones(k, low), self._ones(k, high)
            if token >> (len(self.planes) - 1 - k) & 1:
                low, high = self.zeros[k] + ones[0], self.zeros[k] + ones[1]
            else:
                low, high = low - ones[0], high - ones[1]
        return low, high

    def count(self, token: int) -> int:
        """How often a token occurs."""
        low, high = self._range(token)
        return high - low

    def _select(self, plane: int, bit: int, k: int) -> int:
        """The place of the k-th such bit (from 0)."""
        ranks = self.ranks[plane].astype(np.int64)
        before = ranks if bit else np.minimum(np.arange(len(ranks)) * STEP, self.size) - ranks
        block = int(np.searchsorted(before, k, side="right")) - 1
        bits = np.unpackbits(self.planes[plane][block * STEP // 8:(block + 1) * STEP // 8])
        return block * STEP + int(np.flatnonzero(bits == bit)[k - before[block]])

    def locate(self, token: int) -> list[int]:
        """The places where a token occurs, in ascending order."""
        places = []
        for at in range(*self._range(token)):
            for k in reversed(range(len(self.planes))):
                at = self._select(k, 1, at - self.zeros[k]) if at >= self.zeros[k] else self._select(k, 0, at)
            places.append(at)
        return places

    def decode(self) -> np.ndarray:
        """All tokens in order."""
        now = np.zeros(self.size, dtype="<u4")
        for k in reversed(range(len(self.planes))):
            ones = np.unpackbits(self.planes[k])[: self.size].view(bool)
            back = np.empty_like(now)
            back[~ones] = now[: self.zeros[k]]
            back[ones] = now[self.zeros[k]:] | np.uint32(1 << (len(self.planes) - 1 - k))
            now = back
        return now


def write_token_shards(docs: DataFrame, path: str, tokenizer: str, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encodes every whole text, appends `end_id`, and writes shards in ascending order of doc_id to `path`.

    `part` and `shard` give the order of the rows. Null texts count as empty and still get the end id.
    Rows with equal or null ids stay, nulls first. Other columns are not read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(tokenizer).encode_all, np.array([end_id], "<u4").tobytes()
        part, shard, doc_ids, texts, size = None, 0, [], [], 0

        def result() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(texts), "<u4")
            matrix = WaveletMatrix.build(ids.astype(np.uint16) if len(ids) and ids.max() < 1 << 16 else ids)
            row = {"part": part, "shard": shard, "doc_ids": doc_ids, "lengths": [len(t) // 4 for t in texts],
                   "planes": [p.tobytes() for p in matrix.planes], "ranks": [r.tobytes() for r in matrix.ranks]}
            return pa.RecordBatch.from_pylist([row], schema=schema)

        schema = pa.schema([("part", pa.int32()), ("shard", pa.int32()), ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())),
                            ("planes", pa.list_(pa.binary())), ("ranks", pa.list_(pa.binary()))])
        for batch in batches:
            for number, doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), encode(batch.column(2))):
                part = number
                doc_ids.append(doc)
                texts.append(text + end)
                size += len(texts[-1]) // 4
                if size >= SHARD_TOKENS:
                    yield result()
                    shard, doc_ids, texts, size = shard + 1, [], [], 0
        if texts:
            yield result()

    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    (rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id").select(F.spark_partition_id().alias("part"), "doc_id", "text")
     .mapInArrow(run, SHARD_COLUMNS).write.parquet(path, compression="zstd"))


def read_token_shards(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a folder of shards: doc_id, start (tokens of all documents before), n_tokens, ids_crc32."""
    shards = spark.read.schema(SHARD_COLUMNS).parquet(path)
    sizes = shards.select("part", "shard", F.aggregate("lengths", F.lit(0).cast("bigint"), lambda a, n: a + n).alias("tokens"))
    earlier = lambda window: F.coalesce(F.sum("tokens").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # One row for each range partition of the writer, so a single window can add them up.
    parts = sizes.groupBy("part").agg(F.sum("tokens").alias("tokens")).select("part", earlier(Window.orderBy("part")).alias("base"))
    starts = (sizes.withColumn("before", earlier(Window.partitionBy("part").orderBy("shard"))).join(parts, "part")
              .select("part", "shard", (F.col("base") + F.col("before")).alias("base")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, shard, doc_ids, counts, planes, ranks in zip(*batch.columns):
                lengths = np.array(counts.as_py(), dtype=np.int64)
                ids = WaveletMatrix(planes.as_py(), ranks.as_py(), int(lengths.sum())).decode()
                ends = np.cumsum(lengths)
                sums = [zlib.crc32(ids[a:b]) for a, b in zip((ends - lengths).tolist(), ends.tolist())]
                n = len(lengths)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(n, part.as_py(), np.int32)), pa.array(np.full(n, shard.as_py(), np.int32)), doc_ids.values,
                     pa.array(ends - lengths), pa.array(lengths), pa.array(sums, pa.int64())],
                    ["part", "shard", "doc_id", "at", "n_tokens", "ids_crc32"])

    documents = shards.mapInArrow(run, "part int, shard int, doc_id bigint, at bigint, n_tokens bigint, ids_crc32 bigint")
    return documents.join(starts, ["part", "shard"]).select("doc_id", (F.col("base") + F.col("at")).alias("start"), "n_tokens", "ids_crc32")


def snapshot_token_shards(spark: SparkSession, root: str, tokenizer: str | None = None, end_id: int = 2) -> DataFrame:
    """Writes all documents of a snapshot folder as token shards and reads them back."""
    path = work_location(spark, "token-shards")
    write_token_shards(read_table(spark, root, "documents"), path, tokenizer or tokenizer_path("byte_bpe_50k.json"), end_id)
    return read_token_shards(spark, path)
