"""Packing of documents into training sequences, with related documents side by side.

Documents are encoded once and sorted over the cluster by the rarest tokens that they share with others, so that related
documents lie together, wherever they came from. Each stretch of so many tokens is a shard with a BM25 inverted index over
token ids. A seed document opens a sequence; its best unused neighbours fill the rest, and a document that doesn't fit is
cut and goes on in the next sequence. All weights use document counts over the whole corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from biblioflat.llm.encoding import encoder, tokenizer_path
from biblioflat.llm.tables import read_table, written

SHARD_TOKENS = 1 << 18
#: So many of its rarest shared tokens decide where a document is sorted in.
SORT_TOKENS = 3
K1, B = 1.2, 0.75


def _distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in ascending order, several times faster than np.unique on short arrays."""
    values = np.sort(values)
    first = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=first[1:])
    return values[first]


def encode_documents(docs: DataFrame, tokenizer: str, end_id: int, kind: str = "<u4", id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Columns doc_id and ids (little-endian unsigned integers of the numpy type `kind`, the end id last) for every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(tokenizer).encode_all, np.array([end_id], "<u4").tobytes()
        stored = (lambda ids: ids) if kind == "<u4" else lambda ids: np.frombuffer(ids, "<u4").astype(kind).tobytes()
        for whole in batches:
            for at in range(0, whole.num_rows, 1000):
                batch = whole.slice(at, 1000)
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([stored(ids + end) for ids in encode(batch.column(1))], pa.binary())], ["doc_id", "ids"])

    return docs.select(F.col(id_col).cast("bigint"), F.col(text_col).cast("string")).mapInArrow(run, "doc_id bigint, ids binary")


def token_weights(encoded: DataFrame, kind: str = "<u4") -> tuple[np.ndarray, np.ndarray, float]:
    """Inverse document frequency of each token id, its turn, and the mean document length, over all documents.

    Turns count up from the rarest token that several documents have; tokens of one document come last.

    There is one count for each id of the tokenizer's vocabulary, which bounds what reaches the driver.
    Tokens in more than half of the documents get weight 0.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, documents, tokens = np.zeros(1 << 16, np.int64), 0, 0
        for batch in batches:
            for ids in batch.column(0):
                ids = np.frombuffer(ids.as_buffer(), kind)
                known = _distinct(ids)
                if known[-1] >= len(counts):
                    counts = np.pad(counts, (0, int(known[-1]) + 1 - len(counts)))
                counts[known] += 1
                documents, tokens = documents + 1, tokens + len(ids)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(np.r_[-2, -1, used]), pa.array(np.r_[documents, tokens, counts[used]])], ["token", "n"])

    rows = encoded.select("ids").mapInArrow(run, "token bigint, n bigint").groupBy("token").agg(F.sum("n").alias("n")).toPandas()
    counts = dict(zip(rows["token"].tolist(), rows["n"].tolist()))
    documents, tokens = counts.pop(-2, 0), counts.pop(-1, 0)
    weights = np.zeros(max(counts, default=0) + 1, np.float32)
    found = np.fromiter(counts.values(), np.float64, len(counts))
    weights[np.fromiter(counts, np.int64, len(counts))] = np.maximum(0, np.log((documents - found + 0.5) / (found + 0.5)))
    shared = np.array([t for t, n in sorted(counts.items(), key=lambda c: (c[1], c[0])) if n > 1], np.int64)
    turns = np.full(len(weights), len(weights), np.int32)
    turns[shared] = np.arange(len(shared))
    return weights, turns, tokens / max(1, documents)


def _related_together(encoded: DataFrame, turns: Broadcast, kind: str) -> DataFrame:
    """The documents in partitions by their rarest shared tokens. Many documents with the same ones are spread."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turn_of = turns.value[1]
        for batch in batches:
            keys = np.full((batch.num_rows, SORT_TOKENS), len(turn_of), np.int32)
            for row, ids in zip(keys, batch.column(1)):
                rarest = _distinct(turn_of[np.frombuffer(ids.as_buffer(), kind)])[:SORT_TOKENS]
                row[:len(rarest)] = rarest
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.FixedSizeListArray.from_arrays(keys.ravel(), SORT_TOKENS).cast(pa.list_(pa.int32()))],
                                             ["doc_id", "ids", "keys"])

    order = [*[F.get("keys", F.lit(i)) for i in range(SORT_TOKENS)], F.col("doc_id"), F.xxhash64("ids")]
    keyed = encoded.mapInArrow(run, "doc_id bigint, ids binary, keys array<int>")
    return keyed.repartitionByRange(*order).sortWithinPartitions(*order).select("doc_id", "ids")


class _Index:
    """BM25 over the documents of one shard."""

    def __init__(self, texts: list[np.ndarray], weights: np.ndarray, mean_length: float):
        self.size = len(texts)
        lengths = np.array([len(t) for t in texts])
        owner = np.repeat(np.arange(self.size), lengths)
        keys, counts = np.unique(np.concatenate(texts).astype(np.int64) * self.size + owner, return_counts=True)
        tokens, self.docs = np.divmod(keys, self.size)
        kept = weights[tokens] > 0
        tokens, self.docs, counts = tokens[kept], self.docs[kept], counts[kept]
        self.scores = weights[tokens] * counts * (K1 + 1) / (counts + K1 * (1 - B + B * lengths[self.docs] / mean_length))
        self.starts = np.flatnonzero(np.r_[True, tokens[1:] != tokens[:-1]]) if len(tokens) else np.empty(0, np.int64)
        sizes = np.diff(np.r_[self.starts, len(tokens)])
        order = np.argsort(self.docs, kind="stable")
        self.terms = np.repeat(np.arange(len(self.starts)), sizes)[order]
        self.bounds = np.searchsorted(self.docs[order], np.arange(self.size + 1))
        self.sizes = sizes

    def neighbours(self, doc: int) -> np.ndarray:
        """Documents that share a weighted token with `doc`, best first."""
        terms = self.terms[self.bounds[doc]:self.bounds[doc + 1]]
        sizes = self.sizes[terms]
        at = np.repeat(self.starts[terms] - (np.cumsum(sizes) - sizes), sizes) + np.arange(int(sizes.sum()))
        scores = np.bincount(self.docs[at], weights=self.scores[at], minlength=self.size)
        order = np.argsort(-scores, kind="stable")
        return order[: np.count_nonzero(scores)]


class _Sequences:
    """Cuts documents, as they come, into sequences of `length` tokens."""

    def __init__(self, length: int, first_id: int):
        self.length, self.number, self.used = length, first_id, 0
        self.open: list[tuple] = []
        self.rows: list[tuple] = []

    def add(self, doc: int | None, ids: np.ndarray) -> None:
        at = 0
        while at < len(ids):
            size = min(len(ids) - at, self.length - self.used)
            self.open.append((doc, at, ids[at:at + size], len(ids)))
            at, self.used = at + size, self.used + size
            if self.used == self.length:
                self._close()

    def _close(self) -> None:
        offset = 0
        for doc, start, ids, total in self.open:
            self.rows.append((doc, start, len(ids), ids.astype("<u4").tobytes(), total, self.number, offset))
            offset += len(ids)
        self.open, self.used, self.number = [], 0, self.number + 1

    def finish(self) -> None:
        """Cuts the last, partly filled sequence into shorter ones whose lengths are powers of two."""
        rest, length = self.open, self.length
        left = self.used
        self.open, self.used = [], 0
        while left:
            self.length = 1 << (left.bit_length() - 1)
            left -= self.length
            while self.used < self.length:
                doc, start, ids, total = rest.pop(0)
                size = min(len(ids), self.length - self.used)
                self.open.append((doc, start, ids[:size], total))
                self.used += size
                if size < len(ids):
                    rest.insert(0, (doc, start + size, ids[size:], total))
            self._close()
        self.length = length

    def take(self) -> pa.RecordBatch:
        columns = list(zip(*self.rows)) or [()] * 7
        self.rows = []
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64())
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                          ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, length: int = 2048, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pieces of documents in sequences of `length` tokens.

    Columns: doc_id, start (the document's ids before the piece), length, ids (little-endian unsigned 32-bit
    integers), doc_tokens, sequence_id, offset (in the sequence). Every id of every row of `docs` lies in
    exactly one piece. Null and empty texts consist of the end id. Sequences are full, except that the last tokens of
    each partition make sequences of shorter lengths that are powers of two, so no padding is needed. Repeated
    and null ids stay; an empty table gives an empty result; other columns are not read.
    """
    # Ids of most vocabularies fit in 16 bits, which halves what is stored and shuffled.
    kind = "<u2" if max(end_id + 1, encoder(tokenizer).tokenizer.get_vocab_size()) <= 1 << 16 else "<u4"
    encoded = written(encode_documents(docs, tokenizer, end_id, kind, id_col, text_col), "encoded")
    shared = docs.sparkSession.sparkContext.broadcast(token_weights(encoded, kind))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, _, mean_length = shared.value
        out = _Sequences(length, TaskContext.get().partitionId() << 32)
        ids: list = []
        texts: list[np.ndarray] = []
        waiting = 0

        def pack() -> None:
            index, free = _Index(texts, weights, mean_length), np.ones(len(texts), bool)
            for first in range(len(texts)):
                if not free[first]:
                    continue
                free[first], seed = False, first
                out.add(ids[first], texts[first])
                while seed is not None and out.used:
                    sequence, start, seed = out.number, seed, None
                    for near in index.neighbours(start):
                        if free[near]:
                            free[near] = False
                            out.add(ids[near], texts[near])
                            if out.number != sequence:  # full; what was cut off is the seed of the next one
                                seed = near
                                break

        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids.append(doc)
                texts.append(np.frombuffer(text.as_buffer(), kind))
                waiting += len(texts[-1])
                if waiting >= SHARD_TOKENS:
                    pack()
                    yield out.take()
                    ids, texts, waiting = [], [], 0
        if texts:
            pack()
        out.finish()
        yield out.take()

    return _related_together(encoded, shared, kind).mapInArrow(run, "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint")


def snapshot_packing(spark: SparkSession, root: str, tokenizer: str | None = None, end_id: int = 1) -> DataFrame:
    """Packs all documents of a snapshot folder; each piece's ids are given by their checksum."""
    packed = pack_documents(read_table(spark, root, "documents"), tokenizer or tokenizer_path("word_bpe_49k.json"), end_id)
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
