"""Benchmark passages in training documents, found by Wu-Manber search over words.

The search looks at the last word pair of a window's length of text. A shift table says how far the
end of any test window can be from there, so most positions are skipped. Where the shift is zero, a
bucket keyed by the last and first word pairs selects the test windows, and all words are compared.
Many stretches of text advance side by side as numpy lanes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from biblioflat.llm.tables import ASCII_WORDS, read_table, utf8

WORDS_AT_ONCE = 1 << 21
LANES = 1 << 12
TABLE_BITS = 18


def _mix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Slot of a word pair in the shift table."""
    x = a.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + b.astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F)
    return (x >> np.uint64(64 - TABLE_BITS)).astype(np.int64)


class WindowSearch:
    """Finds given word sequences of one length in long arrays of word codes (0: a word in no window)."""

    def __init__(self, windows: np.ndarray):
        self.windows, self.length = windows, windows.shape[1]
        self.block = min(2, self.length)
        self.shift = np.full(1 << TABLE_BITS, self.length - self.block + 1, dtype=np.int64)
        for end in range(self.block - 1, self.length):
            np.minimum.at(self.shift, _mix(windows[:, end - self.block + 1], windows[:, end]), self.length - 1 - end)
        keys = self._keys(windows)
        self.order = np.argsort(keys, kind="stable")
        self.keys = keys[self.order]

    def _keys(self, rows: np.ndarray) -> np.ndarray:
        ends = rows[:, [-self.block, -1, 0, self.block - 1]].astype(np.uint64)
        return (ends * np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5], dtype=np.uint64)).sum(axis=1, dtype=np.uint64)

    def occurrences(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First positions of all occurrences, and which window occurs there."""
        last = len(codes)
        bounds = np.linspace(self.length - 1, last, min(LANES, max(1, last)) + 1).astype(np.int64)
        at, stop = bounds[:-1], bounds[1:]
        ends = []
        while len(at):
            live = at < stop
            at, stop = at[live], stop[live]
            step = self.shift[_mix(codes[at - self.block + 1], codes[at])]
            ends.append(at[step == 0])
            at = at + np.maximum(step, 1)
        starts = np.concatenate(ends) - self.length + 1 if ends else np.empty(0, np.int64)
        text = codes[starts[:, None] + np.arange(self.length)]
        keys = self._keys(text)
        low, high = np.searchsorted(self.keys, keys, "left"), np.searchsorted(self.keys, keys, "right")
        count = high - low
        row = np.repeat(np.arange(len(starts)), count)
        window = self.order[np.repeat(low - (np.cumsum(count) - count), count) + np.arange(len(row))]
        same = (text[row] == self.windows[window]).all(axis=1)
        return starts[row[same]], window[same]


class Benchmark:
    """Word windows of test items, ready to be searched for in documents."""

    def __init__(self, items: list[tuple[str | None, str | None]], window: int):
        self.codes: dict[bytes, int] = {}
        found: dict[int, dict[tuple[int, ...], set[int]]] = {}
        self.ids: list[str] = []
        for item, text in items:
            words = [self.codes.setdefault(w, len(self.codes) + 1) for w in utf8(text).translate(ASCII_WORDS).split()]
            if words:
                self.ids.append("" if item is None else item)
                length = min(window, len(words))
                for i in range(len(words) - length + 1):
                    found.setdefault(length, {}).setdefault(tuple(words[i:i + length]), set()).add(len(self.ids) - 1)
        self.searches = [(WindowSearch(np.array(list(w), dtype=np.int32)), [sorted(x) for x in w.values()]) for w in found.values()]

    def report(self, texts: list[np.ndarray]) -> tuple[list[int], list[list[str]]]:
        """For each document's word codes: the number of words inside windows, and the items that occur."""
        starts = np.cumsum([0, *(len(t) + 1 for t in texts)])
        codes = np.zeros(starts[-1], dtype=np.int32)  # a zero between documents, which is in no window
        for s, t in zip(starts, texts):
            codes[s:s + len(t)] = t
        edges = np.zeros(len(codes) + 1, dtype=np.int32)
        items: list[set[str]] = [set() for _ in texts]
        for search, owners in self.searches:
            if len(codes) < search.length:
                continue
            at, window = search.occurrences(codes)
            np.add.at(edges, at, 1)
            np.add.at(edges, at + search.length, -1)
            doc = np.searchsorted(starts, at, side="right") - 1
            for d, w in set(zip(doc.tolist(), window.tolist())):
                items[d].update(self.ids[i] for i in owners[w])
        hit = np.r_[0, np.cumsum(np.cumsum(edges[:-1]) > 0)]
        return (hit[starts[1:]] - hit[starts[:-1]]).tolist(), [sorted(x) for x in items]


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, window: int = 10, max_benchmark_mb: int = 256,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Benchmark passages in each document: doc_id, n_words, n_hit, items.

    n_hit counts the document's words inside any occurrence of a `window`-word passage of a benchmark
    item (item_id, text); a shorter item counts as one passage. `items` lists the ids of the items found,
    sorted. Every row of `docs` gives one row; null and empty texts have no words, a null item id counts
    as empty, and repeated ids, items and clashing further columns do no harm. An empty benchmark hits nothing.

    The benchmark's windows go to every task. A benchmark of more than `max_benchmark_mb` of text raises
    ValueError; pass such a set in several calls.
    """
    size = benchmark.agg(F.coalesce(F.sum(F.octet_length(F.col("text").cast("string"))), F.lit(0))).first()[0]
    if size > max_benchmark_mb << 20:
        raise ValueError(f"the benchmark has {size >> 20} MB of text; the limit is {max_benchmark_mb} MB a call")
    items = [tuple(r) for r in benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("string")).distinct().collect()]
    shared = docs.sparkSession.sparkContext.broadcast(items)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Benchmark(shared.value, window)
        code = known.codes.get
        ids: list = []
        texts: list[np.ndarray] = []

        def result() -> pa.RecordBatch:
            n_hit, found = known.report(texts)
            return pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array([len(t) for t in texts], pa.int64()), pa.array(n_hit, pa.int64()),
                 pa.array(found, pa.list_(pa.string()))], ["doc_id", "n_words", "n_hit", "items"])

        waiting = 0
        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                words = utf8(text.as_py()).translate(ASCII_WORDS).split()
                ids.append(doc)
                texts.append(np.fromiter((code(w, 0) for w in words), dtype=np.int32, count=len(words)))
                waiting += len(words) + 1
                if waiting >= WORDS_AT_ONCE:
                    yield result()
                    ids, texts, waiting = [], [], 0
        if ids:
            yield result()

    return (docs.select(F.col(id_col).cast("bigint"), F.col(text_col).cast("string"))
            .mapInArrow(run, "doc_id bigint, n_words bigint, n_hit bigint, items array<string>"))


def snapshot_benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark overlap of all documents of a snapshot folder, with a digest of the items found."""
    found = benchmark_overlap(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
