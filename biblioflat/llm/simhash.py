"""Near-duplicate documents by 64-bit SimHash, with candidates from covering-code anchors.

Two fingerprints that differ in at most `max_bits` bits agree up to `max_bits // 3` bits in one of
three parts of the fingerprint. In each part the codewords of a covering code serve as anchors:
every value lies within the code's covering radius of an anchor, its home. A fingerprint is copied to
every anchor within that radius plus the part's threshold, so it meets at the home of each fingerprint
that may link to it. Fingerprints are compared only at shared anchors.

The code of a part is the perfect Hamming code on its low 15 bits (radius 1) beside all values of
its other bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations, islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from biblioflat.llm.components import connected_components
from biblioflat.llm.tables import LOWER_ASCII, read_table, utf8, written

PARTS = ((0, 21), (21, 21), (42, 22))  # first bit and number of bits
SHINGLES_AT_ONCE = 1 << 18
PAIRS_AT_ONCE = 1 << 21
#: An anchor that is home to more fingerprints than this is dealt to a grid of tasks.
HOMES_PER_TASK = 1 << 14


def simhash(text: str | None, words: int = 4) -> int:
    """Unsigned fingerprint of a text's word shingles; 0 for a text without words.

    Letters A to Z are lower-cased and words are separated by ASCII white space. A text with fewer
    words than a shingle counts as one shingle.
    """
    parts = utf8(text).translate(LOWER_ASCII).split()
    if not parts:
        return 0
    n = max(1, len(parts) - words + 1)
    shingles = map(b" ".join, zip(*(islice(parts, i, None) for i in range(words)))) if len(parts) >= words else iter([b" ".join(parts)])
    digest = partial(xxhash.xxh64_intdigest, seed=42)
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, n, SHINGLES_AT_ONCE):
        count = min(SHINGLES_AT_ONCE, n - start)
        hashes = np.fromiter(map(digest, islice(shingles, count)), dtype="<u8", count=count)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > n, bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, words: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Columns doc_id and fingerprint (the 64 bits as a bigint) for every row of `docs`."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.array([simhash(t.as_py(), words) for t in batch.column(1)], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits.view(np.int64))], ["doc_id", "fingerprint"])

    return docs.select(F.col(id_col).cast("bigint"), F.col(text_col).cast("string")).mapInArrow(run, "doc_id bigint, fingerprint bigint")


def _patterns(width: int, reach: int) -> list[np.ndarray]:
    """For each syndrome of the Hamming code, the bit flips of weight up to `reach` that give a codeword."""
    found: list[list[int]] = [[] for _ in range(16)]
    for weight in range(reach + 1):
        for bits in combinations(range(width), weight):
            syndrome = 0
            for b in bits:
                syndrome ^= b + 1 if b < 15 else 0
            found[syndrome].append(sum(1 << b for b in bits))
    return [np.array(x, dtype=np.uint64) for x in found]


def _syndromes(values: np.ndarray) -> np.ndarray:
    out = np.zeros(len(values), dtype=np.int64)
    for b in range(15):
        out ^= np.where((values >> np.uint64(b)) & np.uint64(1), b + 1, 0)
    return out


def anchors(classes: DataFrame, max_bits: int) -> DataFrame:
    """Copies of each (fingerprint, node) row at its anchors; `home` marks its own nearest anchor."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = [_patterns(width, 1 + max_bits // len(PARTS)) for _, width in PARTS]
        for whole in batches:
            for at in range(0, whole.num_rows, 20_000):
                batch = whole.slice(at, 20_000)
                bits = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
                node = batch.column(1).to_numpy(zero_copy_only=False)
                for k, (first, width) in enumerate(PARTS):
                    value = (bits >> np.uint64(first)) & np.uint64((1 << width) - 1)
                    syndrome = _syndromes(value)
                    for s, flips in enumerate(tables[k]):
                        own = np.flatnonzero(syndrome == s)
                        if not len(own):
                            continue
                        anchor = (value[own, None] ^ flips[None, :]) | np.uint64(k << 22)
                        home = np.zeros(len(flips), dtype=bool)
                        home[0] = True  # the lightest pattern: no flip, or the one that the syndrome names
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(anchor.ravel().astype(np.int32)), pa.array(np.tile(home, len(own))),
                             pa.array(np.repeat(bits[own].view(np.int64), len(flips))), pa.array(np.repeat(node[own], len(flips)))],
                            ["anchor", "home", "fingerprint", "node"])

    return classes.select("fingerprint", "node").mapInArrow(run, "anchor int, home boolean, fingerprint bigint, node bigint")


def _forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Edges with the same components as (a, b), one for each node at most."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = ends[: len(a)], ends[len(a):]
    label = np.arange(len(nodes))
    while True:
        low = np.minimum(label[x], label[y])
        new = label.copy()
        np.minimum.at(new, label[x], low)
        np.minimum.at(new, label[y], low)
        new = new[new]
        if np.array_equal(new, label):
            break
        label = new
    own = label != np.arange(len(nodes))
    return nodes[own], nodes[label[own]]


def _links(groups: np.ndarray, home: np.ndarray, bits: np.ndarray, node: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between the homes and the other rows of each group; rows come sorted by group, homes first."""
    starts = np.flatnonzero(np.r_[True, groups[1:] != groups[:-1]])
    sizes = np.diff(np.r_[starts, len(groups)])
    homes = np.add.reduceat(home.astype(np.int64), starts)
    per_row, first = np.repeat(homes, sizes), np.repeat(starts, sizes)
    ends = np.cumsum(per_row)
    found: list[tuple[np.ndarray, np.ndarray]] = []
    at = 0
    while at < len(groups):
        to = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + PAIRS_AT_ONCE, side="right")))
        count = per_row[at:to]
        left = np.repeat(np.arange(at, to), count)
        right = np.repeat(first[at:to] - (np.cumsum(count) - count), count) + np.arange(len(left))
        near = (np.bitwise_count(bits[left] ^ bits[right]) <= max_bits) & (node[left] != node[right])
        if near.any():
            found.append(_forest(node[left[near]], node[right[near]]))
        at = to
    if not found:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    return _forest(np.concatenate([x for x, _ in found]), np.concatenate([y for _, y in found]))


def links(classes: DataFrame, max_bits: int = 4) -> DataFrame:
    """Edges a, b between nodes whose fingerprints differ in at most `max_bits` bits.

    `classes` has one row for each distinct fingerprint (columns fingerprint, node). The edges connect
    exactly the nodes that all links connect, but number at most one for each node and anchor group.
    """
    spread = anchors(classes, max_bits)
    # At most three rows for every HOMES_PER_TASK fingerprints, so this side stays small.
    crowded = (spread.where("home").groupBy("anchor").count().where(F.col("count") > HOMES_PER_TASK)
               .select("anchor", F.ceil(F.col("count") / HOMES_PER_TASK).cast("int").alias("side")))
    dealt = spread.join(F.broadcast(crowded), "anchor", "left").withColumn("side", F.coalesce("side", F.lit(1)))
    # In a grid, fingerprints of one home meet as a home and a visitor, so each is dealt as both.
    both = F.when(F.col("home") & (F.col("side") > 1), F.array(F.lit(True), F.lit(False))).otherwise(F.array("home"))
    dealt = dealt.withColumn("home", F.explode(both))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("side")).cast("int")
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("side") - 1)))
    cell = F.when(F.col("home"), own * F.col("side") + F.col("other")).otherwise(F.col("other") * F.col("side") + own)
    dealt = (dealt.select((F.col("anchor").cast("bigint") * (1 << 32) + cell).alias("cell"), "home", "fingerprint", "node")
             .repartition("cell").sortWithinPartitions("cell", F.desc("home")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: list[np.ndarray] | None = None
        for batch in batches:
            columns = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
            if not batch.num_rows:
                continue
            columns = columns if kept is None else [np.concatenate(x) for x in zip(kept, columns)]
            cut = int(np.searchsorted(columns[0], columns[0][-1]))  # the last group may go on in the next batch
            kept = [c[cut:] for c in columns]
            if cut:
                yield result([c[:cut] for c in columns])
        if kept is not None:
            yield result(kept)

    def result(columns: list[np.ndarray]) -> pa.RecordBatch:
        a, b = _links(columns[0], columns[1], columns[2].view(np.uint64), columns[3], max_bits)
        return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return dealt.mapInArrow(run, "a bigint, b bigint")


def near_document_groups(docs: DataFrame, words: int = 4, max_bits: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Groups of near-identical documents: doc_id, fingerprint (16 hex digits), component_id.

    Two documents link if their fingerprints differ in at most `max_bits` bits; component_id is the
    smallest doc_id that links reach. Texts without words share fingerprint zero and link like any
    other. Rows with a null id are left out, repeated ids give one row for each input row, an
    empty table gives an empty result, and other columns of `docs` are not read.
    """
    marked = written(fingerprints(docs, words, id_col, text_col).where("doc_id IS NOT NULL"), "fingerprints")
    classes = written(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "fingerprint-classes")
    groups = connected_components(links(classes, max_bits))
    classes = (classes.join(groups, "node", "left")
               .select("fingerprint", F.coalesce("component", "node").alias("component_id")))
    return (marked.join(classes, "fingerprint")
            .select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"))


def snapshot_near_documents(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents of a snapshot folder."""
    return near_document_groups(read_table(spark, root, "documents"))
