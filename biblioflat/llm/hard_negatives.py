"""Hard negatives for contrastive training: rows of another label that score just below an anchor's positives.

All vectors are packed into R-trees by sort-tile-recursion: one tree for each range of labels and coordinates, cut
into pages by one coordinate after another. A page's minimum bounding box gives an interval for every coordinate,
and with an anchor an interval for their inner product. A best-first queue opens the most promising boxes first and
leaves out boxes that lie outside an anchor's score window, hold no wanted label, or can't reach its k-th best row.
Every tree answers blocks of anchors; a last ranking merges the answers of all trees.
"""

from __future__ import annotations

from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from biblioflat.llm.tables import written

TREE_ROWS = 8192
PAGE_ROWS = 256
FAN_OUT = 8
BLOCK_ANCHORS = 4096
#: Whole numbers are exact in double precision up to this; larger ones are computed as Python integers.
EXACT = 2.0 ** 53


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Equally long vectors as a matrix; shorter ones end in zeros."""
    vectors = column.combine_chunks()
    sizes = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(sizes), sizes.max(initial=0)))
    out[np.arange(out.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy()
    return out


def tiles(points: np.ndarray, page_rows: int = PAGE_ROWS) -> list[np.ndarray]:
    """Row numbers of each page: slabs along the widest coordinate, cut again along the next, and so on."""
    def cut(rows: np.ndarray, axes: list[int]) -> list[np.ndarray]:
        pages = -(-len(rows) // page_rows)
        if pages <= 1:
            return [rows]
        slabs = min(pages, max(2, round(pages ** (1 / len(axes))))) if len(axes) > 1 else pages
        size = -(-pages // slabs) * page_rows
        rows = rows[np.argsort(points[rows, axes[0]], kind="stable")] if axes else rows
        return [page for i in range(0, len(rows), size) for page in cut(rows[i:i + size], axes[1:] or axes)]

    widest = np.argsort([-float(x) for x in np.ptp(points, axis=0)] if len(points) else [], kind="stable")
    return cut(np.arange(len(points)), [int(a) for a in widest] or [0]) if len(points) else []


class Tree:
    """An R-tree over points with ids and labels, searched for the best inner products."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, points: np.ndarray):
        order = np.argsort(-ids, kind="stable")  # a row's place counts up as its id falls, which breaks ties
        self.ids, self.labels, self.points = ids[order], labels[order], points[order]
        self.pages = tiles(self.points)
        boxes = [(self.points[p].min(0), self.points[p].max(0), self.labels[p].min(), self.labels[p].max()) for p in self.pages]
        self.levels = [[np.array(side) for side in zip(*boxes)]]
        while len(self.levels[-1][0]) > 1:
            starts = np.arange(0, len(self.levels[-1][0]), FAN_OUT)
            low, high, first, last = self.levels[-1]
            self.levels.append([np.minimum.reduceat(low, starts), np.maximum.reduceat(high, starts),
                                np.minimum.reduceat(first, starts), np.maximum.reduceat(last, starts)])

    def best(self, vectors: np.ndarray, own: np.ndarray, labels: np.ndarray, low: np.ndarray, high: np.ndarray,
             same_label: bool, k: int) -> np.ndarray:
        """Keys of the k best rows of each query, best last; -inf where there are fewer.

        A row's key is its score times the number of rows, plus its place, so that keys order by score, then id.
        Only rows of the query's label count, or of other labels, with a score from `low` to `high`, without the
        query's `own` id.
        """
        n = len(self.ids)
        found = np.full((len(vectors), k), -np.inf, dtype=vectors.dtype)
        above, below, floor = np.maximum(vectors, 0), np.minimum(vectors, 0), low * n
        queue: list[tuple] = []

        def reaches(asked: np.ndarray, most: np.ndarray) -> np.ndarray:
            return most * n + n > np.maximum(found[asked, 0], floor[asked])

        def offer(level: int, box: int, asked: np.ndarray) -> None:
            lows, highs, first, last = (side[box] for side in self.levels[level])
            most = above[asked] @ highs + below[asked] @ lows
            least = above[asked] @ lows + below[asked] @ highs
            inside = (first <= labels[asked]) & (labels[asked] <= last)
            fits = inside if same_label else ~inside | (first != last)
            wanted = fits & (least <= high[asked]) & reaches(asked, most)
            if wanted.any():
                heappush(queue, (-most[wanted].max(), level, box, asked[wanted], most[wanted]))

        offer(len(self.levels) - 1, 0, np.arange(len(vectors)))
        while queue:
            _, level, box, asked, most = heappop(queue)
            asked = asked[reaches(asked, most)]
            if level == 0 and len(asked):
                self._open(self.pages[box], asked, vectors, own, labels, floor, high, same_label, found)
            elif len(asked):
                for child in range(box * FAN_OUT, min((box + 1) * FAN_OUT, len(self.levels[level - 1][0]))):
                    offer(level - 1, child, asked)
        return found

    def _open(self, page, asked, vectors, own, labels, floor, high, same_label, found) -> None:
        """Merges a page's rows into the answers of the queries that ask for it."""
        scores = vectors[asked] @ self.points[page].T
        keys = scores * len(self.ids) + page
        counts = (self.labels[page] == labels[asked, None]) == same_label
        counts &= (keys >= np.maximum(found[asked, 0], floor[asked])[:, None]) & (scores <= high[asked, None])
        counts &= self.ids[page] != own[asked, None]
        some = counts.any(1)
        if some.any():
            k = found.shape[1]
            both = np.concatenate([found[asked[some]], np.where(counts[some], keys[some], -np.inf)], 1)
            found[asked[some]] = np.sort(np.partition(both, -k, 1)[:, -k:], 1)


def _answer(rows: pa.Table, asked: pa.Table, same_label: bool, k: int, window: tuple[int, int]) -> pa.Table:
    """The k best rows of one tree for each anchor and each of its target scores."""
    if not rows.num_rows or not asked.num_rows:
        return _ANSWER.empty_table()
    points, anchors = _matrix(rows["parts"]), _matrix(asked["parts"])
    width = max(points.shape[1], anchors.shape[1])
    points, anchors = (np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (points, anchors))
    if np.abs(anchors).sum(1).max() * np.abs(points).max(initial=0) * 100 * len(points) >= EXACT:
        points, anchors = (np.vectorize(int, otypes=[object])(m) if m.size else m.astype(object) for m in (points, anchors))
    targets = asked["targets"].to_pylist()
    query = np.repeat(np.arange(len(targets)), [len(t) for t in targets])
    aims = [t for of_one in targets for t in of_one]
    low = np.array([-np.inf if t is None else -(-window[0] * t // 100) for t in aims], dtype=anchors.dtype)
    high = np.array([np.inf if t is None else window[1] * t // 100 for t in aims], dtype=anchors.dtype)
    ids = asked["id"].to_numpy()
    tree = Tree(rows["id"].to_numpy(), rows["label"].to_numpy(), points)
    keys = tree.best(anchors[query], ids[query], asked["label"].to_numpy()[query], low, high, same_label, k)
    at, column = np.nonzero(keys > -np.inf)
    hits = [(int(key) // len(points), int(key) % len(points)) for key in keys[at, column]]
    return pa.Table.from_arrays([
        pa.array(ids[query[at]]), pa.array([aims[i] for i in at], pa.int64()),
        pa.array([tree.ids[place] for _, place in hits], pa.int64()),
        pa.array([min(max(score, -2 ** 63), 2 ** 63 - 1) for score, _ in hits], pa.int64())], schema=_ANSWER)


_ANSWER = pa.schema([("anchor_id", pa.int64()), ("target", pa.int64()), ("id", pa.int64()), ("score", pa.int64())])


def _best(trees: DataFrame, asked: DataFrame, blocks: int, same_label: bool, k: int, window: tuple[int, int] = (0, 0)) -> DataFrame:
    """The k best rows of all trees for each anchor and target, with their rank."""
    def answer(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        return _answer(rows, anchors, same_label, k, window)

    every = trees.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    block = F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")
    found = (every.groupBy("tree", "block").cogroup(asked.withColumn("in_block", block).groupBy("in_tree", "in_block"))
             .applyInArrow(answer, "anchor_id long, target long, id long, score long"))
    order = Window.partitionBy("anchor_id", "target").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_hard_negatives(rows: DataFrame, is_anchor: Column, id_col: str, vector_col: str, label_col: str, scale: int = 256,
                        positives: int = 5, negatives: int = 3, window: tuple[int, int] = (50, 95)) -> DataFrame:
    """For each anchor and each of its positives: the best-scoring rows of other labels within the window.

    Components are multiplied by `scale` and rounded down; a score is the inner product of two such vectors. An
    anchor's positives are its best other rows of the same label. A negative's score is `window` percent of the
    positive's. Higher scores come first, then smaller ids. Columns: anchor_id, positive_id, rank, negative_id,
    positive_score, negative_score.

    Rows with a null id, label or vector, or a null or non-finite component, take no part. Repeated rows count once;
    of several rows with one id, that with the smallest label, then vector, counts. A shorter vector ends in zeros,
    and scaled components stop at 2 to the power of 52. Other columns are ignored, and an empty table, or one
    without anchors, gives an empty result.
    """
    vector, most = F.col(vector_col), float(2 ** 52)
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < F.lit(float("inf"))))
    parts = F.transform(vector, lambda x: F.floor(F.greatest(F.least(x.cast("double") * scale, F.lit(most)), F.lit(-most))).cast("double"))
    usable = (rows.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & finite)
              .groupBy(F.col(id_col).cast("long").alias("id"))
              .agg(F.min(F.struct(F.col(label_col).cast("long").alias("label"), parts.alias("parts"), is_anchor.alias("anchor"))).alias("row"))
              .select("id", "row.*"))
    usable = written(usable, "vectors")
    n, n_anchors = usable.agg(F.count("*"), F.count_if("anchor")).first()
    n_trees, blocks = max(1, -(-n // TREE_ROWS)), max(1, -(-n_anchors // BLOCK_ANCHORS))
    trees = written(usable.repartitionByRange(n_trees, "label", F.get("parts", F.lit(0)), F.get("parts", F.lit(1)), "id")
                    .withColumn("tree", F.spark_partition_id()), "trees")
    anchors = usable.where("anchor").select("id", "label", "parts")
    any_score = F.array(F.lit(None).cast("long")).alias("targets")
    near = trees.select(F.col("tree").alias("in_tree"), "label").distinct()
    found = _best(trees, anchors.join(near, "label").select("in_tree", "id", "label", "parts", any_score), blocks, True, positives)
    found = written(found.select("anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    targets = found.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_set("positive_score").alias("targets"))
    numbers = trees.select("tree").distinct().agg(F.collect_set("tree")).first()[0] or [0]
    asked = anchors.join(targets, "id").withColumn("in_tree", F.explode(F.array(*map(F.lit, numbers))))
    worse = _best(trees, asked, blocks, False, negatives, window).withColumnsRenamed(
        {"target": "positive_score", "id": "negative_id", "score": "negative_score"})
    return found.join(worse, ["anchor_id", "positive_score"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
