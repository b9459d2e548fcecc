"""Toxicity by compression distance between a toxic and an ordinary zstandard dictionary.

Both dictionaries end with the same frequent ordinary words. The toxic one begins with the stretches of
toxic texts that ordinary texts lack. A window of text, here a word, that is shorter when compressed with
the toxic dictionary shares such a stretch. A document's score is the share of toxic texts among labelled
ones whose strongest passage saves as many bytes, so length alone doesn't raise it.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from math import log

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from biblioflat.llm.tables import ASCII_WORDS, learning_rows, read_table, utf8, written

#: Shortest match that the compressor looks for, in bytes.
MATCH = 6
#: Ends both dictionaries and every window, so that no window is stored uncompressed.
END = b"\n0123456789abcdefghijklmnopqrstuvwxyz\n"
CACHED_WINDOWS = 400_000
#: Windows in a passage.
PASSAGE = 64
#: Larger totals of saved bytes count as this one.
LARGEST_TOTAL = 24


def _windows(text: str | None) -> list[bytes]:
    return utf8(text).translate(ASCII_WORDS).split()


def _pieces(word: bytes) -> set[bytes]:
    framed = b" " + word + b" "
    return {framed[i:i + MATCH] for i in range(len(framed) - MATCH + 1)}


def _document_counts(texts: Iterable[set[bytes]], units) -> Counter:
    counts: Counter = Counter()
    for windows in texts:
        counts.update(units(windows))
    return counts


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    params = zstandard.ZstdCompressionParameters(
        window_log=20, hash_log=16, chain_log=15, search_log=1, min_match=MATCH, strategy=zstandard.STRATEGY_DFAST,
        write_content_size=False, write_checksum=False, write_dict_id=False)
    content = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    content.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=content, compression_params=params)


def _rising_rates(totals: list[tuple[int, int]], counts: tuple[int, int] | None = None) -> list[float]:
    """For each total, the smoothed share of toxic texts; neighbours are pooled until the shares rise.

    `counts` are the numbers of ordinary and toxic texts behind the sample, which is weighted back to their shares.
    """
    sampled = [sum(y == label for _, y in totals) for label in (0, 1)]
    known = counts or sampled
    weights = [k / max(1, sum(known)) * len(totals) / max(1, n) for k, n in zip(known, sampled)]
    share = (known[1] + 1) / (sum(known) + 2)
    pools: list[list[float]] = []
    for total in range(LARGEST_TOTAL + 1):
        labels = [y for t, y in totals if t == total]
        pools.append([sum(labels) * weights[1] + share / 4, sum(weights[y] for y in labels) + 0.25, 1])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last)]
    return [toxic / n for toxic, n, width in pools for _ in range(int(width))]


class ToxicityModel:
    """Two dictionaries from the distinct windows of labelled texts, and the score for each number of bytes that the toxic one saves."""

    def __init__(self, toxic: list[set[bytes]], ordinary: list[set[bytes]]):
        pieces = lambda words: set().union(*map(_pieces, words)) if words else ()
        bad, good = _document_counts(toxic, pieces), _document_counts(ordinary, pieces)
        share = (len(toxic) + 1) / (len(toxic) + len(ordinary) + 2)
        # A piece counts as toxic if chance would hardly put it so often into toxic texts only.
        needed = log(len(bad) + 1) + 2
        own = {p for p, k in bad.items() if k * -log(share) + good[p] * -log(1 - share) * -4 * (len(toxic) + 1) / (len(ordinary) + 1) >= needed
               and good[p] * len(toxic) <= 0.02 * k * len(ordinary)}
        words = _document_counts(toxic, lambda w: w)
        runs = {}
        for word, k in sorted(words.items(), key=lambda x: (x[1], x[0])):
            framed, at = b" " + word + b" ", 0
            while at <= len(framed) - MATCH:
                end = at
                while end <= len(framed) - MATCH and framed[end:end + MATCH] in own:
                    end += 1
                if end > at and k > 1:
                    runs[framed[at:end + MATCH - 1]] = None
                at = max(end, at + 1)
        common = b" ".join(w for w, _ in reversed(_document_counts(ordinary, lambda w: w).most_common(600))) + b" " + END
        own_text = b"\n".join(runs)[-60_000:] + b"\n"
        # Equal lengths, because zstandard sizes its tables by the dictionary.
        self.dictionaries = (own_text + common, b"\n" * len(own_text) + common)
        self._open()
        self.scores = [0.5] * (LARGEST_TOTAL + 1)

    def _open(self) -> None:
        self.toxic, self.ordinary = map(_compressor, self.dictionaries)
        self.cache: dict[bytes, int] = {}

    def __getstate__(self):
        return {k: v for k, v in self.__dict__.items() if k not in ("toxic", "ordinary", "cache")}

    def __setstate__(self, state):
        self.__dict__.update(state)
        self._open()

    def total(self, text: str | None) -> int:
        """By how many bytes the windows of the strongest passage are shorter with the toxic dictionary, all together."""
        gains, cache = [], self.cache
        for window in _windows(text):
            gain = cache.get(window)
            if gain is None:
                framed = b" " + window + b" " + END
                gain = len(self.ordinary.compress(framed)) - len(self.toxic.compress(framed))
                if len(cache) >= CACHED_WINDOWS:
                    cache.clear()
                cache[window] = gain
            gains.append(gain if gain > 0 else 0)
        best = total = sum(gains[:PASSAGE])
        if any(gains):
            for new, old in zip(gains[PASSAGE:], gains):
                total += new - old
                best = max(best, total)
        return min(best, LARGEST_TOTAL)

    def score(self, text: str | None) -> float:
        """Likelihood from 0 to 1 that the text is labelled toxic."""
        return self.scores[self.total(text)]


def fit_toxicity(docs: DataFrame, labels: DataFrame, toxic_texts: int = 1500, ordinary_texts: int = 4000) -> ToxicityModel:
    """Learns from a bounded sample of labelled documents.

    The sample holds up to `toxic_texts` and `ordinary_texts` documents, chosen by a hash of the id from the
    labels (doc_id, toxic) outside the held-out third, and whole texts are read. Scores are
    weighted by the counts of both labels, so they mean the same for every size of the sample. Null
    labels and texts are passed over. Without labelled texts every document gets the score 0.5.
    """
    known = learning_rows(labels).where("toxic IN (0, 1)").select("doc_id", "toxic").distinct().groupBy("toxic").count()
    counts = {r["toxic"]: r["count"] for r in known.collect()}
    texts, samples = [], []
    for value, count in ((1, toxic_texts), (0, ordinary_texts)):
        ids = (learning_rows(labels).where(F.col("toxic") == value).select("doc_id").distinct()
               .orderBy(F.xxhash64("doc_id"), "doc_id").limit(count))
        texts.append(written(docs.join(F.broadcast(ids), "doc_id", "left_semi").where("text IS NOT NULL").select("doc_id", "text"), "labelled-texts"))
        rows = _for_each_text(texts[-1], lambda text: b" ".join(sorted(set(_windows(text)))), "binary").collect()
        samples.append([set(bytes(windows).split()) for _, windows in sorted(map(tuple, rows))])
    model = ToxicityModel(*samples)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    totals = [(r["value"], y) for y, rows in zip((1, 0), texts) for r in _for_each_text(rows, lambda text: shared.value.total(text), "bigint").collect()]
    model.scores = _rising_rates(totals, (counts.get(0, 0), counts.get(1, 0)))
    return model


def _for_each_text(docs: DataFrame, function: Callable, kind: str) -> DataFrame:
    """Columns doc_id and value, the function's result for the text, for every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = {"binary": pa.binary(), "bigint": pa.int64(), "double": pa.float64()}
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([function(t.as_py()) for t in batch.column(1)], types[kind])], ["doc_id", "value"])

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(run, f"doc_id bigint, value {kind}")


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Columns doc_id and score for every row of `docs`; whole texts are read, null counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return _for_each_text(texts, lambda text: shared.value.score(text), "double").withColumnRenamed("value", "score")


def snapshot_toxicity(spark: SparkSession, root: str, threshold: float = 0.7) -> DataFrame:
    """Toxicity scores of all documents of a snapshot folder; the held-out third is marked."""
    from biblioflat.llm.tables import held_out

    docs = read_table(spark, root, "documents")
    scored = score_toxicity(docs, fit_toxicity(docs, read_table(spark, root, "labels")))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
