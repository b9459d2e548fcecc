"""Language of a text by compression with one zstandard dictionary for each language.

The text's distinct words are cut into blocks, and every block is compressed with the raw-content
dictionary of each known language. The language whose dictionary gives the smallest total wins. A narrow lead rejects the answer.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from biblioflat.llm.tables import ASCII_WORDS, held_out, learning_rows, read_table, utf8

BLOCK = 2048
UNKNOWN = "und"
#: Ends every dictionary and block, so that no block is stored uncompressed.
END = b"\n0123456789abcdefghijklmnopqrstuvwxyz\n"


def _words(text: str) -> bytes:
    """The distinct words of a text in lower case, in order of appearance."""
    return b" ".join(dict.fromkeys(utf8(text.lower()).translate(ASCII_WORDS).split()))


class LanguageModel:
    """One compressor for each language, from sample texts by language."""

    def __init__(self, samples: dict[str, list[str]], dictionary_bytes: int = 64_000):
        self.content = {}
        for language in sorted(samples):
            texts = [_words(t) for t in samples[language]]
            share = max(200, dictionary_bytes // max(1, len(texts)))
            joined = b" ".join(t[:share] for t in texts)[:dictionary_bytes]
            self.content[language] = joined.rjust(dictionary_bytes, b"\n") + END
        self._open()

    def _open(self) -> None:
        # Matches from four bytes make the most of short common syllables.
        params = zstandard.ZstdCompressionParameters(
            window_log=18, hash_log=16, chain_log=17, search_log=3, min_match=4, target_length=8, strategy=zstandard.STRATEGY_LAZY2,
            write_content_size=False, write_checksum=False, write_dict_id=False)
        self.compressors = []
        for content in self.content.values():
            known = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            known.precompute_compress(compression_params=params)
            self.compressors.append(zstandard.ZstdCompressor(dict_data=known, compression_params=params))

    def __getstate__(self):
        return {"content": self.content}

    def __setstate__(self, state):
        self.content = state["content"]
        self._open()

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language and its lead over the next one as a share of the compressed size, from 0 to 1."""
        if not self.content or not any(map(str.isalpha, text or "")):
            return UNKNOWN, 0.0
        data = _words(text)
        blocks = [b" " + data[i:i + BLOCK] + END for i in range(0, len(data), BLOCK)]
        sizes = sorted((sum(len(c.compress(b)) for b in blocks), name) for c, name in zip(self.compressors, self.content))
        lead = (sizes[1][0] - sizes[0][0]) / sizes[1][0] if len(sizes) > 1 else 1.0
        return sizes[0][1], lead


def fit_language(docs: DataFrame, texts_per_language: int = 400, chars: int = 4000) -> LanguageModel:
    """Learns every non-null `lang` from a bounded sample of documents outside the held-out third.

    The sample has about `texts_per_language` texts for each language, all of them where there are fewer,
    and the first `chars` characters of each.
    """
    known = learning_rows(docs).where("lang IS NOT NULL AND text IS NOT NULL")
    counts = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / float(1 << 30)
    wanted = [(F.col("lang") == name) & (place < min(1.0, texts_per_language / n)) for name, n in counts.items()]
    samples: dict[str, list[str]] = {name: [] for name in counts}
    if wanted:
        chosen = wanted[0]
        for w in wanted[1:]:
            chosen = chosen | w
        for name, _, text in sorted(map(tuple, known.where(chosen).select("lang", "doc_id", F.substring("text", 1, chars)).collect())):
            samples[name].append(text)
    return LanguageModel({k: v for k, v in samples.items() if v})


def identify_language(docs: DataFrame, model: LanguageModel, least_lead: float = 0.01, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Columns doc_id, language, score (0 to 1) and reliable for every row of `docs`.

    Whole texts are read. A null text, an empty one and one without letters give the language `und`
    with score 0. The score is 0.5 for a lead of `least_lead` and rises to 1; answers with a smaller lead
    are marked as not reliable. Equal sizes fall to the first language by name.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        predict = shared.value.predict
        for batch in batches:
            found = [predict(t.as_py()) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([f[0] for f in found], pa.string()),
                 pa.array([f[1] / (f[1] + least_lead) if f[1] else 0.0 for f in found], pa.float64()),
                 pa.array([f[1] >= least_lead for f in found], pa.bool_())], ["doc_id", "language", "score", "reliable"])

    return (docs.select(F.col(id_col).cast("bigint"), F.col(text_col).cast("string"))
            .mapInArrow(run, "doc_id bigint, language string, score double, reliable boolean"))


def snapshot_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of all documents of a snapshot folder; the held-out third is marked."""
    docs = read_table(spark, root, "documents")
    return identify_language(docs, fit_language(docs)).select("doc_id", held_out().alias("held_out"), F.col("language").alias("lang_pred"), "score", "reliable")
