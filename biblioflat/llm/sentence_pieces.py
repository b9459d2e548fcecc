"""Encoding and decoding of texts with SentencePiece models of the merge type.

A text's characters are joined pair by pair. An agenda holds every adjacent pair whose joined text is in the
vocabulary, best score first and then leftmost; the two new neighbours of a joined pair enter it in turn. No join
crosses a place whose two characters stand side by side in no piece. Texts are therefore cut at such places, and a
worker joins each distinct stretch once as long as it remembers it. The sentencepiece library encodes the new words
of every Arrow batch as well, and a difference fails the job.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from heapq import heapify, heappop, heappush
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from biblioflat.llm.tables import read_table

#: The sign that stands for a space in pieces.
SPACE = "▁"
#: Words, and stretches of words, that a Python worker remembers (about 120 MB each at most), and the longest ones.
REMEMBERED = 500_000
REMEMBERED_LENGTH = 40
BATCH_ROWS = 500


class PieceEncoder:
    """Piece ids of texts, equal to those of the sentencepiece library without begin or end ids."""

    def __init__(self, path: str):
        model = ModelProto()
        with open(path, "rb") as f:
            model.ParseFromString(f.read())
        if model.trainer_spec.model_type != model.trainer_spec.BPE:
            raise ValueError(f"{path} isn't a model of the merge type")
        kind = model.SentencePiece
        if any(p.type in (kind.USER_DEFINED, kind.UNUSED) for p in model.pieces):
            raise ValueError(f"{path} has user-defined or unused pieces, which aren't supported")
        self.library = SentencePieceProcessor(model_file=path)
        self.ids = {p.piece: i for i, p in enumerate(model.pieces) if p.type == kind.NORMAL}
        order = {score: i for i, score in enumerate(sorted({-p.score for p in model.pieces if p.type == kind.NORMAL}))}
        self.turns = {p.piece: order[-p.score] for p in model.pieces if p.type == kind.NORMAL}
        self.bytes = {int(p.piece[1:-1], 16): i for i, p in enumerate(model.pieces) if p.type == kind.BYTE}
        self.unknown = next(i for i, p in enumerate(model.pieces) if p.type == kind.UNKNOWN)
        self.side_by_side = {a + b for piece in self.ids for a, b in zip(piece, piece[1:])}
        self.apart = model.normalizer_spec.add_dummy_prefix and not any(SPACE in p.lstrip(SPACE) for p in self.ids)
        self.words = re.compile(f"{SPACE}+[^{SPACE}]*" if self.apart else "(?s:.+)").findall
        self.known: dict[str, tuple[int, ...]] = {}
        self.joined: dict[str, tuple[int, ...]] = {}

    def _word(self, word: str) -> tuple[int, ...]:
        """The ids of a word of normalised text, from those of its stretches."""
        if word[1:].isalpha():  # letters rarely need a cut
            return self._stretch(word)
        known = self.side_by_side
        ends = [i for i in range(1, len(word)) if word[i - 1:i + 1] not in known]
        if not ends:
            return self._stretch(word)
        ends.append(len(word))
        return tuple(chain.from_iterable([self._stretch(word[i:j]) for i, j in zip([0, *ends], ends)]))

    def _stretch(self, text: str) -> tuple[int, ...]:
        ids = self.joined.get(text)
        if ids is None:
            ids = self._join(text)
            if len(text) <= REMEMBERED_LENGTH:
                if len(self.joined) >= REMEMBERED:
                    self.joined = {}
                self.joined[text] = ids
        return ids

    def _join(self, text: str) -> tuple[int, ...]:
        """The ids of one stretch, by joining its characters."""
        turn_of, parts, end = self.turns.get, list(text), len(text)
        right, left = list(range(1, end + 1)), list(range(-1, end - 1))
        # An entry is one number, the turn of the joined piece by its score and the place of its left part.
        agenda = [turn * end + i for i in range(end - 1) if (turn := turn_of(text[i:i + 2])) is not None]
        heapify(agenda)
        while agenda:
            turn, i = divmod(heappop(agenda), end)
            j = right[i]
            if j == end or not parts[i] or turn_of(pair := parts[i] + parts[j]) != turn:
                continue  # one of the two has been joined with another neighbour since
            parts[i], parts[j] = pair, ""
            after = right[i] = right[j]
            if after < end:
                left[after] = i
                if (turn := turn_of(pair + parts[after])) is not None:
                    heappush(agenda, turn * end + i)
            before = left[i]
            if before >= 0 and (turn := turn_of(parts[before] + pair)) is not None:
                heappush(agenda, turn * end + before)
        try:
            return tuple([self.ids[piece] for piece in parts if piece])
        except KeyError:
            return tuple(chain.from_iterable([self._spelled(piece) for piece in parts if piece]))

    def _spelled(self, piece: str) -> list[int]:
        """A piece's id; what the vocabulary lacks is spelled in bytes, if the model has them."""
        if piece in self.ids:
            return [self.ids[piece]]
        return [self.bytes[b] for b in piece.encode()] if self.bytes else [self.unknown]

    def encode_batch(self, texts: Iterable[str | None]) -> list[list[int]]:
        """The ids of each text; null counts as empty."""
        cut = [self.words(self.library.normalize(text)) if text else [] for text in texts]
        if len(self.known) > REMEMBERED:
            self.known = {}
        known = self.known
        found = {word: self._word(word) for word in set(chain.from_iterable(cut)) - known.keys()}
        self._check(found)
        known |= found
        ids = [list(chain.from_iterable(map(known.__getitem__, words))) for words in cut]
        for word in found:
            if len(word) > REMEMBERED_LENGTH:
                del known[word]
        return ids

    def _check(self, found: dict[str, tuple[int, ...]]) -> None:
        """Compares with the library, which puts the first space mark before a text by itself."""
        if not self.apart:
            return
        texts = [word for word in found if word != SPACE]
        for text, ids in zip(texts, self.library.encode([s[1:] for s in texts], num_threads=1)):
            if tuple(ids) != found[text]:
                raise ValueError(f"the library encodes {text!r} as {ids}, not as {found[text]}")

    def decode(self, ids: list[int]) -> str:
        """The text of a list of ids, as the library gives it."""
        return self.library.decode(ids)


_encoders: dict[str, PieceEncoder] = {}


def piece_encoder(path: str) -> PieceEncoder:
    """This process's encoder for a model file; it stays for later tasks."""
    if path not in _encoders:
        _encoders[path] = PieceEncoder(path)
    return _encoders[path]


def encode_pieces(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The piece ids of every document, and the text that the library decodes from them.

    Columns: the id column, `ids` array<int> and `decoded`, one row for each row of `docs`. Null and empty texts have
    no ids and decode to an empty text. Repeated rows and null ids stay as they are, other columns are left out, and
    an empty table gives an empty one.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = piece_encoder(model_path)
        for whole in batches:
            for start in range(0, whole.num_rows, BATCH_ROWS):
                batch = whole.slice(start, BATCH_ROWS)
                ids = known.encode_batch(batch.column(1).to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(ids, pa.list_(pa.int32())), pa.array(map(known.decode, ids), pa.string())],
                    names=[id_col, "ids", "decoded"])

    kinds = [docs.schema[id_col], T.StructField("ids", T.ArrayType(T.IntegerType())), T.StructField("decoded", T.StringType())]
    return docs.select(id_col, text_col).mapInArrow(encode, T.StructType(kinds))


def snapshot_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Encodes all documents of a snapshot folder and decodes them again: digests of the ids and of the texts."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    found = encode_pieces(read_table(spark, root, "documents"), path)
    return found.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))
