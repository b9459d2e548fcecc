"""Token ids equal those of the tokenizers library, and token shards and packed sequences give them back."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from biblioflat.llm.encoding import Encoder, tokenizer_path
from biblioflat.llm.token_shards import WaveletMatrix, read_token_shards, write_token_shards

FILES = ("byte_bpe_50k.json", "word_bpe_49k.json")
TEXTS = ["", " ", "a", " a", "a ", "Hello, World.\nNext line", "a  b", "tabs\tand\r\n\r\nbreaks \n x", "don't we'll 'S 's", " x y ",
         "Ünïcode ñ.́ é x́.", "　日本語 中文. नि", "12.5,3 a.b,c\nd.\ne", "<|endoftext|> <|startoftext|>",
         "nul\0 byte", "x\x1cy \x1c z", "Ⅷ. ², ½.", "emoji \U0001f600\U0001f600. !", "word " * 5000, "\n", "a\n b", "a \nb", "ẞΣ Σ."]


@pytest.fixture(scope="module")
def random_texts():
    rng = random.Random(2)
    alphabet = ["a", "the", "É", " ", " ", " ", "\n", ".", ",", "'s", "7", "\t", "-", "ß", "x.", " ", "\U0001f600"]
    return ["".join(rng.choices(alphabet, k=rng.randint(1, 60))) for _ in range(1500)]


@pytest.mark.parametrize("name", FILES)
def test_encoding_equals_library(name, random_texts):
    plain = Tokenizer.from_file(tokenizer_path(name))
    plain.encode_special_tokens = True
    ours = Encoder(tokenizer_path(name))
    for text in TEXTS + random_texts:
        assert np.frombuffer(ours.encode(text), "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids, repr(text)
    assert ours.encode(None) == b""


@pytest.mark.parametrize("size, largest", [(0, 5), (1, 0), (1, 9), (4096, 3), (20_001, 50_256), (8192, 1)])
def test_wavelet_matrix(size, largest):
    ids = np.random.default_rng(size).integers(0, largest + 1, size).astype("<u4")
    matrix = WaveletMatrix.build(ids)
    matrix = WaveletMatrix([p.tobytes() for p in matrix.planes], [r.tobytes() for r in matrix.ranks], size)
    assert matrix.decode().tolist() == ids.tolist()
    for at in {0, size // 2, size - 1} if size else ():
        token = int(ids[at])
        assert matrix[at] == token
        assert matrix.count(token) == int((ids == token).sum())
        if matrix.count(token) < 3000:
            assert matrix.locate(token) == np.flatnonzero(ids == token).tolist()
    assert matrix.count(1 << 20) == 0 and matrix.locate(1 << 20) == []


def test_shards_give_back_all_documents(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("biblioflat.llm.token_shards.SHARD_TOKENS", 300)
    rows = [((i * 37) % 501 - 50, t) for i, t in enumerate((TEXTS + [None]) * 8)]
    docs = spark.createDataFrame([(d, t, 1) for d, t in rows], "doc_id long, text string, part int").repartition(6)
    write_token_shards(docs, str(tmp_path / "shards"), tokenizer_path(FILES[0]), 2)
    plain, start, want = Tokenizer.from_file(tokenizer_path(FILES[0])), 0, []
    plain.encode_special_tokens = True
    for doc, text in sorted(rows, key=lambda r: r[0]):
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        want.append((doc, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert sorted(map(tuple, read_token_shards(spark, str(tmp_path / "shards")).collect())) == want


def test_empty_shards(spark, tmp_path):
    write_token_shards(spark.createDataFrame([], "doc_id long, text string"), str(tmp_path / "none"), tokenizer_path(FILES[0]), 2)
    assert read_token_shards(spark, str(tmp_path / "none")).collect() == []
