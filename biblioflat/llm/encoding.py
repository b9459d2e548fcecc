"""Token ids of whole texts, with repeated pieces encoded once.

The byte-level and the word-end tokenizers both start a new token at a single space between two other
characters, at a full stop or comma after a letter, and around a single line break. Texts are cut there, and
each distinct piece goes through the tokenizers library once, which is several times faster than encoding
running text and gives the same ids. A text with other white space is encoded as a whole.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

CACHED_PIECES = 1_000_000
_SPACE = r"[\x00-\x20\x7f-\x{a0}\p{Z}]"
#: Places that keep a text from being cut at every space, line break, and full stop or comma before one of them.
TIED = _SPACE + _SPACE + r"|[^\p{L}\p{N}][.,]|\x00"
_CUT = re.compile(r"(?<=[^\W\d_])(?=[.,\n])|(?<=[.,])(?=\n)|(?<=[^\s]\n)(?=[^\s])")
#: A word of Latin letters, which is one token group for both tokenizers.
_LATIN = re.compile("( ?)([A-Za-z\u00C0-\u00D6\u00D8-\u00F6\u00F8-\u024F]+)").fullmatch


def _byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in the vocabularies: itself if printable, else the next one from U+0100."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


def tokenizer_path(name: str) -> str:
    """The tokenizer file `name` in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class _Uncut(Exception):
    """The text has white space at which it can't be cut."""


class Encoder(dict):
    """Ids of texts as little-endian unsigned 32-bit integers; as a dict, those of pieces seen before."""

    def __init__(self, path: str):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task for each core already
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # such strings in a text are ordinary text
        self.words = self.tokenizer.model.tokenize
        self.keeps_case = self.tokenizer.normalizer is None  # and the space before a word; the other kind drops both
        self.letters = _byte_letters()

    def _ids(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def __missing__(self, piece: str) -> bytes:
        word = _LATIN(piece if self.keeps_case else piece.lower())
        if word:
            if len(self) >= CACHED_PIECES:
                self.clear()
            spelled = word[0 if self.keeps_case else 2].encode().decode("latin-1").translate(self.letters)
            found = self[piece] = array("I", [t.id for t in self.words(spelled)]).tobytes()
            return found
        if piece != "\n" and (piece in ("", " ") or piece[-1].isspace() or piece[piece[0] == " "].isspace()):
            raise _Uncut
        if len(self) >= CACHED_PIECES:
            self.clear()
        parts = _CUT.split(piece)
        if len(parts) > 1:
            return b"".join([self[part] for part in parts])
        found = self[piece] = self._ids(piece)
        return found

    def encode(self, text: str | None) -> bytes:
        """The ids of a whole text; null counts as empty."""
        return next(self.encode_all(pa.array([text], pa.string())))

    def encode_all(self, texts: pa.Array) -> Iterator[bytes]:
        """The ids of each text of a column."""
        for text, tied in zip(texts, pc.match_substring_regex(texts, TIED).to_pylist()):
            yield self._encode(text.as_py(), tied)

    def _encode(self, text: str | None, tied: bool) -> bytes:
        if not text:
            return b""
        if not tied and not text[0].isspace() and not text[-1].isspace():
            cut = (text + "\0").replace(" ", "\0 ").replace("\n", "\0\n\0").replace(".\0", "\0.\0").replace(",\0", "\0,\0")
            return b"".join(map(self.__getitem__, filter(None, cut.split("\0"))))
        try:
            return b"".join(map(self.__getitem__, text.replace(" ", "\0 ").split("\0"))) if "\0" not in text else self._ids(text)
        except _Uncut:
            return self._ids(text)


_encoders: dict[str, Encoder] = {}


def encoder(path: str) -> Encoder:
    """This process's encoder for a tokenizer file; it stays for later tasks."""
    if path not in _encoders:
        _encoders[path] = Encoder(path)
    return _encoders[path]
