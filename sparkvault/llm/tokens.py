"""Token ids of whole texts from a tokenizer file.

Tokenizing splits a text at spaces first: the tokenizers used here never form a token
across a white space, so a text's ids are the ids of its space-separated parts in
order. Parts repeat a lot, so each task keeps the ids of those it has met and the
tokenizer sees each new part once.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterable
from unicodedata import is_normalized

from tokenizers import Tokenizer

CACHED_PARTS = 250_000  # in use, and as many older ones; about 200 bytes each
ENDINGS = frozenset(".,;:!?")
# Byte-level tokenizers write printable Latin-1 bytes as themselves and number the others from 256.
_HIDDEN = [b for b in range(256) if not (0x21 <= b <= 0x7E or 0xA1 <= b <= 0xFF and b != 0xAD)]
_BYTE_LETTERS = {b: 256 + i for i, b in enumerate(_HIDDEN)}


def packed(ids: Iterable[int]) -> bytes:
    """Token ids as little-endian unsigned 32-bit integers."""
    return array("I", ids).tobytes()  # as on every platform that Spark's workers run on


class PartEncoder(dict):
    """Encodes texts to packed token ids, with a bounded cache of the parts met so far.

    It fits tokenizers that lower-case, split letters from other characters and
    encode each piece on its own; special tokens may appear in the text.
    """

    def __init__(self, tokenizer_json: str):
        super().__init__({"": b""})
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._model = self._tokenizer.model
        self._older: dict[str, bytes] = {}

    def encode(self, text: str | None) -> bytes:
        if len(self) > CACHED_PARTS:
            self._older = dict(self)
            self.clear()
            self[""] = b""
        # bytes.lower() changes A-Z only; the tokenizer lower-cases the rest itself.
        parts = (text or "").encode().lower().decode().replace("\n", " ").split(" ")
        return b"".join(map(self.__getitem__, parts))

    def forget(self) -> None:
        """Free the parts met so far, when a task ends: its process lives on beside other work."""
        self._older = {}
        self.clear()
        self[""] = b""

    def __missing__(self, part: str) -> bytes:
        if part in self._older:
            ids = self._older[part]
        elif part.isalpha() and (part.isascii() or part == part.lower() and is_normalized("NFC", part)):
            # One piece that the tokenizer's own normalisation leaves as it is.
            letters = part if part.isascii() else part.encode().decode("latin-1").translate(_BYTE_LETTERS)
            ids = packed([token.id for token in self._model.tokenize(letters)])
        elif part[-1] in ENDINGS and part[:-1].isalpha():
            ids = self[part[:-1]] + self[part[-1]]
        else:
            ids = packed(self._tokenizer.encode(part, add_special_tokens=False).ids)
        self[part] = ids
        return ids


_encoders: dict[int, PartEncoder] = {}


def encoder_for(tokenizer_json: str) -> PartEncoder:
    """This process's encoder for a tokenizer, kept between tasks. Each task ends with ``forget()``."""
    key = hash(tokenizer_json)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = PartEncoder(tokenizer_json)
    return _encoders[key]


def tokenizer_text(file: str, folder: str | None = None) -> str:
    """The content of a tokenizer file in ``folder`` (default: $TOKENIZER_DIR)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], file), encoding="utf-8") as f:
        return f.read()
