"""Token ids of many texts, fast: each distinct piece of text is encoded once and remembered.

The vocabulary files this serves drop white space, lower-case, split texts into
letter runs, single digits and punctuation runs, and encode each piece on its
own. Texts in Latin script are split here and only unseen pieces go to the
tokenizer's model; all other texts, and texts that spell out a special token,
go through the tokenizer whole.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import numpy as np

CACHED_ENTRIES = 500_000
_LETTERS = "a-zªµºß-öø-ɏ"
_DIGITS = "0-9²³¹¼½¾"
_PIECES = re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|[{_LETTERS}]+|[{_DIGITS}]|[^\t-\r \x85\xa0{_LETTERS}{_DIGITS}]+")
# Beyond Latin script, or the four separators that str.split() drops but the vocabulary keeps.
_NOT_SIMPLE = re.compile(r"[^\x00-\x1b -ɏ]")


def _byte_symbols() -> str:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return "".join(chr(b) if b in printable else chr(next(others)) for b in range(256))


class _Memory(dict):
    """A bounded dictionary that computes what it lacks."""

    def __init__(self, compute: Callable[[str], bytes]) -> None:
        super().__init__()
        self._compute = compute

    def __missing__(self, key: str) -> bytes:
        if len(self) >= CACHED_ENTRIES:
            self.clear()
        value = self[key] = self._compute(key)
        return value


class PieceEncoder:
    """Encodes texts to little-endian unsigned 32-bit token ids, without special tokens."""

    def __init__(self, tokenizer_file: str) -> None:
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        self._model = self._tokenizer.model
        self._special = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._symbols = dict(enumerate(_byte_symbols()))
        pieces = _Memory(self._encode_piece)
        self._words = _Memory(lambda word: b"".join(map(pieces.__getitem__, _PIECES.findall(word.lower()))))

    def _encode_piece(self, piece: str) -> bytes:
        if not (piece.isascii() and piece.isprintable()):  # printable ASCII stands for itself
            piece = piece.encode("utf-8").decode("latin-1").translate(self._symbols)
        return b"".join([t.id.to_bytes(4, "little") for t in self._model.tokenize(piece)])

    def encode(self, text: str | None) -> bytes:
        """The ids of a text as bytes; none for a null text."""
        if not text:
            return b""
        if _NOT_SIMPLE.search(text) or any(s in text for s in self._special):
            return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()
        return b"".join(map(self._words.__getitem__, text.split()))
