"""64-bit hashes of words and word windows, computed for whole batches of texts with numpy.

A word is a maximal run of bytes other than space and U+0009 to U+000D. Texts
are hashed as UTF-8 bytes with a polynomial over a random byte table, so the
hash of every word in a block comes from one running sum.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np

BLOCK_BYTES = 1 << 20
_WHITE = re.compile(rb"[\x20\x09-\x0D]")
_rng = np.random.Generator(np.random.PCG64(20240229))
_BYTE_VALUES = _rng.integers(1, 1 << 63, 256, dtype=np.uint64)
_FOLDED_VALUES = _BYTE_VALUES.copy()
_FOLDED_VALUES[65:91] = _BYTE_VALUES[97:123]  # A-Z count as a-z
_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[[32, 9, 10, 11, 12, 13]] = False
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_WINDOW_BASE = np.uint64(0xD6E8FEB86659FD93)


def mix64(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


class _Powers:
    """Powers of the base and of its inverse, grown on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(0, dtype=np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, BLOCK_BYTES + 4096)
            steps = np.full(size, _BASE, dtype=np.uint64)
            steps[0] = 1
            self.up = np.multiply.accumulate(steps)
            steps[1:] = np.uint64(_BASE_INVERSE)
            self.down = np.multiply.accumulate(steps)
        return self.up, self.down


_powers = _Powers()


def _block_words(data: bytes, fold_case: bool) -> tuple[np.ndarray, np.ndarray]:
    """Start offsets and hashes of the words of one block."""
    raw = np.frombuffer(data, dtype=np.uint8)
    inside = np.zeros(len(raw) + 2, dtype=np.int8)
    inside[1:-1] = _IS_WORD[raw]
    edges = np.diff(inside)
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    up, down = _powers.upto(len(raw) + 1)
    sums = np.zeros(len(raw) + 1, dtype=np.uint64)
    values = (_FOLDED_VALUES if fold_case else _BYTE_VALUES)[raw]
    values *= up[: len(raw)]
    np.cumsum(values, out=sums[1:])
    return starts, mix64((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def _long_text(data: bytes, fold_case: bool) -> np.ndarray:
    """Word hashes of a text larger than a block, cut only at white space."""
    found, at = [], 0
    while at < len(data):
        cut = _WHITE.search(data, at + BLOCK_BYTES)
        end = cut.start() if cut else len(data)
        found.append(_block_words(data[at:end], fold_case)[1])
        at = end
    return np.concatenate(found)


def word_hashes(texts: Sequence[str | bytes | None], fold_case: bool = False) -> Iterator[np.ndarray]:
    """For each text in turn, the hashes of its words in order. A null text has none;
    bytes are taken as UTF-8.

    With ``fold_case`` the letters A-Z count as a-z; no other letter changes.
    Memory stays near forty times ``BLOCK_BYTES`` whatever the batch holds.
    """
    group: list[bytes] = []
    size = 0

    def flush() -> Iterator[np.ndarray]:
        if not group:
            return
        starts, hashes = _block_words(b"\n".join(group), fold_case)
        bounds = np.cumsum([len(x) + 1 for x in group])[:-1]
        yield from np.split(hashes, np.searchsorted(starts, bounds))

    for text in texts:
        data = text.encode("utf-8", "surrogatepass") if isinstance(text, str) else text or b""
        if group and size + len(data) > BLOCK_BYTES:
            yield from flush()
            group, size = [], 0
        if len(data) > BLOCK_BYTES:
            yield _long_text(data, fold_case)
        else:
            group.append(data)
            size += len(data) + 1
    yield from flush()


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hashes of all runs of ``width`` consecutive words; a shorter, non-empty text is one run."""
    if not len(words):
        return words
    width = min(width, len(words))
    n = len(words) - width + 1
    out = np.full(n, width, dtype=np.uint64)
    for k in range(width):
        out *= _WINDOW_BASE
        out += words[k: k + n]
    return mix64(out)


def distinct(hashes: np.ndarray) -> np.ndarray:
    """The sorted distinct values."""
    if len(hashes) < 2:
        return hashes
    hashes = np.sort(hashes)
    return hashes[np.concatenate(([True], hashes[1:] != hashes[:-1]))]
