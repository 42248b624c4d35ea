"""A compressed FM-index over sequences of numbers: backward search on a wavelet tree with packed bits."""

from __future__ import annotations

import numpy as np

_ONE = np.uint64(1)


class _Bits:
    """A bit vector that counts the ones before a place: packed words and a running count per word."""

    def __init__(self, bits: np.ndarray) -> None:
        packed = np.packbits(np.pad(bits, (0, 64 + -len(bits) % 64)), bitorder="little").view("<u8")
        self._words = packed
        self._before = np.concatenate(([0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)[:-1])).astype(np.int32)
        self.zeros = len(bits) - int(self._before[-1])

    def ones_before(self, places: np.ndarray) -> np.ndarray:
        word = places >> 6
        mask = (_ONE << (places & 63).astype(np.uint64)) - _ONE
        return self._before[word] + np.bitwise_count(self._words[word] & mask)


class WaveletTree:
    """A sequence as one bit vector per binary digit, each level sorted by the digits above."""

    def __init__(self, sequence: np.ndarray, digits: int) -> None:
        self._levels = []
        for digit in reversed(range(digits)):
            bits = (sequence >> digit) & 1 == 1
            self._levels.append((digit, _Bits(bits)))
            sequence = np.concatenate((sequence[~bits], sequence[bits]))

    def descend(self, symbols: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Where each place ends up among the sorted symbols; from 0 this is a symbol's first place."""
        for digit, bits in self._levels:
            ones = bits.ones_before(places)
            places = np.where((symbols >> digit) & 1 == 1, bits.zeros + ones, places - ones)
        return places


class FMIndex:
    """An index of many texts (arrays of numbers) for patterns of up to ``longest`` numbers.

    Suffixes are sorted by their first ``longest`` numbers, which is all that
    such patterns need, and only their last column is kept, as a wavelet tree.
    """

    def __init__(self, texts: list[np.ndarray], longest: int) -> None:
        sizes = np.array([len(t) for t in texts]) + 1
        ends = np.cumsum(sizes)
        self.alphabet, ranks = np.unique(np.concatenate(texts), return_inverse=True)
        joined = np.zeros(ends[-1], dtype=np.int64)  # 0 ends each text
        inside = np.ones(len(joined), dtype=bool)
        inside[ends - 1] = False
        joined[inside] = ranks + 1
        order = _suffix_order(joined, longest)
        self.text_of = np.repeat(np.arange(len(texts)), sizes)[order]  # by place among the sorted suffixes
        digits = len(self.alphabet).bit_length()
        self._tree = WaveletTree(joined[order - 1], digits)
        counts = np.bincount(joined, minlength=len(self.alphabet) + 1)
        self._first = np.concatenate(([0], np.cumsum(counts)))
        symbols = np.arange(len(self.alphabet) + 1)
        self._shift = self._first[:-1] - self._tree.descend(symbols, np.zeros_like(symbols))

    def search(self, patterns: np.ndarray, enough: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """The interval of sorted suffixes that begin with each row of ``patterns``; empty if there are none.

        Patterns are matched from their ends. One that is down to ``enough``
        suffixes is not matched further, so its interval may be that of its end only.
        """
        symbols = np.searchsorted(self.alphabet, patterns)
        known = (symbols < len(self.alphabet)) & (self.alphabet[np.minimum(symbols, len(self.alphabet) - 1)] == patterns)
        symbols = np.where(known, symbols + 1, 0).T
        low, high = self._first[symbols[-1]], self._first[symbols[-1] + 1]
        high = np.where(known.all(axis=1), high, low)
        for column in symbols[-2::-1]:
            going = np.flatnonzero(high - low > enough)
            ahead = column[going]
            shift = self._shift[ahead]
            low[going] = shift + self._tree.descend(ahead, low[going])
            high[going] = shift + self._tree.descend(ahead, high[going])
        return low, high


def _suffix_order(text: np.ndarray, depth: int) -> np.ndarray:
    """Start places of all suffixes, sorted by their first ``depth`` numbers; each step doubles the compared length."""
    ranks, known = text, 1
    while known < depth:
        step = min(known, depth - known)
        later = np.zeros_like(ranks)
        later[:-step] = ranks[step:] + 1
        ranks = np.unique(ranks * (int(later.max()) + 1) + later, return_inverse=True)[1]
        known += step
    return np.argsort(ranks, kind="stable")
