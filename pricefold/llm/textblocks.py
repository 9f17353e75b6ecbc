"""Vectorised access to the bytes, words and substring hashes of a batch of texts.

Hashes are 64-bit polynomials over randomised byte values, so any substring's hash
comes from two prefix sums. Equal strings always get equal hashes.
"""

from __future__ import annotations

from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes between words: the space and the control characters tab to carriage return.
SEPARATORS = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)
BASE = 0x5851F42D4C957F2D
_VALUES = np.random.default_rng(20240701).integers(1, 2**63, 256, dtype=np.uint64)
_IS_WORD = np.ones(256, bool)
_IS_WORD[list(SEPARATORS)] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

# Longest table of powers that a process keeps.
KEPT_POWERS = 1 << 20


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, ``n`` of each at least."""
    return _kept_powers() if n <= KEPT_POWERS else _new_powers(n)


@lru_cache(maxsize=1)
def _kept_powers() -> tuple[np.ndarray, np.ndarray]:
    return _new_powers(KEPT_POWERS)


def _new_powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    out = []
    for base in (BASE, pow(BASE, -1, 2**64)):
        steps = np.full(n, base, np.uint64)
        steps[0] = 1
        out.append(np.multiply.accumulate(steps))
    return out[0], out[1]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (one to one)."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class TextBlock:
    """The texts of one Arrow column as one byte array; a null text is empty."""

    def __init__(self, column: pa.Array, lower: bool = False):
        column = pc.fill_null(column, "")
        wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
        offsets = np.frombuffer(column.buffers()[1], np.int64 if wide else np.int32)
        offsets = offsets[column.offset : column.offset + len(column) + 1].astype(np.int64)
        data = column.buffers()[2]
        data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
        self.data = data[offsets[0] : offsets[-1]]
        if lower:
            self.data = _LOWER[self.data]
        self.offsets = offsets - offsets[0]

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @cached_property
    def _powers(self) -> tuple[np.ndarray, np.ndarray]:
        return _powers(len(self.data) + 1)

    @cached_property
    def _sums(self) -> np.ndarray:
        n = len(self.data)
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(_VALUES[self.data] * self._powers[0][:n], out=sums[1:])
        return sums

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash of every byte range [start, end)."""
        return (self._sums[ends] - self._sums[starts]) * self._powers[1][starts]

    def gram_hashes(self, size: int) -> np.ndarray:
        """Hash of the ``size`` bytes from every position on, also across texts."""
        n = max(0, len(self.data) - size + 1)
        return (self._sums[size : size + n] - self._sums[:n]) * self._powers[1][:n]

    def runs(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of the maximal runs where ``inside`` holds, cut at text borders."""
        n = len(inside)
        if not n:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        opens, closes = inside.copy(), inside.copy()
        opens[1:] &= ~inside[:-1]
        closes[:-1] &= ~inside[1:]
        borders = self.offsets[1:-1]
        borders = borders[(borders > 0) & (borders < n)]
        opens[borders] = inside[borders]
        closes[borders - 1] = inside[borders - 1]
        return np.flatnonzero(opens), np.flatnonzero(closes) + 1

    @cached_property
    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts and ends of all words, and where each text's words begin in them."""
        starts, ends = self.runs(_IS_WORD[self.data])
        return starts, ends, np.searchsorted(starts, self.offsets)

    @cached_property
    def is_word_byte(self) -> np.ndarray:
        return _IS_WORD[self.data]

    def per_text(self, flags: np.ndarray) -> np.ndarray:
        """Sum of a per-byte array over each text."""
        sums = np.zeros(len(flags) + 1, np.int64)
        np.cumsum(flags, out=sums[1:])
        return sums[self.offsets[1:]] - sums[self.offsets[:-1]]


def owners(first: np.ndarray) -> np.ndarray:
    """For items grouped by text, with ``first`` as group borders: the text index of each item."""
    return np.repeat(np.arange(len(first) - 1), np.diff(first))
