"""64-bit hashes of words and n-grams over concatenated texts, in numpy."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

U64 = np.uint64
_STEP = 0x9E3779B97F4A7C15
STEP = U64(_STEP)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scramble, so that sums and comparisons of hashes behave as of random numbers."""
    x = x ^ (x >> U64(32))
    x *= U64(0xD6E8FEB86659FD93)
    x ^= x >> U64(32)
    return x


def _powers(base: int, count: int) -> np.ndarray:
    out = np.ones(1, U64)
    while len(out) < count:
        out = np.concatenate((out, out * U64(pow(base, len(out), 1 << 64))))
    return out


class _PowerTable:
    """Powers of the word-hash base and of its inverse, grown to the longest chunk seen."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, U64)

    def upto(self, count: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < count:
            self.up, self.down = _powers(_STEP, count), _powers(pow(_STEP, -1, 1 << 64), count)
        return self.up, self.down


_table = _PowerTable()
BYTE_CODES = mix(np.arange(1, 257, dtype=U64) * STEP)
_fold = np.arange(256)
_fold[ord("A") : ord("Z") + 1] += 32
FOLDED_BYTE_CODES = BYTE_CODES[_fold]


def byte_set(*spans: tuple[int, int]) -> np.ndarray:
    """A lookup table that is true for the bytes in the given inclusive spans."""
    table = np.zeros(256, bool)
    for low, high in spans:
        table[low : high + 1] = True
    return table


#: Bytes between words: space and the control white space.
WHITE_SPACE = byte_set((0x20, 0x20), (0x09, 0x0D))
#: Bytes between words when only letters, digits and non-ASCII text count.
NOT_ALPHANUMERIC = byte_set((0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F))


class Words(NamedTuple):
    """Words of concatenated texts: byte ranges, hashes, and each text's first word."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray


def split_words(data: np.ndarray, offsets: np.ndarray, between: np.ndarray, fold_case: bool = False) -> Words:
    """Split texts into words at the bytes of ``between``; no word crosses a text's end."""
    inside = ~between[data]
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    filled = offsets[:-1][offsets[1:] > offsets[:-1]]
    starts[filled] = inside[filled]
    last = offsets[1:][offsets[1:] > offsets[:-1]] - 1
    ends[last] = inside[last]
    first, end = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    up, down = _table.upto(len(data) + 1)
    sums = np.zeros(len(data) + 1, U64)
    np.cumsum((FOLDED_BYTE_CODES if fold_case else BYTE_CODES)[data] * up[: len(data)], out=sums[1:])
    hashes = mix((sums[end] - sums[first]) * down[first] + (end - first).astype(U64))
    return Words(first, end, hashes, np.searchsorted(first, offsets))


class Grams:
    """Hashes of n-grams of a token sequence for any n, from doubled spans."""

    def __init__(self, tokens: np.ndarray) -> None:
        self.levels = [tokens]

    def _level(self, power: int) -> np.ndarray:
        while len(self.levels) <= power:
            last, half = self.levels[-1], 1 << (len(self.levels) - 1)
            self.levels.append(mix(last[:-half] * STEP + last[half:]) if len(last) > half else last[:0])
        return self.levels[power]

    def at(self, n: int, where: np.ndarray | None = None) -> np.ndarray:
        """Hashes of the n tokens from each position (all positions if ``where`` is None)."""
        out, done = None, 0
        count = max(0, len(self.levels[0]) - n + 1)
        for power in reversed(range(n.bit_length())):
            if n >> power & 1:
                level = self._level(power)
                part = level[done : done + count] if where is None else level[where + done]
                out = part if out is None else mix(out * STEP + part)
                done += 1 << power
        return out
