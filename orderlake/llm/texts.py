"""Hashes of words and of word windows, for many texts at once.

A word is a longest run of characters other than space, tab, line feed,
vertical tab, form feed and carriage return.  These are single bytes in UTF-8,
so words are found and hashed on the encoded bytes with numpy, without a Python
object per word.  Hashes have 64 bits and depend on the words alone: the same
words give the same hash in every task, wherever they stand.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np

SPACES = b" \t\n\x0b\x0c\r"
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[list(SPACES)] = True
#: A random 64-bit value for each byte, and the odd base of the rolling sums.
_BYTE_VALUES = np.random.default_rng(20).integers(1, 2**63, 256).astype(np.uint64)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
#: Bytes that are hashed at a time, so that the arrays stay in the cache.
_STEP = 1 << 19


@lru_cache(maxsize=4)
def _table(log2: int, base: int) -> np.ndarray:
    table = np.full(1 << log2, base, np.uint64)
    table[0] = 1
    return np.cumprod(table, dtype=np.uint64)


def _powers(n: int, base: int) -> np.ndarray:
    return _table(max(20, int(n).bit_length()), base)[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that any of them can serve as a bucket."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Words:
    """The words of some texts: hash, start and end byte in ``data`` of each word, and
    ``first``, the number of words before each text and after the last."""

    def __init__(self, texts: list[bytes]):
        self.data = b"\n".join(texts) + b"\n"
        lengths = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
        self.offsets = np.concatenate([[0], np.cumsum(lengths)])
        parts = list(_hashed(self.data))
        self.hashes, self.starts, self.ends = (np.concatenate(x) for x in zip(*parts))
        self.first = np.searchsorted(self.starts, self.offsets)

    def windows(self, size: int) -> np.ndarray:
        """The hash of the ``size`` words from each word on.

        Windows that reach into the next text are included; :meth:`within` tells them.
        """
        n = len(self.hashes) - size + 1
        if n <= 0:
            return np.empty(0, np.uint64)
        sums = np.zeros(len(self.hashes) + 1, np.uint64)
        np.cumsum(self.hashes * _powers(len(self.hashes), _BASE), out=sums[1:])
        return mix((sums[size:] - sums[:n]) * _powers(n, _INVERSE))

    def within(self, size: int) -> np.ndarray:
        """The words from which ``size`` words follow in the same text, as a mask."""
        n = max(0, len(self.hashes) - size + 1)
        change = np.zeros(n + 1, np.int64)
        full = np.diff(self.first) >= size
        np.add.at(change, self.first[:-1][full], 1)
        np.add.at(change, self.first[1:][full] - size + 1, -1)
        return np.cumsum(change[:n]) > 0


def _hashed(data: bytes) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    codes, low = np.frombuffer(data, np.uint8), 0
    while low < len(codes):
        high = min(low + _STEP, len(codes))
        space = _IS_SPACE[codes[low:high]]
        while not space[-1]:  # a step ends with white space, as the data does
            back = np.flatnonzero(space)
            if len(back):
                high = low + int(back[-1]) + 1
            else:
                high = min(high + _STEP, len(codes))
            space = _IS_SPACE[codes[low:high]]
        before = np.concatenate([[True], space[:-1]])
        starts, ends = np.flatnonzero(before & ~space), np.flatnonzero(space & ~before)
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[codes[low:high]] * _powers(high - low, _BASE), out=sums[1:])
        yield mix((sums[ends] - sums[starts]) * _powers(high - low, _INVERSE)[starts]), starts + low, ends + low
        low = high


def slices(texts: Iterable[str | None], size: int = 1 << 22) -> Iterator[tuple[int, list[bytes]]]:
    """Runs of texts in UTF-8, of about ``size`` bytes each, with the place of the first.

    A null text is taken as empty.  A text that is longer than ``size`` comes alone.
    """
    run, total, place = [], 0, 0
    for k, text in enumerate(texts):
        coded = (text or "").encode("utf-8", "surrogatepass")
        if run and total + len(coded) > size:
            yield place, run
            run, total, place = [], 0, k
        run.append(coded)
        total += len(coded)
    if run:
        yield place, run
