"""Words of many texts at once, as numpy arrays over one UTF-8 buffer.

Word hashing and shingling in a Python loop would dominate every operator that
reads whole texts, so an Arrow string column is taken as the byte buffer it
already is: a word is a start and an end in that buffer, and its 64-bit hash
comes from prefix sums of a polynomial over the bytes. A word is a run of
bytes other than space and the control characters 9 to 13.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_RNG = np.random.default_rng(20240229)
#: A random value per byte and an odd base: equal hashes mean equal strings up to chance.
BYTE_CODE = _RNG.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BASE = np.uint64(0x9E3779B97F4A7C15)
BASE_INVERSE = np.uint64(pow(int(BASE), -1, 2**64))
IS_GAP = np.zeros(256, dtype=bool)
IS_GAP[[9, 10, 11, 12, 13, 32]] = True
LOWER_ASCII = np.arange(256, dtype=np.uint8)
LOWER_ASCII[65:91] += 32
#: Bytes of text handled at once; a longer text is handled alone. The arrays over a chunk take
#: some 50 times its size, in every worker at once, and a worker keeps what it once took.
CHUNK_BYTES = 512 << 10


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit values over all their bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_POWERS = {"n": 0}


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE**i and BASE**-i for i < n, kept for the next call."""
    if _POWERS["n"] < n:
        for name, base in (("up", BASE), ("down", BASE_INVERSE)):
            p = np.full(n, base, dtype=np.uint64)
            p[0] = 1
            _POWERS[name] = np.multiply.accumulate(p)
        _POWERS["n"] = n
    return _POWERS["up"], _POWERS["down"]


class SubstringHashes:
    """64-bit hashes of any substrings of a byte buffer, from one pass over it."""

    def __init__(self, data: np.ndarray) -> None:
        up, self._down = powers(len(data) + 1)
        self._sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(BYTE_CODE[data] * up[: len(data)], out=self._sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self._sums[end] - self._sums[start]) * self._down[start])

    def windows(self, width: int) -> np.ndarray:
        """The hash of every substring of ``width`` bytes, by start."""
        n = len(self._sums) - width
        return mix((self._sums[width:] - self._sums[:n]) * self._down[:n])


@dataclass
class Texts:
    """Some texts: text ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    first: int  #: row of the first text in the column it came from
    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and text number of every word."""
        gap = IS_GAP[self.data]
        edge = np.ones(len(gap) + 1, dtype=bool)
        edge[1:-1] = gap[1:] != gap[:-1]
        edge[self.bounds] = True  # a word ends with its text
        at = np.flatnonzero(edge)
        if len(self.data) == 0:
            at = at[:0]
        start, end = at[:-1], at[1:]
        real = ~gap[start] if len(start) else np.zeros(0, dtype=bool)
        start, end = start[real], end[real]
        return start, end, np.searchsorted(self.bounds, start, side="right") - 1


def texts(column: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[Texts]:
    """Cut a string column (null: empty text) into chunks of about ``chunk_bytes``."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    whole = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(bounds, bounds[row] + chunk_bytes, side="right")) - 1)
        yield Texts(row, whole[bounds[row] : bounds[stop]], bounds[row : stop + 1] - bounds[row])
        row = stop


def shingle_sets(part: Texts, width: int) -> list[np.ndarray]:
    """Per text the sorted distinct hashes of its runs of ``width`` words.

    ASCII capitals count as small letters. A text with fewer words has one
    shingle, its whole word sequence; a text without words has none.
    """
    start, end, owner = part.words()
    hashes = SubstringHashes(LOWER_ASCII[part.data]).of(start, end)
    first = np.searchsorted(owner, np.arange(len(part) + 1))
    n = len(hashes)
    runs = np.zeros(n, dtype=np.uint64)
    for k in range(width):
        shifted = np.zeros(n, dtype=np.uint64)
        shifted[: max(n - k, 0)] = hashes[k:]
        runs = mix(runs * BASE + shifted + np.uint64(k + 1))
    out = []
    for i in range(len(part)):
        a, b = first[i], first[i + 1]
        if b - a >= width:
            out.append(np.unique(runs[a : b - width + 1]))
        elif b > a:
            short = np.full(1, b - a, dtype=np.uint64)
            for h in hashes[a:b]:
                short = mix(short * BASE + h)
            out.append(short)
        else:
            out.append(np.zeros(0, dtype=np.uint64))
    return out
