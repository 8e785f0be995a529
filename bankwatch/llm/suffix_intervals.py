"""Positions with equal prefixes of a given length, from a Burrows-Wheeler transform.

The positions of a buffer are sorted by what follows them. All positions that
share a prefix are then one interval of that order. Extending a prefix backward by
one letter maps its interval to an interval of the longer prefix through the
transform. Done breadth first, the first time an interval ends at some place, the
common prefix there has exactly the length of that round; so common prefixes come out
by increasing value, and the search stops at the wanted length. Places that no
round has reached lie inside groups with at least that much in common.

One round handles all its intervals together, in numpy.
"""

from __future__ import annotations

import numpy as np


def sorted_positions(data: np.ndarray, depth: int) -> np.ndarray:
    """Positions ordered by at least the ``depth`` bytes that follow (the start follows the end)."""
    n = len(data)
    padded = np.concatenate([data, np.resize(data, 8)])
    windows = np.lib.stride_tricks.as_strided(padded, (n, 8), (1, 1))
    keys = np.ascontiguousarray(windows).view(">u8").ravel().astype(np.uint64)
    known = 8
    while True:
        order = np.argsort(keys)
        ranked = keys[order]
        rank = np.empty(n, dtype=np.int64)
        rank[order] = np.cumsum(np.concatenate([[0], (ranked[1:] != ranked[:-1]).astype(np.int64)])) + 1
        if known >= depth or rank[order[-1]] == n:
            return order
        keys = rank * (n + 1) + np.roll(rank, -known)
        known *= 2


def equal_prefix_groups(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted positions, and per place in that order whether a new group begins there."""
    n = len(data)
    order = sorted_positions(data, length)
    letters = data[order - 1]  # the transform: what stands before
    counts = np.bincount(letters, minlength=256)
    small = np.int32 if n < 1 << 31 else np.int64
    goes_to = np.empty(n, dtype=small)
    goes_to[np.argsort(letters, kind="stable")] = np.arange(n, dtype=small)
    first_letter = np.repeat(np.arange(256, dtype=np.uint8), counts)

    new_group = np.zeros(n + 1, dtype=bool)
    new_group[[0, n]] = True
    owner = np.empty(n, dtype=small)
    begin, end = np.array([0]), np.array([n])
    for _ in range(length):
        if not len(begin):
            break
        sizes = end - begin
        steps = np.ones(sizes.sum(), dtype=np.int64)
        starts = np.cumsum(sizes) - sizes
        steps[0] = begin[0]
        steps[starts[1:]] = begin[1:] - end[:-1] + 1
        reached = goes_to[np.cumsum(steps)]
        owner[reached] = np.repeat(np.arange(len(begin), dtype=small), sizes)
        reached.sort()
        # An interval ends where the places, the extended prefix or its first letter change.
        last = np.ones(len(reached), dtype=bool)
        a, b = reached[:-1], reached[1:]
        last[:-1] = (b != a + 1) | (owner[a] != owner[b]) | (first_letter[a] != first_letter[b])
        end = reached[last] + 1
        begin = reached[np.concatenate([[True], last[:-1]])]
        fresh = ~new_group[end]
        # Every interval that ends where none has before goes on to the next round.
        new_group[end[fresh]] = True
        begin, end = begin[fresh], end[fresh]
    return order, new_group[:n]
