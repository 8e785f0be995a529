"""Numbers that describe the shape of a text: its characters, words and repetition.

They say nothing about meaning and depend on no vocabulary, so they cost one pass
over the bytes and hold for any language.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from bankwatch.llm.words import SubstringHashes, texts

#: Byte classes: small letter, capital, digit, space, line end, each group of signs, parts of longer characters.
CLASSES = np.full(256, 8, dtype=np.int64)
CLASSES[128:] = 0
for _number, _signs in enumerate(
    ("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t", "\n\r", ".,;:'\"-()", "!?", "#*$%&|<>{}[]=_~^@/\\+")
):
    CLASSES[[ord(c) for c in _signs]] = _number
N_CLASSES = 9
N_FEATURES = N_CLASSES * N_CLASSES + 8


def shape_features(column: pa.Array) -> np.ndarray:
    """One row of ``N_FEATURES`` numbers per text (null: empty text)."""
    rows = []
    for part in texts(column):
        n = len(part)
        sizes = np.diff(part.bounds)
        text_of = np.repeat(np.arange(n), sizes)
        kinds = CLASSES[part.data]
        # Shares of all pairs of adjacent character classes.
        same = text_of[1:] == text_of[:-1]
        pairs = (text_of[:-1] * N_CLASSES**2 + kinds[:-1] * N_CLASSES + kinds[1:])[same]
        shares = np.bincount(pairs, minlength=n * N_CLASSES**2).reshape(n, -1) / np.maximum(sizes, 1)[:, None]

        start, end, owner = part.words()
        hashes = SubstringHashes(part.data).of(start, end)
        words = np.bincount(owner, minlength=n)
        many = np.maximum(words, 1)
        again = (hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1])
        stuttered = np.bincount(owner[1:][again], minlength=n) / many
        two = hashes[:-1] * np.uint64(3) + hashes[1:]
        inside = owner[1:] == owner[:-1]
        keys = two[inside] ^ (owner[1:][inside].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        _, first = np.unique(keys, return_index=True)
        new_pairs = np.bincount(owner[1:][inside][first], minlength=n) / np.maximum(words - 1, 1)
        length = np.bincount(owner, weights=end - start, minlength=n) / many
        single = np.bincount(owner[end - start == 1], minlength=n) / many
        lines = np.bincount(text_of[part.data == 10], minlength=n)
        extra = [
            stuttered, np.where(words > 1, 1 - new_pairs, 0), length / 10, single,
            np.log1p(words) / 5, np.log1p(lines) / 5, lines / many, (words == 0).astype(float),
        ]
        rows.append(np.column_stack([shares, *extra]))
    return np.concatenate(rows) if rows else np.zeros((0, N_FEATURES))
