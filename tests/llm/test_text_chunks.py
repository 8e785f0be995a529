"""Texts are handled in chunks that bound a worker's memory. All texts are made up."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from bankwatch.llm import words
from bankwatch.llm.text_shape import shape_features


def shingles(column):
    for part in words.texts(column):
        words.shingle_sets(part, 5)


@pytest.mark.parametrize("work", [shingles, shape_features])
def test_memory_follows_the_chunk_not_the_batch(monkeypatch, work):
    monkeypatch.setattr(words, "_POWERS", {"n": 0})
    rng = np.random.default_rng(3)
    some = [" ".join(f"w{n}" for n in rng.integers(0, 5000, 400)) for _ in range(4000)]
    column = pa.array(some)
    assert column.nbytes > 8_000_000
    tracemalloc.start()
    work(column)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 50_000_000
