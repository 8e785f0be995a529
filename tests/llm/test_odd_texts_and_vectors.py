"""Terms in any script, quotation marks and very large vectors; texts are made up for the test."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from bankwatch.llm import quality_model, toxicity, vector_search


@pytest.mark.parametrize("text, counts", [
    ("idiot😀", [1, 0, 0, 0]),
    ("😀𠮷idiot", [0, 0, 0, 0]),  # a letter before it: another word
    ("你是 大混蛋东西 吧", [1, 0, 0, 0]),
    ("It’s clear you’re an idiot and you don’t matter", [1, 0, 0, 0]),
    ("‘you don’t know, idiot’ is what I read", [0, 0, 1, 0]),
    ("„du idiot“ stand da", [0, 0, 1, 0]),
    ('a "fine" idiot, "really"', [1, 0, 0, 0]),
    ("«encore» idiot «voilà»", [1, 0, 0, 0]),
])
def test_terms_in_their_context(text, counts):
    lexicon = toxicity.FuzzyLexicon(["idiot", "大混蛋东西", "worthless"])
    assert np.expm1(toxicity.hit_features(pa.array([text]), lexicon)).round().tolist() == [counts]


@pytest.mark.parametrize("block_rows, strip", [(2048, 512), (16, 5)])
def test_neighbours_over_many_blocks_with_very_large_vectors(spark, monkeypatch, block_rows, strip):
    for name, value in (("BLOCK_ROWS", block_rows), ("STRIP_ROWS", strip), ("BLOCKS_IN_A_ROW", 3)):
        monkeypatch.setattr(vector_search, name, value)
    x = np.random.default_rng(3).normal(size=(150, 6)).round(2)
    x[[10, 33]] *= 1e160
    x[[20, 44]] *= 1e-170
    x[71] = x[72]
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    found = vector_search.nearest(vectors.repartition(5), F.col("vec_id") % 10 == 0, 7).collect()
    with np.errstate(all="ignore"):
        for q in range(0, 150, 10):
            best = sorted((-vector_search.inner_products(x[[q]], x[[i]])[0], i) for i in range(150) if i != q)[:7]
            assert [(r.vec_id, r.score) for r in found if r.query_id == q] == [(i, pytest.approx(-s)) for s, i in best]


def test_prior_is_estimated_without_bad_labels():
    pick = np.random.default_rng(1)
    for share in (0.2, 0.6, 0.9):
        good = lambda n: pick.normal(2, 1, n)
        mixed = np.where(pick.random(6000) < share, good(6000), pick.normal(-2, 1, 6000))
        assert quality_model.class_prior(good(2000), mixed) == pytest.approx(share, abs=0.06)
