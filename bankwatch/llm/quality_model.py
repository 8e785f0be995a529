"""Text quality learned from trusted good texts and unlabelled web text.

Bad text is too varied to collect, so the classifier sees no labelled bad
example. It learns from texts labelled good and from unlabelled documents, in which a share
``prior`` is good as well. The risk of taking text for bad is then the risk on
unlabelled text less ``prior`` times the risk on the positives. That difference
is an estimate of something that cannot be negative; whenever a batch makes it
negative, the model has begun to learn single texts by heart, and the step is
taken back (non-negative risk). The model is a small network over the shape of
a text: classes of adjacent characters, word lengths and repetition.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bankwatch.llm.tables import read
from bankwatch.llm.text_shape import N_FEATURES, shape_features

#: Labelled texts that a classifier is fitted on, at most; chosen by a hash of the id.
FIT_ROWS = 6000
HIDDEN_UNITS = 24
GOOD_FROM = 0.3


def held_out(doc_id: Column) -> Column:
    """One document in five, chosen by its id, is never learned from."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(5)) == 0


def fitting_rows(docs: DataFrame, labels: DataFrame, label: str, rows: int = FIT_ROWS) -> DataFrame:
    """At most ``rows`` labelled texts outside the held-out part: doc_id, text, label.

    The ids are chosen first, from the narrow label table, so that only their
    texts are gathered.
    """
    usable = labels.where(~held_out(F.col("doc_id")) & F.col(label).isNotNull())
    chosen = usable.select("doc_id", label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


class PositiveUnlabelledModel:
    """Two-layer network fitted by non-negative positive-unlabelled risk."""

    def __init__(self, prior: float, seed: int = 5) -> None:
        rng = np.random.default_rng(seed)
        self.prior, self.rng = float(np.clip(prior, 0.01, 0.99)), rng
        self.mean, self.scale = np.zeros(N_FEATURES), np.ones(N_FEATURES)
        self.weights = [
            rng.normal(0, 1 / np.sqrt(N_FEATURES), (N_FEATURES, HIDDEN_UNITS)), np.zeros(HIDDEN_UNITS),
            rng.normal(0, 1 / np.sqrt(HIDDEN_UNITS), HIDDEN_UNITS), np.zeros(1),
        ]

    def _forward(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        x = np.clip((x - self.mean) / self.scale, -8, 8)
        hidden = np.tanh(x @ self.weights[0] + self.weights[1])
        return x, hidden, 1 / (1 + np.exp(-np.clip(hidden @ self.weights[2] + self.weights[3], -30, 30)))

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of good text."""
        return self._forward(x)[2]

    def _gradient(self, x: np.ndarray, slope: np.ndarray, seen: tuple) -> list[np.ndarray]:
        x, hidden, _ = seen
        back = slope[:, None] * self.weights[2] * (1 - hidden**2)
        return [x.T @ back, back.sum(0), hidden.T @ slope, slope.sum(keepdims=True)]

    def fit(self, good: np.ndarray, unlabelled: np.ndarray, epochs: int = 60, batch: int = 256, rate: float = 3e-3) -> None:
        if not len(good) or not len(unlabelled):
            return
        self.mean, self.scale = unlabelled.mean(0), unlabelled.std(0) + 1e-3
        moments = [(np.zeros_like(w), np.zeros_like(w)) for w in self.weights]
        step = 0
        for _ in range(epochs):
            order = self.rng.permutation(len(unlabelled))
            for at in range(0, len(order), batch):
                u = unlabelled[order[at : at + batch]]
                p = good[self.rng.integers(0, len(good), len(u))]
                seen_p, seen_u = self._forward(p), self._forward(u)
                s_p, s_u = seen_p[2], seen_u[2]
                # Logistic loss: log(1 + e^-z) for good, log(1 + e^z) for bad.
                as_bad = -np.log(1 - s_u + 1e-12).mean() + self.prior * np.log(1 - s_p + 1e-12).mean()
                if as_bad >= 0:
                    slope_p = self.prior * ((s_p - 1) - s_p) / len(p)
                    slope_u = s_u / len(u)
                else:
                    slope_p, slope_u = self.prior * s_p / len(p), -s_u / len(u)
                parts = zip(self._gradient(p, slope_p, seen_p), self._gradient(u, slope_u, seen_u), strict=True)
                step += 1
                for w, (m, v), (a, b) in zip(self.weights, moments, parts, strict=True):
                    g = a + b + 1e-4 * w
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)


def class_prior(good: np.ndarray, unlabelled: np.ndarray) -> float:
    """Share of good texts among unlabelled ones, from the scores of both.

    Above any score, unlabelled texts hold at least that share of what trusted ones hold. Where
    hardly any bad text is left, both are equal, so the smallest ratio bounds the prior from
    above. Each ratio gets a margin for its sampling error, which keeps thin tops from deciding;
    two standard errors come off the bound, as a prior too high would hide bad text.
    """
    good, unlabelled = np.sort(good), np.sort(unlabelled)
    above = 1 - np.arange(len(good)) / len(good)
    others = 1 - np.searchsorted(unlabelled, good) / len(unlabelled)
    margin = 1 / np.sqrt(len(good)) + 1 / np.sqrt(len(unlabelled))
    best = np.argmin((others + margin) / above)
    u, p = others[best], above[best]
    ratio = u / p
    error = np.sqrt(u * (1 - u) / len(unlabelled) + ratio**2 * p * (1 - p) / len(good)) / p
    return float(np.clip(ratio - 2 * error, 0, 1))


def fit_quality(docs: DataFrame, labels: DataFrame, rows: int = FIT_ROWS) -> PositiveUnlabelledModel:
    """Fit on at most ``rows`` texts labelled good and ``rows`` unlabelled ones.

    Unlabelled texts are documents outside the held-out part, chosen by a hash of
    their id whatever the labels say. No text labelled bad is used as such, neither for
    the classifier nor for the prior, which a first fit estimates on texts that it has not seen.
    Without labels every text scores about 0.5.
    """
    good = fitting_rows(docs, labels.where("quality = 1"), "quality", rows)
    others = docs.where("doc_id IS NOT NULL").select("doc_id", F.lit(0).alias("quality"))
    shapes = good.select("doc_id", "quality", "text").union(
        fitting_rows(docs, others, "quality", rows).select("doc_id", "quality", "text")
    )
    found = shapes.mapInArrow(_shape_batches, "doc_id long, quality int, shape array<double>").toPandas()
    found = found.sort_values(["quality", "doc_id"])
    x = np.array(found["shape"].tolist(), dtype=float).reshape(-1, N_FEATURES)
    trusted = (found["quality"] == 1).to_numpy()
    positives, unlabelled = x[trusted], x[~trusted]
    if min(len(positives), len(unlabelled)) < 2:
        return PositiveUnlabelledModel(0.5)
    first = PositiveUnlabelledModel(0.5)
    first.fit(positives[::2], unlabelled[::2])
    model = PositiveUnlabelledModel(class_prior(first.score(positives[1::2]), first.score(unlabelled[1::2])))
    model.fit(positives, unlabelled)
    return model


def _shape_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in batches:
        shape = pa.array(list(shape_features(b.column("text"))), pa.list_(pa.float64()))
        yield pa.RecordBatch.from_arrays(
            [b.column("doc_id").cast(pa.int64()), b.column("quality").cast(pa.int32()), shape], names=["doc_id", "quality", "shape"]
        )


def score_quality(docs: DataFrame, model: PositiveUnlabelledModel, column: str = "text") -> DataFrame:
    """Add ``score``, 0 to 1, to documents; null and empty texts have a score too.

    All input columns stay, save one named ``score``, which is replaced.
    """
    docs = docs.drop("score")
    schema = docs.select("*").schema.add("score", "double")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array(model.score(shape_features(batch.column(column))), pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], names=[*batch.schema.names, "score"])

    return docs.mapInArrow(run, schema)


def rate_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labels outside the held-out part."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_quality(docs, read(spark, data_dir, "labels"))
    return score_quality(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted")
    )
