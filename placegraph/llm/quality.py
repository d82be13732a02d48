"""Text quality scores from a kernel method on document statistics.

A text is described by a few dozen statistics: lengths, kinds of characters, repetition of
words and lines. Random Fourier features (Rahimi and Recht, 2007) turn them into a vector
whose inner products approximate a Gaussian kernel, so a linear ridge fit on it acts like
kernel regression. Each partition sums its part of the normal equations and Spark adds the
parts; only the finished system, whose size is fixed, is solved on the driver. Isotonic
calibration then turns fitted values into the share of good texts at that value.

Defined cases: null and empty texts get statistics of zero and a score like any other; rows
without a label are not learned from; without labels, or with a single class, the score is
that class's share (0.5 without any).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

FEATURES = 384
BANDWIDTH = 1.0
RIDGE = 1e-3
CALIBRATION_BINS = 2000

_BYTES = np.arange(256)
#: Kinds of bytes whose shares are statistics: capitals, small letters, digits, blanks, line feeds, marks of sentences, other marks, multi-byte characters.
_SENTENCE_MARKS = np.isin(_BYTES, np.frombuffer(b".,;:'\"?-()", np.uint8))
_CLASSES = np.stack([
    (_BYTES >= 65) & (_BYTES <= 90), (_BYTES >= 97) & (_BYTES <= 122), (_BYTES >= 48) & (_BYTES <= 57), _BYTES == 32, _BYTES == 10,
    _SENTENCE_MARKS, (_BYTES > 32) & (_BYTES < 127) & ~_SENTENCE_MARKS & ~np.isin(_BYTES, np.r_[48:58, 65:91, 97:123]), _BYTES >= 128,
]).astype(float).T
N_STATISTICS = len(_CLASSES[0]) + 12


def text_statistics(text: str) -> np.ndarray:
    """The statistics of one text."""
    raw = text.encode()
    counts = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    words, lines = text.split(), text.split("\n")
    n, distinct = max(len(words), 1), set(words)
    lengths = np.fromiter(map(len, words), float, len(words)) if words else np.zeros(1)
    pairs = len(set(zip(words, words[1:])))
    long_lines = [line for line in lines if len(line) > 20]
    return np.concatenate([counts @ _CLASSES / max(len(raw), 1), [
        np.log1p(len(raw)), np.log1p(len(words)), lengths.mean(), lengths.std(), np.log1p(lengths.max()), len(distinct) / n ** 0.8,
        pairs / n, len(set(long_lines)) / max(len(long_lines), 1), np.log1p(len(text) / len(lines)),
        (counts[46] + counts[33] + counts[63]) / n, (lengths <= 3).mean(), counts.max() / max(len(raw), 1)]])


def statistics_of(text: Column) -> Column:
    """The statistics of a text column, as an array."""
    @F.arrow_udf("array<double>")
    def measure(texts: pa.Array) -> pa.Array:
        return pa.array([text_statistics(t.as_py() or "") for t in texts], pa.list_(pa.float64()))

    return measure(text)


@dataclass
class QualityModel:
    """Random features of standardised statistics, their weights, and the calibration curve."""

    mean: np.ndarray
    spread: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray | None = None
    values: np.ndarray | None = None
    shares: np.ndarray | None = None

    def features(self, statistics: np.ndarray) -> np.ndarray:
        scaled = np.clip((statistics - self.mean) / self.spread, -6, 6)
        waves = np.cos(scaled @ self.directions + self.phases) * np.sqrt(2 / len(self.phases))
        return np.hstack([waves, np.ones((len(waves), 1))])

    def scores(self, statistics: np.ndarray) -> np.ndarray:
        return np.interp(self.features(statistics) @ self.weights, self.values, self.shares)


def isotonic(labels: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The rising curve closest to mean labels, by pooling neighbours that fall."""
    blocks: list[list[float]] = []
    for mean, count in zip(labels, counts):
        blocks.append([mean, count, 1])
        while len(blocks) > 1 and blocks[-2][0] >= blocks[-1][0]:
            m, c, k = blocks.pop()
            last = blocks[-1]
            last[0], last[1], last[2] = (last[0] * last[1] + m * c) / (last[1] + c), last[1] + c, last[2] + k
    return np.repeat([b[0] for b in blocks], [b[2] for b in blocks])


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return np.stack(batch["statistics"].to_numpy(zero_copy_only=False))


def train(labelled: DataFrame, statistics_col: str = "statistics", label_col: str = "quality", features: int = FEATURES,
          bandwidth: float = BANDWIDTH, ridge: float = RIDGE, seed: int = 5) -> QualityModel:
    """Fit the model on rows with the statistics of a text and a label of 0 or 1.

    The rows are read several times, so pass a stored table or a cheap selection from one.
    """
    rows = (labelled.where(F.col(label_col).isNotNull() & F.col(statistics_col).isNotNull())
            .select(F.col(label_col).cast("double").alias("label"), F.col(statistics_col).alias("statistics")))
    each = [F.get("statistics", F.lit(i)) for i in range(N_STATISTICS)]
    totals = rows.agg(F.array(*map(F.avg, each)), F.array(*map(F.stddev_pop, each)), F.avg("label")).first()
    rng = np.random.default_rng(seed)
    model = QualityModel(np.array(totals[0], float), np.maximum(np.array(totals[1], float), 1e-6),
                         rng.normal(size=(N_STATISTICS, features)) * bandwidth / np.sqrt(N_STATISTICS), rng.uniform(0, 2 * np.pi, features))
    if totals[2] in (None, 0.0, 1.0):
        share = 0.5 if totals[2] is None else totals[2]
        model.mean, model.spread = np.zeros(N_STATISTICS), np.ones(N_STATISTICS)
        model.weights, model.values, model.shares = np.zeros(features + 1), np.zeros(1), np.full(1, share)
        return model
    upper = np.triu_indices(features + 1)

    def equations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        square, right = np.zeros((features + 1, features + 1)), np.zeros(features + 1)
        for batch in batches:
            x = model.features(_matrix(batch))
            square += x.T @ x
            right += x.T @ batch["label"].to_numpy()
        sums = np.concatenate([square[upper], right])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(sums))), pa.array(sums)], names=["cell", "part"])

    cells = (rows.mapInArrow(equations, "cell long, part double").groupBy("cell").agg(F.sum("part").alias("total"))
             .toPandas().sort_values("cell")["total"].to_numpy())
    square = np.zeros((features + 1, features + 1))
    square[upper] = cells[:-features - 1]
    square = square + np.triu(square, 1).T
    penalty = np.eye(features + 1) * ridge * square[-1, -1] / features
    penalty[-1, -1] = 0
    model.weights = np.linalg.solve(square + penalty + np.eye(features + 1) * 1e-9, cells[-features - 1:])

    def fitted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(model.features(_matrix(batch)) @ model.weights), batch["label"]], names=["value", "label"])

    bins = (rows.mapInArrow(fitted, "value double, label double")
            .groupBy(F.round(F.least(F.greatest("value", F.lit(-0.5)), F.lit(1.5)) * (CALIBRATION_BINS // 2)).alias("bin"))
            .agg(F.avg("label").alias("label"), F.count(F.lit(1)).alias("n"), F.avg("value").alias("value")).toPandas().sort_values("value"))
    model.values, model.shares = bins["value"].to_numpy(), isotonic(bins["label"].to_numpy(), bins["n"].to_numpy())
    return model


def quality_score(model: QualityModel, statistics: Column) -> Column:
    """The calibrated score, 0 to 1, of a column of statistics."""
    @F.arrow_udf("double")
    def score(rows: pa.Array) -> pa.Array:
        return pa.array(model.scores(np.stack(rows.to_numpy(zero_copy_only=False)))) if len(rows) else pa.array([], pa.float64())

    return score(statistics)
