"""Text classifier: a linear support vector machine over naive Bayes features.

Each n-gram that a text holds counts once, scaled by the log ratio of its
frequency in the two classes.  The machine is fitted to the hinge loss by dual
coordinate descent, and a logistic curve turns its margin into a score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakesync.llm.features import SIZE, calibrated, distinct_ngrams, log_odds, probability
from lakesync.llm.tables import documents, labelled_sample
from lakesync.llm.texts import Texts, pieces

#: Most labelled rows of each class that the fit uses.
ROWS_PER_CLASS = 1500
#: One sampled row in so many is kept from the machine, to fit the curve of the score.
CURVE_SHARE = 4


@dataclass(frozen=True)
class Model:
    ratios: np.ndarray
    weights: np.ndarray
    offset: float
    curve: tuple[float, float]

    def score(self, texts: Texts) -> np.ndarray:
        owners, grams, _ = distinct_ngrams(texts)
        n, ratios = len(texts), self.ratios[grams]
        length = np.sqrt(np.bincount(owners, ratios * ratios, n))
        margins = np.bincount(owners, ratios * self.weights[grams], n) / np.maximum(length, 1e-9) + self.offset
        return probability(margins, self.curve)


def log_count_ratios(rows: list[np.ndarray], y: np.ndarray, smoothing: float = 1.0) -> np.ndarray:
    counts = [np.full(SIZE, smoothing) for _ in range(2)]
    for grams, label in zip(rows, y, strict=True):
        counts[label][grams] += 1
    return np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())


def dual_coordinate_descent(rows: list[tuple[np.ndarray, np.ndarray]], signs: np.ndarray, cost: float = 1.0, rounds: int = 20) -> tuple[np.ndarray, float]:
    """Weights and offset that minimise half their square plus ``cost`` times the hinge loss.

    One dual variable a row, between 0 and ``cost``, is set to its best value
    in turn while the weights follow; the offset is the weight of a constant 1.
    """
    weights, offset = np.zeros(SIZE), 0.0
    dual = np.zeros(len(rows))
    squares = np.array([values @ values + 1 for _, values in rows])
    order = np.random.default_rng(0)
    for _ in range(rounds):
        most = 0.0
        for i in order.permutation(len(rows)):
            grams, values = rows[i]
            slope = signs[i] * (values @ weights[grams] + offset) - 1
            new = min(max(dual[i] - slope / squares[i], 0.0), cost)
            if step := (new - dual[i]) * signs[i]:
                weights[grams] += step * values
                offset += step
                dual[i] = new
                most = max(most, abs(step))
        if most < 1e-3:
            break
    return weights, offset


def fit(docs: DataFrame, labels: DataFrame, column: str = "quality", rows_per_class: int = ROWS_PER_CLASS) -> Model:
    """Learn label 1 against 0 from at most ``rows_per_class`` texts of each.

    With no row of one class, every text scores the share of label 1.
    """

    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            owners, numbers, _ = distinct_ngrams(Texts(piece.column("text")))
            ends = np.searchsorted(owners, np.arange(piece.num_rows + 1)).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(numbers.astype(np.int32)))
            yield pa.RecordBatch.from_arrays([piece.column("doc_id"), piece.column("y"), lists], ["doc_id", "y", "grams"])

    sample, weights_of = labelled_sample(docs, labels, column, rows_per_class)
    found = sample.mapInArrow(grams, "doc_id long, y int, grams array<int>").toArrow().sort_by("doc_id")
    y = found["y"].to_numpy().astype(int)
    rows = [row.values.to_numpy() for row in found["grams"]]
    flat = Model(np.zeros(SIZE), np.zeros(SIZE), 0.0, (1.0, log_odds(y, weights_of)))
    apart = np.arange(len(y)) % CURVE_SHARE == 0
    if min(np.bincount(y[~apart], minlength=2)) == 0:
        return flat
    ratios = log_count_ratios([r for r, out in zip(rows, apart, strict=True) if not out], y[~apart])
    scaled = [(r, v / max(np.sqrt(v @ v), 1e-9)) for r in rows for v in [ratios[r]]]
    weights, offset = dual_coordinate_descent([r for r, out in zip(scaled, apart, strict=True) if not out], np.where(y[~apart] == 1, 1, -1))
    margins = np.array([v @ weights[r] + offset for r, v in scaled])
    return Model(ratios, weights, offset, calibrated(margins[apart], y[apart], weights_of))


def classify(docs: DataFrame, model: Model, threshold: float = 0.3) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on) for every row.

    Null and empty texts have no n-gram and score what the model gives an empty
    text; repeated rows each get their row.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            score = shared.value.score(Texts(piece.column("text")))
            yield pa.RecordBatch.from_arrays([piece.column("doc_id"), pa.array(score)], ["doc_id", "score"])

    scored = documents(docs).mapInArrow(scores, "doc_id long, score double")
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
