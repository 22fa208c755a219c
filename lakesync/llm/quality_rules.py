"""Quality rules: text statistics, and a calibrated n-gram model against fixed thresholds.

Too few words, or mostly repeated phrases, fail a text at once.  The others
are kept if a logistic regression over hashed word and character n-grams,
trained on rows labelled for quality, finds them good with a fixed probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from lakesync.llm.features import SIZE, calibrated, distinct_ngrams, log_odds, probability
from lakesync.llm.tables import documents, labelled_sample, whole, with_whole
from lakesync.llm.texts import U64, Texts, mixed, pieces, repeated

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MIN_PROBABILITY = 0.5
#: Most labelled rows of each class that the fit uses.
ROWS_PER_CLASS = 1500
CURVE_SHARE = 4

SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
STARTS_CHAR = (np.arange(256) & 0xC0) != 0x80

SCHEMA = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, probability double"
)


@dataclass(frozen=True)
class Model:
    weights: np.ndarray
    offset: float
    curve: tuple[float, float]

    def score(self, texts: Texts) -> np.ndarray:
        owners, grams, counts = distinct_ngrams(texts)
        n, counts = len(texts), np.sqrt(counts)
        length = np.sqrt(np.bincount(owners, counts * counts, n))
        margins = np.bincount(owners, counts * self.weights[grams], n) / np.maximum(length, 1e-9) + self.offset
        return probability(margins, self.curve)


def logistic_regression(owners: np.ndarray, grams: np.ndarray, values: np.ndarray, y: np.ndarray, ridge: float = 1e-4, steps: int = 150) -> tuple[np.ndarray, float]:
    """Weights and offset by accelerated gradient descent on the whole sample, both classes weighing the same."""
    n, share = len(y), np.where(y == 1, 0.5 / max(y.sum(), 1), 0.5 / max((1 - y).sum(), 1))
    at = ahead = np.zeros(SIZE)
    offset = offset_ahead = 0.0
    for step in range(steps):
        p = 1 / (1 + np.exp(-np.clip(np.bincount(owners, values * ahead[grams], n) + offset_ahead, -30, 30)))
        error = (p - y) * share
        new = ahead - 2 * (np.bincount(grams, values * error[owners], SIZE) + ridge * ahead)
        new_offset = offset_ahead - 2 * error.sum()
        pull = step / (step + 3)
        ahead, offset_ahead = new + pull * (new - at), new_offset + pull * (new_offset - offset)
        at, offset = new, new_offset
    return at, offset


def fit(docs: DataFrame, labels: DataFrame, column: str = "quality", rows_per_class: int = ROWS_PER_CLASS) -> Model:
    """Learn label 1 from at most ``rows_per_class`` texts of each class.

    With no row of one class, every text gets the share of label 1.
    """

    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            owners, numbers, counts = distinct_ngrams(Texts(piece.column("text")))
            ends = pa.array(np.searchsorted(owners, np.arange(piece.num_rows + 1)).astype(np.int32))
            lists = [pa.ListArray.from_arrays(ends, pa.array(x.astype(np.int32))) for x in (numbers, counts)]
            yield pa.RecordBatch.from_arrays([piece.column("doc_id"), piece.column("y"), *lists], ["doc_id", "y", "grams", "counts"])

    sample, weights_of = labelled_sample(docs, labels, column, rows_per_class)
    found = sample.mapInArrow(grams, "doc_id long, y int, grams array<int>, counts array<int>").toArrow().sort_by("doc_id").combine_chunks()
    y = found.column("y").to_numpy().astype(int)
    fitted = np.arange(len(y)) % CURVE_SHARE != 0
    if min(np.bincount(y[fitted], minlength=2)) == 0:
        return Model(np.zeros(SIZE), 0.0, (1.0, log_odds(y, weights_of)))
    owners = np.repeat(np.arange(len(y), dtype=np.int32), pc.list_value_length(found["grams"]).to_numpy())
    numbers = pc.list_flatten(found["grams"]).to_numpy()
    values = np.sqrt(pc.list_flatten(found["counts"]).to_numpy().astype(np.float32))
    values /= np.maximum(np.sqrt(np.bincount(owners, values * values, len(y))), 1e-9).astype(np.float32)[owners]
    own = fitted[owners]
    weights, offset = logistic_regression((np.cumsum(fitted, dtype=np.int32) - 1)[owners[own]], numbers[own], values[own], y[fitted])
    margins = np.bincount(owners, values * weights[numbers], len(y)) + offset
    return Model(weights, offset, calibrated(margins[~fitted], y[~fitted], weights_of))


def repeated_lines(texts: Texts) -> np.ndarray:
    """Lines that hold a word and equal an earlier line of their text."""
    breaks = np.flatnonzero(texts.data == 10)
    starts = np.sort(np.concatenate([texts.bounds[:-1][texts.sizes > 0], breaks + 1]))
    starts = np.unique(starts[starts < len(texts.data)])
    owners = texts.owners[starts]
    stops = np.append(starts[1:], len(texts.data))
    stops -= texts.data[stops - 1] == 10 if len(stops) else 0
    solid = np.concatenate([[0], np.cumsum(~texts.spaces)])
    held = solid[stops] > solid[starts]
    keys = mixed(texts.rolling.of(starts[held], stops[held]) + owners[held].astype(U64))
    return np.bincount(owners[held][repeated(keys)[1]], minlength=len(texts))


def repeated_words(texts: Texts, window: int = 3) -> np.ndarray:
    """Words inside a run of ``window`` words that the text holds twice or more, the first run included."""
    hashes, owners = texts.word_hashes, texts.word_owners
    n = max(len(hashes) - window + 1, 0)
    inside = np.flatnonzero(owners[:n] == owners[window - 1 :]) if n else np.zeros(0, int)
    keys = owners[inside].astype(U64)
    for i in range(window):
        keys = mixed(keys * U64(3) + hashes[inside + i])
    found, covered = inside[repeated(keys)[0]], np.zeros(len(hashes), bool)
    for i in range(window):
        covered[found + i] = True
    return np.bincount(owners[covered], minlength=len(texts))


def judged(docs: DataFrame, model: Model, min_probability: float = MIN_PROBABILITY, whole_rows: bool = False) -> DataFrame:
    """Statistics and verdict of every row, with the columns of ``SCHEMA``.

    Null and empty texts have no word and fail; repeated rows each get a row.
    With ``whole_rows`` the text comes along, and all other columns of ``docs`` in ``doc``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def rules(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            texts = Texts(piece.column("text"))
            words, again = np.diff(texts.word_bounds), repeated_words(texts)
            failed = (words < MIN_WORDS) | (100 * again > MAX_REPEATED_PERCENT * words)
            good = shared.value.score(texts)
            columns = [words, texts.totals(~texts.spaces & STARTS_CHAR[texts.data]), texts.totals(SYMBOL[texts.data]), repeated_lines(texts), again]
            arrays = [pa.array(x.astype(np.int64)) for x in columns] + [pa.array(failed), pa.array(~failed & (good >= min_probability)), pa.array(good)]
            found = dict(zip((x.split()[0] for x in SCHEMA.split(", ")), [piece.column("doc_id"), *arrays], strict=True))
            yield pa.RecordBatch.from_pydict(found | ({c: piece.column(c) for c in ("text", "doc")} if whole_rows else {}))

    if whole_rows:
        return documents(docs, whole(docs)).mapInArrow(rules, with_whole(SCHEMA, docs))
    return documents(docs).mapInArrow(rules, SCHEMA)
