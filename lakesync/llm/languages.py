"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1.  Three letters in a row bind to
one vector: the first is permuted twice, the second once, and all three are
multiplied.  A text is the sum of its bound vectors, a language the sum of its
texts, and a text gets the language whose vector has the highest cosine with
its own.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakesync.llm.tables import documents, whole, with_whole
from lakesync.llm.texts import U64, mixed, pieces

DIMENSIONS = 1024
UNDETERMINED = "und"
SCHEMA = "doc_id long, lang_pred string, score double"

#: Letter classes: 0 for anything but a letter, 1 to 26 for a to z, and 101 more that all other letters share.
CLASSES = 128
OTHER_LETTERS = 101
PRODUCT_ROWS = 256


def letter_classes() -> np.ndarray:
    classes = np.zeros(0x110000, np.uint8)
    for point in range(0x110000):
        if chr(point).isalpha():
            classes[point] = point - 96 if 97 <= point <= 122 else 27 + point % OTHER_LETTERS
    return classes


class Bundler:
    """Turns texts into trigram counts, and trigrams into bound vectors, which it keeps."""

    def __init__(self, dimensions: int = DIMENSIONS):
        seeds = np.arange(CLASSES * dimensions, dtype=U64).reshape(CLASSES, dimensions)
        self.letters = np.where(mixed(seeds + U64(1)) >> U64(63), 1, -1).astype(np.int8)
        self.classes = letter_classes()
        self.numbers = np.full(CLASSES**3, -1, np.int32)
        self.bound = np.zeros((0, dimensions), np.int8)

    def trigrams(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Owner and number of each run of three characters with a letter in it, case ignored."""
        lowered = [t.lower() for t in texts]
        points = np.frombuffer("".join(lowered).encode("utf-32-le", "surrogatepass"), np.uint32)
        letters = self.classes[points].astype(np.int32)
        owners = np.repeat(np.arange(len(texts), dtype=np.int32), [len(t) for t in lowered])
        # A text starts and ends between letters, as a word does.
        padded = np.zeros(len(points) + 2 * len(texts), np.int32)
        padded[np.arange(len(points)) + 2 * owners + 1] = letters
        sides = np.repeat(np.arange(len(texts), dtype=np.int32), [len(t) + 2 for t in lowered])
        codes = (padded[:-2] * CLASSES + padded[1:-1]) * CLASSES + padded[2:] if len(padded) > 2 else padded[:0]
        held = (codes > 0) & (sides[2:] == sides[:-2]) if len(codes) else np.zeros(0, bool)
        codes = codes[held]
        new = np.unique(codes[self.numbers[codes] < 0])
        if len(new):
            self.numbers[new] = len(self.bound) + np.arange(len(new))
            first, second, third = new // CLASSES**2, new // CLASSES % CLASSES, new % CLASSES
            bound = np.roll(self.letters[first], 2, 1) * np.roll(self.letters[second], 1, 1) * self.letters[third]
            self.bound = np.concatenate([self.bound, bound])
        return sides[2:][held], self.numbers[codes]

    def bundle(self, owners: np.ndarray, numbers: np.ndarray, n: int) -> np.ndarray:
        """The sum of the bound vectors of each of ``n`` owners."""
        present = np.unique(numbers)
        column = np.zeros(len(self.bound), np.int64)
        column[present] = np.arange(len(present))
        counts = np.bincount(owners * np.int64(len(present)) + column[numbers], minlength=n * len(present))
        return counts.reshape(n, len(present)).astype(np.float32) @ self.bound[present].astype(np.float32)


_bundler: list[Bundler] = []


def bundler() -> Bundler:
    """One for each Python worker, so bound vectors are made once."""
    if not _bundler:
        _bundler.append(Bundler())
    return _bundler[0]


def learn(docs: DataFrame, lang_col: str = "lang") -> dict[str, np.ndarray]:
    """The vector of each language, from all rows that name one.

    Each task sends one vector for each language and batch; Spark adds them.
    """

    def bundles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(DIMENSIONS))
        for piece in pieces(batches):
            names, groups = np.unique(piece.column("lang").to_pylist(), return_inverse=True)
            owners, numbers = bundler().trigrams(piece.column("text").fill_null("").to_pylist())
            for name, vector in zip(names, bundler().bundle(groups[owners], numbers, len(names)), strict=True):
                sums[str(name)] += vector
        if sums:
            yield pa.RecordBatch.from_pydict({"lang": list(sums), "sums": [v.tolist() for v in sums.values()]})

    named = documents(docs.where(F.col(lang_col).isNotNull()), F.col(lang_col).cast("string").alias("lang"))
    parts = named.mapInArrow(bundles, "lang string, sums array<double>")
    total = parts.select("lang", F.posexplode("sums")).groupBy("lang", "pos").agg(F.sum("col").alias("total"))
    profiles: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(DIMENSIONS))
    for lang, pos, value in total.toLocalIterator():
        profiles[lang][pos] = value
    return {lang: v / np.sqrt(v @ v) for lang, v in sorted(profiles.items()) if v.any()}


def identify(docs: DataFrame, profiles: dict[str, np.ndarray], whole_rows: bool = False) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (the cosine, never below 0) for every row.

    A null text, one without a letter, and any text if no language is known
    get ``und`` and 0.  Ties go to the language first in alphabetical order.
    With ``whole_rows`` the text comes along, and all other columns of ``docs`` in ``doc``.
    """
    names = np.array([*profiles, UNDETERMINED], dtype=object)
    shared = docs.sparkSession.sparkContext.broadcast(np.array([*profiles.values(), np.zeros(DIMENSIONS)], np.float32))

    def cosines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages = shared.value[:-1]
        for piece in (part for p in pieces(batches) for part in [p.slice(i, PRODUCT_ROWS) for i in range(0, p.num_rows, PRODUCT_ROWS)]):
            owners, numbers = bundler().trigrams(piece.column("text").fill_null("").to_pylist())
            best, score = np.full(piece.num_rows, len(languages)), np.zeros(piece.num_rows)
            if len(languages) and len(owners):
                sums = bundler().bundle(owners, numbers, piece.num_rows)
                known = np.bincount(owners, minlength=piece.num_rows) > 0
                angles = (sums @ languages.T) / np.maximum(np.sqrt(np.einsum("ij,ij->i", sums, sums)), 1e-9)[:, None]
                best, score = np.where(known, angles.argmax(1), best), np.where(known, np.clip(angles.max(1), 0, 1), 0.0)
            columns = {"doc_id": piece.column("doc_id"), "lang_pred": pa.array(names[best], pa.string()), "score": pa.array(score.astype(float))}
            yield pa.RecordBatch.from_pydict(columns | ({c: piece.column(c) for c in ("text", "doc")} if whole_rows else {}))

    if whole_rows:
        return documents(docs, whole(docs)).mapInArrow(cosines, with_whole(SCHEMA, docs))
    return documents(docs).mapInArrow(cosines, SCHEMA)
