"""Whitening of embeddings by the leading eigenvectors of their covariance.

The covariance is never formed: Spark multiplies the centred vectors with a
block of directions, and the Jacobi-Davidson method needs nothing else.  Its
search space grows by solutions of the projected correction equation, found by
MINRES for all open components together, so that each pass over the vectors
serves them all.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakesync.llm.tables import written

COMPONENTS = 16
#: Entries become whole numbers: steps of 1/64, moved up to stay positive.
STEPS, SHIFT = 64, 1_000_000
#: Residuals end at so many units of rounding error of the largest eigenvalue.
PRECISION = 200 * np.finfo(float).eps
#: The search space starts over from the best directions beyond so many times the wanted ones.
MOST_BLOCKS = 6
INNER_STEPS, OUTER_STEPS = 6, 60
#: Eigenvalues below this share of the largest are rounding error.
FLAT = 1e-12

Product = Callable[[np.ndarray], np.ndarray]


def gridded(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``vec_id`` and ``x``, the vector in whole steps.

    Vectors that are null or empty or hold a null or non-finite entry go, and
    so do those of another length than most have (the longer one, if tied).
    """
    entries = F.col(vector_col).cast("array<double>")
    sound = F.forall(entries, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf")))
    kept = vectors.select(F.col(id_col).cast("long").alias("vec_id"), entries.alias("c")).where((F.size(entries) > 0) & sound)
    common = kept.groupBy(F.size("c").alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    steps = F.transform("c", lambda c: F.floor(c * STEPS) + SHIFT)
    return kept.where(F.size("c") == (common.n if common else 0)).select("vec_id", steps.alias("x"))


def matrix(column: pa.Array) -> np.ndarray:
    """An Arrow column of lists of equal length as rows."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def less_mean(column: pa.Array, n: int, sums: np.ndarray) -> np.ndarray:
    """Vectors less the mean; whole numbers are subtracted first, so nothing cancels."""
    return (n * matrix(column) - sums) / n


@dataclass(frozen=True)
class Centred:
    """Distinct whole-number vectors about their mean, of which only products are taken."""

    fit: DataFrame
    n: int
    sums: np.ndarray

    @classmethod
    def of(cls, fit: DataFrame) -> Centred:
        n = fit.count()
        totals = fit.select(F.posexplode("x")).groupBy("pos").agg(F.sum("col").alias("total")).orderBy("pos").collect()
        return cls(fit, n, np.array([r.total for r in totals], np.int64))

    def summed(self, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """The mean over all vectors of ``part``, which maps centred rows to the sum of a matrix over them.

        Each task adds up its rows and Spark the tasks, row of the matrix by row.
        """
        n, sums = self.n, self.sums

        def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = None
            for batch in batches:
                if batch.num_rows:
                    found = part(less_mean(batch.column("x"), n, sums))
                    total = found if total is None else total + found
            if total is not None:
                places = np.arange(total.size)
                yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(total.ravel())], ["place", "value"])

        added = self.fit.select("x").mapInArrow(parts, "place long, value double").groupBy("place").agg(F.sum("value").alias("value"))
        found = added.toArrow().sort_by("place")["value"].to_numpy()
        return found / self.n

    def times(self, directions: np.ndarray) -> np.ndarray:
        """The covariance times each column of ``directions``."""
        return self.summed(lambda rows: rows.T @ (rows @ directions)).reshape(directions.shape)

    def trace(self) -> float:
        return float(self.summed(lambda rows: np.array([(rows * rows).sum()]))[0])


def minres(times: Product, right: np.ndarray, steps: int) -> np.ndarray:
    """Approximate solutions of a symmetric system for all columns of ``right`` at once, each in its own Krylov space."""
    basis, images = [], []
    norms = np.linalg.norm(right, axis=0)
    vector = right / np.maximum(norms, 1e-300)
    for _ in range(steps):
        basis.append(vector)
        images.append(times(vector))
        vector = images[-1]
        for _ in range(2):
            for b in basis:
                vector = vector - b * (b * vector).sum(0)
        size = np.linalg.norm(vector, axis=0)
        vector = np.where(size > 1e-12 * np.linalg.norm(images[-1], axis=0), vector / np.maximum(size, 1e-300), 0.0)
    spaces, mapped = np.array(basis), np.array(images)
    solutions = [spaces[:, :, i].T @ np.linalg.lstsq(mapped[:, :, i].T, right[:, i], rcond=None)[0] for i in range(right.shape[1])]
    return np.array(solutions).T


def orthonormal(new: np.ndarray, *against: np.ndarray) -> np.ndarray:
    """A basis of what ``new`` adds to the spaces given, in twice repeated projections."""
    new = new / np.maximum(np.linalg.norm(new, axis=0), 1e-300)
    for _ in range(3):
        for space in against:
            new = new - space @ (space.T @ new)
        left, size, _ = np.linalg.svd(new, full_matrices=False)
        new = left[:, size > 1e-8 * max(size.max(initial=0), 1e-8)]
    return new


def jacobi_davidson(times: Product, dimensions: int, wanted: int, precision: float = PRECISION) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues and their unit eigenvectors, by falling value.

    Each round takes the best approximations from the search space
    (Rayleigh-Ritz), locks those whose residual is down to rounding error, and
    widens the space by corrections orthogonal to the locked and the current ones.
    """
    wanted = min(wanted, dimensions)
    locked, values = np.zeros((dimensions, 0)), np.zeros(0)
    space = orthonormal(np.random.default_rng(0).standard_normal((dimensions, min(wanted + 4, dimensions))))
    image = times(space)
    for _ in range(OUTER_STEPS):
        small = space.T @ image
        ritz, turn = np.linalg.eigh((small + small.T) / 2)
        ritz, turn = ritz[::-1], turn[:, ::-1]
        open_now = wanted - len(values)
        best, mapped = space @ turn, image @ turn
        residuals = mapped[:, :open_now] - best[:, :open_now] * ritz[:open_now]
        scale = max(values.max(initial=0), ritz.max(initial=0), 1e-300)
        good = np.linalg.norm(residuals, axis=0) <= precision * scale
        # Only a leading run is locked, so that no larger value is missed.
        done = len(good) if good.all() else int(np.argmin(good))
        locked, values = np.hstack([locked, best[:, :done]]), np.append(values, ritz[:done])
        if len(values) >= wanted:
            break
        space, image, ritz, residuals = best[:, done:], mapped[:, done:], ritz[done:], residuals[:, done:]
        if space.shape[1] > MOST_BLOCKS * wanted:
            space, image = space[:, : 2 * wanted], image[:, : 2 * wanted]
        targets = ritz[: residuals.shape[1]]
        current = space[:, : len(targets)]

        def projected(block: np.ndarray, held: np.ndarray = np.hstack([locked, current]), shifts: np.ndarray = targets) -> np.ndarray:
            inside = block - held @ (held.T @ block)
            moved = times(inside) - inside * shifts
            return moved - held @ (held.T @ moved)

        corrections = minres(projected, -(residuals - locked @ (locked.T @ residuals)), INNER_STEPS)
        new = orthonormal(corrections, locked, space)
        if not new.shape[1]:
            new = orthonormal(np.random.default_rng(len(values)).standard_normal((dimensions, len(targets))), locked, space)
        if not new.shape[1]:
            # The space is whole, so its directions are as exact as rounding allows.
            rest = wanted - len(values)
            locked, values = np.hstack([locked, space[:, :rest]]), np.append(values, ritz[:rest])
            break
        space, image = np.hstack([space, new]), np.hstack([image, times(new)])
    else:
        raise ArithmeticError("the eigenvectors did not converge")
    order = np.argsort(-values, kind="stable")
    return values[order], locked[:, order]


def whitened(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Each vector on the leading components of the covariance, scaled to variance 1.

    One row for each vector that ``gridded`` keeps and each component, numbered
    from 1 by falling eigenvalue.  Every distinct vector counts once for mean
    and covariance.  ``deviation`` is exact, or null if it passes 64 bits;
    ``explained`` is the component's share of the variance, and
    ``identity_error`` how far the whitened covariance is from the identity.
    Components without variance are left out, so equal vectors give no row.
    """
    grid = written(gridded(vectors), "gridded")
    centred = Centred.of(written(grid.select("x").distinct(), "distinct-vectors"))
    trace = centred.trace() if centred.n else 0.0
    values, directions = jacobi_davidson(centred.times, len(centred.sums), components) if trace else (np.zeros(0), np.zeros((0, 0)))
    held = values > FLAT * values.max(initial=0)
    values, scaled = values[held], directions[:, held] / np.sqrt(values[held])
    count = len(values)
    if count:
        covariance = centred.summed(lambda rows: (rows @ scaled).T @ (rows @ scaled)).reshape(count, count)
        error = float(np.abs(covariance - np.eye(count)).max())

    n, sums = centred.n, centred.sums

    def projected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows or not count:
                continue
            apart = n * matrix(batch.column("x")) - sums
            fits = (apart.astype(float) ** 2).sum(1) < 2.0**63 * (1 - 1e-9)
            deviation = pa.array(np.where(fits, (apart * apart).sum(1), 0), mask=~fits)
            columns = {
                "vec_id": batch.column("vec_id").take(pa.array(np.repeat(np.arange(batch.num_rows), count))),
                "component": pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), batch.num_rows)),
                "deviation": deviation.take(pa.array(np.repeat(np.arange(batch.num_rows), count))),
                "whitened": pa.array((apart / n @ scaled).ravel()),
            }
            yield pa.RecordBatch.from_pydict(columns)

    found = grid.mapInArrow(projected, "vec_id long, component int, deviation long, whitened double")
    shares = F.array(*(F.lit(float(v / trace)) for v in values)) if count else F.array(F.lit(0.0))
    return found.select(
        "vec_id", "component", F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        shares[F.col("component") - 1].alias("explained"), F.lit(error if count else 0.0).alias("identity_error"),
    )
