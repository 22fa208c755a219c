"""Nearest vectors by collision counting over sorted projections.

Every vector is projected on random lines, and each line keeps its values in
order.  A query opens a window around its own value on every line.  The windows
widen step by step (virtual rehashing), and a vector that is in enough of them
is checked exactly.  Largest inner product becomes smallest distance by one
more component that gives all vectors the same length.

Vectors are cut into blocks by a hash of their id, and so are queries; each
task handles one block of each, whatever the number of equal vectors.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LINES = 48
BLOCK_VECTORS = 8192
BLOCK_QUERIES = 1024
#: Share of the lines on which a vector must be near the query to be checked.
ENOUGH_LINES = 0.75
#: Windows stop widening once their half width is this many times the distance of the last wanted vector.  A
#: vector at that distance is then in a window with a chance of 0.82, and in enough of 48 with one above 0.9,
#: whatever the size of the block and the number of dimensions.
REACH = 1.35
#: One vector in so many is compared with every query, to tell how wide its windows must at most become.
PILOT = 8
#: The first window has this share of that width; each further one is wider by this factor.
FIRST_WIDTH, WIDENING = 0.85, 1.1

#: Two ways to add up an inner product differ by less than this share of the lengths' product.
ROUNDING = 1e-12

FOUND = "query_id long, vec_id long, score double"


def usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``vec_id`` and ``vector`` of the rows that take part.

    Null vectors, zero vectors and those with a null or non-finite component
    don't, nor do rows without an id.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"))
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return rows.where(F.col("vec_id").isNotNull() & F.forall("vector", finite) & F.exists("vector", lambda x: x != 0))


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    return np.array(column.to_pylist(), float)


class Block:
    """The sorted projections of some vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, lines: int = LINES):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        squares = (self.vectors**2).sum(1)
        level = np.column_stack([self.vectors, np.sqrt(np.maximum(squares.max() - squares, 0))])
        self.directions = np.random.default_rng(7).standard_normal((level.shape[1], lines))
        values = (level @ self.directions).T
        order = np.argsort(values, axis=1)
        self.values = np.take_along_axis(values, order, 1)
        # The place of each vector on each line; a block has far fewer than 2**16 vectors.
        self.places = np.empty(order.shape, np.uint16)
        np.put_along_axis(self.places, order, np.arange(len(ids), dtype=np.uint16)[None], 1)
        self.length = np.sqrt(squares.max())

    def nearest(self, ids: np.ndarray, queries: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each query the ids and inner products of its ``k`` best vectors, other than itself."""
        scale = self.length / np.maximum(np.sqrt((queries**2).sum(1)), 1e-300)
        at = (queries * scale[:, None]) @ self.directions[:-1]
        pilot = np.where(self.ids[::PILOT] == ids[:, None], -np.inf, queries @ self.vectors[::PILOT].T)
        floor = np.partition(pilot, -k, 1)[:, -k] if k <= pilot.shape[1] else np.full(len(ids), -np.inf)
        # All vectors and scaled queries have one length, so an inner product is a distance.
        widths = np.where(floor > -np.inf, REACH * np.sqrt(np.maximum(2 * (self.length**2 - floor * scale), 0)), np.inf)
        return [self.search(i, q, a, w, c, k) for i, q, a, w, c in zip(ids, queries, at, widths, scale, strict=True)]

    def search(self, own: int, query: np.ndarray, at: np.ndarray, most: float, scale: float, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Widens the windows around ``at`` until no vector beyond them can be among the best; ``most`` is always enough."""
        count, lines = len(self.ids), len(self.values)
        scores, others, width = np.full(count, -np.inf), self.ids != own, FIRST_WIDTH * most
        while True:
            if width == np.inf:
                self.check(np.flatnonzero(others), query, scores)
                break
            ends = np.array([v.searchsorted((x - width, x + width)) for v, x in zip(self.values, at, strict=True)]).astype(np.uint16)
            # Places before the window wrap around to large numbers, so one comparison tells which are in it.
            inside = self.places - ends[:, :1] < ends[:, 1:] - ends[:, :1]
            hits = np.add.reduce(inside.view(np.uint8), axis=0, dtype=np.uint8)
            self.check(np.flatnonzero((hits >= ENOUGH_LINES * lines) & others & (scores == -np.inf)), query, scores)
            reached = (self.length**2 - (width / REACH) ** 2 / 2) / scale
            if k <= count and np.partition(scores, count - k)[count - k] >= reached:
                break
            # Past ``most`` the windows hold enough vectors but for chance; then all are compared.
            width = width * WIDENING if width < 2 * most else np.inf
        # The fast products above may differ in their last bits, so the best are multiplied once more, all alike.
        last = np.partition(scores, -k)[-k] if k <= count else -np.inf
        near = np.flatnonzero((scores > -np.inf) & (scores >= last - ROUNDING * self.length**2 / scale))
        exact = (self.vectors[near] * query).sum(1)
        best = np.lexsort([self.ids[near], -exact])[:k]
        return self.ids[near[best]], exact[best]

    def check(self, places: np.ndarray, query: np.ndarray, scores: np.ndarray) -> None:
        scores[places] = self.vectors[places] @ query


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of the ``k`` largest inner products of each query.

    Ties go to the smaller id.  All rows but the query's own are candidates;
    fewer than ``k`` give fewer rows.  Of rows that share an id, one vector (the
    smallest) counts.  Vectors of another length than most have take no part
    (of two lengths as common, the shorter).
    """
    one = lambda df: df.groupBy("vec_id").agg(F.min("vector").alias("vector"))
    rows, queries = one(usable(vectors, id_col, vector_col)), one(usable(vectors.where(is_query), id_col, vector_col))
    common = rows.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    length, number = common or (0, 0)
    rows, queries = (df.where(F.size("vector") == length) for df in (rows, queries.withColumnRenamed("vec_id", "query_id")))
    blocks = -(-max(number, 1) // BLOCK_VECTORS)
    groups = -(-max(queries.count(), 1) // BLOCK_QUERIES)
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    spread = lambda column, n: F.pmod(F.xxhash64(column), F.lit(n)).cast("int")
    left = rows.select("*", spread("vec_id", blocks).alias("block"), every(groups).alias("group"))
    right = queries.select("*", every(blocks).alias("block"), spread("query_id", groups).alias("group"))

    def search(data: pa.Table, asked: pa.Table) -> pa.Table:
        names = ["query_id", "vec_id", "score"]
        if not data.num_rows or not asked.num_rows:
            return pa.table([pa.array([], pa.int64()), pa.array([], pa.int64()), pa.array([], pa.float64())], names)
        ids = asked["query_id"].to_numpy()
        found = Block(data["vec_id"].to_numpy(), matrix(data["vector"])).nearest(ids, matrix(asked["vector"]), k)
        return pa.table([np.repeat(ids, [len(v) for v, _ in found]), *(np.concatenate([f[i] for f in found]) for i in (0, 1))], names)

    found = left.groupBy("block", "group").cogroup(right.groupBy("block", "group")).applyInArrow(search, FOUND)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
