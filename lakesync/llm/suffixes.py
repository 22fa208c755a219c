"""Long passages that occur more than once, found by sorting sampled suffixes.

A passage of ``length`` bytes counts as repeated if the same bytes start at any
other place, and every byte that a repeated passage covers is cut.

Sorting the suffix at every byte would move the corpus many times over.  So a
window of ``length`` bytes is named by the smallest fingerprint among the
strings of ``core`` bytes in it.  Neighbouring windows mostly share that name
and travel as one suffix of two tokens: the name, and a fingerprint of all its
bytes.  Suffixes are range-partitioned by their leading tokens with splitters
that Spark samples, each bucket is sorted by multikey quicksort, and neighbours
are compared, across bucket boundaries too.

* A name that stands alone has no repeated window.
* Suffixes equal in both tokens are repeated as a whole.
* Where a name has different continuations, only some of the windows may be
  repeated.  One suffix of each kind is opened into its windows, and these are
  sorted and compared in the same way.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakesync.llm.tables import written
from lakesync.llm.texts import PIECE_BYTES, U64, Rolling, Texts, pieces

LENGTH = 400
CORE = 250
SMALL_SEGMENT = 512

#: ``windows`` starts from ``at`` on, in the text whose id and content hash to ``row``.
SUFFIX = "first long, second long, row long, at long, windows int"


def multikey_quicksort(tokens: np.ndarray) -> np.ndarray:
    """The order of the rows of ``tokens``, compared token by token.

    Splits three ways around a pivot; only rows equal in a token go on to the
    next one.  Small segments are finished by numpy's sort.
    """
    order = np.arange(len(tokens))
    todo = [(0, len(tokens), 0)]
    while todo:
        start, end, depth = todo.pop()
        rows = order[start:end]
        if depth == tokens.shape[1] or end - start < 2:
            continue
        if end - start <= SMALL_SEGMENT:
            order[start:end] = rows[np.lexsort(tokens[rows, depth:].T[::-1])]
            continue
        token = tokens[rows, depth]
        pivot = np.partition(token[:: max(len(token) // 31, 1)], 15)[15]
        less, more = token < pivot, token > pivot
        a, b = start + int(less.sum()), end - int(more.sum())
        order[start:end] = np.concatenate([rows[less], rows[~(less | more)], rows[more]])
        todo += [(start, a, depth), (a, b, depth + 1), (b, end, depth)]
    return order


def smallest_in_windows(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each ``width`` neighbours, from running minima of blocks in both directions."""
    count = len(values) - width + 1
    blocks = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, values.dtype)
    blocks[: len(values)] = values
    blocks = blocks.reshape(-1, width)
    forward = np.minimum.accumulate(blocks, 1).ravel()
    backward = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    return np.minimum(backward[:count], forward[width - 1 : width - 1 + count])


def runs(flags: np.ndarray, breaks: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of each run of true flags; a run also ends before a break."""
    starts = flags.copy()
    starts[1:] &= ~flags[:-1] if breaks is None else ~flags[:-1] | breaks[1:]
    begins = np.flatnonzero(starts)
    ends = np.concatenate([begins[1:], [len(flags)]])[: len(begins)]
    sums = np.concatenate([[0], np.cumsum(flags)])
    return begins, sums[ends] - sums[begins]


def suffixes(data: np.ndarray, owners: np.ndarray, length: int, core: int) -> tuple[np.ndarray, ...]:
    """The tokens, start and number of windows of each suffix in some texts, and then those repeated right here."""
    rolling, count = Rolling(data), len(data) - length + 1
    inside = owners[:count] == owners[length - 1 :]
    names = smallest_in_windows(rolling.windows(core), length - core + 1)
    breaks = np.ones(count, bool)
    breaks[1:] = (names[1:] != names[:-1]) | (owners[1:count] != owners[: count - 1])
    starts, number = runs(inside, breaks)
    found = names[starts], rolling.of(starts, starts + number + length - 1), starts, number

    windows = rolling.windows(length)
    ranked = np.sort(windows[inside])
    twice = np.unique(ranked[1:][ranked[1:] == ranked[:-1]])
    here = np.zeros(count, bool)
    if len(twice):
        here = inside & (twice[np.minimum(np.searchsorted(twice, windows), len(twice) - 1)] == windows)
        breaks[1:] = owners[1:count] != owners[: count - 1]
    return *found, *runs(here, breaks)


def suffix_batch(first: np.ndarray, second: np.ndarray, row: np.ndarray, at: np.ndarray, windows: np.ndarray) -> pa.RecordBatch:
    longs = [np.ascontiguousarray(x).view(np.int64) for x in (first, second, row, at.astype(np.int64))]
    return pa.RecordBatch.from_arrays([*map(pa.array, longs), pa.array(windows.astype(np.int32))], ["first", "second", "row", "at", "windows"])


def sampled(docs: DataFrame, length: int, core: int) -> DataFrame:
    """The suffixes of all texts.  Windows repeated within one piece of the input come with both tokens null."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            texts, rows = Texts(piece.column("text")), piece.column("row").to_numpy()
            for begin in range(0, max(len(texts.data) - length + 1, 0), 4 * PIECE_BYTES):
                data = texts.data[begin : begin + 4 * PIECE_BYTES + length - 1]
                owners = texts.owners[begin : begin + len(data)]
                first, second, at, number, again, times = suffixes(data, owners, length, core)
                for starts, windows, tokens in ((at, number, (first, second)), (again, times, None)):
                    own = owners[starts]
                    tokens = tokens or (np.zeros(len(own), U64),) * 2
                    batch = suffix_batch(*tokens, rows[own], begin + starts - texts.bounds[own], windows)
                    here = pa.array(np.full(len(own), starts is again))
                    yield pa.RecordBatch.from_arrays([*batch.columns, here], [*batch.schema.names, "here"])

    return docs.mapInArrow(found, SUFFIX + ", here boolean")


def compared(suffix: DataFrame) -> DataFrame:
    """Adds what the sorted neighbours of each suffix tell.

    ``same``: another suffix has equal tokens.  ``mixed``: another has the same
    first token and a different second one.  ``lead``: the first of its equals
    in its bucket.
    """
    names = [c.split()[0] for c in SUFFIX.split(", ")]

    def sort_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket = pa.Table.from_batches(batches) if (batches := list(batches)) else None
        if bucket is None or not bucket.num_rows:
            return
        tokens = np.column_stack([bucket["first"].to_numpy(), bucket["second"].to_numpy()])
        order = multikey_quicksort(tokens)
        first, second = tokens[order].T
        new_name = np.concatenate([[True], first[1:] != first[:-1]])
        lead = new_name | np.concatenate([[True], second[1:] != second[:-1]])
        same = ~lead
        same[:-1] |= ~lead[1:]
        name = np.cumsum(new_name) - 1
        starts = np.flatnonzero(new_name)
        low, high = second[starts][name], second[np.append(starts[1:], len(first)) - 1][name]
        sorted_rows = bucket.take(pa.array(order)).combine_chunks()
        more = {"same": same, "lead": lead, "low": low, "high": high, "bucket": np.full(len(first), TaskContext.get().partitionId(), np.int32)}
        for column, values in more.items():
            sorted_rows = sorted_rows.append_column(column, pa.array(np.ascontiguousarray(values)))
        yield from sorted_rows.to_batches(max_chunksize=100_000)

    ranged = suffix.repartitionByRange(*names[:4])
    buckets = written(ranged.mapInArrow(sort_bucket, SUFFIX + ", same boolean, lead boolean, low long, high long, bucket int"), "suffixes")
    return join_edges(buckets)


def join_edges(buckets: DataFrame) -> DataFrame:
    """Compares the last suffixes of each bucket with the first ones of the next.

    The names at both ends of each bucket come to the driver: one row a bucket.
    """
    end = F.struct("first", "low", "high")
    ends = sorted(buckets.groupBy("bucket").agg(F.min(end).alias("head"), F.max(end).alias("tail")).collect())
    lows, highs = [], []
    for here, last in zip(ends, [None, *ends], strict=False):
        joined = last and last.tail.first == here.head.first
        start = lows[-1][1] if joined and last.head.first == last.tail.first else last.tail.low if joined else None
        lows.append((last.tail.high if joined else None, start if joined and start is not None else here.head.low))
    for here, following in zip(reversed(ends), [None, *reversed(ends)], strict=False):
        joined = following and following.head.first == here.tail.first
        stop = highs[-1][1] if joined and following.head.first == following.tail.first else following.head.high if joined else None
        highs.append((following.head.low if joined else None, stop if joined and stop is not None else here.tail.high))
    edges = [(e.bucket, e.head.first, *low, e.tail.first, *high) for e, low, high in zip(ends, lows, reversed(highs), strict=True)]
    schema = "bucket int, head long, before long, lowest long, tail long, after long, highest long"
    edged = buckets.join(F.broadcast(buckets.sparkSession.createDataFrame(edges, schema)), "bucket")
    at_head, at_tail = F.col("first") == F.col("head"), F.col("first") == F.col("tail")
    touching = (at_head & F.col("second").eqNullSafe(F.col("before"))) | (at_tail & F.col("second").eqNullSafe(F.col("after")))
    low, high = F.when(at_head, F.col("lowest")).otherwise(F.col("low")), F.when(at_tail, F.col("highest")).otherwise(F.col("high"))
    return edged.select(*(c.split()[0] for c in SUFFIX.split(", ")), (F.col("same") | touching).alias("same"), (low != high).alias("mixed"), "lead")


def packed_texts(docs: DataFrame) -> DataFrame:
    """``row`` and the compressed ``text``, which halves what a shuffle moves."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compress = zstandard.ZstdCompressor(level=1).compress
        for piece in pieces(batches):
            texts = pa.array([compress(t.as_py()) for t in piece.column("text").cast(pa.binary())], pa.binary())
            yield pa.RecordBatch.from_arrays([*(piece.column(c) for c in piece.schema.names if c != "text"), texts], [*(c for c in piece.schema.names if c != "text"), "packed"])

    kept = [f"{f.name} {f.dataType.simpleString()}" for f in docs.schema if f.name != "text"]
    return docs.mapInArrow(pack, ", ".join([*kept, "packed binary"]))


def opened(docs: DataFrame, chosen: DataFrame, length: int) -> DataFrame:
    """The single windows of the chosen suffixes, each as a suffix of its own."""
    wanted = chosen.groupBy("row").agg(F.collect_set(F.struct("at", "windows")).alias("parts"))

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            for row, packed, parts in zip(*(batch.column(c).to_pylist() for c in ("row", "packed", "parts")), strict=True):
                prints = Rolling(np.frombuffer(unpack(packed), np.uint8)).windows(length)
                starts = np.unique(np.concatenate([np.arange(p["at"], p["at"] + p["windows"]) for p in parts]))
                yield suffix_batch(prints[starts], np.zeros(len(starts), U64), np.full(len(starts), row), starts, np.ones(len(starts)))

    return packed_texts(docs).join(wanted, "row").mapInArrow(windows, SUFFIX)


def repeats(docs: DataFrame, length: int = LENGTH, core: int = CORE) -> DataFrame:
    """For each ``row`` with repeated passages, their ``starts`` as runs of ``at`` and ``windows``."""
    found = written(sampled(docs, length, core), "sampled")
    first = compared(found.where("not here").drop("here"))
    second = compared(opened(docs, first.where("mixed and lead"), length))
    parts = [p.select("row", "at", "windows") for p in (found.where("here"), first.where("same"), second.where("same"))]
    every = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return every.groupBy("row").agg(F.collect_set(F.struct("at", "windows")).alias("starts"))


def split_text(text: bytes, starts: list[dict] | None, length: int) -> tuple[bytes, int, int]:
    """What is left of the text, the number of bytes cut, and the number of runs cut."""
    if not starts:
        return text, 0, 0
    change = np.zeros(len(text) + 1, np.int64)
    np.add.at(change, [s["at"] for s in starts], 1)
    np.add.at(change, [s["at"] + s["windows"] + length - 1 for s in starts], -1)
    cut = np.cumsum(change[:-1]) > 0
    return np.frombuffer(text, np.uint8)[~cut].tobytes(), int(cut.sum()), len(runs(cut)[0])


def prepared(docs: DataFrame) -> DataFrame:
    """All columns of ``docs`` in one, beside the text as read and the key of the row."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select(F.xxhash64("doc_id", text).alias("row"), text.alias("text"), F.struct(*(c for c in docs.columns if c != "text")).alias("rest"))


def cut_texts(docs: DataFrame, length: int, core: int, result, schema: str) -> DataFrame:
    """Applies ``result`` to what ``split_text`` gives for every row; ``rest`` stays beside it."""
    rows = prepared(docs)
    joined = packed_texts(rows).join(repeats(rows.select("row", "text"), length, core), "row", "left")
    names = [c.split()[0] for c in schema.split(", ")]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            found = [result(*split_text(unpack(p), s, length)) for p, s in zip(batch.column("packed").to_pylist(), batch.column("starts").to_pylist(), strict=True)]
            columns = [pa.array(c) for c in zip(*found, strict=True)] if found else []
            if columns:
                yield pa.RecordBatch.from_arrays([batch.column("rest"), *columns], ["rest", *names])

    rest = rows.schema["rest"].dataType.simpleString()
    return joined.mapInArrow(cut, f"rest {rest}, {schema}")


def digests(docs: DataFrame, length: int = LENGTH, core: int = CORE) -> DataFrame:
    """``doc_id``, the bytes of each text, how many go in how many runs, and the SHA-256 of the rest.

    Null counts as empty; repeated rows repeat each other.
    """
    result = lambda kept, cut, spans: (len(kept) + cut, cut, spans, hashlib.sha256(kept).hexdigest())
    schema = "n_bytes long, n_removed long, n_spans long, kept_sha256 string"
    return cut_texts(docs.select("doc_id", "text"), length, core, result, schema).select("rest.doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")


def without_repeats(docs: DataFrame, length: int = LENGTH, core: int = CORE) -> DataFrame:
    """``docs`` without the repeated passages; rows of which nothing is left go.

    A character that a cut splits goes too.  ``n_chars``, if there, is counted anew.
    """
    kept = cut_texts(docs, length, core, lambda kept, cut, spans: (kept.decode("utf-8", "ignore"), cut), "left_text string, cut long")
    text = F.col("left_text")
    fresh = {"text": text, "n_chars": F.length(text).cast("long")}
    columns = [fresh[c].alias(c) if c in fresh else F.col("rest").getField(c).alias(c) for c in docs.columns]
    return kept.where("cut = 0 or trim(left_text) <> ''").select(columns)
