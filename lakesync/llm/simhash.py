"""Near-duplicate documents by SimHash fingerprints and anchor points.

Fingerprints link when few bits differ.  To find all links without comparing
every pair, a covering code serves as anchors: two blocks of 23 bits are each
decoded by the Golay code, and the pair of codewords is a fingerprint's home
anchor.  A fingerprint goes to every anchor that is home to some fingerprint
within the threshold, so linked fingerprints always meet, and are compared
there.  Links join into groups by their smallest member.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakesync.llm import golay
from lakesync.llm.tables import documents, written
from lakesync.llm.texts import U64

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42
#: Shingles hashed at a time, so a very long text needs no large table of bits.
BLOCK = 1 << 16
PAIR_SCHEMA = "a long, b long"


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Each bit is the majority over the XXH64 of all shingles of the words, A-Z in lower case."""
    words = text.lower().split()
    if not words:
        return 0
    joined, digest = b" ".join(words), xxhash.xxh64_intdigest
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = max(len(words) - shingle_words + 1, 1)
    spans = list(zip(starts[:last].tolist(), ends[min(shingle_words, len(words)) - 1 :].tolist(), strict=True))
    set_bits = np.zeros(64, np.int64)
    for i in range(0, last, BLOCK):
        hashes = np.array([digest(joined[a:b], SEED) for a, b in spans[i : i + BLOCK]], "<u8")
        set_bits += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(set_bits * 2 > last, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``bits`` (the fingerprint as a signed long) of every row; null counts as empty."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = [fingerprint(t.as_buffer().to_pybytes() if t.is_valid else b"", shingle_words) for t in batch.column("text").cast(pa.large_binary())]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.array(bits, U64).view(np.int64))], ["doc_id", "bits"])

    return documents(docs).mapInArrow(hashed, "doc_id long, bits long")


class Anchors:
    """The home anchors of all fingerprints within ``max_bits`` of a given one."""

    def __init__(self, max_bits: int):
        if not 0 <= max_bits <= golay.RADIUS:
            raise ValueError(f"anchors cover thresholds of 0 to {golay.RADIUS} bits")
        self.tables = [golay.errors_by_syndrome(extra) for extra in range(max_bits + 1)]

    def near(self, bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Anchors, and the position in ``bits`` that each is for.

        A codeword ``RADIUS + e`` bits away takes ``e`` changed bits to become
        the nearest, so the two blocks together may need ``max_bits`` of them.
        """
        blocks = [(bits >> U64(shift) & U64((1 << golay.LENGTH) - 1)).astype(np.int64) for shift in (0, golay.LENGTH)]
        remainders = [golay.syndromes(b) for b in blocks]
        found, owners = [], []
        for first in range(len(self.tables)):
            for second in range(len(self.tables) - first):
                at, anchor = np.arange(len(bits)), np.zeros(len(bits), np.int64)
                for block, remainder, (patterns, begins) in zip(blocks, remainders, (self.tables[first], self.tables[second]), strict=True):
                    start, number = begins[remainder[at]], np.diff(begins)[remainder[at]]
                    pick = np.repeat(start - np.concatenate([[0], np.cumsum(number)[:-1]]), number) + np.arange(number.sum())
                    at, anchor = np.repeat(at, number), np.repeat(anchor, number)
                    anchor = anchor << golay.MESSAGE_BITS | (block[at] ^ patterns[pick]) >> golay.CHECK_BITS
                found.append(anchor)
                owners.append(at)
        return np.concatenate(found), np.concatenate(owners)


def linked(anchors: np.ndarray, bits: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs that connect, within each anchor, everything its links connect; at most one for each row."""
    order = np.lexsort([bits, anchors])
    anchors, bits = anchors[order], bits[order]
    root, left, right = np.arange(len(bits)), [], []

    def top(i: int) -> int:
        while root[i] != i:
            root[i] = i = root[root[i]]
        return i

    at, step = np.arange(len(bits)), 0
    while len(at):
        step += 1
        at = at[at < len(bits) - step]
        at = at[anchors[at] == anchors[at + step]]
        near = at[np.bitwise_count(bits[at] ^ bits[at + step]) <= max_bits]
        for i in near[root[near] != root[near + step]].tolist():
            a, b = top(i), top(i + step)
            if a != b:
                root[max(a, b)] = min(a, b)
                left.append(i)
                right.append(i + step)
    return bits[left], bits[right]


def links(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs ``a``, ``b`` of different fingerprints that connect all fingerprints within ``max_bits``."""
    tables = distinct.sparkSession.sparkContext.broadcast(Anchors(max_bits))

    def replicated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = batch.column("bits").to_numpy().view(U64)
            anchors, owners = tables.value.near(bits)
            yield pa.RecordBatch.from_arrays([pa.array(anchors.astype(np.int32)), pa.array(bits[owners].view(np.int64))], ["anchor", "bits"])

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches, pa.schema([("anchor", pa.int32()), ("bits", pa.int64())]))
        pairs = linked(rows["anchor"].to_numpy(), rows["bits"].to_numpy().view(U64), max_bits)
        yield pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in pairs], ["a", "b"])

    spread = distinct.select("bits").mapInArrow(replicated, "anchor int, bits long")
    return spread.repartition("anchor").mapInArrow(compared, PAIR_SCHEMA).distinct()


def components(pairs: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its connected group, for every node in ``pairs``.

    Alternates two steps until nothing changes: tie the larger neighbours of
    each node to its smallest one, then the smaller neighbours.  Each needs a
    grouped minimum and a join, never the neighbours of a node together.
    """
    edges, before = written(pairs.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges"), None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        larger = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        larger = larger.where("a <> b").distinct()
        low = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(low, "a").select(F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e"))
        edges = written(smaller.select("e.*").where("a <> b").distinct(), "edges")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` for every row.

    The component is the smallest ``doc_id`` that links reach, its own
    included.  Null, empty and blank texts have fingerprint zero and link like
    any other.  Rows with a null id keep a null id and still link others.
    """
    marked = written(fingerprints(docs, shingle_words), "fingerprints")
    distinct = written(marked.groupBy("bits").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    grouped = distinct.join(components(links(distinct, max_bits)).withColumnRenamed("node", "bits"), "bits", "left")
    grouped = written(grouped.select("bits", "first_id", F.coalesce("root", "bits").alias("root")), "groups")
    smallest = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    by_bits = grouped.join(smallest, "root").select("bits", "component_id")
    return marked.join(by_bits, "bits", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )
