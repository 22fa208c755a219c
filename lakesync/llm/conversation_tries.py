"""How conversations branch: one row for each distinct beginning that they share.

Distinct conversations are sorted as sequences of turn keys and cut into
shards of bounded size.  Each shard becomes a double-array trie.  Nodes below
one beginning are neighbours in that order, so all of them are in one shard,
except on the path of a shard's first and last conversation: those nodes may go
on in other shards and are merged afterwards.  However many conversations
share a beginning, they are spread over many shards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakesync.llm.double_array import ROOT, DoubleArray
from lakesync.llm.tables import written
from lakesync.operators.joins import broadcast_if_small

#: Turns of distinct conversations in a shard; a longer conversation has a shard of its own.
SHARD_TURNS = 250_000
#: Copies of a conversation are listed in slices of 2**10 ids.
SLICE_BITS = 10
#: Up to so many merged nodes are sent to every task; beyond, Spark shuffles.
MAX_BROADCAST_NODES = 500_000
WORD = r"[^\x20\x09-\x0D]+"
NOBODY = hashlib.sha256().hexdigest()

COUNTS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
#: ``path`` is set for nodes that other shards may share; ``node`` and ``parent`` name such nodes.
PARTS = (
    "path string, node string, parent string, conv_id long, parent_conv_id long, depth long, words long, ends_sha256 string, "
    + ", ".join(f"{c} long" for c in COUNTS)
)


def turn_sequences(conversations: DataFrame) -> DataFrame:
    """``conv_id`` and ``turns``: key and number of words of each turn, in order of ``turn``, null first.

    Turns with the same number are ordered by role, then text.  A null role or
    text counts as empty; rows without ``conv_id`` are left out.
    """
    text, role = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("text", "role"))
    rows = conversations.where(F.col("conv_id").isNotNull()).select(F.col("conv_id").cast("long").alias("conv_id"), "turn", role.alias("role"), text.alias("text"))
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text"))
    turn = F.struct(place.alias("place"), F.xxhash64("role", "text").alias("key"), F.regexp_count("text", F.lit(WORD)).cast("long").alias("words"))
    return rows.select("conv_id", turn.alias("turn")).groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))


def shards(batches: Iterator[pa.RecordBatch], shard_turns: int) -> Iterator[Shard]:
    """Sorted rows as shards; the rows of one conversation's copies follow each other."""
    shard = Shard()
    for batch in batches:
        for row in batch.to_pylist():
            if shard.keys and shard.keys[-1] == row["keys"]:
                shard.add_copies(row)
                continue
            if shard.turns and shard.turns + len(row["keys"]) > shard_turns:
                yield shard
                shard = Shard()
            shard.add(row)
    if shard.keys:
        yield shard


@dataclass
class Shard:
    """Distinct conversations in order, each with its number of copies, smallest id and a running hash of its ids."""

    keys: list[list[int]] = field(default_factory=list)
    words: list[list[int]] = field(default_factory=list)
    copies: list[int] = field(default_factory=list)
    smallest: list[int] = field(default_factory=list)
    ids: list = field(default_factory=list)
    turns: int = 0

    def add(self, row: dict) -> None:
        self.keys.append(row["keys"])
        self.words.append(row["words"])
        self.copies.append(row["copies"])
        self.smallest.append(row["smallest"])
        self.ids.append(hashlib.sha256(row["ids"].encode()))
        self.turns += len(row["keys"])

    def add_copies(self, row: dict) -> None:
        self.copies[-1] += row["copies"]
        self.smallest[-1] = min(self.smallest[-1], row["smallest"])
        self.ids[-1].update(b"," + row["ids"].encode())

    def nodes(self) -> Iterator[pa.RecordBatch]:
        """Rows of ``PARTS``: finished nodes, and this shard's part of those on its first and last path."""
        bounds = np.concatenate([[0], np.cumsum([len(k) for k in self.keys])]).astype(np.int64)
        flat = np.fromiter((k for keys in self.keys for k in keys), np.int64, self.turns)
        flat_words = np.fromiter((w for words in self.words for w in words), np.int64, self.turns)
        trie = DoubleArray(np.unique(flat, return_inverse=True)[1].astype(np.int64), bounds)
        copies, smallest, size = np.array(self.copies), np.array(self.smallest), len(trie.check)

        members, leaves, saved, children, words, depth = (np.zeros(size, np.int64) for _ in range(6))
        first = np.full(size, np.iinfo(np.int64).max)
        members[ROOT], first[ROOT], last = copies.sum(), smallest.min(), np.zeros(len(copies), np.int64)
        levels, ends_of_path = [np.array([ROOT])], ([ROOT], [ROOT])
        for alive, reached in trie.walk():
            np.add.at(members, reached, copies[alive])
            np.minimum.at(first, reached, smallest[alive])
            words[reached] = flat_words[trie.starts[alive] + len(levels) - 1]
            depth[reached], last[alive] = len(levels), reached
            for path, end in zip(ends_of_path, (0, len(copies) - 1), strict=True):
                if trie.lengths[end] >= len(levels):
                    path.append(int(reached[0 if end == 0 else -1]))
            levels.append(np.unique(reached))

        shared = np.zeros(size, bool)
        for path in ends_of_path:
            shared[path] = True
        for nodes in levels[:0:-1]:
            parents, own = trie.check[nodes], ~shared[nodes]
            leaves[nodes] += own & (children[nodes] == 0)
            saved[nodes] += own * (members[nodes] - 1) * words[nodes]
            for totals, values in ((children, 1), (leaves, leaves[nodes]), (saved, saved[nodes])):
                np.add.at(totals, parents, own * values)

        ends = np.full(size, None, object)
        ends[last] = [h.hexdigest() for h in self.ids]
        names = {}
        for path, end in zip(ends_of_path, (0, -1), strict=True):
            name = hashlib.blake2b(digest_size=16)
            names[ROOT] = name.hexdigest()
            for state, key in zip(path[1:], self.keys[end], strict=True):
                name.update(key.to_bytes(8, "little", signed=True))
                names[state] = name.hexdigest()

        def rows(nodes: np.ndarray, path: str | None, repeated: np.ndarray) -> pa.RecordBatch:
            """``repeated`` nodes are on the path, but counted on the other one."""
            up = trie.check[nodes]
            counts = dict(zip(COUNTS, (members, children, leaves, saved), strict=True))
            found = {
                "path": pa.array([path] * len(nodes), pa.string()),
                "node": pa.array([names.get(n) for n in nodes.tolist()] if path else [None] * len(nodes), pa.string()),
                "parent": pa.array([None if n == ROOT else names.get(p) for n, p in zip(nodes.tolist(), up.tolist(), strict=True)], pa.string()),
                "conv_id": pa.array(first[nodes], mask=repeated),
                "parent_conv_id": pa.array(first[up], mask=shared[up]),
                "depth": pa.array(depth[nodes]),
                "words": pa.array(words[nodes]),
                "ends_sha256": pa.array(ends[nodes], pa.string()),
            }
            return pa.RecordBatch.from_pydict(found | {c: pa.array(np.where(repeated, 0, v[nodes])) for c, v in counts.items()})

        closed = np.concatenate(levels)
        closed = closed[~shared[closed]]
        yield rows(closed, None, np.zeros(len(closed), bool))
        one, other = (np.array(p) for p in ends_of_path)
        yield rows(other, f"last {names[ends_of_path[1][-1]]}", np.zeros(len(other), bool))
        if len(copies) > 1:
            yield rows(one, f"first {names[ends_of_path[0][-1]]}", np.isin(one, other))


def merged(parts: DataFrame) -> DataFrame:
    """The nodes that shards share, each once, with their counts over all shards."""
    named = parts.where(F.col("path").isNotNull())
    nodes = written(
        named.groupBy("node").agg(
            F.min("path").alias("home"), F.max("parent").alias("parent"), F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"),
            F.max("words").alias("words"), F.max("ends_sha256").alias("ends_sha256"), *(F.sum(c).alias(c) for c in COUNTS),
        ),
        "shared-nodes",
    )
    shared_children = nodes.where(F.col("parent").isNotNull()).groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("shared_children"))
    nodes = nodes.join(shared_children, "node", "left").withColumn("n_children", F.col("n_children") + F.coalesce("shared_children", F.lit(0)))
    nodes = nodes.withColumns({
        "n_leaves": F.col("n_leaves") + (F.col("n_children") == 0).cast("long"),
        "saved_tokens": F.col("saved_tokens") + (F.col("n_convs") - 1) * F.col("words"),
    })
    # Each node's counts go up one path only, its home, and so reach every node above it once.
    upwards = Window.partitionBy("path").orderBy(F.col("depth").desc())
    at_home = F.col("path") == F.col("home")
    sums = {c: F.sum(F.when(at_home, F.col(c)).otherwise(0)).over(upwards) for c in ("n_leaves", "saved_tokens")}
    along = named.select("path", "node").join(nodes.select("node", "home", "depth", *sums), "node").withColumns(sums)
    totals = along.groupBy("node").agg(*(F.sum(c).alias(c) for c in sums))
    return nodes.drop(*sums).join(totals, "node")


def prefix_nodes(sequences: DataFrame, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """One row for each distinct beginning of the conversations in ``turn_sequences`` form.

    ``conv_id`` is the smallest member and names the node together with
    ``depth``; ``parent_conv_id`` is that of the node above, null for the root.
    ``n_convs`` counts the conversations that begin so, ``n_children`` and
    ``n_leaves`` the nodes right below and the childless ones in the subtree.
    ``saved_tokens`` are the words that a cache of beginnings saves there, and
    ``ends_sha256`` is the hash of the ids that end at the node.

    Conversations without turns end at the root; no conversation gives no row.
    Equality of turns is that of 64-bit hashes.  The turn keys of a single
    conversation must fit in a task, their texts needn't.
    """
    field_of = lambda name: F.transform("turns", lambda t: t[name])
    listed = sequences.select("conv_id", field_of("key").alias("keys"), field_of("words").alias("words"))
    grouped = listed.groupBy("keys", F.shiftright("conv_id", SLICE_BITS).alias("slice")).agg(
        F.first("words").alias("words"), F.count("*").alias("copies"), F.min("conv_id").alias("smallest"),
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"),
    )

    def tries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in shards(batches, shard_turns):
            yield from shard.nodes()

    ordered = written(grouped, "sequences").repartitionByRange("keys").sortWithinPartitions("keys", "slice")
    parts = written(ordered.mapInArrow(tries, PARTS), "trie-parts")
    columns = ["conv_id", "depth", "parent_conv_id", *COUNTS, "ends_sha256"]
    shared = written(merged(parts), "merged-nodes")
    above = broadcast_if_small(shared.select(F.col("node").alias("parent"), F.col("conv_id").alias("shared_parent")), MAX_BROADCAST_NODES)
    nodes = parts.where(F.col("path").isNull()).select("parent", *columns)
    nodes = nodes.unionByName(shared.withColumn("parent_conv_id", F.lit(None).cast("long")).select("parent", *columns))
    found = nodes.join(above, "parent", "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", "shared_parent"))
    return found.withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(NOBODY))).select(columns)
