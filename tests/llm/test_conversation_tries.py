"""Prefix tries of conversations against a plain search over all beginnings."""

import hashlib
import tempfile
import zlib
from collections import defaultdict

import numpy as np
import pytest

from lakesync.llm import conversation_tries, queries
from lakesync.llm.double_array import DoubleArray

COLUMNS = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")
SCHEMA = "conv_id long, turn long, role string, text string, key string, node int"


def plain(conversations):
    """The nodes of {conv_id: [(role, text), ...]}."""
    members, ends = defaultdict(set), defaultdict(list)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].add(c)
        ends[tuple(turns)].append(c)
    found = set()
    for path, convs in members.items():
        below = [p for p in members if p[: len(path)] == path]
        saved = sum((len(members[p]) - 1) * len(p[-1][1].split()) for p in below if p)
        leaves = sum(not any(len(q) == len(p) + 1 and q[: len(p)] == p for q in below) for p in below)
        hashed = hashlib.sha256(",".join(map(str, sorted(ends[path]))).encode()).hexdigest()
        parent = min(members[path[:-1]]) if path else None
        found.add((min(convs), len(path), parent, len(convs), sum(len(p) == len(path) + 1 for p in below), leaves, saved, hashed))
    return found


def made_up_rows():
    """Made-up chats with few different turns, so that they branch often; nulls, ties and repeated rows among them."""
    rng = np.random.default_rng(1)
    rows = []
    for c in [*range(90), 1000, 5000, 5001]:
        for t in range(rng.integers(1, 7)):
            text = [None, "", "hi", "hello there you", "  two words\n", "é 漢"][min(rng.integers(0, 9), 5)]
            rows.append((c, int(t) if rng.random() > 0.05 else None, [None, "user", "bot"][rng.integers(0, 3)], text, "x", 1))
    rows += [(c, t, "user", "the same opening line", "y", 2) for c in range(2000, 4100) for t in range(2)]
    rows += [rows[0], rows[5], (None, 1, "user", "no id", "z", 3)]
    return rows


def ordered(rows):
    chats = defaultdict(list)
    for c, turn, role, text, *_ in rows:
        if c is not None:
            chats[c].append((turn is not None, turn or 0, role or "", text or ""))
    return {c: [t[2:] for t in sorted(turns)] for c, turns in chats.items()}


@pytest.mark.parametrize("shard_turns", [1, 7, 10**6])
def test_nodes_equal_a_plain_search(spark, shard_turns):
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    nodes = conversation_tries.prefix_nodes(conversation_tries.turn_sequences(docs), shard_turns).select(*COLUMNS).collect()
    assert len(nodes) == len(set(map(tuple, nodes)))
    assert set(map(tuple, nodes)) == plain(ordered(rows))


def test_query_rebuilds_conversations_from_borrowed_openings(spark):
    rows, folder = made_up_rows(), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/conversations.parquet")
    own, rebuilt = ordered(rows), {}
    for c, turns in own.items():
        h = zlib.crc32(str(c).encode()) % 4
        rebuilt[c] = own.get(c - c % 20, [])[:h] + turns[h:]
    found = queries.conversation_prefixes(spark, folder)
    assert found.columns == list(COLUMNS) and [t for _, t in found.dtypes] == ["bigint"] * 7 + ["string"]
    assert set(map(tuple, found.collect())) == plain(rebuilt)


def test_empty_table_gives_no_node(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert conversation_tries.prefix_nodes(conversation_tries.turn_sequences(none)).count() == 0


def test_double_array_packs_random_sequences():
    rng = np.random.default_rng(2)
    rows = sorted({tuple(rng.integers(0, 400, rng.integers(0, 6)).tolist()) for _ in range(3000)})
    bounds = np.concatenate([[0], np.cumsum([len(r) for r in rows])])
    trie = DoubleArray(np.array([s for r in rows for s in r]), bounds)
    names = defaultdict(set)
    for depth, (alive, states) in enumerate(trie.walk(), 1):
        for i, state in zip(alive, states, strict=True):
            names[state].add(rows[i][:depth])
    assert all(len(paths) == 1 for paths in names.values())
    assert len(names) == len({r[:d] for r in rows for d in range(1, len(r) + 1)})
    assert len(trie.check) < 2 * len(names) + 400
