"""Packing token sequences of fixed length with as little padding as possible.

How many pieces there are of each length is all that the plan depends on, and
that table has no more rows than a sequence has tokens.  Over it stands the
configuration linear program: choose how often to use each way of filling a
sequence, so that every piece is placed and the fewest sequences are used.
Multiplicative weights price the lengths, dynamic programming finds the most
valuable filling at those prices, and the fractional answer is rounded.  What
rounding leaves over goes where it fits best.
"""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakesync.llm.tables import documents, numbered, written
from lakesync.llm.vocabulary import SPLIT, Vocabulary

CAPACITY = 2048
END = 0
PRICE_ROUNDS = 24
#: Shares of all tokens, in the smallest pieces, that rounding may keep back to close gaps.
RESERVES = (0.01, 0.0)
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"

Filling = tuple[tuple[int, int], ...]  # (length, copies), longest first


def tokenizer(vocabulary: Vocabulary) -> tiktoken.Encoding:
    return tiktoken.Encoding("packing", pat_str=SPLIT, mergeable_ranks=vocabulary.ids, special_tokens=vocabulary.special)


_tokenizers: dict[int, tiktoken.Encoding] = {}


def cut(docs: DataFrame, vocabulary: Vocabulary, capacity: int = CAPACITY, end: int = END) -> DataFrame:
    """The pieces of each document's ids, with the columns ``PIECES``.

    A document is its ids and then ``end``, so a null or empty text is one
    piece of length 1.  Only one longer than ``capacity`` is cut; all its
    pieces but the first are full.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if len(shared.value.ids) not in _tokenizers:
            _tokenizers[len(shared.value.ids)] = tokenizer(shared.value)
        encode = _tokenizers[len(shared.value.ids)].encode
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                ids = np.array([*encode(text.as_py() or "", allowed_special="all"), end], "<u4")
                cuts = [0, *range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)]
                rows += [(doc_id, i, a, b - a, zlib.crc32(ids[a:b])) for i, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False))]
            if rows:
                kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], [c.split()[0] for c in PIECES.split(", ")])

    return documents(docs).mapInArrow(pieces, PIECES)


def best_fillings(lengths: np.ndarray, prices: np.ndarray, capacity: int) -> list[Filling]:
    """For each length, the most valuable filling that holds it at least once (knapsack with repetition)."""
    value, last = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    for room in range(int(lengths[0]), capacity + 1):
        fits = lengths[: np.searchsorted(lengths, room, "right")]
        worth = value[room - fits] + prices[: len(fits)]
        last[room] = best = int(worth.argmax())
        value[room] = worth[best]
    found = []
    for length in lengths.tolist():
        held, room = Counter([length]), capacity - length
        while last[room] >= 0:
            held[int(lengths[last[room]])] += 1
            room -= int(lengths[last[room]])
        found.append(tuple(sorted(held.items(), reverse=True)))
    return found


def fractional(counts: dict[int, int], capacity: int, rounds: int = PRICE_ROUNDS, rate: float = 0.5) -> dict[Filling, float]:
    """How often to use each filling, from the linear program by multiplicative weights.

    Prices start at the share of a sequence that a length takes.  In each
    round every length buys its best filling; lengths that got more than their
    pieces become cheaper, the others dearer.  The mean over the rounds is
    scaled until it covers every length.
    """
    lengths = np.array(sorted(counts))
    wanted = np.array([counts[x] for x in lengths.tolist()], float)
    at, prices = {x: i for i, x in enumerate(lengths.tolist())}, lengths / capacity
    used: dict[Filling, float] = defaultdict(float)
    covered = np.zeros(len(lengths))
    for _ in range(rounds):
        bought = np.zeros(len(lengths))
        for i, filling in enumerate(best_fillings(lengths, prices, capacity)):
            short = max(wanted[i] - bought[i], 0.0)
            times = min([short / dict(filling)[int(lengths[i])], *(wanted[at[x]] / n for x, n in filling)])
            used[filling] += times / rounds
            for x, n in filling:
                bought[at[x]] += n * times
        covered += bought / wanted / rounds
        prices = prices * np.exp(-rate * np.clip(bought / wanted - 1, -1, 1) / rounds)
    scale = 1 / max(covered.min(), 0.5)
    return {filling: times * scale for filling, times in used.items() if times > 0}


def rounded(counts: dict[int, int], fractions: dict[Filling, float], capacity: int, reserve: float) -> list[tuple[Filling, int]]:
    """Whole uses of the fillings that are exactly full, then best fit for what is left.

    The smallest pieces, up to ``reserve`` of all tokens, are kept out of the
    fillings: they close the gaps that best fit leaves.
    """
    left, kept, room = Counter(counts), Counter(), int(reserve * sum(x * n for x, n in counts.items()))
    for length in sorted(counts):
        kept[length] = min(counts[length], room // length)
        room -= kept[length] * length
    left.subtract(kept)
    size, chosen = lambda filling: sum(x * n for x, n in filling), []
    for filling, times in sorted(fractions.items(), key=lambda f: (-f[0][0][0], -f[1])):
        uses = min(int(np.ceil(times)), *(left[x] // n for x, n in filling))
        if uses and size(filling) == capacity:
            chosen.append((filling, uses))
            left.subtract({x: n * uses for x, n in filling})
    return chosen + best_fit(left + kept, capacity)


def plan(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[Filling, int]]:
    """Fillings and how many sequences use each, together placing exactly ``counts`` pieces of each length.

    The program's answer is rounded once for each of ``RESERVES``; the rounding
    with the fewest sequences stays.
    """
    counts = {x: n for x, n in counts.items() if n}
    fractions = fractional(counts, capacity) if counts else {}
    return min((rounded(counts, fractions, capacity, r) for r in RESERVES), key=lambda found: sum(n for _, n in found))


def best_fit(counts: dict[int, int], capacity: int) -> list[tuple[Filling, int]]:
    """Longest first, each piece into the fullest sequence with room; equal sequences move together."""
    open_by_room: dict[int, list[tuple[Filling, int]]] = defaultdict(list)
    for length in sorted((x for x, n in counts.items() if n > 0), reverse=True):
        todo = counts[length]
        while todo:
            room = min((r for r, held in open_by_room.items() if held and r >= length), default=0)
            if room:
                filling, number = open_by_room[room].pop()
            else:
                room, filling, number = capacity, (), max(todo // (capacity // length), 1)
            copies = min(room // length, max(todo // number, 1))
            filled = min(number, todo // copies)
            open_by_room[room - copies * length].append(((*filling, (length, copies)), filled))
            if number > filled:
                open_by_room[room].append((filling, number - filled))
            todo -= filled * copies
    return [(filling, n) for held in open_by_room.values() for filling, n in held]


@dataclass(frozen=True)
class Places:
    """Where the pieces of each length go, by their number among all of that length."""

    keys: np.ndarray
    copies: np.ndarray
    sequences: np.ndarray
    offsets: np.ndarray

    SHIFT = 48

    @classmethod
    def of(cls, fillings: list[tuple[Filling, int]]) -> Places:
        rows, placed, sequence = [], Counter(), 0
        for filling, uses in fillings:
            offset = 0
            for length, copies in filling:
                rows.append(((length << cls.SHIFT) + placed[length], copies, sequence, offset))
                placed[length] += copies * uses
                offset += length * copies
            sequence += uses
        return cls(*np.array(sorted(rows), np.int64).reshape(-1, 4).T)

    def find(self, lengths: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.searchsorted(self.keys, (lengths << self.SHIFT) + numbers, "right") - 1
        nth = (lengths << self.SHIFT) + numbers - self.keys[at]
        return self.sequences[at] + nth // self.copies[at], self.offsets[at] + nth % self.copies[at] * lengths


def pack(docs: DataFrame, vocabulary: Vocabulary, capacity: int = CAPACITY) -> DataFrame:
    """The pieces of ``cut`` with the ``sequence_id`` and ``offset`` where each one goes.

    Offsets in a sequence start at 0 and have no gap.
    """
    ready = written(cut(docs, vocabulary, capacity), "pieces")
    counts = {length: n for length, n in ready.groupBy("length").count().collect()}  # capacity rows at most
    places = docs.sparkSession.sparkContext.broadcast(Places.of(plan(counts, capacity)))

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = places.value.find(batch.column("length").to_numpy(), batch.column("number").to_numpy())
            columns = [batch.column(c.split()[0]) for c in PIECES.split(", ")]
            yield pa.RecordBatch.from_arrays([*columns, *map(pa.array, found)], [*(c.split()[0] for c in PIECES.split(", ")), "sequence_id", "offset"])

    order = ["doc_id", "piece", "start", "ids_crc32"]
    return numbered(ready, "length", order, "number").withColumn("number", F.col("number").cast("long")).mapInArrow(placed, PIECES + ", sequence_id long, offset long")
