"""Scoring texts with a probabilistic suffix tree over words.

Tokens are words, A-Z in lower case, and one end for each text.  Each token has
a symbol: the commonest words have their own, the others share one with the
words of a similar ending.  The tree predicts a symbol from the longest kept
context of up to ``DEPTH`` symbols before it, and the word from its share among
the words of its symbol.  A context is kept if it occurs ``MIN_COUNT`` times and
what follows it diverges from what follows its own suffix, so the tree grows
with the training texts.  Distributions are smoothed with those of the suffix,
down to equal chances for all symbols.

The tree is never in one place.  All tokens whose last two symbols before them
are the same meet in one task, which grows that branch of the tree from the
training texts among them and scores them all.

Beside the tree's score stands that of single tokens with add-one smoothing.
Both use the counts of all words in the training texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakesync.llm.tables import documents, written
from lakesync.llm.texts import U64, Texts, mixed, pieces

#: Five symbols and the one after them take 48 bits, which leaves room for a text's place in its batch.
DEPTH = 5
END = 0
#: Symbols 1 to 127 are words, 128 to 255 are groups of endings.
OWN_SYMBOLS, ENDINGS, SYMBOLS = 127, 128, 256
#: Contexts seen less often aren't kept.
MIN_COUNT = 20
#: Least gain of a context over its suffix, in nats over the whole training text.
MIN_GAIN = 20.0
#: Weight of the suffix's distribution, in observations.
SMOOTHING = 20.0
#: Words with at least this share of all tokens are sent to every task: at most 1 / COMMON_SHARE of them.
COMMON_SHARE = 1e-5
#: Tokens in a group of branches, about.
GROUP_TOKENS = 1 << 21


def words(texts: Texts) -> np.ndarray:
    """A number for each word: 57 bits of its hash, then 7 bits that depend on its last two bytes alone."""
    starts, ends = texts.words
    last = texts.data[ends - 1].astype(np.int64)
    ending = (last * 37 + texts.data[np.maximum(ends - 2, starts)]) % ENDINGS
    return (texts.word_hashes >> U64(7) << U64(7) | ending.astype(U64)).view(np.int64)


def counts(rows: DataFrame, column: str, of: Callable[[pa.Array], np.ndarray], columns: str) -> DataFrame:
    """Total counts of the numbers that ``of`` finds in ``column``, added up in each batch first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [of(piece.column(column)) for piece in pieces([batch], column)]
            values = np.sort(np.concatenate([np.zeros(0, np.int64), *found]))
            first = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]])[: len(values)])
            yield pa.RecordBatch.from_arrays([pa.array(values[first]), pa.array(np.diff(np.append(first, len(values))))], ["value", "n"])

    value, n = columns.split()
    return rows.select(column).mapInArrow(count, "value long, n long").groupBy(F.col("value").alias(value)).agg(F.sum("n").alias(n))


@dataclass(frozen=True)
class Lexicon:
    """Common words in order, with the logs of their counts plus one and their symbols, and what each symbol's words share."""

    known: np.ndarray
    logs: np.ndarray
    own: np.ndarray
    shares: np.ndarray
    end_log: float

    @classmethod
    def of(cls, word_counts: DataFrame, ends: int, tokens: int) -> Lexicon:
        """From at most 1 / COMMON_SHARE words and one row for each ending."""
        common = word_counts.where(F.col("c") >= COMMON_SHARE * tokens).orderBy("word").toArrow()
        known, c = common["word"].to_numpy(), common["c"].to_numpy()
        top = np.lexsort([known, -c])[:OWN_SYMBOLS]
        own = np.zeros(len(known), np.uint8)
        own[top] = 1 + np.arange(len(top))
        shares = np.zeros(SYMBOLS)
        shares[END] = np.log10(ends + 1)
        shares[own[top]] = np.log10(c[top] + 1)
        each = word_counts.groupBy(F.col("word").bitwiseAND(F.lit(ENDINGS - 1)).alias("ending")).agg(F.sum("c"), F.count("*")).collect()
        sums = np.ones(ENDINGS)
        for ending, total, distinct in each:
            sums[ending] += total + distinct
        np.subtract.at(sums, known[top] & (ENDINGS - 1), c[top] + 1)
        shares[SYMBOLS - ENDINGS :] = np.log10(sums)
        return cls(np.append(known, np.iinfo(np.int64).max), np.append(np.log10(c + 1), 0), np.append(own, 0), shares, float(shares[END]))

    def look_up(self, found: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each word whether it is common, the log of its count plus one if so, and its symbol."""
        place = np.searchsorted(self.known[:-1], found)
        hit = self.known[place] == found
        own = np.where(hit, self.own[place], 0)
        return hit, np.where(hit, self.logs[place], 0), np.where(own > 0, own, SYMBOLS - ENDINGS + (found & (ENDINGS - 1))).astype(np.uint8)


def positions(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """The text of each token, ends included, and its context and symbol in one number.

    ``texts`` hold a symbol a byte.  The newest symbol of the context is the
    highest byte, the token's own symbol the lowest.  Before a text are ends.
    """
    owners = np.repeat(np.arange(len(texts)), texts.sizes + 1)
    at = np.arange(len(owners)) + DEPTH * (owners + 1)
    line = np.full(len(owners) + DEPTH * len(texts), END, np.uint8)
    line[np.arange(len(texts.data)) + (DEPTH + 1) * texts.owners + DEPTH] = texts.data
    codes = np.zeros(len(at), np.int64)
    for back in [*range(1, DEPTH + 1), 0]:
        codes = codes << 8 | line[at - back]
    return owners, codes


def cut(codes: np.ndarray, depth: int) -> np.ndarray:
    """Only the ``depth`` newest symbols of each context, and the token's own."""
    return codes >> 8 * (DEPTH + 1 - depth) << 8 | codes & 255


def refined(keys: np.ndarray, n: np.ndarray, chances: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The chance of each key's symbol after its context, and whether the context is frequent.

    A key occurs ``n`` times in training; ``chances`` are those after the
    suffix, and stay where the context isn't kept.  Each observation is left out
    of the counts that predict it, or any rare context would seem to diverge.
    """
    found, first, place = np.unique(keys, return_index=True, return_inverse=True)
    each, before = np.bincount(place, n, len(found)), chances[first]
    starts = np.flatnonzero(np.concatenate([[True], found[1:] >> 8 != found[:-1] >> 8]))
    sizes = np.diff(np.append(starts, len(found)))
    total = np.add.reduceat(each, starts)
    others = (np.maximum(each - 1, 0) + SMOOTHING * before) / np.repeat(np.maximum(total - 1, 0) + SMOOTHING, sizes)
    gain = np.add.reduceat(each * np.log(others / before), starts)
    kept = np.repeat((total >= MIN_COUNT) & (gain >= MIN_GAIN), sizes)
    after = (each + SMOOTHING * before) / np.repeat(total + SMOOTHING, sizes)
    return np.where(kept, after, before)[place], np.repeat(total >= MIN_COUNT, sizes)[place]


def first_chances(pair_counts: DataFrame) -> np.ndarray:
    """The chance of each symbol after each single one, from at most SYMBOLS * SYMBOLS counts."""
    rows, n = pair_counts.toArrow(), np.zeros(SYMBOLS * SYMBOLS)
    n[rows["pair"].to_numpy()] = rows["n"].to_numpy()
    alone = n.reshape(SYMBOLS, SYMBOLS).sum(0)
    return refined(np.arange(len(n)), n, np.tile((alone + SMOOTHING / SYMBOLS) / (alone.sum() + SMOOTHING), SYMBOLS))[0]


def branch_chances(codes: np.ndarray, n: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The chance of each token by the tree, from all tokens of some branches; ``n`` is 0 outside training."""
    chances, live = first[cut(codes, 1)], np.arange(len(codes))
    for depth in range(2, DEPTH + 1):
        chances[live], frequent = refined(cut(codes[live], depth), n[live], chances[live])
        live = live[frequent]  # a longer context is never more frequent
        if not len(live):
            break
    return chances


def packed(numbers: np.ndarray) -> bytes:
    """Rows of 64-bit numbers, compressed with bytes of the same place side by side."""
    return pa.compress(np.ascontiguousarray(numbers.view(np.uint8).reshape(-1, 8).T), "zstd", asbytes=True)


def unpacked(data: bytes, size: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data, 8 * size, "zstd"), np.uint8).reshape(8, size)
    return np.ascontiguousarray(planes.T).view(np.int64).ravel()


def tree_scores(lines: DataFrame) -> DataFrame:
    """``row`` and ``tree``, the log10 probability of its symbols, from ``row``, ``learnt``, ``n_tokens`` and ``symbols``."""
    spark = lines.sparkSession
    pairs = counts(lines.where("learnt"), "symbols", lambda column: cut(positions(Texts(column))[1], 1), "pair n")
    first = spark.sparkContext.broadcast(first_chances(pairs))
    groups = min(1 + (lines.agg(F.sum("n_tokens")).first()[0] or 0) // GROUP_TOKENS, SYMBOLS * SYMBOLS)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "symbols"):
            owners, codes = positions(Texts(piece.column("symbols")))
            keys = np.sort(owners << 48 | codes)
            at = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[: len(keys)])
            keys, n = keys[at], np.diff(np.append(at, len(keys)))
            owners, codes = keys >> 48, keys & (1 << 48) - 1
            n *= np.where(piece.column("learnt").to_numpy(zero_copy_only=False)[owners], 1, -1)
            group = (mixed((codes >> 32).astype(U64)) % U64(groups)).astype(np.uint16)
            order = np.argsort(group, kind="stable")
            edges = np.flatnonzero(np.concatenate([[True], group[order][1:] != group[order][:-1], [True]]))
            rows = piece.column("row").to_numpy()[owners]
            parts = [order[a:b] for a, b in zip(edges[:-1], edges[1:], strict=True)]
            columns = [[group[p[0]] for p in parts], [len(p) for p in parts], *([packed(x[p]) for p in parts] for x in (rows, codes, n))]
            kinds = [pa.int32(), pa.int32(), pa.binary(), pa.binary(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(columns, kinds, strict=True)], ["group", "size", "rows", "codes", "n"])

    def grow(dealt: pa.Table) -> pa.Table:
        sizes = dealt["size"].to_pylist()
        rows, codes, n = (np.concatenate([unpacked(x.as_py(), size) for x, size in zip(dealt[c], sizes, strict=True)]) for c in ("rows", "codes", "n"))
        logs = np.log10(branch_chances(codes, np.maximum(n, 0), first.value)) * np.abs(n)
        found, place = np.unique(rows, return_inverse=True)
        return pa.table({"row": found, "tree": np.bincount(place, logs)})

    dealt = lines.select("row", "learnt", "symbols").mapInArrow(deal, "group int, size int, rows binary, codes binary, n binary")
    return dealt.groupBy("group").applyInArrow(grow, "row long, tree double").groupBy("row").agg(F.sum("tree").alias("tree"))


def score(docs: DataFrame, learn_from: Column) -> DataFrame:
    """Scores every row; the model and the word counts come from the rows where ``learn_from`` is true.

    ``n_tokens`` counts words and one end; ``n_known`` those seen in training;
    ``train_tokens`` all training tokens.  ``base_score`` is the log10
    probability from single tokens, ``score`` that of the suffix tree.  A null
    text is an end alone.  Repeated rows each get a row.
    """
    spark = docs.sparkSession
    training = documents(docs.where(learn_from))
    word_counts = written(counts(training, "text", lambda column: words(Texts(column, lower=True)), "word c"), "word-counts")
    ends = training.count()
    distinct, in_words = word_counts.agg(F.count("*"), F.coalesce(F.sum("c"), F.lit(0))).first()
    tokens, vocabulary = in_words + ends, distinct + (ends > 0)
    lexicon = spark.sparkContext.broadcast(Lexicon.of(word_counts, ends, tokens))

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            texts = Texts(piece.column("text"), lower=True)
            found, owners, n = words(texts), texts.word_owners, len(texts)
            hit, logs, symbols = lexicon.value.look_up(found)
            rare = np.concatenate([[0], np.cumsum(np.bincount(owners[~hit], minlength=n))])
            columns = {
                "n_tokens": np.diff(texts.word_bounds) + 1,
                "known": np.bincount(owners[hit], minlength=n) + (ends > 0),
                "count_logs": np.bincount(owners, logs, n) + lexicon.value.end_log,
                "share_logs": np.bincount(owners, lexicon.value.shares[symbols], n) + lexicon.value.end_log,
            }
            lines = pa.Array.from_buffers(pa.binary(), n, [None, pa.py_buffer(texts.word_bounds.astype(np.int32)), pa.py_buffer(symbols)])
            lists = pa.ListArray.from_arrays(pa.array(rare.astype(np.int32)), pa.array(found[~hit]))
            yield pa.RecordBatch.from_arrays([*(piece.column(c) for c in kept), *map(pa.array, columns.values()), lines, lists], [*kept, *columns, "symbols", "rare"])

    kept = ["row", "doc_id", "learnt"]
    schema = "row long, doc_id long, learnt boolean, n_tokens long, known long, count_logs double, share_logs double, symbols binary, rare array<long>"
    learnt = F.coalesce(learn_from, F.lit(False)).alias("learnt")
    scored = written(documents(docs, learnt).withColumn("row", F.monotonically_increasing_id()).mapInArrow(scores, schema), "scored")
    # Common words are gone from here on, so no word has many rows.
    rare = scored.select("row", F.explode("rare").alias("word")).join(word_counts, "word")
    rare = rare.groupBy("row").agg(F.sum(F.log10(F.col("c") + 1)).alias("rare_logs"), F.count("*").alias("rare_known"))
    logs = F.col("count_logs") + F.coalesce("rare_logs", F.lit(0.0))
    return scored.join(rare, "row", "left").join(tree_scores(scored), "row").select(
        "doc_id",
        "n_tokens",
        (F.col("known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (logs - F.col("n_tokens") * float(np.log10(tokens + vocabulary + 1))).alias("base_score"),
        (logs + F.col("tree") - F.col("share_logs")).alias("score"),
    )
