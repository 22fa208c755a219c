"""Toxicity of texts by a weighted grammar of insults and threats.

A lexicon names the words that matter: insults, violence, whom it is aimed at,
negation and reported speech.  A clause grammar then tells an insult from one
that is aimed at someone, negated or only reported, and violence from a threat.
Insult stems and the weights of the matches are learnt from labelled texts, so
insults of any language count; single words never do without their clause.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakesync.llm.tables import documents, labelled_sample
from lakesync.llm.texts import Texts, pieces
from lakesync.llm.transducers import NOTHING, Grammar, Lexicon

#: Most labelled rows of each class that the fit uses.
ROWS_PER_CLASS = 2000
#: One sampled row in so many fits the weights of the matches, the others teach the lexicon.
WEIGHT_SHARE = 3

#: Stems are between so many letters long.
SHORTEST, LONGEST = 3, 12
#: A stem must be so many times as common in toxic texts, with so much evidence (log likelihood ratio).
MIN_RATIO, MIN_EVIDENCE = 8.0, 14.0
#: A longer stem replaces a shorter one if it has this share of its occurrences.
SAME_STEM = 0.9

INSULT, VIOLENCE, TARGET, NEGATION, REPORT = range(1, 6)
# Common words of English, German, French and Spanish by what they do in a clause.
WORDS = {
    VIOLENCE: "kill hurt beat shoot stab burn hang strangle murder töten umbringen schlagen tuer frapper matar golpear",
    TARGET: "you your yours he she him her they them their these those people dich dir du ihr euch sie toi vous tu ton votre ellos ellas usted ustedes tú ti",
    NEGATION: "not no never nor neither without isn't aren't don't doesn't wasn't cannot nicht kein keine nie ne pas jamais aucun nunca ni sin",
    REPORT: "said says say called calls wrote writes quoted quotes claimed claims reported sagte schrieb nannte dit écrit appelé dijo escribió llamó",
}
INSULTS = "idiot moron stupid dumbass scum imbecile loser worthless pathetic disgusting trash idioten dummkopf abschaum connard imbécile débile estúpido imbécil basura"
#: Weight of insults that are known without any labelled text.
KNOWN_WEIGHT = 3.0

PLAIN, AIMED, DENIED, REPORTED, THREAT = range(1, 6)
#: What a match of each kind adds before any text is seen; labelled texts move it.
EXPECTED = {PLAIN: 1.5, AIMED: 3.0, DENIED: 0.5, REPORTED: 0.5, THREAT: 3.5}


def clauses(text: Column) -> Column:
    """Lower-case words of letters with single spaces between them and a full stop after each clause."""
    words = F.regexp_replace(F.lower(F.coalesce(text.cast("string"), F.lit(""))), r"[^\p{L}\p{M}'.!?;:\n]+|(?<!\p{L})'|'(?!\p{L})", " ")
    return F.regexp_replace(words, r"[.!?;:\n][.!?;:\n ]*", " . ")


def clause_grammar() -> Grammar:
    """A clause's state is what it has shown so far: a target, a negation, reported speech, violence."""
    seen = list(itertools.product((False, True), repeat=4))
    step, match = np.zeros((len(seen), REPORT + 1), int), np.zeros((len(seen), REPORT + 1), int)
    for state, (aimed, denied, reported, violent) in enumerate(seen):
        kind = REPORTED if reported else DENIED if denied else AIMED if aimed else PLAIN
        match[state, INSULT] = kind
        match[state, VIOLENCE] = (THREAT if kind == AIMED else NOTHING)
        match[state, TARGET] = (THREAT if violent and kind in (PLAIN, AIMED) else NOTHING)
        after = {
            NOTHING: (aimed, denied, reported, violent), INSULT: (aimed, denied, reported, violent), VIOLENCE: (aimed, denied, reported, True),
            TARGET: (True, denied, reported, False), NEGATION: (aimed, True, reported, violent), REPORT: (aimed, denied, True, violent),
        }
        for symbol, shown in after.items():
            step[state, symbol] = seen.index(shown)
    return Grammar(step, match)


def evidence(toxic: Column, clean: Column, share: float) -> Column:
    """Log likelihood ratio of the counts against toxic texts having their ``share`` of them."""
    total = toxic + clean
    part = lambda n, p: F.when(n > 0, n * F.log(n / (total * p))).otherwise(0.0)
    return part(toxic, share) + part(clean, 1 - share)


def learn_stems(sample: DataFrame) -> dict[str, float]:
    """Word beginnings that mark texts with ``y`` = 1, and their weights.

    An occurrence counts once for each pair of words around it, so copies of a
    text don't add to it.  Only stems that pass the test reach the driver; the
    sample bounds their number.
    """
    words = F.split(clauses(F.col("text")), " +")
    padded = sample.select("y", F.concat(F.array(F.lit("")), words, F.array(F.lit(""))).alias("w"))
    around = F.arrays_zip(*(F.slice("w", F.lit(i), F.size("w") - 2).alias(n) for i, n in ((1, "before"), (2, "word"), (3, "after"))))
    places = padded.select("y", F.explode(around).alias("p")).select("y", "p.*").where(F.length("word") >= SHORTEST).distinct()
    counts = places.groupBy("word").agg(F.count_if(F.col("y") == 1).alias("toxic"), F.count_if(F.col("y") == 0).alias("clean"))
    toxic, clean = (x or 0 for x in counts.agg(F.sum("toxic"), F.sum("clean")).first())
    if not toxic or not clean:
        return {}
    lengths = F.sequence(F.lit(SHORTEST), F.least(F.length("word"), F.lit(LONGEST)))
    stems = counts.select(F.explode(F.transform(lengths, lambda n: F.substring("word", F.lit(1), n))).alias("stem"), "toxic", "clean")
    stems = stems.groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    ratio = (F.col("toxic") / toxic) / ((F.col("clean") + 0.5) / clean)
    strong = stems.where((ratio >= MIN_RATIO) & (evidence(F.col("toxic"), F.col("clean"), toxic / (toxic + clean)) >= MIN_EVIDENCE))
    found = {r.stem: (r.toxic, float(np.log(r.ratio))) for r in strong.select("stem", "toxic", ratio.alias("ratio")).collect()}

    chosen: dict[str, float] = {}
    for stem in sorted(found, key=lambda s: (len(s), s)):
        if any(stem[:n] in chosen for n in range(SHORTEST, len(stem))):
            continue
        while longer := max((s for s in found if len(s) == len(stem) + 1 and s.startswith(stem)), key=lambda s: found[s], default=None):
            if found[longer][0] < SAME_STEM * found[stem][0]:
                break
            stem = longer
        chosen[stem] = found[stem][1]
    return chosen


@dataclass(frozen=True)
class Model:
    lexicon: Lexicon
    grammar: Grammar
    weights: np.ndarray
    offset: float

    def matches(self, texts: Texts) -> np.ndarray:
        """For each text the summed weights of its matches of each kind, dampened, and its length."""
        starts, ends = texts.words
        stops = texts.data[starts] == ord(".")
        symbols, weights = self.lexicon.read(texts.data, starts, ends)
        clause = np.cumsum(stops) + texts.word_owners
        marked = np.flatnonzero(symbols)
        firsts = np.flatnonzero(np.append(True, clause[marked][1:] != clause[marked][:-1])) if len(marked) else marked
        kinds = self.grammar.read(symbols[marked], firsts)
        owners, weights = texts.word_owners[marked], np.where(symbols[marked] == INSULT, weights[marked], KNOWN_WEIGHT)
        sums = [np.bincount(owners, weights * (kinds == k), len(texts)) for k in EXPECTED]
        return np.log1p(np.column_stack([*sums, np.diff(texts.word_bounds)]))

    def score(self, texts: Texts) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.matches(texts) @ self.weights + self.offset, -30, 30)))


def fit_weights(rows: np.ndarray, y: np.ndarray, importance: np.ndarray, pull: float = 0.3, steps: int = 100) -> tuple[np.ndarray, float]:
    """Logistic regression that starts from the expected weights and is drawn to them where labels say little."""
    expected = np.array([*EXPECTED.values(), -0.5, -2.0])
    rows, at = np.column_stack([rows, np.ones(len(rows))]), expected.copy()
    ridge = np.diag([*[pull] * (len(at) - 1), 1e-3])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(rows @ at, -30, 30)))
        slope = rows.T @ (importance * (p - y)) + ridge @ (at - expected)
        step = np.linalg.solve((rows * (importance * p * (1 - p))[:, None]).T @ rows + ridge, slope)
        at -= np.clip(step, -1, 1)
        if np.abs(step).max() < 1e-9:
            break
    return at[:-1], float(at[-1])


def fit(docs: DataFrame, labels: DataFrame, column: str = "toxic", rows_per_class: int = ROWS_PER_CLASS) -> Model:
    """Learn label 1 from at most ``rows_per_class`` texts of each class.

    Without labelled rows the known insults and expected weights decide.
    """
    sample, class_weights = labelled_sample(docs, labels, column, rows_per_class)
    sample = sample.select("doc_id", "text", "y", (F.pmod(F.xxhash64("doc_id", F.lit("weights")), F.lit(WEIGHT_SHARE)) == 0).alias("apart"))
    stems = dict.fromkeys(INSULTS.split(), KNOWN_WEIGHT) | learn_stems(sample.where(~F.col("apart")))
    entries = [(text, True, INSULT, weight) for text, weight in stems.items()]
    entries += [(word, False, symbol, KNOWN_WEIGHT) for symbol, words in WORDS.items() for word in words.split()]
    start = Model(Lexicon(entries), clause_grammar(), np.array([*EXPECTED.values(), -0.5]), -2.0)

    def matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            found = start.matches(Texts(piece.column("text")))
            yield pa.RecordBatch.from_arrays([piece.column("doc_id"), piece.column("y"), pa.array(found.tolist(), pa.list_(pa.float64()))], ["doc_id", "y", "found"])

    apart = sample.where("apart").select("doc_id", "y", clauses(F.col("text")).alias("text"))
    rows = apart.mapInArrow(matches, "doc_id long, y int, found array<double>").toArrow().sort_by("doc_id")
    if not rows.num_rows:
        return start
    y = rows["y"].to_numpy().astype(int)
    weights, offset = fit_weights(np.array(rows["found"].to_pylist()), y, class_weights[y] / class_weights.mean())
    return Model(start.lexicon, start.grammar, weights, offset)


def classify(docs: DataFrame, model: Model, threshold: float = 0.5) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on) for every row.

    Null and empty texts match nothing and score low; repeated rows each get their row.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            yield pa.RecordBatch.from_arrays([piece.column("doc_id"), pa.array(shared.value.score(Texts(piece.column("text"))))], ["doc_id", "score"])

    read = documents(docs).select("doc_id", clauses(F.col("text")).alias("text"))
    return read.mapInArrow(scores, "doc_id long, score double").withColumn("predicted", (F.col("score") >= threshold).cast("int"))
