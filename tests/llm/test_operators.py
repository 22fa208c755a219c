"""The text operators against plain versions, on small rows with odd ones among them."""

import collections
import hashlib
import os
import re
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lakesync.llm import bpe, languages, nb_svm, neighbours, packing, quality_rules, shards, simhash, suffix_tree, suffixes
from lakesync.llm.queries import VOCABULARY_FILE, vocabulary

# Made-up texts for the tests.
EN = "the quick brown fox jumps over the lazy dog and then runs through the quiet forest with other animals of the night "
DE = "der schnelle braune fuchs springt über den faulen hund und läuft dann durch den stillen wald mit anderen tieren der nacht "
RNG = np.random.default_rng(3)


def story(words, n):
    return " ".join(RNG.permutation(words.split() * (n // 20 + 1))[:n])


PASSAGE = " ".join(f"w{i}" for i in RNG.integers(0, 10**6, 90))
TEXTS = [None, "", " \n\t ", "a", "a", "é漢🙂 <|endoftext|> x", "don't  stop\n\nnow", "x" * 3000, "be " * 400, EN * 3000]
TEXTS += [story(EN, 60 + i) for i in range(12)] + [story(DE, 60 + i) for i in range(12)]
TEXTS += [story(EN, 30) + " " + PASSAGE + " " + story(EN, 30) for _ in range(4)] + [story(DE, 80)] * 3


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "de" if t and "der" in t.split() else "en" if t else None, i, "x") for i, t in enumerate(TEXTS)]
    # Further columns use names that the operators use inside.
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, row long, rest string").repartition(3).cache()


@pytest.fixture(scope="module")
def empty(docs):
    return docs.where("false")


def by_id(df):
    return {r.doc_id: r for r in df.collect()}


def plain(text):
    return (text or "").encode()


def test_bpe_matches_the_library_and_decodes_to_the_text(docs, empty):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))
    for i, row in by_id(bpe.encode(docs, vocabulary())).items():
        assert np.frombuffer(row.ids, "<u4").tolist() == library.encode(TEXTS[i] or "", add_special_tokens=False).ids
        assert row.decoded == (TEXTS[i] or "")
    assert bpe.digests(empty, vocabulary()).count() == 0


def test_packing_places_every_token_once_without_gaps(docs, empty):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))
    rows = packing.pack(docs, vocabulary(), capacity=256).collect()
    sequences, pieces = collections.defaultdict(list), collections.defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
        pieces[r.doc_id].append(r)
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 256
    for i, text in enumerate(TEXTS):
        ids, at = [*library.encode(text or "", add_special_tokens=False).ids, 0], 0
        for number, p in enumerate(sorted(pieces[i], key=lambda p: p.piece)):
            assert (p.piece, p.start) == (number, at) and (number == 0 or p.length == 256)
            assert p.ids_crc32 == zlib.crc32(np.array(ids[at : at + p.length], "<u4").tobytes())
            at += p.length
        assert at == len(ids)
    assert len(sequences) <= -(-sum(r.length for r in rows) // 256) + 1
    assert packing.pack(empty, vocabulary()).count() == 0


@pytest.mark.parametrize("seed", range(6))
def test_plans_place_exactly_the_given_lengths(seed):
    rng = np.random.default_rng(seed)
    counts = {int(x): int(n) for x, n in zip(rng.integers(1, 101, 30), rng.integers(1, 5000, 30), strict=True)}
    placed = collections.Counter()
    for filling, uses in packing.plan(counts, 100):
        assert sum(x * n for x, n in filling) <= 100 and uses > 0
        placed.update({x: n * uses for x, n in filling})
    assert placed == counts


def test_repeated_passages_match_a_search_of_every_window(docs, empty):
    length, seen = 60, collections.Counter()
    for t in TEXTS:
        seen.update(plain(t)[i : i + length] for i in range(len(plain(t)) - length + 1))
    found = by_id(suffixes.digests(docs, length, core=40))
    for i, t in enumerate(TEXTS):
        covered = np.zeros(len(plain(t)), bool)
        for at in range(len(plain(t)) - length + 1):
            if seen[plain(t)[at : at + length]] > 1:
                covered[at : at + length] = True
        kept = np.frombuffer(plain(t), np.uint8)[~covered].tobytes()
        spans = int((np.diff(np.concatenate([[0], covered.astype(int)])) == 1).sum())
        assert (found[i].n_removed, found[i].n_spans, found[i].kept_sha256) == (covered.sum(), spans, hashlib.sha256(kept).hexdigest()), i
    assert suffixes.digests(empty).count() == 0
    left = suffixes.without_repeats(docs)
    assert left.columns == docs.columns and PASSAGE[:300] not in {r.text for r in left.collect()}


def test_multikey_quicksort_orders_like_a_plain_sort():
    tokens = RNG.integers(0, 40, (5000, 3))
    assert (tokens[suffixes.multikey_quicksort(tokens)] == np.array(sorted(tokens.tolist()))).all()


def test_simhash_groups_match_all_pairs(docs, empty):
    def fingerprint(text):
        words = plain(text).lower().split()
        shingles = [b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = [fingerprint(t) for t in TEXTS]
    group = list(range(len(prints)))
    for _ in prints:
        group = [min(group[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 2) for p in prints]
    found = by_id(simhash.near_duplicates(docs))
    assert [(found[i].fingerprint, found[i].component_id) for i in range(len(prints))] == [(f"{p:016x}", g) for p, g in zip(prints, group, strict=True)]
    assert simhash.near_duplicates(empty).count() == 0


def test_linked_fingerprints_always_share_an_anchor():
    words = RNG.integers(0, 2**63, 200).astype(np.uint64)
    near = simhash.Anchors(2)
    for word in words:
        flips = RNG.choice(64, 2, replace=False)
        other = word ^ np.uint64(1 << int(flips[0])) ^ np.uint64(1 << int(flips[1]))
        assert set(near.near(np.array([word]))[0]) & set(near.near(np.array([other]))[0])


def test_components_join_long_chains(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(90, 80), (90, 90)], "a long, b long")
    assert {(r.node, r.root) for r in simhash.components(edges).collect()} == {(i, 0) for i in range(1, 41)} | {(90, 80)}


def test_shards_are_even_and_slots_have_no_gap(spark, docs, empty):
    rows = spark.range(6000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 == 0, "same text").otherwise(F.repeat(F.lit("ab"), (F.col("id") % 50).cast("int"))).alias("text"))
    found = shards.document_shards(rows).toPandas()
    totals = found.groupby("shard")["size"].sum()
    assert len(found) == 6000 and len(totals) == 24 and totals.max() - totals.min() <= 2 * found["size"].max()
    assert all(sorted(g) == list(range(len(g))) for _, g in found.groupby("shard")["slot"])
    few = by_id(shards.document_shards(docs))
    assert all(few[i]["size"] == len(plain(t)) + 8 and few[i].text_crc32 == zlib.crc32(plain(t)) for i, t in enumerate(TEXTS))
    assert shards.document_shards(empty).count() == 0


def test_languages_are_told_apart(docs, empty):
    profiles = languages.learn(docs.where("doc_id % 2 = 0"))
    found = by_id(languages.identify(docs, profiles))
    assert all(found[i].lang_pred == ("de" if "der" in t.split() else "en") for i, t in enumerate(TEXTS) if t and len(t) > 300 and i > 9)
    assert [found[i].lang_pred for i in range(3)] == ["und"] * 3
    assert {r.lang_pred for r in languages.identify(docs, languages.learn(empty)).collect()} == {"und"}


def plain_scores(texts, learnt):
    tokens = [[*plain(t).lower().split(), b"\n"] for t in texts]
    counts = collections.Counter(w for i, t in enumerate(tokens) if learnt(i) for w in t)
    total = counts.total() + len(counts) + 1
    return [(len(t), sum(counts[w] > 0 for w in t), sum(np.log10((counts[w] + 1) / total) for w in t)) for t in tokens], counts.total()


def test_likelihoods_match_plain_counts_and_prefer_the_tree(docs, empty):
    found = by_id(suffix_tree.score(docs, F.col("doc_id") % 3 != 0))
    expected, total = plain_scores(TEXTS, lambda i: i % 3 != 0)
    for i, (tokens, known, base) in enumerate(expected):
        assert (found[i].n_tokens, found[i].n_known, found[i].train_tokens) == (tokens, known, total)
        assert found[i].base_score == pytest.approx(base)
    assert suffix_tree.score(empty, F.lit(True)).count() == 0
    assert all(r.score < 0 for r in suffix_tree.score(docs, F.lit(False)).collect())


def test_rare_long_contexts_are_kept_in_a_large_corpus(spark):
    """Made-up texts: what comes after "mm mm" depends on the word before, 40 times each in half a million tokens."""
    rows = [(0, EN * 25_000), *((i, "puma mm mm rook" if i % 2 else "quail mm mm seal") for i in range(1, 81))]
    asked = [(100, "puma mm mm rook"), (101, "puma mm mm seal"), (102, "quail mm mm seal"), (103, "quail mm mm rook")]
    found = by_id(suffix_tree.score(spark.createDataFrame(rows + asked, "doc_id long, text string"), F.col("doc_id") < 100))
    assert found[100].train_tokens > 500_000
    assert found[100].score > found[101].score + 0.5 and found[102].score > found[103].score + 0.5


def test_neighbours_match_brute_force(spark):
    vectors = RNG.standard_normal((3000, 16)).astype(np.float32)
    vectors[:900] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(3000, None), (3001, [0.0] * 16), (3002, [float("nan")] * 16), (3003, [None] * 16), (3004, [float("inf")] * 16)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = collections.defaultdict(list)
    for r in neighbours.nearest(table, F.col("vec_id") % 20 == 0, k=10).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.vec_id, r.score))
    exact, hits = vectors.astype(float), 0
    for i in range(0, 3000, 20):
        scores = (exact * exact[i]).sum(1)
        best = [j for j in np.lexsort([np.arange(3000), -scores]) if j != i][:10]
        assert all(s == scores[v] for v, s in found[i]) and len(found[i]) == 10
        hits += len({v for v, _ in found[i]} & set(best))
    assert set(found) == set(range(0, 3000, 20)) and hits >= 0.9 * 1500
    assert neighbours.nearest(table.where("false"), F.lit(True)).count() == 0


def test_neighbours_of_repeated_rows_and_uneven_vectors(spark):
    rows = [(i, [float(i), 1.0]) for i in range(30)] + [(0, [0.0, 1.0]), (29, [29.0, 1.0]), (40, [1.0]), (41, [9.0] * 3), (42, [])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = neighbours.nearest(table, F.col("vec_id").isin(0, 29, 40), k=3).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r.rank, r.vec_id) for r in found] == [(0, 1, 1), (0, 2, 2), (0, 3, 3), (29, 1, 28), (29, 2, 27), (29, 3, 26)]


@pytest.mark.parametrize("size", [500, 2000, neighbours.BLOCK_VECTORS])
def test_neighbours_are_found_in_blocks_of_any_size(size):
    vectors, ids, hits = np.random.default_rng(5).standard_normal((size, 64)), np.arange(size), 0
    for i, (found, _) in enumerate(neighbours.Block(ids, vectors).nearest(ids[:100], vectors[:100], 20)):
        scores = np.where(ids == i, -np.inf, vectors @ vectors[i])
        hits += len(set(found) & set(np.argsort(-scores)[:20]))
    assert hits >= 0.9 * 2000


@pytest.fixture(scope="module")
def graded(spark):
    """Made-up good and bad texts: prose, and prose full of signs or stuttering."""
    good = [story(EN + DE, 120) for _ in range(80)]
    bad = [" ".join(w + "###" for w in story(EN, 120).split()) for _ in range(40)] + [" ".join(f"{w} {w} {w}" for w in story(DE, 60).split()) for _ in range(40)]
    rows = [(i, t, int(i < 80)) for i, t in enumerate(good + bad)]
    return spark.createDataFrame(rows, "doc_id long, text string, quality int").cache()


def test_quality_models_learn_held_out_texts(graded, docs, empty):
    labels = graded.where("doc_id % 4 <> 0").select("doc_id", "quality")
    truth = {r.doc_id: r.quality for r in graded.collect() if r.doc_id % 4 == 0}
    scores = by_id(nb_svm.classify(graded, nb_svm.fit(graded, labels)))
    assert np.mean([scores[i].predicted == q for i, q in truth.items()]) > 0.9
    rules = by_id(quality_rules.judged(graded, quality_rules.fit(graded, labels)))
    assert np.mean([rules[i].kept == bool(q) for i, q in truth.items()]) > 0.9
    unlearnt = nb_svm.fit(graded, labels.where("false"))
    assert {round(r.score, 6) for r in nb_svm.classify(docs, unlearnt).collect()} == {0.5}
    assert nb_svm.classify(empty, unlearnt).count() == 0


def test_probabilities_follow_the_mix_of_all_labels(spark):
    """Made-up texts whose labels can't be told from the text: six in seven are good, the sample holds as many of each."""
    rows = spark.createDataFrame([(i, story(EN, 60), int(i % 7 > 0)) for i in range(1400)], "doc_id long, text string, quality int").cache()
    scores = [r.score for r in nb_svm.classify(rows, nb_svm.fit(rows, rows, rows_per_class=150)).collect()]
    chances = [r.probability for r in quality_rules.judged(rows, quality_rules.fit(rows, rows, rows_per_class=150)).collect()]
    assert np.mean(scores) == pytest.approx(6 / 7, abs=0.07) and np.mean(chances) == pytest.approx(6 / 7, abs=0.07)


def test_text_statistics_match_plain_code(graded, docs):
    model = quality_rules.fit(graded, graded.select("doc_id", "quality"))
    found = by_id(quality_rules.judged(docs, model))
    for i, t in enumerate(TEXTS):
        words = re.findall(r"[^\x20\x09-\x0D]+", t or "")
        windows = list(zip(words, words[1:], words[2:], strict=False))
        counts = collections.Counter(windows)
        again = {j + k for j, w in enumerate(windows) if counts[w] > 1 for k in range(3)}
        lines = [x for x in (t or "").split("\n") if x.strip(" \t\v\f\r")]
        expected = (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in t or ""), len(lines) - len(set(lines)), len(again))
        assert tuple(found[i][1:6]) == expected
        assert found[i].base_failed == (len(words) < 50 or 100 * len(again) > 50 * len(words))


def test_plans_of_many_different_lengths_waste_less_than_one_sequence():
    lengths = np.clip(np.random.default_rng(1).lognormal(5, 1, 8000), 1, 2048).astype(int)
    plan = packing.plan(dict(collections.Counter(lengths.tolist())), 2048)
    assert sum(uses for _, uses in plan) == -(-int(lengths.sum()) // 2048)
