"""The stages from documents to packed sequences, on small rows made up for the tests."""

import tempfile

import numpy as np
import pytest

import corpus_pipeline
from lakesync.llm.tables import written

WORDS = [f"{a}{b}{c}" for a in ("ba", "ko", "mi", "tu") for b in ("ra", "len", "so", "vi") for c in ("", "n", "st", "del")]
RNG = np.random.default_rng(5)


def prose(n=120):
    return " ".join(RNG.choice(WORDS, n))


CLEAN = [prose() for _ in range(40)]
BAD = [" ".join(f"{w}### $$" for w in prose().split()) for _ in range(20)]


@pytest.fixture(scope="module")
def stages():
    return dict(corpus_pipeline.STAGES)


@pytest.fixture(scope="module")
def root(spark):
    """A folder of tables in which ids are null or repeated, and other columns use names of the operators."""
    rows = [(i, t, "en", "s", i) for i, t in enumerate(CLEAN + BAD)]
    rows += [(None, prose(), None, None, None), (3, prose(), "en", None, 3), (7, None, None, None, None), (8, "", "en", "s", 0), (9, "123 456", "en", "s", 0)]
    rows += [(5, CLEAN[5], "en", "s", 5), (500, CLEAN[5], "en", "t", 6), (None, CLEAN[6], None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, key long")
    labels = spark.createDataFrame([(i, int(i < len(CLEAN)), 0) for i in range(len(CLEAN + BAD))], "doc_id long, quality int, toxic int")
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    docs.write.parquet(f"{folder}/documents.parquet")
    labels.write.parquet(f"{folder}/labels.parquet")
    return folder


def test_each_stage_judges_rows_and_not_ids(spark, root, stages):
    docs = spark.read.parquet(f"{root}/documents.parquet")
    named = written(stages["language identification"](spark, docs, root), "stage")
    assert named.columns == docs.columns and named.count() == docs.count() - 3
    good = written(stages["quality rules"](spark, named, root), "stage")
    texts = [r.text for r in good.collect()]
    assert good.columns == docs.columns and not set(texts) & set(BAD)
    assert len(set(texts) & set(CLEAN)) >= 0.9 * len(CLEAN)
    single = written(stages["SimHash near-duplicates"](spark, named, root), "stage")
    assert single.columns == docs.columns
    assert sorted(r.text for r in single.collect()) == sorted({r.text for r in named.collect()})


def test_the_pipeline_packs_what_is_kept(spark, root):
    packed = corpus_pipeline.run(spark, root).toPandas()
    assert len(packed) and packed.groupby("sequence_id")["length"].sum().max() <= 2048


def test_stages_take_an_empty_table(spark, root, stages):
    none = spark.read.parquet(f"{root}/documents.parquet").where("false")
    assert [stage(spark, none, root).count() for stage in stages.values()] == [0] * len(stages)


def test_passages_of_just_over_fifty_words_are_cut(spark):
    # Made-up texts: numbered words, so that nothing else repeats.
    passage = " ".join(f"w{i:03}" for i in range(55))
    texts = [" ".join(f"{i:03}{name}" for i in range(60)) for name in "abc"]
    rows = [(1, f"{texts[0]} {passage} end"), (2, f"{texts[1]} {passage} stop"), (3, texts[2])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = {r.doc_id: r.text for r in corpus_pipeline.cut_repeated_passages(spark, docs, "").collect()}
    assert left == {1: f"{texts[0]}end", 2: f"{texts[1]}stop", 3: texts[2]}
