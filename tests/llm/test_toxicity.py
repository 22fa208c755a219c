"""The toxicity grammar: what it matches, what it learns, and that held-out labels have no say."""

import tempfile
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lakesync.llm import queries, toxicity
from lakesync.llm.texts import Texts

# Made-up texts for the tests; "zugrak" stands for an insult that no word list knows.
CALM = "the parcel was late but the driver kept it cold all day and left a note at our door".split()
RNG = np.random.default_rng(4)


def text(toxic, i):
    words = RNG.choice(CALM, 40).tolist()
    for _ in range(4 if toxic else 0):
        words.insert(RNG.integers(0, len(words)), f"zugrak{RNG.choice(['en', 'o', 'ust', ''])}" if i % 4 else "idiot")
    return " ".join(words) + "."


@pytest.fixture(scope="module")
def rows():
    return [(i, text(i % 3 == 0, i), int(i % 3 == 0)) for i in range(600)]


@pytest.fixture(scope="module")
def root(spark, rows):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    odd = [(9000, None), (9001, ""), (9002, " \n\t"), (9003, "!?."), (9004, "cold " * 60000 + "idiot"), (0, rows[0][1]), (None, "idiot")]
    docs = spark.createDataFrame([r[:2] for r in rows] + odd, "doc_id long, text string").withColumn("y", F.lit(1))
    docs.repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 1, y) for i, _, y in rows], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_held_out_texts_are_told_apart_and_their_labels_unused(spark, rows, root):
    scored = queries.document_toxicity(spark, root)
    assert scored.dtypes == [("doc_id", "bigint"), ("held_out", "boolean"), ("score", "double"), ("predicted", "int")]
    found = {r.doc_id: r for r in scored.collect()}
    assert scored.count() == 607
    assert {i: r.held_out for i, r in found.items() if i is not None} == {i: zlib.crc32(str(i).encode()) % 5 == 0 for i in found if i is not None}
    apart = [r for r in rows if found[r[0]].held_out]
    assert np.mean([found[i].predicted == y for i, _, y in apart]) >= 0.97
    assert not any(found[i].predicted for i in (9000, 9001, 9002, 9003))

    turned = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.read.parquet(f"{root}/documents.parquet").write.parquet(f"{turned}/documents.parquet")
    labels = [(i, 1, 1 - y if found[i].held_out else y) for i, _, y in rows]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{turned}/labels.parquet")
    again = {r.doc_id: r.score for r in queries.document_toxicity(spark, turned).collect()}
    assert again == pytest.approx({i: r.score for i, r in found.items()})


def test_without_labels_clauses_decide(spark):
    cases = {
        "you are a worthless idiot": toxicity.AIMED,
        "an idiot": toxicity.PLAIN,
        "you are not an idiot": toxicity.DENIED,
        "not you. an idiot": toxicity.PLAIN,
        'he said "you idiot"': toxicity.REPORTED,
        "I will kill you": toxicity.THREAT,
        "they will hurt": toxicity.THREAT,
        "never hurt them": 0,
        "to kill time; you wait": 0,
        "the idiotic clownfish isn't here": toxicity.PLAIN,
    }
    none = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([], "doc_id long, toxic int")
    model = toxicity.fit(*none)
    frame = spark.createDataFrame(list(enumerate(cases)), "doc_id long, text string")
    read = frame.orderBy("doc_id").select(toxicity.clauses(F.col("text")).alias("text")).collect()
    matches = model.matches(Texts(pa.array([r.text for r in read])))[:, :-1]
    assert [int(row.argmax()) + 1 if row.any() else 0 for row in matches] == list(cases.values())
    assert toxicity.classify(none[0], model).count() == 0
    scores = {r.doc_id: r.score for r in toxicity.classify(frame, model).collect()}
    assert scores[0] > 0.5 > scores[2] and scores[1] > scores[2] and scores[5] > 0.5 > scores[7]
