"""The operators with their production settings: what they return, and that held-out rows teach them nothing."""

import zlib

import numpy as np
import pytest

from lakesync.llm import queries

# Made-up word lists for the tests.
EN = "the quick brown fox jumps over the lazy dog and then runs through the quiet forest with other animals of the night".split()
DE = "der schnelle braune fuchs springt über den faulen hund und läuft dann durch den stillen wald mit anderen tieren der nacht".split()
NOISE = "click here buy now free offer win cash prize today only".split()
DOCUMENTS = "doc_id long, text string, lang string, source string"


def remainder(doc_id, parts):
    return zlib.crc32(str(doc_id).encode()) % parts


def rows():
    rng = np.random.default_rng(5)
    made = [(i, " ".join(rng.choice((EN, DE, NOISE)[i % 3], 70)), "de" if i % 3 == 1 else "en", "web") for i in range(150)]
    return [*made, (150, None, None, None), (151, "", "en", "web"), (152, "12 34", "de", "web")]


def saved(spark, folder, documents, labels):
    spark.createDataFrame(documents, DOCUMENTS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def roots(spark, tmp_path_factory):
    """The same documents twice; in the second folder all that is known of held-out ones is wrong."""
    documents, labels = rows(), [(i, int(i % 3 != 2), 0) for i in range(153)]
    wrong = [(i, t, {"de": "en", "en": "de"}.get(lang) if remainder(i, 5) == 0 else lang, s) for i, t, lang, s in documents]
    turned = [(i, 1 - q if remainder(i, 5) == 0 else q, t) for i, q, t in labels]
    return [saved(spark, tmp_path_factory.mktemp("tables"), d, x) for d, x in ((documents, labels), (wrong, turned))]


@pytest.mark.parametrize(("query", "columns"), [
    (queries.document_quality, {"doc_id": "bigint", "held_out": "boolean", "score": "double", "predicted": "int"}),
    (queries.document_languages, {"doc_id": "bigint", "held_out": "boolean", "lang_pred": "string", "score": "double"}),
])
def test_held_out_rows_are_not_learnt_from(spark, roots, query, columns):
    found = [query(spark, root) for root in roots]
    assert dict(found[0].dtypes) == columns
    first, second = ({r.doc_id: r for r in df.collect()} for df in found)
    assert first == second and len(first) == 153
    assert all(r.held_out == (remainder(r.doc_id, 5) == 0) and 0 <= r.score <= 1 for r in first.values())


def test_languages_and_quality_of_held_out_rows_are_found(spark, roots):
    languages = {r.doc_id: r.lang_pred for r in queries.document_languages(spark, roots[0]).collect() if r.held_out or r.doc_id >= 150}
    assert all(lang == ("de" if i % 3 == 1 else "en") for i, lang in languages.items() if i < 150 and i % 3 != 2)
    assert {languages[i] for i in (150, 151, 152)} == {"und"}
    quality = {r.doc_id: r.predicted for r in queries.document_quality(spark, roots[0]).collect() if r.held_out and r.doc_id < 150}
    assert quality == {i: int(i % 3 != 2) for i in quality}


def test_likelihoods_come_from_other_rows(spark, roots, tmp_path):
    # Held-out texts are replaced by others; what is left must score as before.
    changed = [(i, "zzz " * 9 if remainder(i, 7) == 2 else t, lang, s) for i, t, lang, s in rows()]
    spark.createDataFrame(changed, DOCUMENTS).write.parquet(f"{tmp_path}/documents.parquet")
    before, after = ({r.doc_id: r for r in queries.document_likelihoods(spark, root).collect()} for root in (roots[0], str(tmp_path)))
    tokens = sum(len((t or "").split()) + 1 for i, t, *_ in rows() if remainder(i, 7) != 2)
    assert len(before) == 153 and all(r.train_tokens == tokens and r.held_out == (remainder(i, 7) == 2) for i, r in before.items())
    for i, r in before.items():
        if not r.held_out:
            assert (after[i].n_tokens, after[i].n_known) == (r.n_tokens, r.n_known)
            assert after[i].base_score == pytest.approx(r.base_score) and after[i].score == pytest.approx(r.score)
        elif i < 150:
            assert after[i].n_known == 1


def test_every_row_gets_a_shard(spark, roots):
    shards = queries.document_shards(spark, roots[0])
    assert shards.columns == ["doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"]
    sizes = {r.doc_id: r.size for r in shards.collect()}
    assert sizes == {i: len((t or "").encode()) + 8 for i, t, *_ in rows()}
