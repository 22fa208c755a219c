"""From raw documents to packed training sequences, stage by stage.

Each stage gets the documents that the one before it kept, works on all of
them, and returns them with the columns of ``documents``; the last one returns
the packed pieces.  Between stages the documents are a Parquet table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesync.llm import languages, packing, quality_rules, simhash, suffixes
from lakesync.llm.queries import table, vocabulary
from lakesync.llm.tables import restored, written

#: Passages of so many bytes are cut where they repeat, so that 50 words are enough in most texts.
PASSAGE_BYTES = 250
#: Windows of that length are named by strings of so many bytes.
PASSAGE_CORE = 100


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents in no language: those without text or without a letter."""
    found = languages.identify(docs, languages.learn(docs), whole_rows=True)
    return restored(found.where(F.col("lang_pred") != languages.UNDETERMINED), docs.columns)


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that fail the text rules or that the quality model finds bad."""
    model = quality_rules.fit(docs, table(spark, sf_dir, "labels"))
    return restored(quality_rules.judged(docs, model, whole_rows=True).where("kept"), docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies.

    Rows are told apart by a hash of id and text, as ids can be null or repeated.
    """
    keyed = docs.select(F.xxhash64("doc_id", "text").alias("key"), F.struct(*docs.columns).alias("doc"))
    groups = simhash.near_duplicates(keyed.select(F.col("key").alias("doc_id"), "doc.text"))
    kept = groups.where("doc_id = component_id").select(F.col("doc_id").alias("key"))
    return keyed.join(kept, "key", "left_semi").dropDuplicates(["key"]).select("doc.*")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts long passages that occur elsewhere out of the texts; documents with nothing left go."""
    return suffixes.without_repeats(docs, PASSAGE_BYTES, PASSAGE_CORE)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places the tokens of every document in training sequences."""
    return packing.pack(docs, vocabulary())


STAGES = [
    ("language identification", identify_language),
    ("quality rules", apply_quality_rules),
    ("SimHash near-duplicates", drop_near_duplicates),
    ("suffix-array deduplication", cut_repeated_passages),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table in ``sf_dir``."""
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, sf_dir), "stage")
    return STAGES[-1][1](spark, docs, sf_dir)
