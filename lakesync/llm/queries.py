"""The operators with their production settings, over a folder of tables."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesync.llm import bpe, conversation_tries, languages, nb_svm, neighbours, packing, quality_rules, shards, simhash, suffix_tree, suffixes, toxicity, whitening
from lakesync.llm.tables import remainder, written
from lakesync.llm.vocabulary import Vocabulary

VOCABULARY_FILE = "byte_bpe_50k.json"
#: Documents whose remainder by this is 0 are never learnt from.
HELD_OUT_PARTS = 5
#: The language model never learns from documents with this remainder.
SCORED_PARTS, SCORED_PART = 7, 2
#: Vectors whose id this divides are the search's queries.
QUERY_STEP = 20


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def vocabulary(folder: str | None = None) -> Vocabulary:
    """The byte-level vocabulary in ``folder``, or in the one that TOKENIZER_DIR names."""
    return Vocabulary.from_file(str(Path(folder or os.environ["TOKENIZER_DIR"]) / VOCABULARY_FILE))


def held_out() -> Column:
    return remainder(F.col("doc_id"), HELD_OUT_PARTS) == 0


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Token counts and digests of every document's encoding, and of the text decoded from it."""
    return bpe.digests(table(spark, root, "documents"), vocabulary())


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """A quality score for every document, learnt from labelled documents that aren't held out."""
    docs = table(spark, root, "documents")
    model = nb_svm.fit(docs, table(spark, root, "labels").where(~held_out()))
    return nb_svm.classify(docs, model).select("doc_id", held_out().alias("held_out"), "score", "predicted")


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's tokens placed in training sequences of 2048."""
    return packing.pack(table(spark, root, "documents"), vocabulary())


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """The fingerprint of every document and the group of near copies that it is in."""
    return simhash.near_duplicates(table(spark, root, "documents"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents dealt into 24 shards of near equal bytes."""
    placed = shards.document_shards(table(spark, root, "documents"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learnt from those that name one and aren't held out."""
    docs = table(spark, root, "documents")
    found = languages.identify(docs, languages.learn(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def document_quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Text statistics of every document and whether it passes the quality rules."""
    docs = table(spark, root, "documents")
    return quality_rules.judged(docs, quality_rules.fit(docs, table(spark, root, "labels")))


def deduplicated_documents(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without the passages of 400 bytes that occur elsewhere."""
    return suffixes.digests(table(spark, root, "documents"))


def document_likelihoods(spark: SparkSession, root: str) -> DataFrame:
    """The log10 probability of every document, by a suffix tree and by single words."""
    apart = remainder(F.col("doc_id"), SCORED_PARTS) == SCORED_PART
    scored = suffix_tree.score(table(spark, root, "documents"), ~apart)
    return scored.select("doc_id", apart.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth vector."""
    return neighbours.nearest(table(spark, root, "embeddings"), F.col("vec_id") % QUERY_STEP == 0)


#: Conversations of one block of ids may start with turns of the block's first one.
BLOCK, MOST_BORROWED = 20, 3


def conversation_prefixes(spark: SparkSession, root: str) -> DataFrame:
    """The prefix trie of all conversations, of which many start with turns of another one."""
    own = written(conversation_tries.turn_sequences(table(spark, root, "conversations")), "turns")
    lender = F.col("conv_id") - F.col("conv_id") % BLOCK
    lent = own.where(F.col("conv_id") % BLOCK == 0).select(F.col("conv_id").alias("lender"), F.slice("turns", 1, MOST_BORROWED).alias("lent"))
    borrowed = (F.crc32(F.col("conv_id").cast("string")) % (MOST_BORROWED + 1)).cast("int")
    turns = F.concat(
        F.slice(F.coalesce("lent", F.array().cast(own.schema["turns"].dataType)), F.lit(1), borrowed),
        F.slice("turns", borrowed + 1, F.greatest(F.size("turns"), F.lit(0))),
    )
    rebuilt = own.withColumn("lender", lender).join(lent, "lender", "left").select("conv_id", turns.alias("turns"))
    return conversation_tries.prefix_nodes(rebuilt)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """A toxicity score for every document, learnt from labelled documents that aren't held out."""
    docs = table(spark, root, "documents")
    model = toxicity.fit(docs, table(spark, root, "labels").where(~held_out()))
    return toxicity.classify(docs, model).select("doc_id", held_out().alias("held_out"), "score", "predicted")


def whitened_vectors(spark: SparkSession, root: str) -> DataFrame:
    """All embeddings on their 16 leading components, scaled to variance 1."""
    return whitening.whitened(table(spark, root, "embeddings"))
