"""Corpus jobs over a data folder: each takes ``(spark, folder)`` and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.llm import (exact_copies, language, mixing, near_duplicates, neighbours, packing, repeats, sharding,
                          suffix_model, top_k)
from cartwise.sources.tables import read_table

SHARDS = 8
#: Wanted shares of tokens by what the labels say about a document.
MIX = {"good": 0.98, "poor": 0.02, "toxic": 0.0}
#: However scarce the rest is, no good text is left out for it.
KEPT_WHOLE = ["good"]


def vocabulary(name: str) -> str:
    """Path of a public vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard and its slot there, and its shard after appending one."""
    return sharding.shard_rows(read_table(spark, folder, "documents"), SHARDS)


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as token pieces in training sequences of 1024 ids."""
    return packing.pack_documents(read_table(spark, folder, "documents"), vocabulary("byte_bpe_50k.tiktoken"))


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document, learned from four of five folds."""
    docs = read_table(spark, folder, "documents").select(
        "doc_id", "text", "lang", language.held_out(F.col("doc_id"), 5, 0).alias("held_out"))
    return language.predict_languages(
        docs.select("doc_id", "held_out", "text"), docs.where("not held_out"),
        vocabulary("byte_bpe_multi_50k.tiktoken")).drop("text")


def remove_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without 50-byte strings that an earlier document has."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return repeats.remove_repeats(docs).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def find_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of near duplicates, and whether it stays."""
    return near_duplicates.find_near_duplicates(read_table(spark, folder, "documents")).drop("text_key")


def find_exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of equal texts, and whether it stays."""
    return exact_copies.find_copies(read_table(spark, folder, "documents"))


def top_products(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 highest integer inner products for every twentieth vector, exactly."""
    return top_k.top_products(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors found for every twentieth vector."""
    return neighbours.nearest_vectors(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Log probabilities of all documents by a suffix tree, learned from six of seven folds."""
    return suffix_model.score_texts(read_table(spark, folder, "documents"), language.held_out(F.col("doc_id"), 7, 2))


def labelled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Texts of labelled documents with their domain: ``toxic``, ``poor`` or ``good``.

    No more labels are taken than the classifier learns from, so they can be sent
    to every task instead of shuffling the texts.
    """
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 0, "poor").when(F.col("quality") == 1, "good")
    labels = (read_table(spark, folder, "labels").select("doc_id", domain.alias("domain"))
              .orderBy(F.xxhash64("doc_id"), "doc_id", "domain").limit(mixing.LABELLED))
    return read_table(spark, folder, "documents").join(F.broadcast(labels), "doc_id").select("text", "domain")


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How often to take every document for a corpus of mostly good text."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return mixing.mix_documents(docs, labelled_documents(spark, folder), MIX, KEPT_WHOLE).drop("text")
