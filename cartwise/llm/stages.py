"""Stages of the corpus pipeline: each takes ``(spark, docs, sf_dir)`` and returns a DataFrame.

``docs`` has the columns of the ``documents`` table, and so has what every stage
but the last returns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.llm import language, mixing, near_duplicates, packing, repeats
from cartwise.llm.jobs import KEPT_WHOLE, MIX, labelled_documents, vocabulary


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without any letter and those no learned language explains better than the rest together."""
    found = language.predict_languages(docs, docs, vocabulary("byte_bpe_multi_50k.tiktoken"))
    return found.where((found["lang_pred"] != language.UNKNOWN) & (found["score"] >= 0.5)).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    dropped = near_duplicates.find_near_duplicates(docs).where("not kept").select("doc_id", "text_key")
    key = F.md5(F.coalesce("text", F.lit("")).cast("binary"))
    return docs.withColumn("text_key", key).join(dropped, ["doc_id", "text_key"], "left_anti").select(docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 50 bytes or more that an earlier document has; drop documents with nothing left."""
    cut = repeats.remove_repeats(docs, whole_characters=True).where("n_removed = 0 or n_removed < n_bytes")
    text = F.when(F.col("n_removed") > 0, F.col("kept").cast("string")).otherwise(F.col("text"))
    return cut.withColumn("text", text).withColumn(
        "n_chars", F.when(F.col("n_removed") > 0, F.char_length("text").cast("long")).otherwise(F.col("n_chars"))
    ).select(docs.columns)


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each document as often as the target mix asks for."""
    mixed = mixing.mix_documents(docs, labelled_documents(spark, sf_dir), MIX, KEPT_WHOLE)
    # A filter on ``copies`` would be moved before the scan's projections and work out the rate again for each use.
    taken = F.explode_outer(F.array_repeat(F.lit(1), F.col("copies")))
    return mixed.withColumn("_taken", taken).where("_taken is not null").select(docs.columns)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces of all documents and their places in training sequences of 1024 ids."""
    return packing.pack_documents(docs, vocabulary("byte_bpe_50k.tiktoken"))
