"""Prepare a text corpus for training: each stage reads what the one before it wrote."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from cartwise.llm import stages
from cartwise.session import work_root
from cartwise.sources.tables import read_table

STAGES = [
    ("identify languages", stages.keep_known_languages),
    ("drop near duplicates", stages.drop_near_duplicates),
    ("cut repeated passages", stages.cut_repeats),
    ("mix to target weights", stages.mix_to_targets),
    ("pack into sequences", stages.pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir`` and return what the last one wrote."""
    folder = f"{work_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
