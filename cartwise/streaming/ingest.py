"""Continuous ingestion of raw interaction posts.

Posts are read as a file stream; each micro-batch is validated with the
batch code, accepted rows are written to the interaction log table and
rejected ones to a quarantine table, both partitioned by micro-batch id and
overwritten per batch.  A batch replayed after a failure therefore replaces
its own output instead of adding to it, and the checkpoint makes a restart
resume after the last committed batch.  Posts are additionally keyed by
``post_id`` when read back, so a post is never counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.session import stream_source

from cartwise.sources.posts import accepted_interactions, ingested_posts, rejected_posts, validate_posts


def _write_batch(df: DataFrame, path: str) -> None:
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").parquet(path))


def run_ingest_stream(spark: SparkSession, posts_path: str, id_base: int, out_dir: str,
                      max_files_per_trigger: int = 1) -> None:
    """Process every post available under ``posts_path`` and stop.

    ``out_dir`` receives ``log/``, ``quarantine/`` and ``checkpoint/``.
    Calling it again resumes from the checkpoint; ``id_base`` must then be at least
    the largest id given before.
    """
    reader, source = stream_source(spark, posts_path)
    stream = reader.option("maxFilesPerTrigger", max_files_per_trigger).parquet(source)

    def handle(batch: DataFrame, batch_id: int) -> None:
        validated = validate_posts(batch).persist()
        try:
            good = accepted_interactions(validated, id_base).withColumn("batch_id", F.lit(batch_id))
            bad = rejected_posts(validated).withColumn("batch_id", F.lit(batch_id))
            _write_batch(good, f"{out_dir}/log")
            _write_batch(bad, f"{out_dir}/quarantine")
        finally:
            validated.unpersist()

    query = (stream.writeStream.foreachBatch(handle)
             .option("checkpointLocation", f"{out_dir}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()


def ingested_log(spark: SparkSession, out_dir: str) -> DataFrame:
    """Accepted posts written by the stream, one row per post."""
    return ingested_posts(spark, f"{out_dir}/log").dropDuplicates(["post_id"])
