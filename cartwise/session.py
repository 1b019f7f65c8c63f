"""Spark session helpers and the shared work folder.

Jobs that write tables (exports, partitioned logs, rule tables, streaming
sinks and checkpoints) place them under the folder the cluster names in
``spark.checkpoint.dir``.  Only a local session may fall back to a fresh
temporary folder, which is what tests and single-machine runs use.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

from cartwise import __version__

CHECKPOINT_CONF = "spark.checkpoint.dir"
#: How much a stream takes in at once.  Each batch has a fixed cost, so small files are read together.
BATCH_BYTES = 128 * 1024 ** 2


def build_session(master: str = "local[*]", app_name: str = "cartwise",
                  shuffle_partitions: int = 8, driver_memory: str = "8g",
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the library relies on.

    UTC session time zone, adaptive execution with skew-join splitting and
    partition coalescing, and no web UI.
    """
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", driver_memory)
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_root(spark: SparkSession) -> str:
    """Shared folder for written tables and checkpoints.

    Reads ``spark.checkpoint.dir`` from the session.  When it is unset and the
    session is local, a new temporary folder is created and registered as the
    checkpoint folder; on a cluster an unset folder is an error, because a
    machine-local folder would not survive the loss of an executor.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not _is_local(spark):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="cartwise-")
        spark.conf.set(CHECKPOINT_CONF, root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def job_folder(spark: SparkSession, job: str, source: str) -> str:
    """Stable output folder for ``job`` over the input folder ``source``.

    Reruns over the same input land in the same folder (so overwrites stay
    idempotent and streams resume from their checkpoints); different inputs
    never share a folder, and neither do library versions, because a
    streaming checkpoint is only valid for the query that wrote it.
    """
    key = f"{__version__}:{os.path.abspath(source)}"
    digest = hashlib.sha1(key.encode()).hexdigest()[:12]
    return f"{work_root(spark)}/{job}/{digest}"


def stream_source(spark: SparkSession, path: str):
    """A file-stream reader over ``path``.

    A folder is watched as it is; a single file is watched through its parent
    folder with a glob filter on its name, so new files dropped next to it
    under the same name pattern are picked up too.
    """
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if fs.getFileStatus(hpath).isDirectory():
        return reader, path
    return reader.option("pathGlobFilter", hpath.getName()), hpath.getParent().toString()
