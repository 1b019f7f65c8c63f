"""Header CSV import and export with a lossless round trip.

Timestamps keep microseconds and their offset, quotes are doubled, and
empty strings stay distinct from nulls, so reading an export back with the
source schema gives the same rows.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_log = logging.getLogger(__name__)

CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

#: Most rows of a CSV file.
FILE_ROWS = 250_000


def write_csv(df: DataFrame, path: str) -> None:
    """Write a header CSV folder in files of up to ``FILE_ROWS`` rows.

    Quoted line breaks keep a file from being split, so one task reads each whole.
    """
    df.write.mode("overwrite").option("maxRecordsPerFile", FILE_ROWS).options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType, encoding: str = "UTF-8",
             null_spellings: tuple[str, ...] = ()) -> DataFrame:
    """Read a header CSV folder with a declared schema.

    ``null_spellings`` lists extra texts ('NA', 'None', ...) to read as null.
    """
    opts = dict(CSV_OPTIONS, encoding=encoding)
    opts["emptyValue"] = ""
    df = spark.read.options(**opts).schema(schema).csv(path)
    if null_spellings:
        for f in schema.fields:
            if f.dataType.simpleString() == "string":
                df = df.withColumn(f.name, F.when(~F.col(f.name).isin(*null_spellings), F.col(f.name)))
    return df


def export_tables(spark: SparkSession, tables: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Write each non-empty table to ``out_dir/<name>`` as header CSV.

    Returns ``(table_name, rows_written)`` counted from the written folder.
    A failure on one table is reported in the log and does not stop the
    others; empty tables are skipped.
    """
    rows = []
    for name, df in tables.items():
        try:
            if df.isEmpty():
                continue
            path = f"{out_dir}/{name}"
            write_csv(df, path)
            written = read_csv(spark, path, df.schema).count()
            rows.append((name, written))
        except Exception as exc:  # one table's failure must not stop the others
            _log.warning("export of %s failed: %s", name, exc)
    return spark.createDataFrame(rows, "table_name string, rows_written bigint")
