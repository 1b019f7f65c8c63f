"""Validation of raw interaction API bodies.

Bodies are parsed once into Spark's semi-structured ``VARIANT`` type, which
keeps the JSON type of every field, so a quoted number, a number, a
boolean and a nested object are told apart without any Python code.  The
same function serves the batch and the streaming ingestion.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.sources.stores import table_exists

# Interaction fields and their JSON kinds: "id" integer, "int" 32-bit integer,
# "text" required string, "opt" optional string, "time" optional ISO date-time.
FIELDS = {
    "user_id": "id", "session_id": "opt", "timestamp": "time", "health_profile": "opt",
    "product_id": "id", "product_name": "text", "barcode": "opt", "category": "opt",
    "ingredients": "opt", "season": "opt", "action": "text", "dlc_days": "int", "hour": "int",
}
DIGITS = r"^[0-9]+$"
ZONE = r"(Z|[+-]\d{2}:?\d{2})$"
ISO_DATE_TIME = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:?\d{2})?$"
LOG_SCHEMA = ("post_id bigint, interaction_id bigint, user_id bigint, session_id string, event_time timestamp, "
              "health_profile string, product_id bigint, product_name string, barcode string, category string, "
              "ingredients string, season string, action string, dlc_days int, hour int")


def _kind(v: F.Column, name: str) -> F.Column:
    return F.schema_of_variant(F.try_variant_get(v, f"$.{name}", "variant"))


def _as_string(v: F.Column, name: str) -> F.Column:
    return F.try_variant_get(v, f"$.{name}", "string")


def _time(text: F.Column) -> F.Column:
    """Timestamp of an ISO date-time; one without a zone is in UTC."""
    with_seconds = F.regexp_replace(text, r"([T ]\d{2}:\d{2})(Z|[+-]\d{2}:?\d{2})?$", "$1:00$2")
    return F.try_to_timestamp(F.when(text.rlike(ZONE), with_seconds).otherwise(F.concat(with_seconds, F.lit("Z"))))


def _integer(v: F.Column, name: str, target: str) -> tuple[F.Column, F.Column]:
    """(value, is_valid) of an integer field; a string of decimal digits is accepted."""
    kind = _kind(v, name)
    text = _as_string(v, name)
    value = F.when(kind == "BIGINT", F.try_variant_get(v, f"$.{name}", target)).when(
        (kind == "STRING") & text.rlike(DIGITS), text.try_cast(target))
    return value, value.isNotNull()


def validate_posts(posts: DataFrame) -> DataFrame:
    """Parse and check each post; adds every interaction field plus ``reason``
    (null for an accepted post)."""
    v = F.try_parse_json(F.col("body"))
    p = posts.withColumn("_v", v)
    cols = {}
    checks = [(F.col("_v").isNull(), "not valid JSON"),
              (~F.schema_of_variant(F.col("_v")).startswith("OBJECT"), "not a JSON object")]
    for name, kind in FIELDS.items():
        k = _kind(F.col("_v"), name)
        absent = k.isNull() | (k == "VOID")
        if kind == "id":
            value, ok = _integer(F.col("_v"), name, "bigint")
            checks.append((~ok, f"{name} is not an integer"))
        elif kind == "int":
            value, ok = _integer(F.col("_v"), name, "int")
            checks.append((~(absent | ok), f"{name} is not an integer"))
            value = F.when(~absent, value)
        elif kind == "text":
            value = F.when(k == "STRING", _as_string(F.col("_v"), name))
            checks.append((k.isNull() | (k != "STRING"), f"{name} is missing or not a string"))
        elif kind == "opt":
            value = F.when(k == "STRING", _as_string(F.col("_v"), name))
            checks.append((~(absent | (k == "STRING")), f"{name} is not a string"))
        else:
            text = _as_string(F.col("_v"), name)
            value = F.when(k == "STRING", _time(text))
            ok = absent | ((k == "STRING") & text.rlike(ISO_DATE_TIME) & value.isNotNull())
            checks.append((~ok, f"{name} is not an ISO date-time"))
        cols[name] = value
    reason = None
    for bad, text in checks:
        reason = F.when(bad, F.lit(text)) if reason is None else reason.when(bad, F.lit(text))
    out = p.select("*", *[c.alias(n) for n, c in cols.items()])
    return out.withColumn("reason", reason).drop("_v")


def accepted_interactions(validated: DataFrame, id_base: int) -> DataFrame:
    """Accepted posts as interaction rows.

    ``interaction_id = id_base + post_id``, where ``id_base`` is the largest id
    given so far, so new ids are unique (posts are numbered from 1 upwards by the
    API).
    """
    ok = validated.where(F.col("reason").isNull())
    return ok.select(
        "post_id", (F.col("post_id") + id_base).alias("interaction_id"), "user_id", "session_id",
        F.coalesce(F.col("timestamp"), F.col("received_at")).alias("event_time"),
        "health_profile", "product_id", "product_name", "barcode", "category", "ingredients",
        "season", "action", "dlc_days", "hour")


def rejected_posts(validated: DataFrame) -> DataFrame:
    return validated.where(F.col("reason").isNotNull()).select("post_id", "received_at", "body", "reason")


def last_id(interactions: DataFrame, ingested: DataFrame) -> int:
    """The largest id in the interaction log and among the posts ingested before; 0 without any."""
    ids = interactions.select("id").unionByName(ingested.select(F.col("interaction_id").alias("id")))
    return ids.agg(F.max("id")).first()[0] or 0


def ingested_posts(spark: SparkSession, path: str) -> DataFrame:
    """The table of ingested posts at ``path``, empty if nothing was accepted yet."""
    if not table_exists(spark, path):
        return spark.createDataFrame([], LOG_SCHEMA)
    return spark.read.schema(LOG_SCHEMA).parquet(path).drop("batch_id")
