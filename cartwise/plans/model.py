"""The fitted recommender as a bundle of artifact tables.

``Model`` computes the exact train/test cut once (a few bounded aggregate
passes) and exposes every fitted artifact -- catalog, urgency, context
affinities, default contexts, user profiles, content and health vectors,
forbidden products -- as DataFrames that later jobs join.  Each artifact is
computed on first use, written once as a Parquet table under the shared
work folder and read back from there.
"""

from __future__ import annotations

import uuid
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.operators import catalog as cat_ops
from cartwise.operators import features, health, vectors
from cartwise.operators.buyer_search import searchable_products
from cartwise.operators.log import SplitLog, timed_log, with_split
from cartwise.operators.recommend import train_purchases, train_session_shares
from cartwise.session import work_root

REFERENCE_AS_OF = "2025-05-01"

# Log columns the fitted artifacts read (long texts stay in the catalog).
MODEL_COLUMNS = ("id", "user_id", "timestamp", "health_profile", "product_id", "category", "season",
                 "action", "dlc_days", "hour")


def write_artifact(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write a fitted artifact as a Parquet table and read it back.

    Artifacts are joined many times by later jobs.  Writing each once to
    the shared work folder cuts its lineage (a lost executor only re-reads
    files), gives the optimizer exact sizes for its broadcast decisions,
    and keeps every downstream plan short.
    """
    path = f"{folder}/{name}"
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def scratch_table(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write an intermediate table of one job (requests with their context,
    candidate lists) so the several plans that read it start from a short scan."""
    return write_artifact(df, f"{folder}/scratch/{uuid.uuid4().hex}", name)


class Model:
    """The recommender fitted to a log and a product export."""

    def __init__(self, interactions: DataFrame, products: DataFrame,
                 synonyms: DataFrame | None = None, rules: DataFrame | None = None,
                 as_of: str = REFERENCE_AS_OF):
        self.interactions = interactions
        self.products = products
        self.synonyms = synonyms
        self.rules = rules
        self.as_of = as_of
        self._folder = f"{work_root(interactions.sparkSession)}/artifacts/{uuid.uuid4().hex}"

    def _keep(self, name: str, df: DataFrame) -> DataFrame:
        return write_artifact(df, self._folder, name)

    def materialize(self, df: DataFrame, name: str) -> DataFrame:
        return scratch_table(df, self._folder, name)

    @cached_property
    def split(self) -> SplitLog:
        return SplitLog(self.interactions)

    @cached_property
    def labelled(self) -> DataFrame:
        """The timed log's model columns with their split, written once and
        partitioned by split so train-only readers scan train files only."""
        rows = with_split(timed_log(self.interactions, MODEL_COLUMNS), self.split.bounds)
        path = f"{self._folder}/labelled"
        rows.write.mode("overwrite").partitionBy("split").parquet(path)
        return self.interactions.sparkSession.read.parquet(path)

    @property
    def train(self) -> DataFrame:
        return self.labelled.where(F.col("split") == "train")

    @property
    def test(self) -> DataFrame:
        return self.labelled.where(F.col("split") == "test")

    @cached_property
    def catalog(self) -> DataFrame:
        return self._keep("catalog", cat_ops.build_catalog(self.interactions, self.products))

    @cached_property
    def urgency(self) -> DataFrame:
        return self._keep("urgency", cat_ops.expiry_urgency(self.catalog, self.as_of))

    @cached_property
    def hour_affinity(self) -> DataFrame:
        return self._keep("hour_affinity", features.hour_affinity(self.train))

    @cached_property
    def season_affinity(self) -> DataFrame:
        return self._keep("season_affinity", features.season_affinity(self.train))

    @cached_property
    def train_defaults(self) -> DataFrame:
        return self._keep("train_defaults", features.default_context(self.train))

    @cached_property
    def test_defaults(self) -> DataFrame:
        return self._keep("test_defaults", features.default_context(self.test))

    @cached_property
    def profiles(self) -> DataFrame:
        return self._keep("profiles", features.user_health_profiles(self.train))

    @cached_property
    def purchases(self) -> DataFrame:
        return self._keep("purchases", train_purchases(self.train))

    @cached_property
    def session_shares(self) -> DataFrame:
        return self._keep("session_shares", train_session_shares(self.train))

    @cached_property
    def train_products(self) -> DataFrame:
        return self._keep("train_products", self.train.select("product_id").distinct())

    @cached_property
    def content_vocab(self) -> DataFrame:
        return self._keep("content_vocab", vectors.content_vocabulary(self.catalog))

    @cached_property
    def content_vectors(self) -> DataFrame:
        return self._keep("content_vectors", vectors.content_vectors(self.catalog, self.content_vocab))

    @cached_property
    def dense_vectors(self) -> DataFrame:
        return self._keep("dense_vectors", vectors.dense_vectors(self.content_vectors, self.content_vocab))

    @cached_property
    def centroids_long(self) -> DataFrame:
        return self._keep("centroids_long", vectors.user_centroids(self.purchases, self.content_vectors))

    @cached_property
    def centroids(self) -> DataFrame:
        """Each train buyer's mean product vector as an array."""
        return self._keep("centroids", vectors.dense_vectors(self.centroids_long, self.content_vocab, key="user_id"))

    @cached_property
    def searchable(self) -> DataFrame:
        """Products in the blocks in which buyers' lists look for them."""
        return self._keep("searchable", searchable_products(self.catalog, self.dense_vectors, self.forbidden))

    @cached_property
    def normalized(self) -> DataFrame:
        return self._keep("normalized", health.normalize_product_text(self.catalog, self.synonyms))

    @cached_property
    def health_vocab(self) -> DataFrame:
        return self._keep("health_vocab", health.health_vocabulary(self.normalized))

    @cached_property
    def product_health_vectors(self) -> DataFrame:
        return self._keep("product_health_vectors", health.product_health_vectors(self.normalized, self.health_vocab))

    @cached_property
    def profile_vectors(self) -> DataFrame:
        return self._keep("profile_vectors", health.profile_vectors(self.rules, self.health_vocab))

    @cached_property
    def forbidden(self) -> DataFrame:
        return self._keep("forbidden", health.forbidden_products(self.normalized, self.product_health_vectors,
                                         self.rules, self.profile_vectors))

    def context_grid(self) -> DataFrame:
        return features.context_score_grid(self.catalog, self.urgency, self.hour_affinity,
                                           self.season_affinity)

    def popularity(self) -> DataFrame:
        return features.product_popularity(self.train)


#: What recommending reads of a model.
SERVING_TABLES = ("catalog", "hour_affinity", "season_affinity", "train_defaults", "profiles", "purchases",
                  "session_shares", "forbidden", "centroids", "searchable")


class SavedModel:
    """The tables of a saved model under the names that :class:`Model` gives them.

    It answers requests like the model that was saved, without its log and without fitting.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._folder = folder
        for name in SERVING_TABLES:
            setattr(self, name, spark.read.parquet(f"{folder}/{name}"))

    def materialize(self, df: DataFrame, name: str) -> DataFrame:
        return scratch_table(df, self._folder, name)


def save_model(model: Model, store: str) -> None:
    """Write all tables that serving needs, then enter the model into the list at ``store``.

    A model is entered last and by one new file, so readers never see half of one,
    and a run that fails leaves the model before in use.
    """
    for name in SERVING_TABLES:
        getattr(model, name)
    spark = model.interactions.sparkSession
    entry = spark.range(1).select(F.current_timestamp().alias("saved_at"), F.lit(model._folder).alias("folder"))
    entry.coalesce(1).write.mode("append").parquet(f"{store}/models")


def load_model(spark: SparkSession, store: str) -> SavedModel:
    """The model that was saved last."""
    newest = spark.read.parquet(f"{store}/models").orderBy(F.desc("saved_at")).first()
    return SavedModel(spark, newest.folder)
