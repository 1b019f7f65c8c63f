"""Jobs over a data folder: each takes ``(spark, folder)`` and returns a DataFrame.

The folder holds one Parquet dataset per input table (see
:mod:`cartwise.sources.tables`).  These are the entry points a scheduler
or notebook calls; the logic lives in :mod:`cartwise.operators`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.operators import catalog as cat_ops
from cartwise.operators import evaluation, features, health, pairs, profiling, recommend, serving, vectors
from cartwise.operators.log import LOG_COLUMNS, distinct_log, tasks_for, timed_log
from cartwise.operators.similar import most_similar
from cartwise.plans import offline
from cartwise.plans import serving as serve_plan
from cartwise.plans.model import REFERENCE_AS_OF, Model, load_model, save_model
from cartwise.plans.recommending import (buyer_shortlist, recommend_all, recommend_lists_for, recommend_with_parts,
                                         request_context)
from cartwise.session import job_folder
from cartwise.sources import csv_io, posts, stores
from cartwise.sources.tables import Tables
from cartwise.streaming import activity, history, ingest, request_stream


def model_of(spark: SparkSession, folder: str, with_rules: bool = False) -> Model:
    t = Tables(spark, folder)
    if with_rules:
        return Model(t.interactions, t.products, t.term_synonyms, t.diet_rules)
    return Model(t.interactions, t.products)


# ---------------------------------------------------------------- the clean log

def timed_interaction_log(spark: SparkSession, folder: str) -> DataFrame:
    """The clean log: one row per id, rows without event time dropped."""
    log = Tables(spark, folder).interactions
    return timed_log(log, LOG_COLUMNS, tasks_for(log))


def lookup_user_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """Every logged interaction of the users named in the request table."""
    t = Tables(spark, folder)
    keys = t.requests.where(F.col("user_id").isNotNull()).select("user_id").distinct()
    rows = t.interactions.join(keys, "user_id", "left_semi")
    return distinct_log(rows, ["user_id", "timestamp", "product_id", "action"])


def lookup_product_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """Every logged interaction with the products that lie in carts now."""
    t = Tables(spark, folder)
    keys = t.carts.select(F.explode("current_cart.product_id").alias("product_id")).distinct()
    return t.interactions.join(keys, "product_id", "left_semi").distinct()


def report_rejected_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Requests that get no list because of the length they ask for, and why."""
    return recommend.rejected_requests(Tables(spark, folder).requests)


def temporal_split(spark: SparkSession, folder: str) -> DataFrame:
    """Train/test label of every clean log row (first 80% in time order is train)."""
    return model_of(spark, folder).split.labelled.select("id", "split")


# ---------------------------------------------------------------- products

def clean_product_prices(spark: SparkSession, folder: str) -> DataFrame:
    return cat_ops.clean_product_prices(Tables(spark, folder).products)


def build_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return model_of(spark, folder).catalog


def expiry_urgency(spark: SparkSession, folder: str) -> DataFrame:
    return model_of(spark, folder).urgency


# ---------------------------------------------------------------- features

def user_health_profiles(spark: SparkSession, folder: str) -> DataFrame:
    return model_of(spark, folder).profiles


def category_encoding(spark: SparkSession, folder: str) -> DataFrame:
    return features.category_levels(timed_log(Tables(spark, folder).interactions, ["category"]))


def product_popularity(spark: SparkSession, folder: str) -> DataFrame:
    return model_of(spark, folder).popularity()


def default_context(spark: SparkSession, folder: str) -> DataFrame:
    """Typical hour and season of the test split (the evaluation context)."""
    return model_of(spark, folder).test_defaults


def hour_affinity(spark: SparkSession, folder: str) -> DataFrame:
    return model_of(spark, folder).hour_affinity


def season_affinity(spark: SparkSession, folder: str) -> DataFrame:
    return model_of(spark, folder).season_affinity


def context_score_grid(spark: SparkSession, folder: str) -> DataFrame:
    return model_of(spark, folder).context_grid()


def session_share_features(spark: SparkSession, folder: str) -> DataFrame:
    return features.session_share(model_of(spark, folder).split.labelled)


def scaled_features(spark: SparkSession, folder: str) -> DataFrame:
    m = model_of(spark, folder)
    return features.scaled_features(m.split.labelled, m.catalog)


# ---------------------------------------------------------------- text vectors

def content_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    return model_of(spark, folder).content_vocab


def content_vectors(spark: SparkSession, folder: str) -> DataFrame:
    return model_of(spark, folder).content_vectors


def item_similarity(spark: SparkSession, folder: str) -> DataFrame:
    m = model_of(spark, folder)
    return vectors.item_similarity(m.content_vectors, m.train_products)


def similar_products(spark: SparkSession, folder: str) -> DataFrame:
    """The five train products most similar to each train product."""
    m = model_of(spark, folder)
    products = m.train_products.join(m.dense_vectors, "product_id", "left").withColumn("name", F.lit(None).cast("string"))
    found = most_similar(products.withColumn("query_id", F.col("product_id")), products, 5)
    return found.select(F.col("query_id").alias("seed_id"), "rank", "product_id", "similarity")


def extend_similarity(spark: SparkSession, folder: str) -> DataFrame:
    m = model_of(spark, folder)
    return vectors.extend_similarity(m.content_vectors, m.catalog, m.train_products)


def content_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Content score of every catalog product for each requesting buyer.

    The output is by definition every (buyer, product) pair.  A pair without a common
    term, or with a product that has no vector, scores 0.
    """
    t = Tables(spark, folder)
    m = model_of(spark, folder)
    users = (t.requests.where(F.col("user_id").isNotNull()).select("user_id").distinct()
             .join(m.purchases.select("user_id").distinct(), "user_id", "left_semi"))
    return pairs.dot_products(users.join(m.centroids, "user_id", "left"), "user_id",
                              m.catalog.select("product_id").join(m.dense_vectors, "product_id", "left"), "product_id",
                              m.content_vocab.count(), "score_content")


# ---------------------------------------------------------------- requests

def _typed(spark: SparkSession, folder: str, m: Model) -> DataFrame:
    t = Tables(spark, folder)
    return recommend.request_user_types(t.requests, m.purchases, m.profiles)


def request_user_types(spark: SparkSession, folder: str) -> DataFrame:
    m = model_of(spark, folder)
    return _typed(spark, folder, m).select("request_id", "user_id", "user_type", "profile", "n_items")


def eligible_candidates(spark: SparkSession, folder: str) -> DataFrame:
    m = model_of(spark, folder)
    return recommend.eligible_candidates(_typed(spark, folder, m), m.catalog, m.purchases)


def guest_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    m = model_of(spark, folder)
    ctx, cands = request_context(Tables(spark, folder).requests, m)
    return recommend.guest_recommendations(ctx, cands, m.hour_affinity, m.season_affinity)


def session_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    m = model_of(spark, folder, with_rules=True)
    ctx, cands = request_context(Tables(spark, folder).requests, m)
    return recommend.session_recommendations(ctx, cands, m.hour_affinity, m.season_affinity,
                                             m.forbidden, m.session_shares, m.searchable)


def hybrid_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    m = model_of(spark, folder, with_rules=True)
    ctx, cands = request_context(Tables(spark, folder).requests, m)
    return recommend.hybrid_recommendations(ctx, cands, m.hour_affinity, m.season_affinity,
                                            buyer_shortlist(ctx, cands, m))


def recommend_for_requests(spark: SparkSession, folder: str) -> DataFrame:
    """One ranked, category-capped list per valid request, by user type."""
    t = Tables(spark, folder)
    return recommend_lists_for(t.requests, model_of(spark, folder, with_rules=True))


def recommend_requests_at_scale(spark: SparkSession, folder: str) -> DataFrame:
    """Answer the archive of past requests with today's model, with the score parts behind each place."""
    return recommend_with_parts(Tables(spark, folder).past_requests, model_of(spark, folder, with_rules=True))


def recommend_all_shoppers(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and save the model, then write ten recommendations for every registered shopper from the saved one."""
    out = job_folder(spark, "all_shoppers", folder)
    save_model(model_of(spark, folder, with_rules=True), out)
    lists = recommend_all(Tables(spark, folder).shoppers, load_model(spark, out), REFERENCE_AS_OF)
    lists.write.mode("overwrite").parquet(f"{out}/lists")
    return spark.read.parquet(f"{out}/lists")


def recent_session_scores(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return recommend.recent_session_scores(t.requests, _dlog(spark, folder, "user_id", "product_id", "timestamp", "action"))


# ---------------------------------------------------------------- health rules

def normalize_product_text(spark: SparkSession, folder: str) -> DataFrame:
    return model_of(spark, folder, with_rules=True).normalized


def health_profile_vectors(spark: SparkSession, folder: str) -> DataFrame:
    return model_of(spark, folder, with_rules=True).profile_vectors


def forbidden_products(spark: SparkSession, folder: str) -> DataFrame:
    return model_of(spark, folder, with_rules=True).forbidden


def check_cart_diets(spark: SparkSession, folder: str) -> DataFrame:
    """Warn shoppers of every product in their cart that conflicts with a diet or allergy they name."""
    t = Tables(spark, folder)
    return health.cart_conflicts(t.carts, t.shoppers, model_of(spark, folder, with_rules=True).forbidden)


def upsert_diet_rule(spark: SparkSession, folder: str, profile: str = "Low sodium diet",
                     keywords: tuple[str, ...] = ("sel", "sodium", "salt", "sels")) -> DataFrame:
    """Add or replace one diet profile in the folder's ``diet_rules`` and write the result.

    The updated table lives in the shared work folder and replaces the one of the run before.
    """
    t = Tables(spark, folder)
    path = job_folder(spark, "diet_rules", folder) + "/table"
    updated = health.upsert_profile(t.diet_rules, t.term_synonyms, profile, list(keywords))
    return stores.replace_rules_profile(spark, path, updated)


# ---------------------------------------------------------------- log tables

def partition_interaction_log(spark: SparkSession, folder: str) -> DataFrame:
    """Write the clean log partitioned by event date; rows per date."""
    path = job_folder(spark, "partitioned_log", folder) + "/table"
    stores.write_partitioned_log(Tables(spark, folder).interactions, path)
    return stores.partition_counts(spark, path)


def merge_products_by_barcode(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the product export into the product dimension table (by barcode)."""
    path = job_folder(spark, "product_dimension", folder) + "/table"
    updates = cat_ops.merge_products_by_barcode(Tables(spark, folder).products)
    return stores.upsert_table(spark, path, updates, ["barcode"])


def export_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Export interactions and products to header CSV folders; rows written per table."""
    t = Tables(spark, folder)
    out = job_folder(spark, "export", folder)
    return csv_io.export_tables(spark, {"interactions": t.interactions, "products": t.products}, out)


def ingest_interaction_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Validate API bodies, append accepted rows to the log table, quarantine the rest.

    Both tables keep what earlier runs wrote, and a post is added once only.
    Returns the log's rows of the posts that the folder holds now.
    """
    t = Tables(spark, folder)
    out = job_folder(spark, "ingest", folder)
    validated = posts.validate_posts(t.interaction_posts.dropDuplicates(["post_id"]))
    base = posts.last_id(t.interactions, posts.ingested_posts(spark, f"{out}/log"))
    stores.append_new(spark, f"{out}/log", posts.accepted_interactions(validated, base), "post_id")
    stores.append_new(spark, f"{out}/quarantine", posts.rejected_posts(validated), "post_id")
    return posts.ingested_posts(spark, f"{out}/log").join(t.interaction_posts, "post_id", "left_semi")


def stream_ingest_interaction_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Streaming ingestion of the posts folder; resumes from its checkpoint."""
    t = Tables(spark, folder)
    out = job_folder(spark, "ingest_stream", folder)
    base = posts.last_id(t.interactions, posts.ingested_posts(spark, f"{out}/log"))
    ingest.run_ingest_stream(spark, f"{folder.rstrip('/')}/interaction_posts.parquet", base, out)
    return ingest.ingested_log(spark, out)


def stream_hourly_category_activity(spark: SparkSession, folder: str) -> DataFrame:
    out = job_folder(spark, "hourly_activity", folder)
    activity.run_activity_stream(spark, f"{folder.rstrip('/')}/interactions.parquet", out)
    return activity.current_activity(spark, out)


# ---------------------------------------------------------------- serving

def purchase_history(spark: SparkSession, folder: str) -> DataFrame:
    return serving.purchase_history(_dlog(spark, folder, "user_id", "product_id", "timestamp", "action"))


def fallback_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return serving.fallback_recommendations(t.requests, _dlog(spark, folder, "user_id", "category"), t.products)


def request_reasons(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return serving.request_reasons(t.requests, _dlog(spark, folder, "user_id", "product_id", "action"), t.shoppers)


def serve_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    m = model_of(spark, folder, with_rules=True)
    return serve_plan.serve(t.requests, t.interactions, t.shoppers, t.products, m)


def stream_recommend_requests(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    m = model_of(spark, folder, with_rules=True)
    out = job_folder(spark, "request_stream", folder)
    history.run_history_stream(spark, f"{folder.rstrip('/')}/interactions.parquet", f"{out}/history")
    request_stream.run_request_stream(spark, f"{folder.rstrip('/')}/requests.parquet",
                                      history.read_history(spark, f"{out}/history"), t.shoppers, t.products, m, out)
    return request_stream.served(spark, out)


def cart_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    m = model_of(spark, folder)
    return m.materialize(serving.cart_recommendations(Tables(spark, folder).carts, m.catalog, m.dense_vectors), "carts")


# ---------------------------------------------------------------- offline fit and evaluation

def fit_recommender(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and save every model artifact as a Parquet table; one row per artifact."""
    m = model_of(spark, folder, with_rules=True)
    out = job_folder(spark, "model", folder)
    artifacts = {
        "catalog": m.catalog, "split": m.split.labelled.select("id", "split"),
        "hour_affinity": m.hour_affinity, "season_affinity": m.season_affinity,
        "user_profiles": m.profiles, "expiry": m.urgency, "content_vocabulary": m.content_vocab,
        "content_vectors": m.content_vectors,
        "item_similarity": vectors.item_similarity(m.content_vectors, m.train_products),
        "health_vocabulary": m.health_vocab, "profile_vectors": m.profile_vectors,
        "forbidden_products": m.forbidden, "default_context": m.train_defaults,
    }
    paths = stores.save_artifacts(artifacts, out)
    rows = [(n, spark.read.parquet(p).count(), p) for n, p in paths.items()]
    return spark.createDataFrame(rows, "artifact string, n_rows bigint, path string")


def build_feature_table(spark: SparkSession, folder: str) -> DataFrame:
    return offline.feature_table(model_of(spark, folder))


def offline_blend_scores(spark: SparkSession, folder: str) -> DataFrame:
    return offline.offline_blend_scores(model_of(spark, folder))


def feature_summary(spark: SparkSession, folder: str) -> DataFrame:
    return offline.feature_summary(model_of(spark, folder))


def ground_truth(spark: SparkSession, folder: str) -> DataFrame:
    return evaluation.ground_truth(model_of(spark, folder).test)


def sample_evaluation_users(spark: SparkSession, folder: str) -> DataFrame:
    return evaluation.sample_users(evaluation.ground_truth(model_of(spark, folder).test))


def baseline_ranking_metrics(spark: SparkSession, folder: str) -> DataFrame:
    m = model_of(spark, folder)
    truth, lists = offline.baseline_lists(m)
    return evaluation.ranking_metrics(lists, truth, truth.select("user_id").distinct())


def baseline_report_by_user_type(spark: SparkSession, folder: str) -> DataFrame:
    m = model_of(spark, folder)
    truth, lists = offline.baseline_lists(m)
    metrics = evaluation.ranking_metrics(lists, truth, truth.select("user_id").distinct())
    buyers = m.purchases.select("user_id").distinct().withColumn("_b", F.lit(True))
    types = (truth.select("user_id").distinct().join(buyers, "user_id", "left")
             .select("user_id", F.when(F.col("_b"), F.lit(3)).otherwise(F.lit(2)).alias("user_type")))
    return evaluation.report_by_type(metrics, types, evaluation.catalog_coverage(lists, m.catalog))


def baseline_list_diversity(spark: SparkSession, folder: str) -> DataFrame:
    m = model_of(spark, folder)
    truth, lists = offline.baseline_lists(m)
    return evaluation.list_diversity(lists, m.dense_vectors, m.train_products,
                                     truth.select("user_id").distinct())


def evaluate_recommender(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate the recommender on held-out engagement and write the metrics as one CSV file."""
    out = job_folder(spark, "evaluation", folder)
    metrics = offline.evaluate_recommender(model_of(spark, folder, with_rules=True))
    csv_io.write_csv(metrics.coalesce(1), f"{out}/metrics")
    return csv_io.read_csv(spark, f"{out}/metrics", metrics.schema)


def tune_blend_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Compare eleven mixes of personal and context score, and mark the best for browsers and buyers."""
    return offline.tune_blend_weights(model_of(spark, folder, with_rules=True))


# ---------------------------------------------------------------- profiling

def _dlog(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    return distinct_log(Tables(spark, folder).interactions, columns)


def table_profile(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return profiling.table_profile({"interactions": t.interactions, "products": t.products})


def category_counts(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.category_counts(_dlog(spark, folder, "category"), Tables(spark, folder).products)


def top_products_by_count(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.top_products_by_count(_dlog(spark, folder, "product_id"))


def price_summary(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.price_summary(Tables(spark, folder).products)


def price_outliers(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.price_outliers(Tables(spark, folder).products)


def profile_histograms(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.profile_histograms(_dlog(spark, folder, "user_id", "dlc_days"), Tables(spark, folder).products)


def user_activity_summary(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.user_activity_summary(_dlog(spark, folder, "user_id"))


def action_funnel(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.action_funnel(_dlog(spark, folder, "action"))


def health_profile_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.health_profile_distribution(_dlog(spark, folder, "health_profile"))


def activity_by_time(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.activity_by_time(_dlog(spark, folder, "hour", "season"))


def activity_crosstabs(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.activity_crosstabs(_dlog(spark, folder, "hour", "season", "action"))


def user_item_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.user_item_matrix(_dlog(spark, folder, "user_id", "product_id", "action"))


def matrix_sparsity(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.matrix_sparsity(_dlog(spark, folder, "user_id", "product_id", "action"))


def top_products_by_score(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.top_products_by_score(_dlog(spark, folder, "product_id", "product_name", "action"))


def pareto_concentration(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.pareto_concentration(_dlog(spark, folder, "product_id", "action"))


def freshness_buckets(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.freshness_buckets(_dlog(spark, folder, "dlc_days"))


def ingredient_stats(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.ingredient_stats(Tables(spark, folder).products)


def top_tfidf_terms(spark: SparkSession, folder: str) -> DataFrame:
    return vectors.top_tfidf_terms(Tables(spark, folder).products)


def approx_distinct_users_per_product(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.approx_distinct_users(Tables(spark, folder).interactions)


def approx_activity_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.approx_activity_quantiles(_dlog(spark, folder, "user_id", "dlc_days"))
