"""Diet and allergen filtering.

Product text (ingredients, allergens, name) is normalised into canonical
lowercase tokens through a synonym table.  A product is forbidden for a diet
profile when one of its tokens is a profile keyword, or when its health
TF-IDF vector is close (cosine > 0.25) to the profile's keyword vector.
Both rule tables are small dimension tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwise.functions.cleaning import strip_ws
from cartwise.functions.text import normalize_raw, split_words, with_bigrams, word_tokens
from cartwise.operators.vectors import HEALTH_MAX_FEATURES, SIM_DECIMALS, tfidf_fit, tfidf_transform

SIMILARITY_THRESHOLD = 0.25
STANDARD_PROFILE = "Standard"


def synonym_map(synonyms: DataFrame) -> DataFrame:
    """The synonym table folded into a one-row map column ``syn``.

    The rules table is a small fixed dimension; the map is broadcast to the
    tasks and looked up per token without any join.
    """
    return synonyms.agg(F.map_from_entries(F.collect_list(F.struct("token", "canonical"))).alias("syn"))


def map_tokens(tokens: F.Column, syn: F.Column) -> F.Column:
    """Replace each token by its canonical term once (never chaining)."""
    return F.transform(tokens, lambda t: F.coalesce(F.try_element_at(syn, t), t))


def normalize_product_text(catalog: DataFrame, synonyms: DataFrame) -> DataFrame:
    """``(product_id, normalized_text, tokens)`` for every catalog product."""
    raw = F.concat_ws(" ", F.coalesce("ingredients", F.lit("")), F.coalesce("allergens", F.lit("")),
                      F.coalesce("name", F.lit("")))
    rows = catalog.select("product_id", split_words(normalize_raw(raw)).alias("_w"))
    rows = rows.crossJoin(F.broadcast(synonym_map(synonyms)))  # one-row map
    mapped = rows.select("product_id", map_tokens(F.col("_w"), F.col("syn")).alias("_m"))
    return mapped.select("product_id", F.array_join("_m", " ").alias("normalized_text"),
                         F.array_sort(F.array_distinct("_m")).alias("tokens"))


def health_terms(text: F.Column) -> F.Column:
    return with_bigrams(word_tokens(text))


def health_vocabulary(normalized: DataFrame) -> DataFrame:
    docs = normalized.select(F.col("product_id").alias("doc_id"),
                             health_terms(F.col("normalized_text")).alias("terms"))
    return tfidf_fit(docs, HEALTH_MAX_FEATURES)


def product_health_vectors(normalized: DataFrame, vocab: DataFrame) -> DataFrame:
    docs = normalized.select(F.col("product_id").alias("doc_id"),
                             health_terms(F.col("normalized_text")).alias("terms"))
    return tfidf_transform(docs, vocab).withColumnRenamed("doc_id", "product_id")


def profile_documents(rules: DataFrame) -> DataFrame:
    """One document per profile: its keywords sorted and joined by spaces."""
    return rules.groupBy("profile").agg(
        F.array_join(F.array_sort(F.collect_set("keyword")), " ").alias("text"))


def profile_vectors(rules: DataFrame, vocab: DataFrame) -> DataFrame:
    """``(profile, term, weight)`` unit vectors of the profiles' keyword documents."""
    docs = profile_documents(rules).select(F.col("profile").alias("doc_id"),
                                           health_terms(F.col("text")).alias("terms"))
    return tfidf_transform(docs, vocab).withColumnRenamed("doc_id", "profile")


def forbidden_products(normalized: DataFrame, product_vecs: DataFrame, rules: DataFrame,
                       prof_vecs: DataFrame) -> DataFrame:
    """Every (profile, product) forbidden by keyword or by similarity.

    Keyword layer: token equi-join against the rules.  Similarity layer:
    term join of product vectors with the (small) profile vectors.
    """
    toks = normalized.select("product_id", F.explode("tokens").alias("keyword"))
    by_kw = (toks.join(F.broadcast(rules.select("profile", "keyword").distinct()), "keyword")
             .select("profile", "product_id").distinct()
             .withColumn("by_keyword", F.lit(True)))
    pv = prof_vecs.select("profile", "term", F.col("weight").alias("wp"))
    cos = (product_vecs.join(F.broadcast(pv), "term")
           .groupBy("profile", "product_id")
           .agg(F.round(F.sum(F.col("weight") * F.col("wp")), SIM_DECIMALS).alias("cosine")))
    both = by_kw.join(cos, ["profile", "product_id"], "full")
    return (both.select("profile", "product_id",
                        F.coalesce("by_keyword", F.lit(False)).alias("by_keyword"),
                        F.coalesce(F.col("cosine") > SIMILARITY_THRESHOLD, F.lit(False)).alias("by_similarity"),
                        F.coalesce("cosine", F.lit(0.0)).alias("cosine"))
            .where(F.col("by_keyword") | F.col("by_similarity")))


def upsert_profile(rules: DataFrame, synonyms: DataFrame, profile: str,
                   raw_keywords: list[str], normalize: bool = True) -> DataFrame:
    """Rules table with ``profile``'s keyword set replaced, one row per
    (profile, keyword).

    Keywords are lowercased and, when ``normalize``, mapped once through the
    synonym table; the result is a set.
    """
    spark = rules.sparkSession
    kw = spark.createDataFrame([(k,) for k in raw_keywords], "raw string").select(
        F.lower("raw").alias("k"))
    if normalize:
        kw = (kw.crossJoin(F.broadcast(synonym_map(synonyms)))  # one-row map
              .select(F.coalesce(F.try_element_at("syn", F.col("k")), F.col("k")).alias("k")))
    new_rows = kw.select(F.lit(profile).alias("profile"), F.col("k").alias("keyword")).distinct()
    kept = rules.where(F.col("profile") != F.lit(profile)).select("profile", "keyword")
    return kept.unionByName(new_rows).distinct()


def named_conditions(shoppers: DataFrame) -> DataFrame:
    """``(user_id, profile)`` for every diet or allergy that a shopper names, not only the first."""
    parts = F.transform(F.split("health_profile", "[.,]"), strip_ws)
    return (shoppers.select(F.col("id").alias("user_id"), F.explode(F.array_distinct(parts)).alias("profile"))
            .where(F.col("profile") != ""))


def cart_conflicts(carts: DataFrame, shoppers: DataFrame, forbidden: DataFrame) -> DataFrame:
    """Products in registered shoppers' carts that one of their conditions forbids, and by which rule."""
    items = carts.select("cart_id", "user_id", F.explode(F.array_distinct("current_cart.product_id")).alias("product_id"))
    return (items.join(named_conditions(shoppers), "user_id").join(forbidden, ["profile", "product_id"])
            .select("cart_id", "product_id", "profile", "by_keyword", "by_similarity"))
