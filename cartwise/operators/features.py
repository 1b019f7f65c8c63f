"""Training features: popularity, encodings, profiles, context affinities,
session shares, scaling and the offline blended score."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cartwise.functions.cleaning import primary_profile
from cartwise.functions.scores import (OFFLINE_CONTENT_WEIGHTS, OFFLINE_SESSION_WEIGHTS,
                                       action_score, clip01, context_score, round_half_up)

HOURS = tuple(range(24))
SEASONS = ("winter", "spring", "summer", "autumn")
NEUTRAL_AFFINITY = 0.5


def product_popularity(train: DataFrame) -> DataFrame:
    """Summed action score and row count per product over train rows."""
    return (train.groupBy("product_id")
            .agg(F.coalesce(F.sum(action_score("action")), F.lit(0)).cast("bigint").alias("popularity"),
                 F.count(F.lit(1)).alias("n_interactions")))


def category_levels(timed: DataFrame) -> DataFrame:
    """Zero-based code per category (null as 'Unknown'), in code-point order.

    The level set is small; the global ordering runs over distinct levels only.
    """
    levels = timed.select(F.coalesce("category", F.lit("Unknown")).alias("category")).distinct()
    return levels.select("category", (F.row_number().over(Window.orderBy("category")) - 1)
                         .cast("int").alias("category_enc"))


def user_health_profiles(train: DataFrame) -> DataFrame:
    """Raw and primary profile from each user's first train row in (timestamp, id) order."""
    first = train.groupBy("user_id").agg(
        F.min_by(F.col("health_profile"), F.struct("timestamp", "id")).alias("raw_profile"))
    return first.select("user_id", "raw_profile", primary_profile("raw_profile").alias("primary_profile"))


def default_context(rows: DataFrame) -> DataFrame:
    """Typical hour (truncated exact median, null hour as 0) and most frequent
    lowercased season (null as 'Unknown', ties to the smallest) of ``rows``."""
    return rows.agg(
        F.percentile(F.coalesce("hour", F.lit(0)).cast("double"), F.lit(0.5)).cast("int")
        .alias("default_hour"),
        F.mode(F.lower(F.coalesce("season", F.lit("Unknown"))), deterministic=True)
        .alias("default_season"))


def _minmax_scaled(grouped: DataFrame, out: str) -> DataFrame:
    bounds = grouped.agg(F.min("mean_score").alias("_lo"), F.max("mean_score").alias("_hi"))
    scaled = F.when(F.col("_hi") == F.col("_lo"), F.lit(NEUTRAL_AFFINITY)).otherwise(
        (F.col("mean_score") - F.col("_lo")) / (F.col("_hi") - F.col("_lo")))
    return (grouped.crossJoin(F.broadcast(bounds))  # one-row table
            .select(*[c for c in grouped.columns], scaled.alias(out)))


def hour_affinity(train: DataFrame) -> DataFrame:
    """Mean action score per (hour, category), min-max scaled over all pairs."""
    g = (train.select(F.coalesce("hour", F.lit(0)).cast("int").alias("hour"),
                      F.coalesce("category", F.lit("Unknown")).alias("category"),
                      action_score("action").alias("s"))
         .groupBy("hour", "category").agg(F.avg("s").alias("mean_score"))
         .where(F.col("mean_score").isNotNull()))
    return _minmax_scaled(g, "h_i")


def season_affinity(train: DataFrame) -> DataFrame:
    """Mean action score per (lowercased season, category), min-max scaled."""
    g = (train.select(F.lower(F.coalesce("season", F.lit("Unknown"))).alias("season"),
                      F.coalesce("category", F.lit("Unknown")).alias("category"),
                      action_score("action").alias("s"))
         .groupBy("season", "category").agg(F.avg("s").alias("mean_score"))
         .where(F.col("mean_score").isNotNull()))
    return _minmax_scaled(g, "s_i")


def context_grid(spark) -> DataFrame:
    """Every (hour, season) pair: 24 x 4 rows."""
    return spark.createDataFrame([(h, s) for h in HOURS for s in SEASONS], "hour int, season string")


def lookup_context(rows: DataFrame, hour_aff: DataFrame, season_aff: DataFrame,
                   hour_col: str = "hour", season_col: str = "season",
                   category_col: str = "category") -> DataFrame:
    """Attach h_i and s_i for each row's (hour, category) and (season, category).

    Missing pairs and null categories give the neutral 0.5.  Both affinity
    tables are small (hours or seasons times categories).
    """
    h = hour_aff.select(F.col("hour").alias("_h"), F.col("category").alias("_hc"), "h_i")
    s = season_aff.select(F.col("season").alias("_s"), F.col("category").alias("_sc"), "s_i")
    out = (rows.join(h, (F.col(hour_col) == F.col("_h")) & (F.col(category_col) == F.col("_hc")), "left")
           .join(s, (F.col(season_col) == F.col("_s")) & (F.col(category_col) == F.col("_sc")), "left"))
    return (out.drop("_h", "_hc", "_s", "_sc")
            .withColumn("h_i", F.coalesce("h_i", F.lit(NEUTRAL_AFFINITY)))
            .withColumn("s_i", F.coalesce("s_i", F.lit(NEUTRAL_AFFINITY))))


def context_score_grid(catalog: DataFrame, urgency: DataFrame, hour_aff: DataFrame,
                       season_aff: DataFrame) -> DataFrame:
    """Context score of every catalog product at every hour and season."""
    spark = catalog.sparkSession
    prods = catalog.select("product_id", "category").join(urgency.select("product_id", "d_i"),
                                                          "product_id")
    rows = prods.crossJoin(F.broadcast(context_grid(spark)))  # fixed 96-row grid
    rows = lookup_context(rows, hour_aff, season_aff)
    return rows.select("hour", "season", "product_id", "h_i", "s_i", "d_i",
                       context_score(F.col("h_i"), F.col("s_i"), F.col("d_i")).alias("context"))


def session_share(labelled: DataFrame) -> DataFrame:
    """Per row, the user's score for the product over the user's total, within the split.

    Pair and user totals are grouped aggregations (partial on each
    partition, so a shared kiosk account does not pile into one task) joined
    back to the rows; a zero user total divides by 1.
    """
    scored = labelled.withColumn("_s", action_score("action"))
    pair = scored.groupBy("split", "user_id", "product_id").agg(
        F.coalesce(F.sum("_s"), F.lit(0)).alias("pair_sum"))
    user = scored.groupBy("split", "user_id").agg(F.coalesce(F.sum("_s"), F.lit(0)).alias("user_sum"))
    out = (scored.select("id", "split", "user_id", "product_id")
           .join(pair, ["split", "user_id", "product_id"]).join(user, ["split", "user_id"]))
    denom = F.when(F.col("user_sum") == 0, F.lit(1)).otherwise(F.col("user_sum"))
    return out.select("id", "split", (F.col("pair_sum") / denom).cast("double").alias("score_session"))


def scaled_features(labelled: DataFrame, catalog: DataFrame) -> DataFrame:
    """Price min-max scaled, shelf life and action score standardised, all
    with statistics fitted on train rows only (divisor 1 for a constant column)."""
    rows = (labelled.select("id", "split", "product_id", "dlc_days",
                            action_score("action").alias("score"))
            .join(catalog.select("product_id", F.col("price_da").alias("price")), "product_id", "left"))
    train = rows.where(F.col("split") == "train")
    stats = train.agg(F.min("price").alias("lo"), F.max("price").alias("hi"),
                      F.avg("dlc_days").alias("dm"), F.stddev_pop("dlc_days").alias("dsd"),
                      F.avg("score").alias("sm"), F.stddev_pop("score").alias("ssd"))

    def div(x):
        return F.when((x == 0) | x.isNull(), F.lit(1.0)).otherwise(x)

    return (rows.crossJoin(F.broadcast(stats))  # one-row table
            .select("id", "split",
                    ((F.col("price") - F.col("lo")) / div(F.col("hi") - F.col("lo"))).alias("price_scaled"),
                    ((F.col("dlc_days") - F.col("dm")) / div(F.col("dsd"))).alias("dlc_scaled"),
                    ((F.col("score") - F.col("sm")) / div(F.col("ssd"))).alias("score_scaled")))


def offline_blend(user_type, context, session, content) -> F.Column:
    """Offline blended score: context for guests, session+context for
    browsers, content+context for buyers; clipped to [0,1] and rounded to 4 decimals."""
    ws, wc = OFFLINE_SESSION_WEIGHTS
    wb, wx = OFFLINE_CONTENT_WEIGHTS
    raw = (F.when(user_type == 1, context)
           .when(user_type == 2, F.lit(ws) * session + F.lit(wc) * context)
           .otherwise(F.lit(wb) * content + F.lit(wx) * context))
    return round_half_up(clip01(raw), 4)


def one_hot(rows: DataFrame, train: DataFrame, column: str, name: str) -> DataFrame:
    """Add the one-hot encoding of ``column`` as the map ``name``, from its level to 1.

    Levels are fitted on ``train``; as usual the first in sorted order has no
    entry, and neither have null and levels that train lacks.  A map keeps levels
    apart that differ in case only, and any number of them.
    """
    levels = train.select(F.col(column).alias("_level")).where(F.col("_level").isNotNull()).distinct()
    first = levels.agg(F.min("_level").alias("_first"))
    fitted = levels.join(first, F.col("_level") != F.col("_first")).select("_level")
    hot = F.when(F.col("_level").isNotNull(), F.create_map("_level", F.lit(1))).otherwise(
        F.create_map().cast("map<string,int>"))
    return rows.join(fitted, rows[column] == F.col("_level"), "left").withColumn(name, hot).drop("_level")
