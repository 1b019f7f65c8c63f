"""Data profiling reports over the interaction log and the product export.

Each function returns the table behind one chart or printout of an
exploratory analysis.  Counting jobs read the distinct log (replayed copies
counted once); null keys are left out of per-value counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cartwise.functions.cleaning import parse_price, strip_ws
from cartwise.functions.scores import action_score

QUARTILES = (0.25, 0.5, 0.75)
DAY_PARTS = (("night", 0, 5), ("morning", 6, 11), ("afternoon", 12, 17), ("evening", 18, 23))
# Shelf-life buckets of days left: (label, lower bound exclusive, upper bound inclusive).
FRESHNESS_BUCKETS = (("0-3", 0, 3), ("4-7", 3, 7), ("8-30", 7, 30), ("31+", 30, 9999))
COLD_START_THRESHOLD = 3


def table_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count, simple type name and null count of every column of each table.

    One aggregation per table computes every null count in a single scan.
    """
    out = None
    for name, df in tables.items():
        aggs = [F.count(F.lit(1)).alias("_n")] + [
            F.count_if(F.col(c).isNull()).alias(f"_null_{i}") for i, c in enumerate(df.columns)]
        stats = df.agg(*aggs)
        stack = ", ".join(f"'{c}', '{df.schema[c].dataType.simpleString()}', `_null_{i}`"
                          for i, c in enumerate(df.columns))
        rows = stats.selectExpr(
            f"'{name}' as table_name", "_n as n_rows",
            f"stack({len(df.columns)}, {stack}) as (column_name, data_type, n_nulls)")
        rows = rows.select("table_name", "column_name", "data_type", "n_rows",
                           F.col("n_nulls").cast("bigint"))
        out = rows if out is None else out.unionByName(rows)
    return out


def category_counts(log: DataFrame, products: DataFrame) -> DataFrame:
    a = (log.where(F.col("category").isNotNull()).groupBy("category").count()
         .select(F.lit("interactions").alias("source"), "category", F.col("count").alias("n")))
    b = (products.where(F.col("category_name").isNotNull()).groupBy("category_name").count()
         .select(F.lit("products").alias("source"), F.col("category_name").alias("category"),
                 F.col("count").alias("n")))
    return a.unionByName(b)


def top_products_by_count(log: DataFrame, k: int = 10) -> DataFrame:
    counts = log.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    top = counts.orderBy(F.col("n").desc(), F.col("product_id").asc()).limit(k)
    w = Window.orderBy(F.col("n").desc(), F.col("product_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "product_id", "n")


def _quantile_cols(col: F.Column, probs=QUARTILES):
    return F.percentile(col, F.array(*[F.lit(p) for p in probs]))


def price_values(products: DataFrame) -> DataFrame:
    return products.select("id", "name", parse_price("price").alias("parsed_price")).where(
        F.col("parsed_price").isNotNull())


def price_summary(products: DataFrame) -> DataFrame:
    """Count, mean, min, quartiles (linear interpolation) and max of parsed prices."""
    v = price_values(products)
    q = _quantile_cols(F.col("parsed_price"))
    return v.agg(F.count(F.lit(1)).alias("n"), F.avg("parsed_price").alias("mean"),
                 F.min("parsed_price").alias("min"), q.alias("_q"), F.max("parsed_price").alias("max")
                 ).select("n", "mean", "min", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
                          F.col("_q")[2].alias("q3"), "max")


def price_outliers(products: DataFrame, k: int = 8) -> DataFrame:
    """Prices above ``q3 + 1.5 * IQR``: their number and the ``k`` most expensive."""
    v = price_values(products)
    fence = v.agg(_quantile_cols(F.col("parsed_price"), (0.25, 0.75)).alias("_q")).select(
        (F.col("_q")[1] + F.lit(1.5) * (F.col("_q")[1] - F.col("_q")[0])).alias("fence"))
    out = v.crossJoin(F.broadcast(fence)).where(F.col("parsed_price") > F.col("fence"))  # one-row table
    n_out = out.agg(F.count(F.lit(1)).alias("n_outliers"))
    top = out.orderBy(F.col("parsed_price").desc(), F.col("id").asc()).limit(k)
    w = Window.orderBy(F.col("parsed_price").desc(), F.col("id").asc())
    return (top.crossJoin(F.broadcast(n_out))  # one-row table
            .select(F.row_number().over(w).cast("int").alias("rank"), "id", "name", "parsed_price",
                    "n_outliers", "fence"))


def histogram(values: DataFrame, col: str, bins: int, feature: str) -> DataFrame:
    """Equal-width histogram over [min, max]; the last bin includes max, empty
    bins are kept, and a constant column puts everything in bin 0."""
    spark = values.sparkSession
    v = values.select(F.col(col).cast("double").alias("x")).where(F.col("x").isNotNull())
    rng = v.agg(F.min("x").alias("lo"), F.max("x").alias("hi"))
    width = (F.col("hi") - F.col("lo")) / F.lit(bins)
    b = F.when(F.col("hi") == F.col("lo"), F.lit(0)).otherwise(
        F.least(F.floor((F.col("x") - F.col("lo")) / width), F.lit(bins - 1))).cast("int")
    counts = v.crossJoin(F.broadcast(rng)).groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("n"))  # one-row table
    all_bins = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    grid = all_bins.crossJoin(F.broadcast(rng))  # one-row table
    return (grid.join(counts, "bin", "left")
            .select(F.lit(feature).alias("feature"), "bin",
                    (F.col("lo") + F.col("bin") * width).alias("lower"),
                    (F.col("lo") + (F.col("bin") + 1) * width).alias("upper"),
                    F.coalesce("n", F.lit(0)).cast("bigint").alias("n")))


def ingredient_parts(products: DataFrame) -> DataFrame:
    return products.select(F.split(F.coalesce("ingredients", F.lit("")), ",", -1).alias("parts"))


def profile_histograms(log: DataFrame, products: DataFrame) -> DataFrame:
    price = price_values(products)
    activity = log.groupBy("user_id").agg(F.count(F.lit(1)).alias("x"))
    dlc = log.select(F.col("dlc_days").alias("x"))
    ing = ingredient_parts(products).select(F.size("parts").alias("x"))
    return (histogram(price, "parsed_price", 20, "price")
            .unionByName(histogram(activity, "x", 20, "user_activity"))
            .unionByName(histogram(dlc, "x", 30, "dlc_days"))
            .unionByName(histogram(ing, "x", 15, "ingredient_count")))


def user_activity_summary(log: DataFrame) -> DataFrame:
    per_user = log.groupBy("user_id").agg(F.count(F.lit(1)).cast("double").alias("c"))
    return per_user.agg(
        F.count(F.lit(1)).alias("n_users"), F.min("c").alias("min"), _quantile_cols(F.col("c")).alias("_q"),
        F.max("c").alias("max"), F.avg("c").alias("mean"),
        F.count_if(F.col("c") < COLD_START_THRESHOLD).alias("n_cold")
    ).select("n_users", "min", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
             F.col("_q")[2].alias("q3"), "max", "mean", "n_cold",
             (F.col("n_cold") / F.col("n_users")).alias("cold_share"))


def action_funnel(log: DataFrame) -> DataFrame:
    counts = log.groupBy("action").agg(F.count(F.lit(1)).alias("n"))
    total = counts.agg(F.sum("n").alias("_t"))
    return (counts.crossJoin(F.broadcast(total))  # one-row table
            .select("action", "n", (F.col("n") / F.col("_t")).alias("share")))


def health_profile_distribution(log: DataFrame) -> DataFrame:
    prof = log.select(F.coalesce("health_profile", F.lit("No profile")).alias("p"),
                      F.col("health_profile").isNull().alias("is_null"), "health_profile")
    stats = log.agg(F.count(F.lit(1)).alias("n_rows"),
                    F.count_if(F.col("health_profile").isNull()).alias("n_null"),
                    F.count_distinct("health_profile").alias("n_distinct"))
    full = prof.groupBy(F.col("p").alias("value")).agg(F.count(F.lit(1)).alias("n"))
    w_full = Window.orderBy(F.col("n").desc(), F.col("value").asc())
    full = (full.orderBy(F.col("n").desc(), F.col("value").asc()).limit(12)
            .withColumn("rank", F.row_number().over(w_full)).withColumn("kind", F.lit("full")))
    prim = prof.groupBy(strip_ws(F.substring_index("p", ",", 1)).alias("value")).agg(
        F.count(F.lit(1)).alias("n"))
    prim = (prim.orderBy(F.col("n").desc(), F.col("value").asc()).limit(8)
            .withColumn("rank", F.row_number().over(w_full)).withColumn("kind", F.lit("primary")))
    prim = prim.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy()))
    both = (full.crossJoin(F.broadcast(stats)).withColumn("share", F.col("n") / F.col("n_rows"))  # one-row table
            .drop("n_rows", "n_null", "n_distinct")
            .unionByName(prim))
    return (both.crossJoin(F.broadcast(stats))  # one-row table
            .select("kind", F.col("rank").cast("int"), "value", "n", "share",
                    (F.col("n_null") / F.col("n_rows")).alias("null_rate"), "n_distinct"))


def activity_by_time(log: DataFrame) -> DataFrame:
    part = None
    for name, lo, hi in DAY_PARTS:
        cond = F.col("hour").between(lo, hi)
        part = F.when(cond, F.lit(name)) if part is None else part.when(cond, F.lit(name))
    dims = log.select(F.col("hour").cast("string").alias("hour"), "season", part.alias("day_part"))
    stacked = dims.select(F.explode(F.array(
        F.struct(F.lit("hour").alias("dimension"), F.col("hour").alias("value")),
        F.struct(F.lit("season").alias("dimension"), F.col("season").alias("value")),
        F.struct(F.lit("day_part").alias("dimension"), F.col("day_part").alias("value")))).alias("d"))
    counts = (stacked.select("d.dimension", "d.value").where(F.col("value").isNotNull())
              .groupBy("dimension", "value").agg(F.count(F.lit(1)).alias("n")))
    peak = F.max("n").over(Window.partitionBy("dimension"))
    return counts.select("dimension", "value", "n", (F.col("n") == peak).alias("is_peak"))


def _crosstab(log: DataFrame, tab: str, row: F.Column, col: F.Column) -> DataFrame:
    pairs = log.select(row.alias("row_value"), col.alias("col_value")).where(
        F.col("row_value").isNotNull() & F.col("col_value").isNotNull())
    counts = pairs.groupBy("row_value", "col_value").agg(F.count(F.lit(1)).alias("n"))
    rows = counts.select("row_value").distinct()
    cols = counts.select("col_value").distinct()
    grid = rows.crossJoin(cols)  # observed levels of two low-cardinality dimensions
    return (grid.join(counts, ["row_value", "col_value"], "left")
            .select(F.lit(tab).alias("tab"), "row_value", "col_value",
                    F.coalesce("n", F.lit(0)).cast("bigint").alias("n")))


def activity_crosstabs(log: DataFrame) -> DataFrame:
    return (_crosstab(log, "hour_season", F.col("hour").cast("string"), F.col("season"))
            .unionByName(_crosstab(log, "season_action", F.col("season"), F.col("action"))))


def user_item_matrix(log: DataFrame) -> DataFrame:
    return (log.where(action_score("action").isNotNull()).groupBy("user_id", "product_id")
            .agg(F.count(F.lit(1)).alias("n")))


def matrix_sparsity(log: DataFrame) -> DataFrame:
    dims = log.agg(F.count_distinct("user_id").alias("n_users"),
                   F.count_distinct("product_id").alias("n_products"))
    filled = user_item_matrix(log).agg(F.count(F.lit(1)).alias("n_filled"))
    return dims.crossJoin(filled).select(  # two one-row tables
        "n_users", "n_products", "n_filled",
        (F.lit(1.0) - F.col("n_filled") / (F.col("n_users") * F.col("n_products"))).alias("sparsity"))


def top_products_by_score(log: DataFrame, k: int = 10, width: int = 22) -> DataFrame:
    totals = log.groupBy("product_id").agg(F.sum(action_score("action")).cast("bigint").alias("total_score"))
    top = totals.orderBy(F.col("total_score").desc_nulls_last(), F.col("product_id").asc()).limit(k)
    w = Window.orderBy(F.col("total_score").desc_nulls_last(), F.col("product_id").asc())
    ranked = top.select(F.row_number().over(w).cast("int").alias("rank"), "product_id", "total_score")
    names = log.select("product_id", "product_name").distinct()
    return (ranked.join(names, "product_id")
            .select("rank", "product_id", F.substring("product_name", 1, width).alias("short_name"),
                    "total_score").distinct())


def pareto_concentration(log: DataFrame, share: float = 80.0) -> DataFrame:
    """How many of the most engaging products reach ``share`` percent of total engagement.

    Products are ordered by total score descending (ties by id); ``n_80`` is
    the number whose running share stays below the target, plus one.  The
    running sum is taken over the distinct *total values* (a value histogram)
    rather than over products: within a run of equal totals the running
    share grows by the same step, so how many of them stay below the target
    is plain arithmetic.  No window ever spans the product table.
    """
    totals = log.groupBy("product_id").agg(
        F.coalesce(F.sum(action_score("action")), F.lit(0)).cast("double").alias("v"))
    hist = totals.groupBy("v").agg(F.count(F.lit(1)).alias("cnt"))
    grand = totals.agg(F.sum("v").alias("T"), F.count(F.lit(1)).alias("n_products"))
    w = Window.orderBy(F.col("v").desc()).rowsBetween(Window.unboundedPreceding, -1)
    h = (hist.withColumn("s_before", F.coalesce(F.sum(F.col("v") * F.col("cnt")).over(w), F.lit(0.0)))
         .crossJoin(F.broadcast(grand)))  # one-row table
    target = F.lit(share / 100.0) * F.col("T")
    # positions i = 1..cnt in this run have running sum s_before + i*v; count those below target
    room = target - F.col("s_before")
    fit = (F.when(F.col("T") <= 0, F.lit(0))
           .when(room <= 0, F.lit(0))
           .when(F.col("v") <= 0, F.lit(0))
           .otherwise(F.least(F.col("cnt"), F.ceil(room / F.col("v")) - 1)))
    return (h.agg(F.first("n_products").alias("n_products"),
                  (F.sum(fit) + 1).cast("bigint").alias("n_80"))
            .select(F.col("n_products").cast("bigint"), "n_80",
                    (F.col("n_80") / F.col("n_products")).alias("product_share")))


def freshness_buckets(log: DataFrame) -> DataFrame:
    spark = log.sparkSession
    d = F.col("dlc_days")
    label = None
    for name, lo, hi in FRESHNESS_BUCKETS:
        cond = (d > lo) & (d <= hi)
        label = F.when(cond, F.lit(name)) if label is None else label.when(cond, F.lit(name))
    counts = log.groupBy(label.alias("bucket")).agg(F.count(F.lit(1)).alias("n"))
    stats = log.agg(F.percentile(d.cast("double"), F.lit(0.5)).alias("median_days"),
                    (F.count_if(d <= 3) / F.count(F.lit(1))).alias("urgent_share"))
    names = spark.createDataFrame([(b[0], i) for i, b in enumerate(FRESHNESS_BUCKETS)],
                                  "bucket string, ord int")
    return (names.join(counts, "bucket", "left").crossJoin(F.broadcast(stats))  # one-row table
            .select("bucket", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
                    "median_days", "urgent_share"))


def ingredient_stats(products: DataFrame) -> DataFrame:
    parts = ingredient_parts(products)
    mean = parts.agg(F.avg(F.size("parts")).alias("mean_ingredients"))
    distinct = (parts.select(F.explode("parts").alias("p"))
                .select(strip_ws(F.lower("p")).alias("p")).where(F.col("p") != "")
                .agg(F.count_distinct("p").alias("n_distinct")))
    return mean.crossJoin(distinct)  # two one-row tables


APPROX_RSD = 0.01
APPROX_ACCURACY = 10_000
APPROX_PROBS = (0.5, 0.9, 0.99)


def approx_distinct_users(log: DataFrame, rsd: float = APPROX_RSD) -> DataFrame:
    """HyperLogLog++ estimate of distinct users per product (1% relative error).

    Copies do not change a distinct count, so the raw log is read directly;
    the sketch merges partially on each partition, so a hot product never
    gathers its users in one task.
    """
    return log.groupBy("product_id").agg(
        F.approx_count_distinct("user_id", rsd).cast("double").alias("n_users_approx"))


def approx_activity_quantiles(log: DataFrame, probs=APPROX_PROBS,
                              accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """Approximate quantiles (Greenwald-Khanna sketches, rank error n/accuracy)
    of interactions per user and of shelf life left."""
    per_user = log.groupBy("user_id").agg(F.count(F.lit(1)).cast("double").alias("x"))
    dlc = log.select(F.col("dlc_days").cast("double").alias("x")).where(F.col("x").isNotNull())
    parts = []
    for name, df in (("user_activity", per_user), ("dlc_days", dlc)):
        q = df.agg(F.percentile_approx("x", list(probs), accuracy).alias("q"),
                   F.count(F.lit(1)).alias("n_values"))
        parts.append(q.select(F.lit(name).alias("feature"), F.posexplode("q").alias("i", "value"),
                              "n_values")
                     .select("feature", F.element_at(F.array(*[F.lit(p) for p in probs]), F.col("i") + 1)
                             .alias("p"), F.col("value").cast("double"), "n_values"))
    return parts[0].unionByName(parts[1])
