"""The products that can enter the lists of returning buyers, without scoring them row by row.

Every buyer may be recommended any product, so their number of pairs is that of
requests times products.  None of these pairs becomes a row here.  Requests and the
products of one category are dealt into blocks, a block of vectors is multiplied with
another at once, and only each request's best few products leave the task.

Whole blocks are left out by an upper bound.  Content is at most the length of the
buyer's vector, as those of products have length 1, and within one category only
urgency changes the context.  So a block can't win if its most urgent product, with the
greatest content possible, scores less than the last of the products that would fill
the category by urgency alone.

A list takes few products of one category.  Only a name that another category has too can
be passed over, so a search ends once it has that many products with names of their own.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cartwise.functions.dates import URGENCY_BANDS, URGENCY_LONG_LIFE, URGENCY_UNKNOWN, parse_expiry
from cartwise.functions.scores import CONTEXT_WEIGHTS
from cartwise.operators.features import lookup_context
from cartwise.operators.pairs import SLICE, best_by_name, every, meeting
from cartwise.operators.ranking import CATEGORY_CAP
from cartwise.operators.vectors import dot

#: Requests and products that meet in one task.
REQUESTS, PRODUCTS = 8192, 16384
#: Scores are compared after rounding, so nearly equal ones may tie.
ROUNDING = 1e-4


def searchable_products(catalog: DataFrame, dense_vectors: DataFrame, forbidden: DataFrame) -> DataFrame:
    """Products in stock with their vector, the profiles whose keywords forbid them (``banned``), those that
    forbid them in any way (``avoided``), whether no other category has their name
    (``unrivalled``), and their ``block``.

    A block holds products of one category that expire around the same time.
    """
    banned = forbidden.groupBy("product_id").agg(
        F.collect_set(F.when(F.col("by_keyword"), F.col("profile"))).alias("banned"), F.collect_set("profile").alias("avoided"))
    rows = (catalog.where(F.col("stock").isNull() | (F.col("stock") > 0))
            .select("product_id", "name", "category", F.unix_date(parse_expiry(F.col("expiration_date"))).alias("expires"))
            .join(dense_vectors, "product_id", "left").join(banned, "product_id", "left"))
    unrivalled = catalog.select("name", "category").distinct().groupBy("name").agg(
        (F.count(F.lit(1)) == 1).alias("unrivalled"))
    rows = rows.join(unrivalled, "name", "left").fillna(False, ["unrivalled"])
    place = F.row_number().over(Window.partitionBy("category").orderBy("expires", "product_id"))
    return rows.withColumn("block", F.xxhash64("category", F.floor((place - 1) / PRODUCTS)))


def urgency_on(day: int, expires: np.ndarray) -> np.ndarray:
    """Urgency on ``day`` of products that expire on the given days (not a number: unknown)."""
    left = expires - day
    return np.select([np.isnan(left), *[left <= bound for bound, _ in URGENCY_BANDS]],
                     [URGENCY_UNKNOWN, *[score for _, score in URGENCY_BANDS]], URGENCY_LONG_LIFE)


def matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Vectors as rows; one that is missing counts as zero."""
    return np.array([np.zeros(width) if vec is None else vec for vec in vectors]).reshape(len(vectors), width)


def best_of_block(rows: pd.DataFrame, products: pd.DataFrame) -> pd.DataFrame:
    """Each request's best products of a block by rounded score, then id, no name twice.

    There are up to ``n_items``, but none after the first ``CATEGORY_CAP`` with names of their own.
    ``rows`` holds the requests and, with a ``product_id``, what their users bought.  If
    these rows have a ``share``, it is the product's personal score, and requests get no
    other products than those; otherwise they get none of those.
    """
    shared = "share" in rows
    requests, bought = rows[rows["product_id"].isna()].drop_duplicates("request_id"), rows[rows["product_id"].notna()]
    products = products.sort_values("product_id").reset_index(drop=True)
    width = max((len(vec) for vec in [*products["vec"], *requests["vec"]] if vec is not None), default=0)
    vectors, users = matrix(products["vec"], width), matrix(requests["vec"], width)
    ids, names = products["product_id"].to_numpy(), products["name"].factorize()[0]
    owned = {user: np.searchsorted(ids, group) for user, group in bought.groupby("user_id")["product_id"]}
    shares = {user: group.to_numpy() for user, group in bought.groupby("user_id")["share"]} if shared else {}
    days, day = np.unique(requests["day"], return_inverse=True)
    urgency = np.array([urgency_on(one, products["expires"].to_numpy(float)) for one in days]).reshape(len(days), len(ids))
    profile, profiles = requests["profile"].factorize()
    banned = products["banned"].explode().dropna()
    which = profiles.get_indexer(banned)
    allowed = np.ones((len(profiles), len(ids)), bool)
    allowed[which[which >= 0], banned.index[which >= 0]] = False
    h, s, d = CONTEXT_WEIGHTS
    fit = h * requests["h_i"].to_numpy() + s * requests["s_i"].to_numpy()
    unrivalled, smaller_first = products["unrivalled"].to_numpy(bool), np.arange(len(ids))[::-1]
    personal, contextual, wanted = (requests[name].to_numpy() for name in ("personal", "contextual", "n_items"))
    found = [pd.DataFrame({"request_id": [], "product_id": [], "content": []})]
    for at in range(0, len(requests), SLICE):
        part = slice(at, at + SLICE)
        urgent = urgency[day[part]]
        own = users[part] @ vectors.T
        left_out = ~allowed[profile[part]] | (urgent <= 0) | shared
        for row, user in enumerate(requests["user_id"].iloc[part]):
            if user in owned and shared:
                own[row, owned[user]] = shares[user]
                left_out[row, owned[user]] = (~allowed[profile[part][row]] | (urgent[row] <= 0))[owned[user]]
            elif user in owned:
                left_out[row, owned[user]] = True
        # Worked out in place, as new arrays of this size cost more than the sums.
        urgent *= d
        urgent += fit[part, None]
        urgent *= contextual[part, None]
        own *= personal[part, None]
        own += urgent
        np.clip(own, 0, 1, out=own)
        own *= 1e4
        own += 0.5 + 1e-7
        order = np.floor(own, out=own)
        # One whole number that puts higher scores first, then smaller ids.
        order *= len(ids)
        order += smaller_first
        order[left_out] = -1
        row, place = best_by_name(order, names, wanted[part], unrivalled, CATEGORY_CAP)
        found.append(pd.DataFrame({"request_id": requests["request_id"].to_numpy()[part][row], "product_id": ids[place],
                                   "content": (users[part][row] * vectors[place]).sum(axis=1)}))
    return pd.concat(found)


def shortlist(requests: DataFrame, cands: DataFrame, products: DataFrame, top: DataFrame, purchases: DataFrame,
              hour_aff: DataFrame, season_aff: DataFrame) -> DataFrame:
    """``(request_id, product_id, content)`` of every product that a buyer's list may hold.

    ``requests`` has the buyer's ``vec`` and the weights of content (``personal``) and
    context (``contextual``), ``products`` comes from :func:`searchable_products`, and ``top``
    holds the first products of each date, profile and category by urgency, numbered
    by ``_c``.
    """
    groups = -(-requests.count() // REQUESTS) or 1
    urgent = (cands.join(products.select("product_id", "block"), "product_id")
              .groupBy("as_of_date", "category", "block").agg(F.max("d_i").alias("most_urgent")))
    bought = purchases.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_bought"))
    last = top.select(F.col("as_of_date").alias("_date"), F.col("profile").alias("_profile"),
                      F.col("category").alias("_category"), "_c", F.col("d_i").alias("filling"))
    fills = ((F.col("as_of_date") == F.col("_date")) & (F.col("profile") == F.col("_profile"))
             & F.col("category").eqNullSafe(F.col("_category"))
             & (F.col("n_items") + F.coalesce("n_bought", F.lit(0)) == F.col("_c")))
    reach = F.coalesce(F.least(F.sqrt(dot(F.col("vec"), F.col("vec"))), F.lit(1.0)), F.lit(0.0))
    missing = F.coalesce("filling", F.lit(0.0)) - F.col("most_urgent")
    can_win = F.col("personal") * F.col("reach") + ROUNDING >= F.col("contextual") * CONTEXT_WEIGHTS[2] * missing
    # The long vectors come last, so that only what meets in the end is shuffled with them.
    asked = (requests.withColumn("reach", reach).drop("vec").join(bought, "user_id", "left").join(urgent, "as_of_date")
             .join(last, fills, "left").where(can_win))
    asked = lookup_context(asked, hour_aff, season_aff, "ctx_hour", "ctx_season").select(
        F.pmod(F.xxhash64("request_id"), F.lit(groups)).alias("group"), "block", "request_id", "user_id", "profile",
        F.unix_date("as_of_date").alias("day"), "n_items", "h_i", "s_i", "personal", "contextual",
        F.lit(None).cast("long").alias("product_id"))
    owned = (requests.select(F.pmod(F.xxhash64("request_id"), F.lit(groups)).alias("group"), "user_id").distinct()
             .join(purchases, "user_id").join(products.select("product_id", "block"), "product_id"))
    asked = asked.join(requests.select("request_id", "vec").dropDuplicates(["request_id"]), "request_id")
    tasks = groups * products.select("block").distinct().count()
    return (meeting(asked.unionByName(owned, allowMissingColumns=True), products.withColumn("group", every(groups)), tasks)
            .applyInPandas(best_of_block, "request_id long, product_id long, content double"))


def session_shortlist(requests: DataFrame, products: DataFrame, shares: DataFrame, key: str, hour_aff: DataFrame,
                      season_aff: DataFrame) -> DataFrame:
    """``(request_id, product_id)`` of the products with a session share that a browser's list may hold.

    ``shares`` has each ``session`` share by ``key`` (request or user) and product.  An
    account that many people share has many requests and nearly every product, so these
    meet in blocks as well.
    """
    groups = -(-requests.count() // REQUESTS) or 1
    group = F.pmod(F.xxhash64("request_id"), F.lit(groups)).alias("group")
    shelves = products.select("product_id", "block", "category")
    known = (requests.select(group, F.col(key).alias("user_id")).distinct()
             .join(shares.select(F.col(key).alias("user_id"), "product_id", F.col("session").alias("share")), "user_id")
             .join(shelves, "product_id"))
    asked = (requests.withColumn("user_id", F.col(key)).withColumn("group", group)
             .join(known.select("group", "user_id", "block", "category").distinct(), ["group", "user_id"]))
    asked = lookup_context(asked, hour_aff, season_aff, "ctx_hour", "ctx_season").select(
        "group", "block", "request_id", "user_id", "profile", F.unix_date("as_of_date").alias("day"), "n_items", "h_i", "s_i",
        "personal", "contextual", F.lit(None).cast("array<double>").alias("vec"), F.lit(None).cast("long").alias("product_id"))
    rows = asked.unionByName(known.drop("category"), allowMissingColumns=True)
    shelf = products.drop("vec", "banned").withColumnRenamed("avoided", "banned").withColumns(
        {"vec": F.lit(None).cast("array<double>"), "group": every(groups)})
    return (meeting(rows, shelf, groups * products.select("block").distinct().count())
            .applyInPandas(best_of_block, "request_id long, product_id long, content double").drop("content"))
