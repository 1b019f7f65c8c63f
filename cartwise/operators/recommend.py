"""Recommendation for a table of requests.

``cands`` arguments are :func:`candidates_by_date` tables: the catalog
products eligible (stock and expiry) on each request date, with their
urgency.

Each request row carries a user (null for guests), a list length, an
optional hour, season, forced user type and health profile override, and
its own ``as_of`` time.  Requests are typed (1 guest, 2 browser without
purchases, 3 returning buyer), their context is resolved, candidates are
filtered for stock, expiry, past purchases and diet rules, scored, and
diversified with :func:`cartwise.operators.ranking.diversify`.

Guest scores depend only on (hour, season, date) and the product, so guest
lists are computed once per distinct context and then shared by every guest
request with that context.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cartwise.functions.cleaning import primary_profile
from cartwise.functions.scores import (SERVING_CONTENT_WEIGHTS, SERVING_SESSION_WEIGHTS,
                                       action_score, clip01, context_score, live_action_score)
from cartwise.functions.dates import parse_expiry, urgency, utc_date
from cartwise.operators.buyer_search import session_shortlist, urgency_on
from cartwise.operators.features import lookup_context
from cartwise.operators.pairs import SLICE, TASKS, block_count, block_of, every, meet, together
from cartwise.operators.ranking import CATEGORY_CAP, MAX_ITEMS, diversify

DEFAULT_ITEMS = 10
PURCHASE = "purchase"
SESSION_HOURS = 24
#: Requests of one user and day that are summed together, and groups in which users are.
TOGETHER, USER_GROUPS = 32, 64
#: More than the parts that one user's requests of a day can have.
MOST_PARTS = 10**9
LIST_COLUMNS = ["request_id", "rank", "product_id", "name", "category", "score_final"]


def valid_requests(requests: DataFrame) -> DataFrame:
    """Requests whose list length is null (10) or 1-50, with ``n_items``."""
    ok = F.col("n").isNull() | F.col("n").between(1, MAX_ITEMS)
    return requests.where(ok).withColumn("n_items", F.coalesce("n", F.lit(DEFAULT_ITEMS)).cast("int"))


def rejected_requests(requests: DataFrame) -> DataFrame:
    ok = F.col("n").isNull() | F.col("n").between(1, MAX_ITEMS)
    return requests.where(~ok).select("request_id", "user_id", "n", "as_of",
                                      F.lit(f"n must be between 1 and {MAX_ITEMS}").alias("reason"))


def train_purchases(train: DataFrame) -> DataFrame:
    """Distinct (user_id, product_id) bought (action exactly 'purchase') in train."""
    return train.where(F.col("action") == PURCHASE).select("user_id", "product_id").distinct()


def request_user_types(requests: DataFrame, purchases: DataFrame, profiles: DataFrame) -> DataFrame:
    """Valid requests with ``user_type``, effective primary ``profile`` and ``n_items``.

    Type: the forced type, else 1 for a null user, 3 for a user with a train
    purchase (``purchases``: distinct train (user, product) purchases), else 2.  Profile: the request override, else the user's first
    train profile; null or 'None' means 'Standard'.
    """
    buyers = purchases.select("user_id").distinct().withColumn("_buyer", F.lit(True))
    prof = profiles.select("user_id", "raw_profile")
    r = valid_requests(requests).join(buyers, "user_id", "left").join(prof, "user_id", "left")
    utype = F.coalesce(F.col("force_user_type"),
                       F.when(F.col("user_id").isNull(), F.lit(1))
                       .when(F.col("_buyer"), F.lit(3)).otherwise(F.lit(2))).cast("int")
    raw = F.coalesce(F.col("health_profile"), F.col("raw_profile"))
    return r.select("request_id", "user_id", utype.alias("user_type"),
                    primary_profile(raw).alias("profile"), "n_items", "hour", "season", "as_of")


def with_context(typed: DataFrame, defaults: DataFrame) -> DataFrame:
    """Effective hour, lowercased season and UTC date of each request.

    ``defaults`` is the one-row table of :func:`features.default_context`.
    """
    return (typed.crossJoin(F.broadcast(defaults))  # one-row table
            .withColumn("ctx_hour", F.coalesce(F.col("hour"), F.col("default_hour")).cast("int"))
            .withColumn("ctx_season", F.coalesce(F.lower("season"), F.col("default_season")))
            .withColumn("as_of_date", utc_date(F.col("as_of")))
            .drop("default_hour", "default_season"))


def candidates_by_date(catalog: DataFrame, dates: DataFrame) -> DataFrame:
    """Catalog products in stock (or unknown stock) and unexpired on each date.

    ``dates`` holds the distinct request dates: a short list bounded by the
    serving window, broadcast to the catalog.
    """
    prods = catalog.where(F.col("stock").isNull() | (F.col("stock") > 0)).select(
        "product_id", "name", "category", parse_expiry(F.col("expiration_date")).alias("_exp"))
    rows = prods.crossJoin(F.broadcast(dates))  # distinct request dates
    days = F.datediff(F.col("_exp"), F.col("as_of_date"))
    return (rows.withColumn("d_i", urgency(days)).where(F.col("d_i") > 0)
            .select("as_of_date", "product_id", "name", "category", "d_i"))


def request_dates(requests: DataFrame) -> DataFrame:
    return requests.select("as_of_date").distinct()


def eligible_candidates(typed: DataFrame, catalog: DataFrame, purchases: DataFrame) -> DataFrame:
    """(request_id, product_id) pairs a valid request may be recommended.

    Requests meet products in blocks, together with what the users of a block bought, so
    the pairs themselves are never shuffled.
    """
    groups, blocks = block_count(typed), block_count(catalog)
    buyer = (F.col("user_type") == 3) & F.col("user_id").isNotNull()
    asked = typed.where(F.col("as_of").isNotNull()).select(
        "request_id", buyer.alias("buyer"), F.coalesce("user_id", F.lit(0)).cast("long").alias("user_id"),
        F.unix_date(utc_date(F.col("as_of"))).alias("day"), block_of("request_id", groups).alias("group"))
    bought = (asked.where("buyer").select("group", "user_id").distinct()
              .join(purchases.where(F.col("product_id").isNotNull()), "user_id")
              .select("group", "user_id", F.col("product_id").alias("bought"), block_of("product_id", blocks).alias("block")))
    products = catalog.where(F.col("stock").isNull() | (F.col("stock") > 0)).select(
        "product_id", F.unix_date(parse_expiry(F.col("expiration_date"))).alias("expires"),
        block_of("product_id", blocks).alias("block"), every(groups).alias("group"))

    def pairs(rows: pa.Table, shelf: pa.Table) -> pa.Table:
        requests, bought = rows.filter(rows["bought"].is_null()), rows.filter(rows["bought"].is_valid())
        ids, expires = shelf["product_id"].combine_chunks(), shelf["expires"].to_numpy().astype(float)
        users, user = np.unique(bought["user_id"].to_numpy(), return_inverse=True)
        had = np.zeros((len(users) + 1, len(ids)), bool)  # the last row is for users who bought none of these
        place = pc.index_in(bought["bought"], ids).to_numpy()
        there = ~np.isnan(place.astype(float))
        had[user[there], place[there].astype(int)] = True
        out = []
        for at in range(0, requests.num_rows, SLICE):
            part = requests.slice(at, SLICE)
            who = pc.index_in(part["user_id"], pa.array(users, "int64")).fill_null(len(users)).to_numpy()
            days, day = np.unique(part["day"].to_numpy(), return_inverse=True)
            fresh = np.array([urgency_on(one, expires) > 0 for one in days])
            row, column = np.nonzero(fresh[day] & ~had[np.where(part["buyer"].to_numpy(), who, len(users))])
            out.append(pa.table({"request_id": part["request_id"].combine_chunks().take(pa.array(row)),
                                 "product_id": ids.take(pa.array(column))}))
        return together(out, {"request_id": "int64", "product_id": "int64"})

    rows = asked.withColumn("block", every(blocks)).unionByName(bought, allowMissingColumns=True)
    return meet(rows, products, groups * blocks, pairs, "request_id long, product_id long")


def guest_recommendations(typed_ctx: DataFrame, cands: DataFrame, hour_aff: DataFrame,
                          season_aff: DataFrame) -> DataFrame:
    """Lists for type-1 requests by context alone, computed once per context.

    Within one category every product shares h_i and s_i, so its order
    there is by urgency then id whatever the hour and season: the per-date
    pruning (best row per name, best ``MAX_ITEMS`` per category) is done
    once per date, before contexts are scored.
    """
    guests = typed_ctx.where(F.col("user_type") == 1)
    dates = guests.select("as_of_date").distinct()
    contexts = guests.select("ctx_hour", "ctx_season", "as_of_date").distinct()
    rows = contexts.join(context_top_lists(cands.join(dates, "as_of_date"), ["as_of_date"]), "as_of_date")
    rows = rows.withColumn("n_items", F.lit(MAX_ITEMS))
    rows = lookup_context(rows, hour_aff, season_aff, "ctx_hour", "ctx_season")
    rows = rows.withColumn("score_final", clip01(context_score(F.col("h_i"), F.col("s_i"), F.col("d_i"))))
    lists = diversify(rows, ["ctx_hour", "ctx_season", "as_of_date"])
    out = guests.select("request_id", "ctx_hour", "ctx_season", "as_of_date", "n_items").join(
        lists, ["ctx_hour", "ctx_season", "as_of_date"])
    return out.where(F.col("rank") <= F.col("n_items")).select(*LIST_COLUMNS)


def context_top_lists(pool: DataFrame, keys: list[str], depth: int = MAX_ITEMS) -> DataFrame:
    """Per ``keys`` and category, the first ``depth`` distinct names in
    context order (urgency descending, then product id), with ``_c`` their
    position.  Both windows are ``row_number <= literal`` filters, which
    Spark limits per partition before the shuffle, so a large category
    never travels whole."""
    by_name = Window.partitionBy(*keys, "category", "name").orderBy(
        F.col("d_i").desc(), F.col("product_id").asc())
    by_cat = Window.partitionBy(*keys, "category").orderBy(F.col("d_i").desc(), F.col("product_id").asc())
    return (pool.withColumn("_k", F.row_number().over(by_name)).where(F.col("_k") == 1)
            .withColumn("_c", F.row_number().over(by_cat)).where(F.col("_c") <= depth).drop("_k"))


def filling_lists(pool: DataFrame, products: DataFrame | None) -> DataFrame:
    """:func:`context_top_lists` per date and profile, up to the products that are sure to fill a category.

    A session share only moves a product up.  So behind ``CATEGORY_CAP`` products whose
    names no other category has, none without a share can enter a list.
    """
    top = context_top_lists(pool, ["as_of_date", "profile"])
    if products is None:
        return top
    before = Window.partitionBy("as_of_date", "profile", "category").orderBy("_c").rowsBetween(Window.unboundedPreceding, -1)
    return (top.join(products.select("product_id", "unrivalled"), "product_id")
            .withColumn("_ahead", F.count_if("unrivalled").over(before)).where(F.col("_ahead") < CATEGORY_CAP)
            .drop("_ahead", "unrivalled"))


def blended(ctx: DataFrame, weights: tuple[float, float]) -> DataFrame:
    """``ctx`` with the weights of the personal and the context score, unless it has its own for each request."""
    if "personal" in ctx.columns:
        return ctx
    return ctx.withColumns({"personal": F.lit(weights[0]), "contextual": F.lit(weights[1])})


def train_session_shares(train: DataFrame) -> DataFrame:
    """Each product's share of the user's summed train action scores."""
    s = train.select("user_id", "product_id", action_score("action").alias("s")).where(
        F.col("s").isNotNull())
    pair = s.groupBy("user_id", "product_id").agg(F.sum("s").alias("ps"))
    tot = pair.groupBy("user_id").agg(F.sum("ps").alias("ts"))
    return (pair.join(tot, "user_id").where(F.col("ts") > 0)
            .select("user_id", "product_id", (F.col("ps") / F.col("ts")).alias("session")))


def _session_rows(rows: DataFrame, shares: DataFrame) -> DataFrame:
    key = "request_id" if "request_id" in shares.columns else "user_id"
    rows = rows.join(shares.select(key, "product_id", "session"), [key, "product_id"], "left")
    score = clip01(F.col("personal") * F.coalesce("session", F.lit(0.0)) + F.col("contextual") * F.col("context"))
    return rows.withColumn("score_final", score)


def session_recommendations(typed_ctx: DataFrame, cands: DataFrame, hour_aff: DataFrame,
                            season_aff: DataFrame, forbidden: DataFrame,
                            shares: DataFrame, products: DataFrame | None = None) -> DataFrame:
    """Lists for type-2 requests: ``0.4 * session + 0.6 * context`` after the
    full health pre-filter (keyword and similarity layers).

    ``shares(user_id | request_id, product_id, session)`` holds the session
    share per user (training history) or per request (live session), and ``products``
    comes from :func:`cartwise.operators.buyer_search.searchable_products`.  With it,
    only the best products of each session are joined with requests, else all of them, and
    a top list ends once its category is sure to be full.

    Only two kinds of product can enter a browser's list: products with a
    session share, and, per category, the first n distinct names in context
    order.  Inside a category every product shares h_i and s_i and urgency
    bands differ by at least 0.2, so the context order is urgency then id on
    a given date, and a session share only moves a product up.  Hence a
    product without a share that the walk can pick is among the first n
    distinct names of its category in that order.  Those top lists depend
    only on (date, profile), so they are built once per pair instead of once
    per request, and no request is ever joined with the whole catalog.
    """
    reqs = blended(typed_ctx.where(F.col("user_type") == 2), SERVING_SESSION_WEIGHTS)
    banned = forbidden.select("profile", "product_id")
    keys = reqs.select("as_of_date", "profile").distinct()
    pool = cands.join(keys, "as_of_date").join(banned, ["profile", "product_id"], "left_anti")
    top = filling_lists(pool, products)
    if "personal" in typed_ctx.columns:  # without context, the first products by id fill a list
        top = top.unionByName(filling_lists(pool.withColumn("d_i", F.lit(0.0)), products))
    from_context = (reqs.select("request_id", "as_of_date", "profile", "n_items")
                    .join(top.select("as_of_date", "profile", "product_id", "_c"), ["as_of_date", "profile"])
                    .where(F.col("_c") <= F.col("n_items")).select("request_id", "product_id"))
    key = "request_id" if "request_id" in shares.columns else "user_id"
    if products is None:
        from_session = reqs.select("request_id", key).join(shares.select(key, "product_id"), key).select(
            "request_id", "product_id")
    else:
        from_session = session_shortlist(reqs, products, shares, key, hour_aff, season_aff)
    pairs = from_context.unionByName(from_session).distinct()
    rows = (pairs.join(reqs.select("request_id", "user_id", "profile", "n_items", "ctx_hour", "ctx_season",
                                   "as_of_date", "personal", "contextual"), "request_id")
            .join(cands, ["as_of_date", "product_id"])
            .join(banned, ["profile", "product_id"], "left_anti"))
    rows = lookup_context(rows, hour_aff, season_aff, "ctx_hour", "ctx_season").withColumn(
        "context", context_score(F.col("h_i"), F.col("s_i"), F.col("d_i")))
    return diversify(_session_rows(rows, shares), ["request_id"]).select(*LIST_COLUMNS)


def hybrid_recommendations(typed_ctx: DataFrame, cands: DataFrame, hour_aff: DataFrame,
                           season_aff: DataFrame, content: DataFrame) -> DataFrame:
    """Lists for type-3 requests: ``0.4 * content + 0.6 * context``.

    ``content(request_id, product_id, content)`` holds the products that can enter each
    list (:func:`cartwise.operators.buyer_search.shortlist`), so requests meet no others.
    """
    reqs = blended(typed_ctx.where(F.col("user_type") == 3), SERVING_CONTENT_WEIGHTS).select(
        "request_id", "n_items", "ctx_hour", "ctx_season", "as_of_date", "personal", "contextual")
    rows = reqs.join(content, "request_id").join(cands, ["as_of_date", "product_id"])
    rows = lookup_context(rows, hour_aff, season_aff, "ctx_hour", "ctx_season").withColumn(
        "context", context_score(F.col("h_i"), F.col("s_i"), F.col("d_i")))
    score = clip01(F.col("personal") * F.col("content") + F.col("contextual") * F.col("context"))
    return diversify(rows.withColumn("score_final", score), ["request_id"]).select(*LIST_COLUMNS)


def events_near(log: DataFrame, requests: DataFrame, hours: int) -> DataFrame:
    """The rows of ``log`` from the ``hours`` before the first of ``requests`` until the last.

    Their bounds are fixed values, so scans skip the files and row groups of other
    times, and of a log partitioned by ``event_date`` only the days in question are read.
    """
    bounds = requests.agg(F.min(F.unix_micros("as_of")), F.max(F.unix_micros("as_of"))).first()
    if bounds[0] is None:
        return log.limit(0)
    first, last = (F.timestamp_micros(F.lit(micros)) for micros in (bounds[0] - hours * 3_600_000_000, bounds[1]))
    if "event_date" in log.columns:
        log = log.where(F.col("event_date").between(utc_date(first), utc_date(last)))
    return log.where(F.col("timestamp").between(first, last))


def _window_sums(rows: pa.Table, events: pa.Table) -> pa.Table:
    """Each request's summed weights per product over the events of its user in its window."""
    products = events["product_id"].combine_chunks().dictionary_encode(null_encoding="encode")
    users, times = events["user_id"].to_numpy(), events["time"].to_numpy()
    order = np.lexsort((times, users))
    users, times, weights = users[order], times[order], events["w"].to_numpy()[order]
    product = products.indices.to_numpy()[order]
    request, found, scores, totals = [], [], [], []
    for number, (user, first, last) in enumerate(zip(*(rows[name].to_numpy() for name in ("user_id", "lo", "hi")))):
        start, stop = np.searchsorted(users, user, "left"), np.searchsorted(users, user, "right")
        start, stop = start + np.searchsorted(times[start:stop], [first, last + 1])
        if start == stop:
            continue
        known, place = np.unique(product[start:stop], return_inverse=True)
        score = np.bincount(place, weights[start:stop]).astype(np.int64)
        request.append(np.full(len(known), number))
        found.append(known)
        scores.append(score)
        totals.append(np.full(len(known), score.sum()))
    request, found, scores, totals = (np.concatenate([np.empty(0, np.int64), *part]) for part in (request, found, scores, totals))
    return pa.table({"request_id": rows["request_id"].combine_chunks().take(pa.array(request)),
                     "product_id": products.dictionary.take(pa.array(found)), "session_score": scores, "total": totals})


def recent_session_scores(requests: DataFrame, log: DataFrame, hours: int = SESSION_HOURS) -> DataFrame:
    """Live action weights per (request, product) over ``[as_of - 24h, as_of]``.

    Requests of one day meet the events of that day and of those before it that their
    windows reach into.  An account that many people share has many of both, so its
    requests are dealt out, at most about ``TOGETHER`` to a group.  A request's sums are
    complete within its group, so the pairs of requests and events are never rows of a table.
    """
    def day(micros: Column) -> Column:
        return F.floor(micros / 86_400_000_000)

    r = requests.where(F.col("user_id").isNotNull() & F.col("as_of").isNotNull() & F.col("request_id").isNotNull()).select(
        "request_id", "user_id", "as_of", F.unix_micros("as_of").alias("hi"))
    r = r.withColumns({"lo": F.col("hi") - hours * 3_600_000_000, "day": day(F.col("hi"))})
    busy = r.groupBy("user_id", "day").agg(F.ceil(F.count(F.lit(1)) / TOGETHER).alias("parts"))
    group = F.pmod(F.xxhash64("user_id"), F.lit(USER_GROUPS)).alias("group")
    asked = r.drop("as_of").join(busy, ["user_id", "day"]).select(
        group, (F.col("day") * MOST_PARTS + F.pmod(F.xxhash64("request_id"), "parts")).alias("block"),
        "request_id", "user_id", "lo", "hi")
    time = F.unix_micros("timestamp")
    events = (events_near(log, r, hours)
              .select("user_id", "product_id", time.alias("time"), live_action_score("action").cast("long").alias("w"),
                      F.explode(F.sequence(day(time), day(time + hours * 3_600_000_000))).alias("day"))
              .join(busy, ["user_id", "day"])
              .select(group, "user_id", "product_id", "time", "w", "day",
                      F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"))
              .withColumn("block", F.col("day") * MOST_PARTS + F.col("part")).drop("day", "part"))
    sums = meet(asked, events, TASKS, _window_sums, "request_id long, product_id long, session_score long, total long")
    if not r.groupBy("request_id").count().where("count > 1").isEmpty():  # rows with one id count together
        sums = sums.groupBy("request_id", "product_id").agg(F.sum("session_score").alias("session_score"))
        sums = sums.join(sums.groupBy("request_id").agg(F.sum("session_score").alias("total")), "request_id")
    return sums.select("request_id", "product_id", "session_score",
                       (F.col("session_score") / F.col("total")).alias("session_share"))
