"""Browser and buyer lists recomputed in pandas from their definitions.

Inputs are other jobs' outputs that have their own checks (catalog, urgency
dates, affinities, split, diet filters, content scores); the scoring,
exclusions and greedy walk here are written out row by row.
"""

import math
import os

import pandas as pd
import pytest

from cartwise.operators import buyer_search
from cartwise.plans import jobs
from cartwise.sources.tables import Tables

SCORES = {"search": 1, "view": 2, "click": 2, "add_to_cart": 3, "purchase": 4}


def band(days):
    if days is None or (isinstance(days, float) and math.isnan(days)):
        return 0.5
    return 0.0 if days <= 0 else 1.0 if days <= 3 else 0.8 if days <= 7 else 0.5 if days <= 30 else 0.2


def walk(rows, n):
    chosen, names, cats = [], set(), {}
    for r in sorted(rows, key=lambda r: (-math.floor(r["score"] * 1e4 + 0.5 + 1e-7), r["product_id"])):
        if len(chosen) == n:
            break
        cat = r["category"] if isinstance(r["category"], str) else None
        if r["name"] in names or cats.get(cat, 0) >= 2:
            continue
        chosen.append(r["product_id"])
        names.add(r["name"])
        cats[cat] = cats.get(cat, 0) + 1
    return chosen


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def inputs(spark, data_root, request):
    path = os.path.join(data_root, request.param)
    t = Tables(spark, path)
    m = jobs.model_of(spark, path, with_rules=True)
    catalog = m.catalog.toPandas()
    expiry = m.urgency.select("product_id", "expiry_date").toPandas()
    catalog = catalog.merge(expiry, on="product_id")
    typed = jobs.request_user_types(spark, path).toPandas()
    reqs = t.requests.toPandas().merge(typed[["request_id", "user_type", "profile", "n_items"]], on="request_id")
    train = m.train.toPandas()
    hours = {(r.hour, r.category): r.h_i for r in m.hour_affinity.toPandas().itertuples()}
    seasons = {(r.season, r.category): r.s_i for r in m.season_affinity.toPandas().itertuples()}
    default = m.train_defaults.toPandas().iloc[0]
    forb = m.forbidden.toPandas()
    content = jobs.content_scores(spark, path).toPandas()
    return path, catalog, reqs, train, hours, seasons, default, forb, content


def _candidates(req, catalog, hours, seasons, default):
    day = pd.Timestamp(req.as_of).tz_localize(None).normalize() if pd.Timestamp(req.as_of).tzinfo is None \
        else pd.Timestamp(req.as_of).tz_convert("UTC").tz_localize(None).normalize()
    hour = req.hour if not pd.isna(req.hour) else default.default_hour
    season = req.season.lower() if isinstance(req.season, str) else default.default_season
    rows = []
    for c in catalog.itertuples():
        if not pd.isna(c.stock) and c.stock <= 0:
            continue
        days = None if pd.isna(c.expiry_date) else (pd.Timestamp(c.expiry_date) - day).days
        d = band(days)
        if d <= 0:
            continue
        cat = c.category if isinstance(c.category, str) else None
        h = hours.get((int(hour), cat), 0.5) if cat is not None else 0.5
        s = seasons.get((season, cat), 0.5) if cat is not None else 0.5
        rows.append({"product_id": c.product_id, "name": c.name, "category": c.category,
                     "context": 0.45 * h + 0.30 * s + 0.25 * d})
    return rows


def test_browser_and_buyer_lists(spark, inputs, monkeypatch):
    path, catalog, reqs, train, hours, seasons, default, forb, content = inputs
    if path.endswith("odd"):  # many small blocks, most of which can be left out
        monkeypatch.setattr(buyer_search, "PRODUCTS", 3)
        monkeypatch.setattr(buyer_search, "REQUESTS", 40)
    scored = train.assign(s=train["action"].map(SCORES))
    pair = scored.dropna(subset=["s"]).groupby(["user_id", "product_id"])["s"].sum()
    share = (pair / pair.groupby(level=0).transform("sum")).to_dict()
    bought = set(map(tuple, train[train["action"] == "purchase"][["user_id", "product_id"]].values.tolist()))
    all_forb = set(map(tuple, forb[["profile", "product_id"]].values.tolist()))
    kw_forb = set(map(tuple, forb[forb["by_keyword"]][["profile", "product_id"]].values.tolist()))
    cont = {(r.user_id, r.product_id): r.score_content for r in content.itertuples()}
    expect = {}
    for req in reqs.itertuples():
        if req.user_type not in (2, 3):
            continue
        rows = []
        for r in _candidates(req, catalog, hours, seasons, default):
            pid = r["product_id"]
            if req.user_type == 2:
                if (req.profile, pid) in all_forb:
                    continue
                extra = share.get((req.user_id, pid), 0.0) if not pd.isna(req.user_id) else 0.0
            else:
                if (req.profile, pid) in kw_forb or (req.user_id, pid) in bought:
                    continue
                extra = cont.get((req.user_id, pid), 0.0) if not pd.isna(req.user_id) else 0.0
            r["score"] = min(max(0.4 * extra + 0.6 * r["context"], 0.0), 1.0)
            rows.append(r)
        expect[req.request_id] = walk(rows, req.n_items)
    got = {}
    lists = pd.concat([jobs.session_recommendations(spark, path).toPandas(),
                       jobs.hybrid_recommendations(spark, path).toPandas()])
    for rid, g in lists.sort_values(["request_id", "rank"]).groupby("request_id"):
        got[rid] = g["product_id"].tolist()
    assert {k: v for k, v in expect.items() if v} == got
