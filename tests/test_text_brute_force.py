"""TF-IDF, normalisation and diet filters against a plain-Python implementation
of their definitions (Python's ``re`` gives Unicode word tokens)."""

import math
import os
import re
from collections import Counter

import pytest

from cartwise.plans import jobs
from cartwise.sources.tables import Tables

NOISE = r"\b(fresh|no|preservatives|added|natural|vary|product|by)\b"
STOP = {"ingredients", "contains", "water", "and", "with", "products", "daily", "catch", "added", "100"}
KEEP = "a-z0-9 àâäéèêëîïôùûüç"


def terms(text, stop=frozenset()):
    toks = [t for t in re.findall(r"\b\w\w+\b", text.lower()) if t not in stop]
    return toks + [f"{a} {b}" for a, b in zip(toks, toks[1:])]


def fit(docs, max_features):
    df, total = Counter(), Counter()
    for ts in docs.values():
        total.update(ts)
        df.update(set(ts))
    kept = sorted((t for t in df if df[t] >= 2), key=lambda t: (-total[t], t))[:max_features]
    n = len(docs)
    return {t: math.log((1 + n) / (1 + df[t])) + 1 for t in kept}


def transform(ts, idf):
    c = Counter(t for t in ts if t in idf)
    raw = {t: (1 + math.log(k)) * idf[t] for t, k in c.items()}
    norm = math.sqrt(sum(v * v for v in raw.values()))
    return {t: v / norm for t, v in raw.items()} if norm else {}


@pytest.fixture(scope="module")
def setup(spark, data_root):
    path = os.path.join(data_root, "odd")
    catalog = jobs.build_catalog(spark, path).toPandas()
    t = Tables(spark, path)
    syn = dict(t.term_synonyms.select("token", "canonical").toPandas().values.tolist())
    rules = t.diet_rules.toPandas()
    return spark, path, catalog, syn, rules


def test_content_vectors(setup):
    spark, path, catalog, _, _ = setup
    docs = {}
    for pid, ing in zip(catalog["product_id"], catalog["ingredients"]):
        text = re.sub(NOISE, "", ing if isinstance(ing, str) else "").strip()
        docs[pid] = terms(text, STOP)
    idf = fit(docs, 100)
    got_vocab = {r["term"]: r["idf"] for r in jobs.content_vocabulary(spark, path).collect()}
    assert got_vocab.keys() == idf.keys()
    assert [got_vocab[t] for t in idf] == pytest.approx([idf[t] for t in idf])
    expect = {(p, t): w for p, ts in docs.items() for t, w in transform(ts, idf).items()}
    got = {(r["product_id"], r["term"]): r["weight"] for r in jobs.content_vectors(spark, path).collect()}
    assert got.keys() == expect.keys()
    assert [got[k] for k in expect] == pytest.approx([expect[k] for k in expect])


def test_normalisation_and_forbidden(setup):
    spark, path, catalog, syn, rules = setup
    norm = {}
    for row in catalog.itertuples():
        raw = " ".join(x if isinstance(x, str) else "" for x in (row.ingredients, row.allergens, row.name))
        text = re.sub(f"[^{KEEP}]", " ", raw.lower())
        norm[row.product_id] = " ".join(syn.get(t, t) for t in text.split())
    got = {r["product_id"]: r["normalized_text"] for r in jobs.normalize_product_text(spark, path).collect()}
    assert got == norm
    docs = {p: terms(t) for p, t in norm.items()}
    idf = fit(docs, 200)
    pvec = {p: transform(ts, idf) for p, ts in docs.items()}
    keywords = rules.groupby("profile")["keyword"].apply(lambda k: sorted(set(k))).to_dict()
    expect = {}
    for prof, kws in keywords.items():
        fvec = transform(terms(" ".join(kws)), idf)
        for p, text in norm.items():
            by_kw = bool(set(text.split()) & set(kws))
            cos = round(sum(w * fvec.get(t, 0.0) for t, w in pvec[p].items()), 9)
            if by_kw or cos > 0.25:
                expect[(prof, p)] = (by_kw, cos > 0.25)
    got = {(r["profile"], r["product_id"]): (r["by_keyword"], r["by_similarity"])
           for r in jobs.forbidden_products(spark, path).collect()}
    assert got == expect
