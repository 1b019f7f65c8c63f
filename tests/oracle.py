"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import os
from importlib import resources

import duckdb
import pandas as pd

# Result key of every job that has reference SQL; an empty key means one row.
KEYS = {
    "timed_interaction_log": ["id"], "temporal_split": ["id"], "lookup_user_interactions": ["id"],
    "clean_product_prices": ["id"], "build_catalog": ["product_id"], "expiry_urgency": ["product_id"],
    "product_popularity": ["product_id"], "user_health_profiles": ["user_id"],
    "category_encoding": ["category"], "default_context": [], "hour_affinity": ["hour", "category"],
    "season_affinity": ["season", "category"], "purchase_history": ["user_id", "product_id"],
    "action_funnel": ["action"], "category_counts": ["source", "category"],
    "top_products_by_count": ["rank"], "price_summary": [], "price_outliers": ["rank"],
    "user_activity_summary": [], "user_item_matrix": ["user_id", "product_id"], "matrix_sparsity": [],
    "ground_truth": ["user_id", "product_id"], "request_user_types": ["request_id"],
    "recent_session_scores": ["request_id", "product_id"], "request_reasons": ["request_id"],
    "freshness_buckets": ["bucket"], "activity_by_time": ["dimension", "value"],
    "activity_crosstabs": ["tab", "row_value", "col_value"], "pareto_concentration": [],
    "top_products_by_score": ["rank", "short_name"], "health_profile_distribution": ["kind", "rank"],
    "ingredient_stats": [], "guest_recommendations": ["request_id", "rank"],
    "session_share_features": ["id"], "scaled_features": ["id"], "merge_products_by_barcode": ["barcode"],
    "partition_interaction_log": ["event_date"], "export_snapshot": ["table_name"],
    "upsert_diet_rule": ["profile", "keyword"], "fallback_recommendations": ["request_id", "rank"],
    "eligible_candidates": ["request_id", "product_id"], "baseline_ranking_metrics": ["user_id"],
    "profile_histograms": ["feature", "bin"], "context_score_grid": ["hour", "season", "product_id"],
    "baseline_report_by_user_type": ["user_type"], "table_profile": ["table_name", "column_name"],
}

TABLES = ("interactions", "products", "shoppers", "requests", "carts", "interaction_posts",
          "diet_rules", "term_synonyms")


def data_dir(scale: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def reference_sql(name: str) -> str:
    return resources.files("cartwise.plans.sql").joinpath(f"{name}.sql").read_text()


def duck(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if v is pd.NaT:
        return None
    if isinstance(v, dt.date):
        ts = pd.Timestamp(v)
        return (ts.tz_convert("UTC").tz_localize(None) if ts.tzinfo else ts).to_pydatetime()
    if not isinstance(v, (list, tuple)) and not hasattr(v, "__len__") or isinstance(v, str):
        try:
            if pd.isna(v):
                return None
        except (TypeError, ValueError):
            pass
    elif hasattr(v, "tolist"):
        return tuple(v.tolist())
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.tz_convert("UTC").tz_localize(None) if hasattr(v, "tz_convert") else v.replace(tzinfo=None)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return v.item()
        except (ValueError, AttributeError):
            return v
    if isinstance(v, (list, tuple)):
        return tuple(v)
    return v


def rows(df: pd.DataFrame, cols) -> list[tuple]:
    out = []
    for rec in df[list(cols)].itertuples(index=False, name=None):
        out.append(tuple(_norm(x) for x in rec))
    return out


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(b)))
        except (TypeError, ValueError):
            return False
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        return pd.Timestamp(a).tz_localize(None) == pd.Timestamp(b).tz_localize(None)
    return a == b


def assert_same(spark_df, expected: pd.DataFrame, key, tol: float = 1e-9) -> None:
    """Same multiset of rows, matched on ``key``; floats compared with ``tol``."""
    cols = list(expected.columns)
    got = spark_df.toPandas()
    assert sorted(got.columns) == sorted(cols), (sorted(got.columns), sorted(cols))
    g = {tuple(_norm(x) for x in r[: len(key)]): r for r in rows(got, list(key) + [c for c in cols if c not in key])}
    e = {tuple(_norm(x) for x in r[: len(key)]): r for r in rows(expected, list(key) + [c for c in cols if c not in key])}
    assert len(got) == len(expected), f"row count {len(got)} != {len(expected)}"
    assert g.keys() == e.keys(), f"keys differ: {sorted(set(g) ^ set(e), key=str)[:10]}"
    bad = [(k, g[k], e[k]) for k in e if not all(_close(a, b, tol) for a, b in zip(g[k], e[k]))]
    assert not bad, f"{len(bad)} rows differ, e.g. {bad[:3]}"
