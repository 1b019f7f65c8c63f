"""Physical plans: filters and column pruning reach the scans, and results are read without Python.

Searches over blocks of vectors run in Python; their results are saved before a plan reads them.
"""

import os

import pytest

from cartwise.plans import jobs


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["recommend_for_requests", "serve_recommendations", "temporal_split",
                                  "build_feature_table", "forbidden_products", "cart_recommendations",
                                  "recent_session_scores", "evaluate_recommender"])
def test_no_python_in_plan(spark, data_root, name):
    plan = _plan(getattr(jobs, name)(spark, os.path.join(data_root, "sf0.001")))
    assert "Python" not in plan


def test_scans_prune_and_push_down(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    plan = _plan(jobs.timed_interaction_log(spark, folder))
    assert "PushedFilters: [IsNotNull(timestamp)]" in plan
    plan = _plan(jobs.purchase_history(spark, folder))
    assert "EqualTo(action,purchase)" in plan
    assert "ingredients" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_reading_the_log_holds_no_rows(spark, data_root):
    plan = _plan(jobs.timed_interaction_log(spark, os.path.join(data_root, "sf0.001")))
    assert "Aggregate" in plan and "Aggregate" not in plan[plan.rindex("Exchange"):]
