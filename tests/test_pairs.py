"""Results that hold every pair are made block by block, and no pair is shuffled."""

import datetime as dt

import numpy as np
import pytest

from cartwise.operators import pairs, recommend, vectors


@pytest.fixture(autouse=True)
def small_blocks(monkeypatch):
    monkeypatch.setattr(pairs, "BLOCK", 4)


def assert_pairs_stay(df):
    """Nothing is shuffled after the step that makes the pairs."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "FlatMapCoGroups" in plan and "Exchange" not in plan[:plan.index("FlatMapCoGroups")]


def test_eligible_candidates(spark):
    noon = dt.datetime(2025, 3, 1, 12, tzinfo=dt.timezone.utc)
    # made-up requests: user 7 comes as buyer and as browser, and a buyer may be unknown
    typed = [(i, 7 if i % 3 else None, 3 if i % 2 else 2, noon + dt.timedelta(days=i % 3)) for i in range(1, 12)] + [(12, 7, 3, None)]
    catalog = [(i, [None, 0, 5][i % 3], [None, "2025-03-02", "2025-03-03"][i % 4 % 3]) for i in range(1, 15)] + [(None, 1, None)]
    bought = [(7, i) for i in range(1, 15, 4)] + [(8, 2)]
    found = recommend.eligible_candidates(
        spark.createDataFrame(typed, "request_id long, user_id long, user_type int, as_of timestamp"),
        spark.createDataFrame(catalog, "product_id long, stock int, expiration_date string"),
        spark.createDataFrame(bought, "user_id long, product_id long"))
    assert_pairs_stay(found)
    expected = {(r, p) for r, user, kind, at in typed if at for p, stock, expires in catalog
                if stock != 0 and (expires is None or expires > str(at.date())) and not (kind == 3 and (user, p) in bought)}
    got = [tuple(row) for row in found.collect()]
    assert len(got) == len(set(got)) and set(got) == expected


def test_best_by_name_ends_once_a_category_is_full():
    order = np.array([[9, 8, 7, 6, 5, 4], [1, 2, 3, 4, 5, 6]])
    unrivalled = np.array([True, False, False, True, True, False])
    row, column = pairs.best_by_name(order, np.arange(6), np.array([6, 6]), unrivalled, cap=2)
    assert sorted(zip(row, column)) == [(0, 0), (0, 1), (0, 2), (0, 3), (1, 3), (1, 4), (1, 5)]


def test_best_by_name_looks_deeper_where_names_repeat():
    order = np.array([[9, 8, 7, 6, 5, -1], [1, 2, 3, 4, 5, 6], [-1, -1, -1, 3, -1, -1]])
    row, column = pairs.best_by_name(order, np.array([0, 0, 0, 0, 1, 2]), np.array([2, 2, 2]))
    assert set(zip(row, column)) == {(0, 0), (0, 4), (1, 5), (1, 4), (2, 3)}


def test_dot_products(spark):
    left = spark.createDataFrame([(i, None if i == 3 else [i / 10, 0., 1.]) for i in range(9)], "a long, vec array<double>")
    right = spark.createDataFrame([(i, None if i == 5 else [1., 1., i / 9]) for i in range(7)], "b long, vec array<double>")
    found = pairs.dot_products(left, "a", right, "b", 3, "dot")
    assert_pairs_stay(found)
    expected = {(a, b): 0 if a == 3 or b == 5 else a / 10 + b / 9 for a in range(9) for b in range(7)}
    assert {(r.a, r.b): r.dot for r in found.collect()} == pytest.approx(expected)


def test_item_similarity(spark):
    rows = [(i, f"term {i % 3}", .6) for i in range(12)] + [(i, f"word {i % 4}", .8) for i in range(12)]
    found = vectors.item_similarity(spark.createDataFrame(rows, "product_id long, term string, weight double"),
                                    spark.createDataFrame([(i,) for i in range(11)], "product_id long"))
    assert_pairs_stay(found)
    expected = {(a, b): .36 * (a % 3 == b % 3) + .64 * (a % 4 == b % 4) for a in range(11) for b in range(a + 1, 11)
                if a % 3 == b % 3 or a % 4 == b % 4}
    assert {(r.product_a, r.product_b): r.sim for r in found.collect()} == pytest.approx(expected)
