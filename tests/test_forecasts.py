"""Spend per purchase, revenue outlook, reports over spans of months and repeat orders.  Inputs are made up for the tests."""

import math
from datetime import date, timedelta

import numpy as np
import pytest

from lifevalue.functions.gamma import digamma, log_gamma, trigamma
from lifevalue.operators import  returns, spending, value
from lifevalue.plans import jobs
from lifevalue.plans.reference_sql import REPEAT_ORDER_CURVE
from tests.helpers import diff_rows, duck, rows_of_duck, rows_of_spark

SUMMARY = "customer_id string, x long, sales double"


def _loglik(rows, p, q, g):
    return sum(math.lgamma(p * n + q) - math.lgamma(p * n) - math.lgamma(q) + q * math.log(g)
               + (p * n - 1) * math.log(s) - (p * n + q) * math.log(g + s) for n, s in rows)


def test_gamma_functions():
    x = np.array([1e-6, 0.3, 1, 2, 9.99, 10, 55.5, 1e4])
    assert np.allclose(log_gamma(x), [math.lgamma(v) for v in x], rtol=1e-12, atol=1e-11)
    assert np.allclose(digamma(x + 1) - digamma(x), 1 / x, rtol=1e-7)
    assert np.allclose(trigamma(x) - trigamma(x + 1), 1 / x**2, rtol=1e-5)
    assert math.isclose(digamma(1.0), -0.5772156649015329) and math.isclose(trigamma(1.0), math.pi**2 / 6)


def test_spend_fit_is_nowhere_beaten(spark):
    rng = np.random.default_rng(3)
    rows = []
    for _ in range(300):
        n = int(rng.integers(1, 9))
        rows.append((n, float(rng.gamma(2.0 * n, 1 / rng.gamma(3.0, 1 / 80)))))
    summary = spark.createDataFrame([(str(i), n - 1, s) for i, (n, s) in enumerate(rows)], SUMMARY).cache()
    params, loglik, at_bound = spending.fit_spend_model(summary)
    best = (params["p"], params["q"], params["g"])
    assert not at_bound and math.isclose(loglik, _loglik(rows, *best), abs_tol=1e-5)
    for scale in (1e-3, 0.03, 1.0):
        for factors in np.exp(scale * rng.normal(size=(150, 3))):
            p, q, g = np.minimum(np.array(best) * factors, 10_000)
            assert q <= 1 or _loglik(rows, p, q, g) < loglik + 1e-4


def test_spend_fit_reports_bounds(spark):
    alike = spark.createDataFrame([(str(k), k, 50.0 * (k + 1)) for k in range(20)], SUMMARY)
    params, _, at_bound = spending.fit_spend_model(alike)
    assert at_bound == ["p", "q"] and params["p"] == params["q"] == 10_000
    with pytest.raises(ValueError):
        spending.fit_spend_model(alike.limit(0))


def test_expected_spend_lies_between_own_mean_and_everyones(spark, small_dir):
    one = spark.createDataFrame([("a", 2, 65.0)], SUMMARY)
    got = one.select(spending.spend_per_purchase({"p": 1.5, "q": 2.0, "g": 60.0})).first()[0]
    assert math.isclose(got, 34.090909, abs_tol=1e-6)
    summary = jobs.customer_summary(spark, small_dir).cache()
    params, _, _ = spending.fit_spend_model(summary)
    everyone = params["p"] * params["g"] / (params["q"] - 1)
    rows = jobs.expected_spend(spark, small_dir).collect()
    assert len(rows) == summary.count()
    for r in rows:
        low, high = sorted((r["mean_spend"], everyone))
        assert low - 1e-6 <= r["expected_spend"] <= high + 1e-6


def test_waiting_customers_count_until_the_log_ends(spark, odd_dir):
    first = date(2024, 1, 1)
    days = {"a": [0, 0, 5, 9], "b": [0, 20], "c": [10], "other": [20]}
    events = spark.createDataFrame([(c, first + timedelta(days=d)) for c, ds in days.items() for d in ds],
                                   "customer_id string, purchase_date date")
    products = spark.createDataFrame([(c, "Book") for c in "abc"], "customer_id string, first_product_category string")
    got = sorted(tuple(r) for r in returns.repeat_order_curve(events, products).collect())
    assert [r[:4] for r in got] == [("Book", 5, 3, 1), ("Book", 20, 1, 1)]
    assert math.isclose(got[0][4], 1 / 3) and got[1][4] == 1
    assert returns.repeat_order_curve(events.limit(0), products).isEmpty()
    want = rows_of_duck(duck(odd_dir), REPEAT_ORDER_CURVE)
    assert not diff_rows(rows_of_spark(jobs.repeat_order_curve(spark, odd_dir)), want)
