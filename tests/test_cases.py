"""Small hand-made cases with known answers.  All rows here are made up for the tests."""

import math
import random
from collections import Counter
from datetime import date, datetime
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from lifevalue.functions import mbgnbd
from lifevalue.functions.ids import sanitize_id
from lifevalue.functions.ranking import dense_codes, exact_quantiles, exact_quantiles_by_column
from lifevalue.operators import cleaning, cohorts, encoding, features, matching, value
from lifevalue.sources.schemas import STAGED_ORDERS

P = mbgnbd.START_PARAMS


def _orders(spark, revenues, customer="C1"):
    rows = [(i + 1, customer, datetime(2024, 1, 1 + i), None if r is None else Decimal(str(r)), Decimal("0"),
             0, Decimal("0"), datetime(2024, 2, 1)) for i, r in enumerate(revenues)]
    return spark.createDataFrame(rows, STAGED_ORDERS)


def _revs(df):
    return sorted((r["order_id"], None if r["order_revenue"] is None else float(r["order_revenue"]))
                  for r in df.collect())


def _key(v):
    return (v is None, v if v is not None else 0)


@pytest.mark.parametrize("revs,adjacent,one_to_one", [
    ([50, -50, 20], [20.0], [20.0]),
    ([50, 20, -50], [20.0], [20.0]),
    ([30, 30, -30, -30], [30.0, -30.0], []),
    ([40, -40, 40], [], [40.0]),
    ([-15, 0, None], [-15.0, 0.0, None], [-15.0, 0.0, None]),
])
def test_credit_memo_pairings(spark, revs, adjacent, one_to_one):
    df = _orders(spark, revs)
    got_adj = [r for _, r in _revs(cleaning.cancel_credit_memos(df))]
    got_one = [r for _, r in _revs(cleaning.cancel_credit_memos(df, "one_to_one"))]
    assert sorted(got_adj, key=_key) == sorted(adjacent, key=_key)
    assert sorted(got_one, key=_key) == sorted(one_to_one, key=_key)


def test_flags_follow_amount_order(spark):
    flagged = {r["order_id"]: r["flagged"] for r in cleaning.flag_credit_memos(_orders(spark, [30, 30, -30, -30])).collect()}
    assert flagged == {1: False, 2: True, 3: False, 4: False}


@pytest.mark.parametrize("range_ids", [1, 2, 3, 7])
def test_credit_memos_across_ranges_of_one_price(spark, range_ids):
    signs = np.random.default_rng(range_ids).choice([1, -1], 40, p=[0.7, 0.3])
    rows = [(i // 2 * 3 if i % 5 else i // 2 * 3 + 1, "C1", Decimal(int(20 * s))) for i, s in enumerate(signs)]
    rows += rows[:9] * 2
    df = spark.createDataFrame(rows, "order_id long, customer_id string, order_revenue decimal(18,2)")
    ordered = sorted((o, r) for o, _, r in rows)
    differs = [(a[1] < 0) != (b[1] < 0) for a, b in zip(ordered, ordered[1:])]
    flagged = sorted((*row, f) for row, f in zip(ordered, [*differs, False]))
    cancelled = sorted((*row, a or b) for row, a, b in zip(ordered, [*differs, False], [False, *differs]))
    columns = ["order_id", "order_revenue"]
    assert sorted(map(tuple, cleaning.flag_credit_memos(df, range_ids).select(*columns, "flagged").collect())) == flagged
    assert sorted(map(tuple, cleaning.with_cancellation(df, range_ids).select(*columns, "cancelled").collect())) == cancelled


def test_replace_negative_keeps_zero_and_null(spark):
    out = _revs(cleaning.replace_negative_revenue(_orders(spark, [-15, 0, None, 7])))
    assert [r for _, r in out] == [1.0, 0.0, None, 7.0]


def test_sanitize_keeps_bytes_of_other_encodings(spark):
    """Ids made up for the test: Latin-1 bytes, which aren't valid UTF-8, stay as they are."""
    ids = spark.range(1).select(F.expr("cast(X'4AFC2C31' as string)").alias("raw"))
    assert ids.select(F.hex(sanitize_id("raw"))).first()[0] == "4AFC2F31"


def test_sanitize_keeps_length(spark):
    df = spark.createDataFrame([("a,b,c",), ("ÅÉ, x",)], "raw string")
    got = [r[0] for r in df.select(sanitize_id("raw")).collect()]
    assert got == ["a/b/c", "ÅÉ/ x"]


def test_new_customer_cutoff_clamps_month_end(spark):
    assert cohorts.months_before(datetime(2024, 5, 31, 10), 3) == datetime(2024, 2, 29, 10)
    rows = [(1, "A", datetime(2024, 2, 29, 9, 59), Decimal(1), None, 0, None, datetime(2024, 6, 1)),
            (2, "B", datetime(2024, 2, 29, 10, 0), Decimal(1), None, 0, None, datetime(2024, 6, 1))]
    df = spark.createDataFrame(rows, STAGED_ORDERS)
    got = [r["customer_id"] for r in cohorts.new_customers(df, datetime(2024, 5, 31, 10), 3).collect()]
    assert got == ["B"]


def test_first_order_time_monday_is_zero(spark):
    lines = spark.createDataFrame([("A", datetime(2024, 1, 1, 9, 30))], "customer_id string, order_timestamp timestamp_ntz")
    r = features.first_order_time(lines).first()
    assert (r["first_order_day_of_week"], r["first_order_hour_of_day"]) == (0, 9)


def test_bundle_and_subscription_counts(spark):
    lines = spark.createDataFrame(
        [("A", "Starter Bundle", "SUBSCRIPTION"), ("A", "UNBUNDLED", "Subscriptions"), ("A", "Book", " Subscription"),
         ("A", None, None)], "customer_id string, product_title string, product_category string")
    b = features.bundle_counts(lines).first()
    s = features.subscription_counts(lines).first()
    assert (b["num_bundle"], b["is_bundle"]) == (2, 1)
    assert (s["num_subscription"], s["is_subscription"]) == (1, 1)


def test_basket_counts_order_rows(spark):
    rows = [(1, "A", datetime(2024, 1, 1), Decimal(0), None, 0, None, datetime(2024, 1, 2)),
            (2, "A", datetime(2024, 1, 1), Decimal(0), None, 0, None, datetime(2024, 1, 2)),
            (3, "A", datetime(2024, 1, 5), Decimal(5), None, 0, None, datetime(2024, 1, 6))]
    r = features.order_features(spark.createDataFrame(rows, STAGED_ORDERS)).first()
    assert (r["first_basket_size"], r["is_free"], r["num_free"]) == (2, 1, 1)


def test_mode_median_labels_scaling(spark):
    df = spark.createDataFrame([("1", "b", 1.0, "b"), ("2", "a", 2.0, None), ("3", "b", 3.0, "A"),
                                ("4", "a", 10.0, "a"), ("5", None, None, None)],
                               "customer_id string, m string, v double, t string")
    assert encoding.fit_modes(df, ["m"])["m"] == "a"
    med = encoding.impute_median(df, ["v"]).where("customer_id = '5'").first()["v"]
    assert med == 2.5
    filled = encoding.impute_constant(df, ["t"]).where("customer_id IN ('1','2','3','4')")
    codes = {r["customer_id"]: r["t"] for r in encoding.label_encode(filled, ["t"]).collect()}
    assert codes == {"1": 3, "2": 1, "3": 0, "4": 2}
    z = encoding.standardize(spark.createDataFrame([(1.0,), (2.0,), (3.0,)], "v double"), ["v"])
    assert [round(r[0], 6) for r in z.orderBy("v").collect()] == [-1.224745, 0.0, 1.224745]


def test_one_hot_drops_lowest_level_numerically(spark):
    df = spark.createDataFrame([("a", 0), ("b", 2), ("c", 10), ("d", None)], "customer_id string, n int")
    long = encoding.one_hot_long(df, ["n"])
    feats = sorted({r["feature"] for r in long.collect()})
    assert feats == ["n_10", "n_2"]
    assert long.where("customer_id = 'd'").agg(F.sum("value")).first()[0] == 0


def test_one_hot_takes_thousands_of_levels(spark):
    df = spark.range(5000).select(F.col("id").cast("string").alias("customer_id"), F.col("id").alias("n"))
    long = encoding.one_hot_long(df, ["n"])
    hits = long.where("value = 1").agg(F.count("*"), F.count_distinct("feature")).first()
    assert tuple(hits) == (4999, 4999)


def test_dense_codes_many_ranges(spark):
    df = spark.range(5000).select((F.col("id") * 7 % 5000).cast("string").alias("s"))
    codes = {r["s"]: r["code"] for r in dense_codes(df, "s", ranges=16).collect()}
    assert codes == {v: i for i, v in enumerate(sorted(codes))}


def test_exact_quantiles_match_numpy(spark):
    vals = np.random.default_rng(1).lognormal(size=3001)
    df = spark.createDataFrame([(float(v),) for v in vals], "v double")
    got = exact_quantiles(df, "v", [0.9, 0.7, 0.5])
    assert np.allclose(got, np.quantile(vals, [0.9, 0.7, 0.5]))


def test_exact_quantiles_with_ties_nulls_and_several_columns(spark):
    ties = [1.0] * 900 + [2.0] * 50 + [float("nan"), None] + [3.0] * 51
    df = spark.createDataFrame([(v, float(i), None) for i, v in enumerate(ties)], "t double, u double, e double")
    got = exact_quantiles_by_column(df, ["t", "u", "e"], [0.0, 0.5, 0.925, 1.0])
    kept = [v for v in ties if v is not None and v == v]
    assert np.allclose(got["t"], np.quantile(kept, [0.0, 0.5, 0.925, 1.0]))
    assert np.allclose(got["u"], np.quantile(range(len(ties)), [0.0, 0.5, 0.925, 1.0]))
    assert got["e"] == [None] * 4


def test_tiers_one_to_ten(spark):
    clv = spark.createDataFrame([(str(i), float(i)) for i in range(1, 11)], "CustomerID string, Total_CLV_20yr double")
    seg = {r["CustomerID"]: r["CLV_Segment"] for r in value.value_segments(clv).collect()}
    counts = {k: list(seg.values()).count(k) for k in set(seg.values())}
    assert counts == {"Low Value": 5, "Medium Value": 2, "High Value": 2, "Premium": 1}
    same = spark.createDataFrame([(str(i), 3.0) for i in range(5)], "CustomerID string, Total_CLV_20yr double")
    assert {r["CLV_Segment"] for r in value.value_segments(same).collect()} == {"Premium"}


MODEL_CASES = [  # x, t_x, T, t, loglik, p_alive, expected orders
    (0, 0, 100, 265, -0.172147, 0.749926, 0.420980),
    (2, 30, 100, 265, -12.717339, 0.878714, 0.604377),
    (2, 30, 100, 7200, -12.717339, 0.878714, 11.146163),
    (10, 900, 1000, 2650, -62.290665, 0.951662, 8.315492),
    (10, 200, 2000, 1650, -62.406084, 0.034597, 0.166715),
    (5, 300, 400, 0, -31.486717, 0.921969, 0.0),
    (1000, 1999, 2000, 5300, -2779.491180, 0.999530, 754.000163),
]


def test_model_values(spark):
    df = spark.createDataFrame([(c[0], float(c[1]), float(c[2]), float(c[3])) for c in MODEL_CASES],
                               "x long, t_x double, T_cal double, t double")
    out = df.select(
        mbgnbd.prob_alive("x", "t_x", "T_cal", *P.values()).alias("p"),
        mbgnbd.expected_orders_vectorized("x", "t_x", "T_cal", "t", *P.values()).alias("e_vec")).collect()
    for case, row in zip(MODEL_CASES, out):
        assert math.isclose(row["p"], case[5], abs_tol=1e-6)
        assert math.isclose(row["e_vec"], case[6], abs_tol=1e-6)


@pytest.mark.parametrize("r,alpha,a,b", [(0.9, 0.5, 0.5, 2.6), (1.2, 300, 0.05, 0.3), (3, 800, 2000, 1500)])
def test_forecast_matches_simulated_dropout(r, alpha, a, b):
    """The same average over the dropout chance, by quantiles of its beta distribution from a fine grid."""
    x, age, t = 3, 0.0, 7300.0
    u = np.linspace(-400, 1200, 1_600_001)
    log_q, log_p = -np.logaddexp(0, -u), -np.logaddexp(0, u)
    w = (b + x + 1) * log_q + a * log_p
    w = np.exp(w - w.max())
    p = np.exp(np.maximum(log_p, -600))
    made = -np.expm1(-(r + x) * np.log1p(p * t / (alpha + age))) / p
    alive = (b + x) / (a + b + x)
    got = mbgnbd.expected_orders_numpy([x], [age], [age], [t], r, alpha, a, b)[0]
    assert math.isclose(got, alive * (w * made).sum() / w.sum(), rel_tol=1e-8)


def test_summary_and_value_example(spark):
    ev = spark.createDataFrame(
        [("A", date(2024, 1, 1), 10.0), ("A", date(2024, 1, 1), 5.0), ("A", date(2024, 1, 11), 20.0),
         ("A", date(2024, 1, 31), 30.0), ("B", date(2024, 4, 10), 7.0)],
        "customer_id string, purchase_date date, revenue double")
    s = value.customer_summary(ev)
    a = s.where("customer_id = 'A'").first()
    assert (a["x"], a["t_x"], a["T_cal"], a["sales"], a["sales_x"]) == (2, 30.0, 100.0, 65.0, 50.0)
    assert math.isclose(a["litt"], 5.298317, abs_tol=1e-6)
    add = value.lifetime_value(s).where("CustomerID = 'A'").first()
    mon = value.lifetime_value(s, mode="monetary").where("CustomerID = 'A'").first()
    assert add["ChurnProb"] == 0.12
    assert math.isclose(add["Total_CLV_20yr"], 76.146163, abs_tol=1e-5)
    assert math.isclose(mon["Total_CLV_20yr"], 306.500196, abs_tol=1e-5)


def test_empty_summary_fails(spark):
    ev = spark.createDataFrame([], "customer_id string, purchase_date date, revenue double")
    with pytest.raises(ValueError):
        value.customer_summary(ev)


def test_borrow_and_augment_example(spark):
    orders = spark.createDataFrame(
        [(1, "D", datetime(2020, 1, 1), date(2020, 1, 1), Decimal(5), Decimal(0)),
         (2, "D", datetime(2020, 2, 1), date(2020, 2, 1), Decimal(6), Decimal(0)),
         (3, "E1", datetime(2024, 5, 1), date(2024, 5, 1), Decimal(7), Decimal(0)),
         (4, "E2", datetime(2024, 5, 2), date(2024, 5, 2), Decimal(8), Decimal(0))],
        "order_id long, customer_id string, order_timestamp timestamp_ntz, order_date date, "
        "order_revenue decimal(18,2), order_discount_value decimal(18,2)")
    matches = spark.createDataFrame([("E1", "D"), ("E2", "D")],
                                    "early_customer_id string, similar_reference_customer_id string")
    borrowed = matching.borrow_history(orders, matches)
    assert borrowed.count() == 4
    assert matching.augment_orders(orders, borrowed).count() == 8


def test_horizon_labels():
    assert mbgnbd.horizon_label(1) == "01yr"
    assert mbgnbd.horizon_label(0.5) == "06mo"
    with pytest.raises(ValueError):
        mbgnbd.horizon_label(-1)


def test_one_to_one_pairing_across_ranges(spark):
    """Any cut of order ids into ranges removes the rows that a plain walk over all orders pairs."""
    rng = random.Random(7)
    rows = [(i, rng.choice(["A", "A", "A", "B"]), rng.choice([5, 5, 5, -5, -5, 3, -3, 0, None])) for i in range(400)]
    rows += [(50, "A", 5), (50, "A", 5), (51, "A", -5)]
    pairs = {}
    for i, customer, value in sorted((r for r in rows if r[2]), key=lambda r: r[0]):
        pairs.setdefault((customer, abs(value)), {1: [], -1: []})[1 if value > 0 else -1].append((i, customer, value))
    want = Counter(r for r in rows if not r[2])
    for signs in pairs.values():
        n = min(map(len, signs.values()))
        want.update(signs[1][n:] + signs[-1][n:])
    orders = spark.createDataFrame([(i, c, None if v is None else Decimal(v)) for i, c, v in rows],
                                   "order_id long, customer_id string, order_revenue decimal(18,2)").repartition(5)
    for size in (1, 7, 100, 1_000_000):
        got = cleaning.cancel_credit_memos_one_to_one(orders, size).collect()
        assert Counter((r[0], r[1], None if r[2] is None else int(r[2])) for r in got) == want


def test_first_order_features_shuffle_first_orders_only(spark, capsys):
    """Orders at one time count as one basket; later orders are dropped before the only shuffle."""
    rows = [("A,1", "2024-01-02", 7, 3), ("A/1", "2024-01-02", 5, 0), ("A/1", "2024-01-03", 1, 9), ("B", "2024-01-01", 2, 4)]
    staged = spark.createDataFrame(rows, "customer_id string, t string, order_id long, r int").selectExpr(
        "customer_id", "cast(t as timestamp_ntz) order_timestamp", "order_id", "cast(r as decimal(18,2)) order_revenue",
        "cast(1 as decimal(18,2)) order_discount_value")
    found = features.order_features(staged)
    found.explain()
    before_shuffle = capsys.readouterr().out.split("Exchange hashpartitioning(")
    assert len(before_shuffle) == 2 and "WindowGroupLimit" in before_shuffle[1]
    assert sorted((r["customer_id"], r["is_free"], r["first_order_value"], r["first_basket_size"]) for r in found.collect()) == [
        ("A/1", 1, 0.0, 2), ("B", 0, 4.0, 1)]
