"""Customer value: purchase log, summary, scoring, lifetime value and tiers.

Scoring is a pure projection of the customer summary, so it needs no shuffle;
tiers add one set of quantile jobs over a checkpointed result.
"""

import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lifevalue.functions import mbgnbd
from lifevalue.functions.ids import sanitize_id
from lifevalue.functions.ranking import exact_quantiles
from lifevalue.sources.storage import shared_dir

log = logging.getLogger(__name__)

HORIZON_YEARS = (1, 3, 5, 7, 10)
CLV_YEARS = 20
DAYS_PER_YEAR = 365
TIER_CUTS = (0.9, 0.7, 0.5)
TIER_NAMES = ("Premium", "High Value", "Medium Value", "Low Value")


def purchase_log(warehouse_orders: DataFrame) -> DataFrame:
    """Positive-value warehouse orders as ``(customer_id, purchase_date, revenue)`` events.

    NaN is not a purchase even though Spark orders NaN above every number.
    """
    v = F.col("order_value")
    return (warehouse_orders
            .where(v.isNotNull() & ~F.isnan(v) & (v > 0))
            .select(sanitize_id("cust_code").alias("customer_id"),
                    F.to_date("order_timestamp").alias("purchase_date"),
                    v.alias("revenue")))


def orders_purchase_log(orders: DataFrame) -> DataFrame:
    """Purchase log of clean (or augmented) orders: every row with revenue above 0, repeats kept."""
    return (orders.where(F.col("order_revenue") > 0)
            .select("customer_id", F.col("order_date").alias("purchase_date"),
                    F.col("order_revenue").cast("double").alias("revenue")))


def log_end_date(events: DataFrame):
    """Latest purchase date of a log; fails on an empty log."""
    end = events.agg(F.max("purchase_date")).first()[0]
    if end is None:
        raise ValueError("customer summary is empty: the purchase log has no rows")
    return end


def customer_summary(events: DataFrame, end=None) -> DataFrame:
    """One row of model statistics per customer, by purchase day.

    Purchases of one customer on one day merge first (a partial aggregate, so a
    customer with a huge share of rows never lands whole in one task); the
    per-customer window then sees at most one row per calendar day.
    ``end`` defaults to the latest date of the log; later purchases are left
    out when it is given.  Fails when the summary would be empty.
    """
    if end is None:
        end = log_end_date(events)
    else:
        events = events.where(F.col("purchase_date") <= F.lit(end))
    days = events.groupBy("customer_id", "purchase_date").agg(F.sum("revenue").alias("day_revenue"))
    w = Window.partitionBy("customer_id").orderBy("purchase_date")
    gap = F.datediff(F.col("purchase_date"), F.lag("purchase_date").over(w))
    days = days.withColumn("log_gap", F.log(gap.cast("double")))
    s = days.groupBy("customer_id").agg(
        F.min("purchase_date").alias("first"),
        F.max("purchase_date").alias("last"),
        F.count(F.lit(1)).alias("days"),
        F.sum("log_gap").alias("litt"),
        F.sum("day_revenue").alias("sales"),
        F.min_by("day_revenue", "purchase_date").alias("first_day_revenue"),
    )
    return s.select(
        "customer_id", "first",
        (F.col("days") - 1).cast("long").alias("x"),
        F.datediff("last", "first").cast("double").alias("t_x"),
        F.datediff(F.lit(end), F.col("first")).cast("double").alias("T_cal"),
        F.coalesce(F.col("litt"), F.lit(0.0)).alias("litt"),
        F.col("sales").cast("double").alias("sales"),
        (F.col("sales") - F.col("first_day_revenue")).cast("double").alias("sales_x"),
    )


def _params(params):
    p = dict(mbgnbd.START_PARAMS if params is None else params)
    return p["r"], p["alpha"], p["a"], p["b"]


def with_prob_alive(summary: DataFrame, params=None) -> DataFrame:
    r, alpha, a, b = _params(params)
    return summary.withColumn("prob_alive", mbgnbd.prob_alive("x", "t_x", "T_cal", r, alpha, a, b))


def expected_orders_at(years: float, params=None) -> "F.Column":
    """Expected orders from the end of the log until ``years`` after the first purchase.

    The series runs in Arrow batches with NumPy (about five times faster than
    the equivalent ``aggregate`` lambda, which Spark interprets term by term).
    """
    r, alpha, a, b = _params(params)
    horizon = F.greatest(F.lit(float(DAYS_PER_YEAR * years)) - F.col("T_cal"), F.lit(0.0))
    return mbgnbd.expected_orders_vectorized("x", "t_x", "T_cal", horizon, r, alpha, a, b)


def with_expected_orders(summary: DataFrame, params=None, years=HORIZON_YEARS) -> DataFrame:
    cols = {f"future_orders_{mbgnbd.horizon_label(y)}": expected_orders_at(y, params) for y in years}
    return summary.withColumns(cols)


def score_customers(summary: DataFrame, params=None, years=HORIZON_YEARS) -> DataFrame:
    """Summary plus ``prob_alive`` and expected orders at each horizon."""
    return with_expected_orders(with_prob_alive(summary, params), params, years)


def churn_probability(prob_alive_col: "F.Column | str" = "prob_alive") -> "F.Column":
    """1 - prob_alive rounded to two decimals, an exact half to even."""
    c = F.col(prob_alive_col) if isinstance(prob_alive_col, str) else prob_alive_col
    return F.bround(F.lit(1.0) - c, 2)


def lifetime_value(summary: DataFrame, params=None, years: float = CLV_YEARS,
                   mode: str = "additive") -> DataFrame:
    """``CustomerID, FirstPurchase, ChurnProb, Total_CLV_20yr`` per customer.

    ``additive`` keeps the original formula, past revenue plus the expected
    *count* of future orders; ``monetary`` values each future order at the
    customer's average revenue per purchase day, which is the one to use for
    money figures.
    """
    r, alpha, a, b = _params(params)
    future = expected_orders_at(years, params)
    if mode == "additive":
        value = F.col("sales") + future
    elif mode == "monetary":
        value = F.col("sales") + future * F.col("sales") / (F.col("x") + F.lit(1)).cast("double")
    else:
        raise ValueError(f"unknown lifetime value mode {mode!r}")
    return summary.select(
        F.col("customer_id").alias("CustomerID"),
        F.col("first").alias("FirstPurchase"),
        churn_probability(mbgnbd.prob_alive("x", "t_x", "T_cal", r, alpha, a, b)).alias("ChurnProb"),
        value.alias("Total_CLV_20yr"),
    )


def tier_expression(cuts, value: str = "Total_CLV_20yr") -> "F.Column":
    c90, c70, c50 = cuts
    v = F.col(value)
    return (F.when(v >= F.lit(c90), TIER_NAMES[0])
            .when(v >= F.lit(c70), TIER_NAMES[1])
            .when(v >= F.lit(c50), TIER_NAMES[2])
            .otherwise(TIER_NAMES[3]))


def value_segments(clv: DataFrame, cuts=TIER_CUTS, approximate: bool = False,
                   accuracy: int = 10_000) -> DataFrame:
    """Add ``CLV_Segment`` from quantile cuts of ``Total_CLV_20yr`` over all rows.

    Exact cuts interpolate linearly between order statistics.  The input is
    checkpointed first because the cuts read it several times.  With
    ``approximate`` one ``percentile_approx`` pass gives cuts whose rank error
    is at most ``n / accuracy``.
    """
    shared_dir(clv.sparkSession)
    clv = clv.checkpoint()
    if approximate:
        row = clv.agg(F.percentile_approx("Total_CLV_20yr", list(cuts), accuracy).alias("q")).first()
        q = row["q"]
    else:
        q = exact_quantiles(clv, "Total_CLV_20yr", list(cuts))
    if q is None or any(v is None for v in q):
        return clv.withColumn("CLV_Segment", F.lit(None).cast("string"))
    return clv.withColumn("CLV_Segment", tier_expression(q))


def segment_summary(segments: DataFrame) -> DataFrame:
    """Customers, mean churn probability and value totals per tier."""
    return segments.groupBy("CLV_Segment").agg(
        F.count(F.lit(1)).alias("customers"),
        F.avg("ChurnProb").alias("avg_churn_prob"),
        F.sum("Total_CLV_20yr").alias("total_clv"),
        F.min("Total_CLV_20yr").alias("min_clv"),
        F.max("Total_CLV_20yr").alias("max_clv"),
    )


def tier_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Customers published in both segment tables with different tiers."""
    old = before.select("CustomerID", F.col("CLV_Segment").alias("segment_before"))
    new = after.select("CustomerID", F.col("CLV_Segment").alias("segment_after"))
    return old.join(new, "CustomerID").where(F.col("segment_before") != F.col("segment_after"))
