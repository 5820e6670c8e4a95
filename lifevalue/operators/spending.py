"""What customers spend per purchase, and the revenue that they will bring.

The gamma-gamma model (Fader and Hardie 2013) draws each purchase of a
customer from a gamma distribution of shape ``p``, whose scale varies between
customers with ``q`` and ``g``.  A customer's expected spend then lies between
its own mean and everyone's, nearer to its own the more often it bought.

With ``n`` purchase days and sales ``S`` the log-likelihood of a customer is

    -ln B(p n, q) - ln S - p n ln(1 + g / S) - q ln(1 + S / g)

For a given ``g`` two sums over customers and a histogram of ``n`` are all
that ``p`` and ``q`` depend on, and the likelihood is concave in both.  So one
Spark aggregate serves a whole grid of values of ``g``, the best ``p`` and ``q``
of each are found on the driver, and the grid closes in on the best ``g``.
"""

import logging

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lifevalue.functions import mbgnbd
from lifevalue.functions.gamma import digamma, log_gamma, trigamma
from lifevalue.operators.fitting import PARAM_NAMES, fit_purchase_model
from lifevalue.operators.value import customer_summary, log_end_date
from lifevalue.sources.storage import shared_dir

log = logging.getLogger("lifevalue")

UPPER = 10_000.0
#: Least p and g, and least q: the mean over all customers exists only for q above 1.
LOWER, LOWER_Q = 1e-8, 1 + 1e-8
#: Values of g tried in one pass, and the log-likelihood that may remain to be gained.
GRID, TOLERANCE = 33, 1e-5


def _best_shapes(n, customers, c, d, start):
    """The ``(p, q)`` that maximise the likelihood for one ``g``, and the part of it that depends on them.

    ``customers`` is the number of customers with ``n`` purchase days, ``c``
    and ``d`` the sums of ``n ln(1 + g / S)`` and ``ln(1 + S / g)``.  Newton steps
    on a concave function, cut where they meet a bound.
    """
    low, high = np.array([LOWER, LOWER_Q]), np.array([UPPER, UPPER])

    def value(v):
        a, q = v[0] * n, v[1]
        return (customers * (log_gamma(a + q) - log_gamma(a) - log_gamma(q))).sum() - v[0] * c - q * d

    v = np.clip(start, low, high)
    f = value(v)
    for _ in range(200):
        a, q = v[0] * n, v[1]
        both = digamma(a + q)
        slope = np.array([(customers * n * (both - digamma(a))).sum() - c, (customers * (both - digamma(q))).sum() - d])
        both = trigamma(a + q)
        mixed = (customers * n * both).sum()
        curve = np.array([[(customers * n * n * (both - trigamma(a))).sum(), mixed],
                          [mixed, (customers * (both - trigamma(q))).sum()]])
        free = ~(((v <= low) & (slope < 0)) | ((v >= high) & (slope > 0)))
        while True:
            step = np.zeros(2)
            step[free] = np.linalg.lstsq(-curve[np.ix_(free, free)], slope[free], rcond=None)[0]
            outwards = ((v <= low) & (step < 0)) | ((v >= high) & (step > 0))
            if not outwards.any():
                break
            free &= ~outwards
        gain = slope @ step
        if gain < TOLERANCE / 100:
            break
        # Neither parameter leaves its bounds or changes more than tenfold in one step.
        to = np.where(step > 0, np.minimum(high, 10 * v), np.maximum(low, v / 10))
        room = np.divide(to - v, step, out=np.full(2, np.inf), where=step != 0)
        length = min(1.0, room.min())
        for _ in range(40):
            new = np.where(room <= length, to, v + length * step)
            f_new = value(new)
            if f_new > f:
                break
            length /= 2
        else:  # what is left to gain drowns in rounding
            break
        v, f = new, f_new
    return v, f


def fit_spend_model(summary: DataFrame):
    """Fit ``(p, q, g)`` to a customer summary by maximum likelihood; returns ``(params, loglik, at_bound)``.

    Logs the estimates and those at their bound.  ``summary`` should be
    materialised, as it is read once for each of about six passes.  Fails when it is empty.
    """
    days, sales = (F.col("x") + 1).cast("double"), F.col("sales")
    counts = summary.groupBy(days.alias("n")).agg(F.count(F.lit(1)).alias("customers"), F.sum(F.log(sales)).alias("ln")).collect()
    if not counts:
        raise ValueError("customer summary is empty")
    n, customers = np.array([r["n"] for r in counts]), np.array([float(r["customers"]) for r in counts])
    log_sales = sum(r["ln"] for r in counts)

    low, high, shapes = np.log(LOWER), np.log(UPPER), np.array([1.0, 2.0])
    while True:
        grid = np.exp(np.linspace(low, high, GRID)).clip(LOWER, UPPER)
        sums = summary.agg(*[F.sum(days * F.log1p(F.lit(float(g)) / sales)) for g in grid],
                           *[F.sum(F.log1p(sales / F.lit(float(g)))) for g in grid]).first()
        tried = []
        for i in range(GRID):
            shapes, f = _best_shapes(n, customers, sums[i], sums[GRID + i], shapes)
            tried.append((f, i, shapes))
        f, i, shapes = max(tried, key=lambda t: t[:2])
        near = [tried[k][0] for k in (i - 1, i + 1) if 0 <= k < GRID]
        step = (high - low) / (GRID - 1)
        if f - min(near) < max(TOLERANCE, 1e-13 * abs(f)) or step < 1e-12:
            break
        middle = np.log(grid[i])
        low, high = max(np.log(LOWER), middle - step), min(np.log(UPPER), middle + step)
    params = {"p": float(shapes[0]), "q": float(shapes[1]), "g": float(grid[i])}
    at_bound = [k for k, v in params.items() if v > 0.99 * UPPER or v < 1.01 * (LOWER_Q if k == "q" else LOWER)]
    log.info("fitted spend model %s, loglik %.6f", params, f - log_sales)
    if at_bound:
        log.warning("spend parameters at their bound: %s", at_bound)
    return params, float(f - log_sales), at_bound


def spend_per_purchase(params: dict) -> "F.Column":
    """Expected spend of a customer summary's row on a purchase day."""
    n = F.col("x") + 1
    return F.lit(params["p"]) * (F.lit(params["g"]) + F.col("sales")) / (F.lit(params["p"]) * n + F.lit(params["q"] - 1))


def expected_spend(summary: DataFrame) -> DataFrame:
    """Each customer's purchase days, mean spend and expected spend per purchase day under the fitted model."""
    shared_dir(summary.sparkSession)
    summary = summary.checkpoint()
    params, _, _ = fit_spend_model(summary)
    n = (F.col("x") + 1).cast("long")
    return summary.select("customer_id", n.alias("purchase_days"), (F.col("sales") / n).alias("mean_spend"),
                          spend_per_purchase(params).alias("expected_spend"))


def revenue_outlook(events: DataFrame, months: int = 12) -> DataFrame:
    """Purchases and revenue that the customers of a purchase log will bring in each of the next calendar months.

    Both models are fitted to the log.  Customers with the same purchase
    history share one forecast, so the forecasts grow with the histories that
    occur, not with the customers.  The same months a year earlier stand beside
    them.  Fails on an empty log.
    """
    shared_dir(events.sparkSession)
    end = log_end_date(events)
    summary = customer_summary(events, end).checkpoint()
    params, _, _ = fit_purchase_model(summary)
    spend, _, _ = fit_spend_model(summary)
    alike = summary.groupBy("x", "t_x", "T_cal").agg(F.count(F.lit(1)).alias("customers"),
                                                     F.sum(spend_per_purchase(spend)).alias("spend"))

    # What is expected until the end of a month counts for that month and against the next.
    last_day = F.last_day(F.add_months(F.lit(end), F.col("step")))
    ahead = (alike.withColumn("step", F.explode(F.sequence(F.lit(0), F.lit(months))))
             .withColumn("orders", mbgnbd.expected_orders_vectorized(
                 "x", "t_x", "T_cal", F.datediff(last_day, F.lit(end)), *[params[k] for k in PARAM_NAMES]))
             .groupBy("step").agg(F.sum(F.col("customers") * F.col("orders")).alias("orders"),
                                  F.sum(F.col("spend") * F.col("orders")).alias("revenue")))
    signed = F.array(F.struct(F.col("step").alias("n"), F.lit(1).alias("sign")),
                     F.struct((F.col("step") + 1).alias("n"), F.lit(-1).alias("sign")))
    first = F.trunc(F.lit(end), "month")
    ahead = (ahead.select("orders", "revenue", F.inline(signed)).where(F.col("n").between(1, months))
             .groupBy(F.add_months(first, F.col("n")).alias("month"))
             .agg(F.sum(F.col("sign") * F.col("orders")).alias("expected_orders"),
                  F.sum(F.col("sign") * F.col("revenue")).alias("expected_revenue")))

    before = (events.where(F.col("purchase_date") >= F.add_months(first, F.lit(1 - 12)))
              .groupBy("customer_id", "purchase_date").agg(F.sum("revenue").alias("revenue"))
              .groupBy(F.add_months(F.trunc("purchase_date", "month"), 12).alias("month"))
              .agg(F.count(F.lit(1)).alias("orders"), F.sum("revenue").alias("revenue")))
    return ahead.join(before, "month", "left").select(
        "month", "expected_orders", "expected_revenue", F.coalesce("orders", F.lit(0)).cast("long").alias("orders_year_before"),
        F.coalesce("revenue", F.lit(0.0)).alias("revenue_year_before"))
