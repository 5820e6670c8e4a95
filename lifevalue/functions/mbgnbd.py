"""MBG/NBD repeat-purchase model as Spark column expressions.

The model (Batislam, Denizel and Filiztekin 2007) is the BG/NBD model of
Fader, Hardie and Lee (2005) in which a customer may also drop out right
after the first purchase.  Per customer it needs the sufficient statistics
``x`` (repeat purchase days), ``t_x`` (recency) and ``T`` (age, ``T_cal``),
all in days; its parameters are ``r, alpha`` (purchase rate gamma prior) and
``a, b`` (dropout beta prior).

Everything here is built from Spark SQL expressions so it runs inside the
executors' generated code; Spark SQL has no log-gamma, and none is needed
because ``x`` is an integer and the gamma ratios become finite sums.
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Start values of the parameter search, also used to score without fitting.
START_PARAMS = {"r": 9.5, "alpha": 4200.0, "a": 0.4, "b": 1.5}

#: Points at which the forecast averages over a customer's dropout chance, and customers handled together.
NODES, ROWS = 512, 2_000


def _c(v) -> Column:
    """Columns pass through, names become columns, numbers become literals."""
    if isinstance(v, Column):
        return v
    if isinstance(v, str):
        return F.col(v)
    return F.lit(float(v))


def softplus(d: Column) -> Column:
    """ln(1 + exp(d)) without overflow."""
    return F.greatest(d, F.lit(0.0)) + F.log1p(F.exp(-F.abs(d)))


def dropout_log_odds(x, t_x, T, r, alpha, a, b) -> Column:
    """d = ln(a / (b + x)) + (r + x) ln((alpha + T) / (alpha + t_x)); p_alive = 1 / (1 + e^d)."""
    x, t_x, T = _c(x).cast("double"), _c(t_x).cast("double"), _c(T).cast("double")
    r, alpha, a, b = _c(r), _c(alpha), _c(a), _c(b)
    return (F.log(a) - F.log(b + x)) + (r + x) * (F.log(alpha + T) - F.log(alpha + t_x))


def prob_alive(x, t_x, T, r, alpha, a, b) -> Column:
    """Probability that the customer is still active at ``T``; below 1 even when x = 0."""
    return F.exp(-softplus(dropout_log_odds(x, t_x, T, r, alpha, a, b)))


def horizon_label(years: float) -> str:
    """Column suffix for a horizon: whole years as ``01yr``, fractions as months (``06mo``)."""
    if years < 0:
        raise ValueError("horizon must not be negative")
    if float(years).is_integer():
        return f"{int(years):02d}yr"
    months = years * 12
    if not float(months).is_integer():
        raise ValueError("fractional horizons must be whole months")
    return f"{int(months):02d}mo"


def expected_orders_numpy(x, t_x, T, t, r, alpha, a, b):
    """Expected number of purchases in the next ``t`` days (0 when t = 0), over NumPy arrays.

    A customer who stays after a purchase with probability ``q`` makes
    ``(1 - (1 + (1 - q) t / (alpha + T)) ** -(r + x)) / (1 - q)`` purchases on
    average, and ``q`` is beta distributed with ``b + x + 1`` and ``a``.  The
    average over ``q`` is a trapezoid sum in ``logit(q)``.  Its nodes lie around the distribution's
    peak and thin out towards both tails, so their number is the same for
    every customer and every parameter.
    """
    x, t_x, T, t = (np.asarray(v, float) for v in (x, t_x, T, t))
    out = np.zeros(len(x))
    for i in range(0, len(x), ROWS):
        k = slice(i, i + ROWS)
        stay, leave, n = b + x[k] + 1, a, r + x[k]
        width = np.minimum(1.0, np.sqrt(1 / stay + 1 / leave))
        reach = 12 * np.sqrt(1 / stay + 1 / leave)
        low, high = np.arcsinh((reach + 40 / stay) / width), np.arcsinh((reach + 40 / leave) / width)
        v = -low[:, None] + (low + high)[:, None] * np.linspace(0, 1, NODES)
        u = np.log(stay / leave)[:, None] + width[:, None] * np.sinh(v)
        log_leave = -np.logaddexp(0, u)
        weight = -stay[:, None] * np.logaddexp(0, -u) + leave * log_leave + np.log(np.cosh(v))
        weight = np.exp(weight - weight.max(axis=1, keepdims=True))
        q = np.exp(np.maximum(log_leave, -600))
        made = -np.expm1(-n[:, None] * np.log1p(q * (t[k] / (alpha + T[k]))[:, None])) / q
        d = np.log(a / (b + x[k])) + n * (np.log(alpha + T[k]) - np.log(alpha + t_x[k]))
        out[k] = np.exp(-np.logaddexp(0, d)) * (weight * made).sum(axis=1) / weight.sum(axis=1)
    # An infinite forecast is reported as 0, as a missing one is.
    return np.where((t > 0) & np.isfinite(out), out, 0.0)


def expected_orders_vectorized(x, t_x, T, t, r, alpha, a, b) -> Column:
    """``expected_orders_numpy`` as an Arrow-batched pandas UDF."""
    r, alpha, a, b = float(r), float(alpha), float(a), float(b)

    @F.pandas_udf("double")
    def series(xv: pd.Series, txv: pd.Series, Tv: pd.Series, tv: pd.Series) -> pd.Series:
        return pd.Series(expected_orders_numpy(xv.to_numpy(float), txv.to_numpy(float), Tv.to_numpy(float),
                                               tv.to_numpy(float), r, alpha, a, b))

    return series(_c(x).cast("double"), _c(t_x).cast("double"), _c(T).cast("double"), _c(t).cast("double"))
