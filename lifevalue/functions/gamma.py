"""Logarithm of the gamma function and its first two derivatives over NumPy arrays, for positive arguments.

Each is a series in 1/x that holds for large x; small arguments are first
shifted up by ``SHIFT`` with the recurrence of the gamma function.
"""

import numpy as np

SHIFT = 10


def _shifted(x):
    x = np.asarray(x, float)
    small = x < SHIFT
    return x, small, np.where(small, x + SHIFT, x)


def log_gamma(x):
    x, small, y = _shifted(x)
    s = 1 / y**2
    out = (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + (1 / 12 - s * (1 / 360 - s * (1 / 1260 - s / 1680))) / y
    return out - np.where(small, sum(np.log(x + k) for k in range(SHIFT)), 0.0)


def digamma(x):
    x, small, y = _shifted(x)
    s = 1 / y**2
    out = np.log(y) - 0.5 / y - s * (1 / 12 - s * (1 / 120 - s * (1 / 252 - s / 240)))
    return out - np.where(small, sum(1 / (x + k) for k in range(SHIFT)), 0.0)


def trigamma(x):
    x, small, y = _shifted(x)
    s = 1 / y**2
    out = 1 / y + s / 2 + s / y * (1 / 6 - s * (1 / 30 - s * (1 / 42 - s / 30)))
    return out + np.where(small, sum(1 / (x + k) ** 2 for k in range(SHIFT)), 0.0)
