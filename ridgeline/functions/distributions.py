"""Tail probabilities and quantiles of the normal, Student t and F distributions.

Small closed-form helpers for test statistics; the t and F tails use the
regularised incomplete beta function evaluated by Lentz's continued
fraction.  ``betainc_np`` is the same algorithm vectorised over NumPy arrays
so a pandas UDF can score a whole Arrow batch at once.
"""

from __future__ import annotations

import math
from statistics import NormalDist

import numpy as np

_STD_NORMAL = NormalDist()


def normal_ppf(p: float) -> float:
    return _STD_NORMAL.inv_cdf(p)


def normal_cdf(x: float) -> float:
    return _STD_NORMAL.cdf(x)


def _betacf(a: float, b: float, x: float, max_iter: int = 300, eps: float = 3e-16) -> float:
    tiny = 1e-300
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = tiny if abs(d) < tiny else d
    d = 1.0 / d
    h = d
    for m in range(1, max_iter + 1):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = tiny if abs(d) < tiny else d
        c = 1.0 + aa / c
        c = tiny if abs(c) < tiny else c
        d = 1.0 / d
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = tiny if abs(d) < tiny else d
        c = 1.0 + aa / c
        c = tiny if abs(c) < tiny else c
        d = 1.0 / d
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < eps:
            break
    return h


def betainc(a: float, b: float, x: float) -> float:
    """Regularised incomplete beta I_x(a, b)."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    ln_front = (math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b)
                + a * math.log(x) + b * math.log1p(-x))
    front = math.exp(ln_front)
    if x < (a + 1.0) / (a + b + 2.0):
        return front * _betacf(a, b, x) / a
    return 1.0 - front * _betacf(b, a, 1.0 - x) / b


def t_two_sided_p(t: float, df: float) -> float:
    if t is None or df <= 0 or math.isnan(t):
        return float("nan")
    return betainc(df / 2.0, 0.5, df / (df + t * t))


def t_cdf(t: float, df: float) -> float:
    tail = 0.5 * t_two_sided_p(t, df)
    return 1.0 - tail if t >= 0 else tail


def t_ppf(p: float, df: float) -> float:
    """Quantile of Student t by bisection on the cdf (monotone, so it converges)."""
    lo, hi = -1e3, 1e3
    for _ in range(200):
        mid = 0.5 * (lo + hi)
        if t_cdf(mid, df) < p:
            lo = mid
        else:
            hi = mid
    return 0.5 * (lo + hi)


def f_upper_tail(f: float, d1: float, d2: float) -> float:
    if f is None or math.isnan(f) or d1 <= 0 or d2 <= 0:
        return float("nan")
    if f <= 0:
        return 1.0
    return betainc(d2 / 2.0, d1 / 2.0, d2 / (d2 + d1 * f))


def betainc_np(a: float, b: float, x: np.ndarray) -> np.ndarray:
    """Vectorised regularised incomplete beta for scalar a, b and an array x."""
    x = np.asarray(x, dtype=float)
    out = np.full(x.shape, np.nan)
    ok = np.isfinite(x)
    out[ok & (x <= 0)] = 0.0
    out[ok & (x >= 1)] = 1.0
    mid = ok & (x > 0) & (x < 1)
    if not mid.any():
        return out
    xm = x[mid]
    flip = xm >= (a + 1.0) / (a + b + 2.0)
    aa_ = np.where(flip, b, a)
    bb_ = np.where(flip, a, b)
    xx = np.where(flip, 1.0 - xm, xm)
    ln_front = (math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b)
                + aa_ * np.log(xx) + bb_ * np.log1p(-xx))
    tiny = 1e-300
    qab, qap, qam = aa_ + bb_, aa_ + 1.0, aa_ - 1.0
    c = np.ones_like(xx)
    d = 1.0 - qab * xx / qap
    d = np.where(np.abs(d) < tiny, tiny, d)
    d = 1.0 / d
    h = d.copy()
    for m in range(1, 301):
        m2 = 2 * m
        num = m * (bb_ - m) * xx / ((qam + m2) * (aa_ + m2))
        d = 1.0 + num * d
        d = np.where(np.abs(d) < tiny, tiny, d)
        c = 1.0 + num / c
        c = np.where(np.abs(c) < tiny, tiny, c)
        d = 1.0 / d
        h *= d * c
        num = -(aa_ + m) * (qab + m) * xx / ((aa_ + m2) * (qap + m2))
        d = 1.0 + num * d
        d = np.where(np.abs(d) < tiny, tiny, d)
        c = 1.0 + num / c
        c = np.where(np.abs(c) < tiny, tiny, c)
        d = 1.0 / d
        delta = d * c
        h *= delta
        if np.all(np.abs(delta - 1.0) < 3e-16):
            break
    val = np.exp(ln_front) * h / aa_
    out[mid] = np.where(flip, 1.0 - val, val)
    return out


def t_two_sided_p_np(t: np.ndarray, df: float) -> np.ndarray:
    t = np.asarray(t, dtype=float)
    return betainc_np(df / 2.0, 0.5, df / (df + t * t))
