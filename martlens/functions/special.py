"""Vectorised special functions in NumPy (no SciPy), used inside Arrow batches.

Standard numerical methods: the regularised incomplete gamma function by
series / continued fraction, the regularised incomplete beta function by
Lentz's continued fraction, and the Gauss hypergeometric series summed until
the terms fall below a relative tolerance.
"""

from __future__ import annotations

import math

import numpy as np

_EPS = 1e-15
_TINY = 1e-300


def lgamma(x: np.ndarray) -> np.ndarray:
    return np.vectorize(math.lgamma, otypes=[float])(np.asarray(x, dtype=float))


def _gammainc_series(a: float, x: float) -> float:
    term = 1.0 / a
    total = term
    ap = a
    for _ in range(10000):
        ap += 1.0
        term *= x / ap
        total += term
        if abs(term) < abs(total) * _EPS:
            break
    return total * math.exp(-x + a * math.log(x) - math.lgamma(a))


def _gammaincc_cf(a: float, x: float) -> float:
    b = x + 1.0 - a
    c = 1.0 / _TINY
    d = 1.0 / b
    h = d
    for i in range(1, 10000):
        an = -i * (i - a)
        b += 2.0
        d = an * d + b
        d = _TINY if abs(d) < _TINY else d
        c = b + an / c
        c = _TINY if abs(c) < _TINY else c
        d = 1.0 / d
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < _EPS:
            break
    return math.exp(-x + a * math.log(x) - math.lgamma(a)) * h


def gammaincc(a: float, x: float) -> float:
    """Regularised upper incomplete gamma Q(a, x)."""
    if x <= 0:
        return 1.0
    if x < a + 1.0:
        return 1.0 - _gammainc_series(a, x)
    return _gammaincc_cf(a, x)


def chi2_sf(stat: float | None, dof: float | None) -> float | None:
    """Upper tail P(X >= stat) of a chi-square variable with ``dof`` degrees."""
    if stat is None or dof is None or dof <= 0 or math.isnan(stat):
        return None
    return gammaincc(dof / 2.0, max(stat, 0.0) / 2.0)


def _betacf(a: float, b: float, x: float) -> float:
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = _TINY if abs(d) < _TINY else d
    d = 1.0 / d
    h = d
    for m in range(1, 10000):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = _TINY if abs(d) < _TINY else d
        c = 1.0 + aa / c
        c = _TINY if abs(c) < _TINY else c
        d = 1.0 / d
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = _TINY if abs(d) < _TINY else d
        c = 1.0 + aa / c
        c = _TINY if abs(c) < _TINY else c
        d = 1.0 / d
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < _EPS:
            break
    return h


def betainc(a: float, b: float, x: float) -> float:
    """Regularised incomplete beta I_x(a, b)."""
    if x <= 0:
        return 0.0
    if x >= 1:
        return 1.0
    front = math.exp(math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b)
                     + a * math.log(x) + b * math.log(1.0 - x))
    if x < (a + 1.0) / (a + b + 2.0):
        return front * _betacf(a, b, x) / a
    return 1.0 - front * _betacf(b, a, 1.0 - x) / b


def t_two_sided(t: float | None, dof: float | None) -> float | None:
    """Two-sided p-value of Student's t statistic."""
    if t is None or dof is None or dof <= 0 or math.isnan(t):
        return None
    if math.isinf(t):
        return 0.0
    return betainc(dof / 2.0, 0.5, dof / (dof + t * t))


def hyp2f1(a: np.ndarray, b: np.ndarray, c: np.ndarray, z: np.ndarray,
           tol: float = 1e-12) -> np.ndarray:
    """Gauss 2F1(a, b; c; z) for 0 <= z < 1 by its power series, element-wise.

    Terms are accumulated until every element's term is below ``tol`` times
    its running sum, which takes more of them as z approaches 1.
    """
    a, b, c, z = (np.asarray(v, dtype=float) for v in (a, b, c, z))
    a, b, c, z = np.broadcast_arrays(a, b, c, z)
    if (z >= 1).any():
        raise ValueError("the series needs z < 1")
    term = np.ones_like(z)
    total = np.ones_like(z)
    active = np.ones(z.shape, dtype=bool)
    k = 0
    while active.any():
        idx = np.nonzero(active)[0] if z.ndim else None
        if idx is None:
            term = term * (a + k) * (b + k) / ((c + k) * (k + 1.0)) * z
            total = total + term
            active = np.abs(term) > tol * np.abs(total)
        else:
            t = term[idx] * (a[idx] + k) * (b[idx] + k) / ((c[idx] + k) * (k + 1.0)) * z[idx]
            term[idx] = t
            total[idx] += t
            active[idx] = np.abs(t) > tol * np.abs(total[idx])
        k += 1
    return total


# Lanczos approximation (g = 7, nine coefficients), the standard published set.
_LANCZOS_G = 7.0
_LANCZOS = (0.99999999999980993, 676.5203681218851, -1259.1392167224028,
            771.32342877765313, -176.61502916214059, 12.507343278686905,
            -0.13857109526572012, 9.9843695780195716e-6, 1.5056327351493116e-7)


def lgamma_vec(x: np.ndarray) -> np.ndarray:
    """log Gamma(x) for x > 0, vectorised (Lanczos; about 1e-15 relative)."""
    x = np.asarray(x, dtype=float)
    small = x < 0.5
    z = np.where(small, 1.0 - x, x) - 1.0
    acc = np.full_like(z, _LANCZOS[0])
    for i, coef in enumerate(_LANCZOS[1:], start=1):
        acc = acc + coef / (z + i)
    t = z + _LANCZOS_G + 0.5
    big = 0.5 * np.log(2 * np.pi) + (z + 0.5) * np.log(t) - t + np.log(acc)
    reflected = np.log(np.pi / np.abs(np.sin(np.pi * x))) - big
    return np.where(small, reflected, big)
