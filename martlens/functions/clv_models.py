"""Closed forms of the BG/NBD purchase model (Fader, Hardie and Lee 2005) and the
Gamma-Gamma spend model (Fader and Hardie 2013), vectorised in NumPy.

x = repeat purchases, tx = time of the last purchase, T = age, all measured
from the first purchase; m = mean repeat value.
"""

from __future__ import annotations

import numpy as np

from martlens.functions.special import hyp2f1, lgamma_vec


def bgnbd_loglik(params: np.ndarray, data: dict[str, np.ndarray]) -> np.ndarray:
    """Per-customer log-likelihood of (x, tx, T) under BG/NBD(r, alpha, a, b)."""
    r, alpha, a, b = params
    x, tx, t_age = data["x"], data["tx"], data["T"]
    a1 = lgamma_vec(r + x) - lgamma_vec(r) + r * np.log(alpha)
    a2 = (lgamma_vec(a + b) + lgamma_vec(b + x) - lgamma_vec(b) - lgamma_vec(a + b + x))
    a3 = -(r + x) * np.log(alpha + t_age)
    repeat = x > 0
    a4 = np.where(repeat, np.log(a) - np.log(np.where(repeat, b + x - 1, 1.0))
                  - (r + x) * np.log(alpha + tx), -np.inf)
    return a1 + a2 + np.logaddexp(a3, a4)


def alive_odds(params, x, tx, t_age) -> np.ndarray:
    """d * a/(b+x-1) * ((alpha+T)/(alpha+tx))^(r+x), d = 1 when x > 0."""
    r, alpha, a, b = params
    repeat = x > 0
    ratio = np.where(repeat, a / np.where(repeat, b + x - 1, 1.0), 0.0)
    return ratio * np.power((alpha + t_age) / (alpha + tx), r + x)


def prob_alive(params, x, tx, t_age) -> np.ndarray:
    return 1.0 / (1.0 + alive_odds(params, x, tx, t_age))


def expected_purchases(params, t: float, x, tx, t_age) -> np.ndarray:
    """Conditional expected number of purchases in the next ``t`` periods."""
    r, alpha, a, b = params
    x, tx, t_age = (np.asarray(v, dtype=float) for v in (x, tx, t_age))
    if t <= 0:
        return np.zeros_like(x)
    z = t / (alpha + t_age + t)
    hyp = hyp2f1(r + x, b + x, a + b + x - 1, z)
    first = (a + b + x - 1) / (a - 1)
    second = 1 - hyp * np.power((alpha + t_age) / (alpha + t_age + t), r + x)
    return first * second / (1.0 + alive_odds(params, x, tx, t_age))


def gamma_gamma_loglik(params: np.ndarray, data: dict[str, np.ndarray]) -> np.ndarray:
    """Per-customer log-likelihood of (x, m) under Gamma-Gamma(p, q, v)."""
    p, q, v = params
    x, m = data["x"], data["m"]
    return (lgamma_vec(p * x + q) - lgamma_vec(p * x) - lgamma_vec(q) + q * np.log(v)
            + (p * x - 1) * np.log(m) + p * x * np.log(x) - (p * x + q) * np.log(x * m + v))


def gamma_gamma_mean(params, x, m) -> np.ndarray:
    """Expected mean transaction value p(v + x m) / (p x + q - 1)."""
    p, q, v = params
    return p * (v + x * m) / (p * x + q - 1)


def discounted_value(bg_params, gg_params, x, tx, t_age, m, months: int = 12,
                     days_per_month: float = 30.0, monthly_rate: float = 0.01) -> np.ndarray:
    """Sum over months i of E[M] * (E(30 i) - E(30 (i-1))) / (1 + rate)^i."""
    x, tx, t_age, m = (np.asarray(v, dtype=float) for v in (x, tx, t_age, m))
    value = gamma_gamma_mean(gg_params, x, m)
    total = np.zeros_like(x)
    previous = np.zeros_like(x)
    for i in range(1, months + 1):
        current = expected_purchases(bg_params, days_per_month * i, x, tx, t_age)
        total += value * (current - previous) / (1.0 + monthly_rate) ** i
        previous = current
    return total
