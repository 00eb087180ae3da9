"""Penalised maximum likelihood over a distributed table of sufficient statistics.

The table (e.g. distinct (x, tx, T) with a weight column) stays on the
executors. Each optimiser step sends a batch of candidate parameter vectors to
every partition in one job (``mapInPandas``); partitions return one partial
log-likelihood sum per candidate and only those few numbers reach the driver.
The driver runs a damped Newton method in log-parameter space whose gradient
and Hessian come from one batched finite-difference stencil per iteration.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LogLik = Callable[[np.ndarray, dict[str, np.ndarray]], np.ndarray]


def batched_mean_loglik(table: DataFrame, loglik: LogLik, params: np.ndarray,
                        columns: Sequence[str], weight: str = "w") -> np.ndarray:
    """Weighted mean log-likelihood of every row of ``params`` (one Spark job).

    Candidates whose likelihood is not finite on any row come back as -inf.
    """
    params = np.atleast_2d(np.asarray(params, dtype=float))
    k = len(params)
    cols = list(columns)

    def run(batches):
        acc = np.zeros(k)
        bad = np.zeros(k, dtype=bool)
        wsum = 0.0
        for pdf in batches:
            if pdf.empty:
                continue
            arrays = {c: pdf[c].to_numpy(dtype=float) for c in cols}
            w = pdf[weight].to_numpy(dtype=float)
            wsum += w.sum()
            for j in range(k):
                with np.errstate(all="ignore"):
                    ll = loglik(params[j], arrays)
                if not np.all(np.isfinite(ll)):
                    bad[j] = True
                else:
                    acc[j] += float((w * ll).sum())
        yield pd.DataFrame({"cand": np.arange(k, dtype=np.int32), "ll": acc,
                            "bad": bad, "w": np.full(k, wsum)})

    parts = (table.select(*cols, weight).mapInPandas(run, "cand int, ll double, bad boolean, w double")
             .groupBy("cand").agg(F.sum("ll").alias("ll"), F.max("bad").alias("bad"),
                                  F.sum("w").alias("w"))
             .collect())
    out = np.full(k, -np.inf)
    for row in parts:
        if not row["bad"] and row["w"] > 0:
            out[row["cand"]] = row["ll"] / row["w"]
    return out


def _stencil(theta: np.ndarray, h: float) -> np.ndarray:
    n = len(theta)
    pts = [theta.copy()]
    for i in range(n):
        for s in (1, -1):
            p = theta.copy()
            p[i] += s * h
            pts.append(p)
    for i in range(n):
        for j in range(i + 1, n):
            for si, sj in ((1, 1), (1, -1), (-1, 1), (-1, -1)):
                p = theta.copy()
                p[i] += si * h
                p[j] += sj * h
                pts.append(p)
    return np.array(pts)


def _derivatives(f: np.ndarray, n: int, h: float) -> tuple[float, np.ndarray, np.ndarray]:
    f0 = f[0]
    g = np.zeros(n)
    hess = np.zeros((n, n))
    for i in range(n):
        fp, fm = f[1 + 2 * i], f[2 + 2 * i]
        g[i] = (fp - fm) / (2 * h)
        hess[i, i] = (fp - 2 * f0 + fm) / (h * h)
    idx = 1 + 2 * n
    for i in range(n):
        for j in range(i + 1, n):
            fpp, fpm, fmp, fmm = f[idx:idx + 4]
            hess[i, j] = hess[j, i] = (fpp - fpm - fmp + fmm) / (4 * h * h)
            idx += 4
    return f0, g, hess


def minimise_penalised(table: DataFrame, loglik: LogLik, columns: Sequence[str],
                       start: Sequence[float], penalty: float, weight: str = "w",
                       max_iter: int = 200, h: float = 1e-4, tol: float = 1e-11
                       ) -> tuple[np.ndarray, float]:
    """Minimise -mean loglik(theta) + penalty * sum(theta**2) over theta > 0.

    Works on log(theta). Returns (theta, objective); raises if it has not
    converged after ``max_iter`` steps or finds no better point while the slope is not zero.
    """
    def objective(log_params: np.ndarray) -> np.ndarray:
        params = np.exp(np.atleast_2d(log_params))
        ll = batched_mean_loglik(table, loglik, params, columns, weight)
        return -ll + penalty * (params ** 2).sum(axis=1)

    theta = np.log(np.asarray(start, dtype=float))
    n = len(theta)
    current = float(objective(theta)[0])
    if not np.isfinite(current):
        raise ValueError("objective is not finite at the starting point")
    damping = (0.0, 1e-4, 1e-3, 1e-2, 1e-1, 1.0, 10.0, 100.0)
    for _ in range(max_iter):
        f0, g, hess = _derivatives(objective(_stencil(theta, h)), n, h)
        candidates = []
        for lam in damping:
            try:
                step = -np.linalg.solve(hess + lam * (np.abs(np.diag(hess)).max() + 1.0)
                                        * np.eye(n), g)
            except np.linalg.LinAlgError:
                continue
            scale = max(1.0, np.abs(step).max() / 2.0)
            candidates.append(theta + step / scale)
        gnorm = max(np.linalg.norm(g), 1e-300)
        for size in (1e-1, 1e-2, 1e-3):
            candidates.append(theta - size * g / gnorm)
        values = objective(np.array(candidates))
        best = int(np.argmin(values))
        if not np.isfinite(values[best]) or values[best] >= current:
            if np.linalg.norm(g) < 1e-7:
                break
            h = h / 2
            if h < 1e-7:
                if np.linalg.norm(g) > 1e-5:
                    raise RuntimeError("the fit is stuck where the objective still slopes")
                break
            continue
        improvement = current - values[best]
        theta, current = candidates[best], float(values[best])
        if improvement <= tol * max(1.0, abs(current)):
            break
    else:
        raise RuntimeError(f"the fit has not converged after {max_iter} steps")
    return np.exp(theta), current
