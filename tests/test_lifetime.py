"""Lifetime-value summaries against SQL; model formulas and fits by their laws."""

from __future__ import annotations

import os

import numpy as np
import pytest

from martlens.functions import clv_models
from martlens.operators.fitting import batched_mean_loglik, minimise_penalised
from martlens.plans import lifetime, reference_sql
from tests.compare import assert_same, duck

JOBS = {
    "daily_transactions": lifetime.daily_transactions_job,
    "rft_summary": lifetime.rft_summary_job,
    "calibration_holdout_summary": lifetime.calibration_holdout_summary_job,
    "frequency_distribution": lifetime.frequency_distribution_job,
    "correlation_matrix": lifetime.correlation_matrix_job,
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_sql(spark, root, folder, name):
    source = os.path.join(root, folder)
    assert_same(JOBS[name](spark, source), duck(source), reference_sql(name), digits=8)


def test_model_laws():
    bg = (0.8, 40.0, 1.8, 2.5)
    x = np.array([0.0, 1.0, 3.0, 10.0])
    tx = np.array([0.0, 30.0, 200.0, 300.0])
    t_age = np.array([100.0, 200.0, 300.0, 310.0])
    assert np.allclose(clv_models.prob_alive(bg, x, tx, t_age)[0], 1.0)
    alive = clv_models.prob_alive(bg, x, tx, t_age)
    assert np.all((alive > 0) & (alive <= 1))
    e = [clv_models.expected_purchases(bg, t, x, tx, t_age) for t in (0.0, 30.0, 365.0, 730.0)]
    assert np.allclose(e[0], 0.0)
    assert np.all(e[1] < e[2]) and np.all(e[2] < e[3])
    gg = (6.0, 4.0, 15.0)
    m = np.array([20.0, 35.0, 50.0])
    ev = clv_models.gamma_gamma_mean(gg, np.array([1.0, 2.0, 5.0]), m)
    population = gg[0] * gg[2] / (gg[1] - 1)
    assert np.all((ev - m) * (ev - population) <= 1e-12)


def test_bgnbd_fit_recovers_simulated_parameters(spark):
    rng = np.random.default_rng(11)
    r, alpha, a, b = 0.8, 4.0, 1.8, 2.5
    n, horizon = 20000, 30.0
    lam = rng.gamma(r, 1.0 / alpha, n)
    p = rng.beta(a, b, n)
    rows = []
    for i in range(n):
        t, x, last = 0.0, 0, 0.0
        while True:
            t += rng.exponential(1.0 / lam[i])
            if t > horizon:
                break
            x, last = x + 1, t
            if rng.random() < p[i]:
                break
        rows.append((f"p{i}", int(x), float(last), horizon))
    frame = spark.createDataFrame(rows, "customer_unique_id string, frequency long, "
                                        "recency double, t_age double")
    fit = lifetime.fit_bgnbd(frame, penalty=0.0)
    assert fit["r"] == pytest.approx(r, rel=0.15)
    assert fit["alpha"] == pytest.approx(alpha, rel=0.2)
    assert fit["a"] == pytest.approx(a, rel=0.35)
    assert fit["b"] == pytest.approx(b, rel=0.35)


def test_a_stuck_fit_is_no_result(spark):
    """At a kink no step helps, though the slope beside it is not zero."""
    frame = spark.createDataFrame([(0.0, 1.0)], "x double, w double")
    kink = lambda theta, data: data["x"] - max(3 * (theta[0] - 1), 1 - theta[0])
    with pytest.raises(RuntimeError, match="stuck"):
        minimise_penalised(frame, kink, ["x"], start=[1.0], penalty=0.0)


def test_fit_is_a_local_minimum(spark, root):
    data = lifetime.LifetimeData(spark, os.path.join(root, "sf0.001"))
    fit = data.gamma_gamma()
    table = data.summary().where("frequency > 0 and monetary_value > 0").selectExpr(
        "cast(frequency as double) as x", "monetary_value as m", "1.0 as w")
    best = np.array([fit["p"], fit["q"], fit["v"]])
    probes = [best] + [best * f for f in (np.array([1.01, 1, 1]), np.array([1, 0.99, 1]),
                                          np.array([1, 1, 1.01]), np.array([0.99, 1.01, 0.99]))]
    ll = batched_mean_loglik(table, clv_models.gamma_gamma_loglik, np.array(probes), ["x", "m"])
    objective = -ll + 0.001 * (np.array(probes) ** 2).sum(axis=1)
    assert objective[0] == pytest.approx(fit["neg_log_lik"], rel=1e-9)
    assert np.all(objective[0] <= objective[1:] + 1e-12)
