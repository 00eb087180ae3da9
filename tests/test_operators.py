"""Order statistics and rank tests against brute-force NumPy versions."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from martlens.functions import special
from martlens.operators import ranking, stats


def _frame(spark, n=500, seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        g = rnd.choice(["a", "b", "c", None])
        v = None if i % 37 == 0 else float(rnd.choice([0, 0, 0, 1, 2, 2.5, 3, rnd.random() * 10]))
        rows.append((f"id{i:04d}", g, v))
    return spark.createDataFrame(rows, "id string, g string, v double"), rows


def test_positions_follow_total_order(spark):
    frame, rows = _frame(spark)
    got = ranking.with_positions(frame.where("v is not null"),
                                 [ranking.F.col("v").desc(), ranking.F.col("id").asc()])
    want = sorted([r for r in rows if r[2] is not None], key=lambda r: (-r[2], r[0]))
    got_ids = [r["id"] for r in got.orderBy("pos").collect()]
    assert got_ids == [r[0] for r in want]


def test_running_sums_per_group(spark):
    frame, rows = _frame(spark)
    got = ranking.with_running_sums(frame.where("v is not null"),
                                    [ranking.F.col("v").asc(), ranking.F.col("id").asc()],
                                    ["v"], ["g"]).collect()
    for r in got:
        peers = sorted([x for x in rows if x[1] == r["g"] and x[2] is not None],
                       key=lambda x: (x[2], x[0]))
        idx = [x[0] for x in peers].index(r["id"])
        assert r["pos"] == idx + 1 and r["group_n"] == len(peers)
        assert math.isclose(r["cum_v"], sum(x[2] for x in peers[:idx + 1]), abs_tol=1e-9)


def test_exact_quantiles_match_numpy(spark):
    frame, rows = _frame(spark)
    got = {r["g"]: r for r in ranking.exact_quantiles(frame, "v", [0.1, 0.5, 0.9], ["g"],
                                                      ["a", "b", "c"]).collect()}
    for g, r in got.items():
        vals = np.array([x[2] for x in rows if x[1] == g and x[2] is not None])
        for name, p in zip("abc", [0.1, 0.5, 0.9]):
            assert math.isclose(r[name], float(np.quantile(vals, p)), abs_tol=1e-12)


def test_mid_ranks_average_ties(spark):
    frame, rows = _frame(spark)
    ranks = {r["v"]: r["rank"] for r in ranking.mid_ranks(frame, "v").collect()}
    vals = sorted(x[2] for x in rows if x[2] is not None)
    for v, rank in ranks.items():
        positions = [i + 1 for i, x in enumerate(vals) if x == v]
        assert rank == sum(positions) / len(positions)


def _kruskal_numpy(groups):
    allv = np.concatenate(groups)
    order = np.argsort(allv, kind="stable")
    ranks = np.empty(len(allv))
    sv = allv[order]
    i = 0
    while i < len(sv):
        j = i
        while j + 1 < len(sv) and sv[j + 1] == sv[i]:
            j += 1
        ranks[order[i:j + 1]] = (i + j + 2) / 2.0
        i = j + 1
    n = len(allv)
    h, start = 0.0, 0
    for g in groups:
        r = ranks[start:start + len(g)].sum()
        h += r * r / len(g)
        start += len(g)
    h = 12.0 / (n * (n + 1)) * h - 3 * (n + 1)
    _, counts = np.unique(allv, return_counts=True)
    return h / (1 - (counts ** 3 - counts).sum() / (n ** 3 - n))


def test_kruskal_matches_numpy(spark):
    frame, rows = _frame(spark)
    got = stats.kruskal_wallis(frame, "g", ["v"]).first()
    groups = [np.array([x[2] for x in rows if x[1] == g and x[2] is not None])
              for g in ["a", "b", "c"]]
    assert math.isclose(got["h"], _kruskal_numpy(groups), rel_tol=1e-9)
    assert got["dof"] == 2
    assert math.isclose(got["p_value"], math.exp(-got["h"] / 2), rel_tol=1e-9)


def test_ari_identity_and_permutation(spark):
    frame = spark.createDataFrame([(i % 3, (i % 3 + 1) % 3) for i in range(30)], "a int, b int")
    assert stats.adjusted_rand_index(frame, "a", "b").first()["ari"] == pytest.approx(1.0)


def test_special_tails():
    assert special.chi2_sf(3.841458820694124, 1) == pytest.approx(0.05, rel=1e-9)
    assert special.t_two_sided(2.0, 10) == pytest.approx(0.0733880347, rel=1e-8)
    z = np.array([0.0, 0.5, 0.9])
    assert np.allclose(special.hyp2f1(1.0, 1.0, 2.0, z)[1:], -np.log(1 - z[1:]) / z[1:])


def test_histogram_keeps_empty_bins(spark):
    frame = spark.createDataFrame([(0.0,), (1.0,), (10.0,), (None,)], "v double")
    rows = stats.histogram(frame, "v", 5).orderBy("bin").collect()
    assert [r["count"] for r in rows] == [2, 0, 0, 0, 1]
    assert rows[-1]["bin_hi"] == 10.0
    one = stats.histogram(spark.createDataFrame([(2.0,), (2.0,)], "v double"), "v", 5).collect()
    assert [(r["bin"], r["count"]) for r in one] == [(1, 2)]
