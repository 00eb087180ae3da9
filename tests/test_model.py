"""Minority oversampling: exact neighbours against brute force, synthetic rows by their laws."""

from __future__ import annotations

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from martlens.operators import metrics
from martlens.plans.model import (_blocked_knn, fit_gbt, leaf_values, oversample_minority,
                                  round_average_precision, round_losses, tree_table)


def _brute_knn(x: np.ndarray, k: int) -> set:
    d = ((x[:, None, :] - x[None, :, :]) ** 2).sum(axis=2)
    out = set()
    for i in range(len(x)):
        order = sorted((d[i, j], j) for j in range(len(x)) if j != i)[:k]
        out.update((i, j, slot) for slot, (_, j) in enumerate(order))
    return out


def test_blocked_knn_matches_brute_force(spark):
    # Integer coordinates keep distances exact; many points repeat, so ties
    # (equal distances, zero distances) must be broken by neighbour id.
    rng = np.random.default_rng(3)
    x = rng.integers(0, 6, size=(300, 3)).astype(float)
    frame = spark.createDataFrame([(i, [float(v) for v in row]) for i, row in enumerate(x)],
                                  "id long, v array<double>")
    knn = _blocked_knn(frame, 5, block_size=32, group_blocks=3)
    got = {(r.id, r.nbr, r.slot) for r in knn.collect()}
    assert got == _brute_knn(x, 5)


def test_blocked_knn_fewer_points_than_k(spark):
    frame = spark.createDataFrame([(0, [0.0]), (1, [2.0]), (2, [5.0])], "id long, v array<double>")
    got = {(r.id, r.nbr, r.slot) for r in _blocked_knn(frame, 5, block_size=2).collect()}
    assert got == _brute_knn(np.array([[0.0], [2.0], [5.0]]), 5)


def test_oversample_balances_and_interpolates(spark):
    rng = np.random.default_rng(5)
    rows = [(f"neg{i:03d}", [float(v) for v in rng.normal(size=2)], 0.0) for i in range(40)]
    rows += [(f"pos{i:03d}", [float(v) for v in rng.normal(3.0, 0.1, size=2)], 1.0)
             for i in range(7)]
    train = spark.createDataFrame(rows, "customer_id string, f array<double>, label double") \
        .select("customer_id", array_to_vector("f").alias("features"), "label")
    synth = oversample_minority(train, k=3, seed=1).collect()
    assert len(synth) == 33
    assert {r.label for r in synth} == {1.0}
    assert sorted(r.synthetic_index for r in synth) == list(range(33))
    pos = np.array([r[1] for r in rows if r[2] == 1.0])
    lo, hi = pos.min(axis=0), pos.max(axis=0)
    for r in synth:
        v = np.array(r.features)
        assert np.all(v >= lo - 1e-12) and np.all(v <= hi + 1e-12)
    again = oversample_minority(train.repartition(5), k=3, seed=1)
    assert sorted((r.synthetic_index, tuple(r.features)) for r in again.collect()) == \
        sorted((r.synthetic_index, tuple(r.features)) for r in synth)
    assert train.where(F.col("label") == 1.0).count() + len(synth) == 40


def test_rounds_are_judged_exactly_in_slices(spark, tmp_path):
    """Few rows travel for each round, and losses and precision equal those of the whole model."""
    rng = np.random.default_rng(8)
    x = rng.integers(0, 9, size=(600, 3)).astype(float)
    label = (x[:, 0] + rng.normal(0, 3, 600) > 6).astype(float)
    frame = spark.createDataFrame([(float(y), 1.0, [float(v) for v in row]) for y, row in zip(label, x)],
                                  "label double, weight double, f array<double>") \
        .select("label", "weight", array_to_vector("f").alias("features")).repartition(3).persist()
    model = fit_gbt(frame, {"maxIter": 6, "maxDepth": 3})
    model.write().overwrite().save(str(tmp_path / "model"))
    trees, weights = tree_table(str(tmp_path / "model"), spark)
    np.testing.assert_allclose(round_losses(frame, trees, weights), model.evaluateEachIteration(frame))
    margins = np.cumsum([w * leaf_values(t, x) for t, w in zip(trees, weights)], axis=0)
    for slice_rows in (50, 1 << 20):
        found = round_average_precision(frame, trees, weights, slice_rows)
        for margin, ap in list(zip(margins, found, strict=True))[::5]:
            rows = spark.createDataFrame([(float(y), float(m)) for y, m in zip(label, margin)], "label double, score double")
            assert abs(metrics.average_precision(rows).first()["ap"] - ap) < 1e-12
    assert round_average_precision(frame.where("label = 0"), trees, weights) == [None] * len(trees)
