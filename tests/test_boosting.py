"""Boosted trees: a longer fit goes on from a shorter one, and equals Spark ML's in what it learns."""

from __future__ import annotations

from itertools import islice

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector

from martlens.operators import boosting
from martlens.plans import model
from martlens.plans.model import fit_gbt, leaf_values, probability

SETTINGS = {"maxDepth": 3, "stepSize": 0.2, "subsamplingRate": 1.0, "featureSubsetStrategy": "1.0",
            "minInstancesPerNode": 10, "maxBins": 32, "minInfoGain": 0.0}


@pytest.fixture(scope="module")
def rows(spark):
    """Persons whose label depends on two of three numbers, invented for the test."""
    rng = np.random.default_rng(4)
    x = np.stack([rng.integers(0, 9, 900), rng.integers(0, 3, 900), rng.integers(0, 20, 900)], axis=1).astype(float)
    label = (x[:, 0] * (x[:, 1] + 1) + rng.normal(0, 3, 900) > 9).astype(float)
    return spark.createDataFrame([(float(y), float(1.0 + 2.0 * y), [float(v) for v in row]) for y, row in zip(label, x)],
                                 "label double, weight double, f array<double>") \
        .select("label", "weight", array_to_vector("f").alias("features")).repartition(3).persist()


def test_boosting_learns_what_spark_ml_learns(rows):
    trees, steps = zip(*islice(boosting.boost(rows, SETTINGS), 10))
    own, other = boosting.as_model(rows, trees, steps), fit_gbt(rows, dict(SETTINGS, maxIter=10))
    scores = [sorted(r[0] for r in probability(m, rows).select("return_probability").collect()) for m in (own, other)]
    np.testing.assert_allclose(*scores, rtol=1e-6)
    np.testing.assert_allclose(own.featureImportances.toArray(), other.featureImportances.toArray(), atol=1e-6)
    found = probability(own, rows).select("features", "return_probability").collect()
    x = np.array([r["features"].toArray() for r in found])
    margin = sum(step * leaf_values({n: v[:5] for n, v in tree.items()}, x) for tree, step in zip(trees, steps))
    np.testing.assert_allclose([r["return_probability"] for r in found], 1 / (1 + np.exp(-2 * margin)))


def test_patience_never_trains_a_round_twice(rows, monkeypatch):
    """The fit goes on from its trees when it needs more rounds than were planned at first."""
    grown = []

    def counted(*args):
        for tree in boost(*args):
            grown.append(tree)
            yield tree

    boost = boosting.boost
    monkeypatch.setattr(model.boosting, "boost", counted)
    fitted, curve, best = model.fit_with_patience(rows, rows, SETTINGS, patience=4, max_rounds=12, step_rounds=5)
    assert len(grown) == len(curve) <= 12
    assert fitted.getNumTrees == best == int(np.argmax(curve)) + 1
