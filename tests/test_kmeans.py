"""K-means from several starts: settled centres, and no more passes for more starts."""

from __future__ import annotations

import threading

import numpy as np
from pyspark.ml.functions import array_to_vector

from martlens.operators import kmeans


def _vectors(spark, x):
    frame = spark.createDataFrame([([float(v) for v in row],) for row in x], "features array<double>")
    return frame.select("features", array_to_vector("features").alias("vec")).repartition(3).persist()


def test_all_starts_share_their_passes_and_settle(spark, monkeypatch):
    x = np.random.default_rng(4).normal(size=(400, 3))
    passes, assigned = [], kmeans._assigned
    monkeypatch.setattr(kmeans, "_assigned", lambda blocks, starts: passes.append(len(starts)) or assigned(blocks, starts))
    found = kmeans.fit_all(_vectors(spark, x), [2, 4], [1, 2, 3], 300)
    assert passes[0] == 6 and len(passes) < 300
    for k, fits in found.items():
        assert len(fits) == 3
        for fit in fits:
            apart = ((x[:, None, :] - fit.centres[None]) ** 2).sum(axis=2)
            label = apart.argmin(axis=1)
            np.testing.assert_allclose(fit.centres, [x[label == c].mean(axis=0) for c in range(k)])
            assert fit.sizes.tolist() == np.bincount(label, minlength=k).tolist()
            np.testing.assert_allclose(fit.cost, apart.min(axis=1).sum())


def test_starts_are_chosen_side_by_side(spark, monkeypatch):
    together = threading.Barrier(2, timeout=60)

    class Meeting(kmeans.KMeans):
        def fit(self, dataset):
            together.wait()
            return super().fit(dataset)

    vectors = _vectors(spark, np.random.default_rng(5).normal(size=(200, 3)))
    alone = kmeans.KMeans(k=3, seed=2, maxIter=0, featuresCol="vec", initMode="k-means||").fit(vectors).clusterCenters()
    monkeypatch.setattr(kmeans, "KMeans", Meeting)
    fits = kmeans.fit_all(vectors, [3], [1, 2], 0)[3]
    np.testing.assert_array_equal(fits[1].centres, alone)


def test_model_places_rows_at_their_nearest_centre(spark):
    vectors = _vectors(spark, [[0.0, 0.0], [9.0, 9.0]])
    model = kmeans.as_model(vectors, np.array([[8.0, 8.0], [1.0, 1.0]]))
    assert {r["features"][0]: r["cluster"] for r in model.transform(vectors).collect()} == {0.0: 1, 9.0: 0}
