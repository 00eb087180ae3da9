"""Segmentation by its laws and against brute-force NumPy versions."""

from __future__ import annotations

import os

import numpy as np
import pytest
from martlens.plans import segments


def _brute_dbscan(keys, x, eps, min_pts):
    d = np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(axis=2))
    near = d <= eps
    core = near.sum(axis=1) >= min_pts
    comp = -np.ones(len(x), dtype=int)
    label = 0
    order = np.argsort(keys)
    for start in order:
        if not core[start] or comp[start] >= 0:
            continue
        stack = [start]
        comp[start] = label
        while stack:
            i = stack.pop()
            for j in np.nonzero(near[i] & core)[0]:
                if comp[j] < 0:
                    comp[j] = label
                    stack.append(j)
        label += 1
    out = comp.copy()
    for i in np.nonzero(~core)[0]:
        cands = comp[near[i] & core]
        out[i] = cands.min() if len(cands) else -1
    return out, core


@pytest.fixture(scope="module")
def seg(spark, root):
    return segments.Segmentation(spark, os.path.join(root, "sf0.001"))


def test_feature_matrix_is_standardised(seg):
    rows = seg.matrix().collect()
    m = np.array([r["features"] for r in rows])
    assert m.shape[1] == 19
    assert np.allclose(m[:, :17].mean(axis=0), 0.0, atol=1e-9)
    sd = m[:, :17].std(axis=0)
    assert np.all(np.isclose(sd, 1.0) | np.isclose(sd, 0.0))
    assert np.all(m[:, 17:] >= 0) and np.all(m[:, 17:] == np.round(m[:, 17:]))


def test_kmeans_is_a_fixed_point_and_named_by_order_value(seg, spark):
    labelled = seg.segments().join(seg.matrix(), "customer_id").collect()
    x = np.array([r["features"] for r in labelled])
    lab = np.array([r["cluster"] for r in labelled])
    assert sorted(set(lab)) == list(range(6))
    centres = np.array([x[lab == c].mean(axis=0) for c in range(6)])
    d = ((x[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
    assert np.all(d[np.arange(len(x)), lab] <= d.min(axis=1) + 1e-9)
    cost = d[np.arange(len(x)), lab].sum()
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector
    vec = seg.matrix().select(array_to_vector("features").alias("vec"))
    best = min(KMeans(k=6, seed=s, featuresCol="vec", maxIter=300).fit(vec).summary.trainingCost
               for s in range(100, 110))
    assert cost <= 1.05 * best
    names = {r["cluster"]: r["segment"] for r in seg.segments().select("cluster", "segment")
             .distinct().collect()}
    assert sorted(names.values()) == sorted(segments.SIX_SEGMENT_NAMES)


def test_pca_matches_numpy(seg):
    m = np.array([r["features"] for r in seg.matrix().collect()])
    eig = np.sort(np.linalg.eigvalsh(np.cov(m.T)))[::-1]
    got = [r["explained_variance_ratio"] for r in
           segments.pca_variance(seg.matrix()).orderBy("component").collect()]
    assert np.allclose(got, eig[:10] / eig.sum(), atol=1e-9)
    emb = np.array([(r["pca_x"], r["pca_y"]) for r in segments.pca_embedding_2d(seg.matrix()).collect()])
    assert np.allclose(emb.mean(axis=0), 0.0, atol=1e-9)
    assert np.allclose(emb.var(axis=0, ddof=1), eig[:2], rtol=1e-6)


def test_silhouette_matches_brute_force(spark):
    rng = np.random.default_rng(5)
    x = np.vstack([rng.normal(0, 1, (40, 3)), rng.normal(4, 1, (30, 3))])
    lab = np.array([0] * 40 + [1] * 30)
    frame = spark.createDataFrame([(f"c{i:03d}", int(l), v.tolist()) for i, (l, v) in
                                   enumerate(zip(lab, x))],
                                  "customer_id string, cluster int, features array<double>")
    got = segments.silhouette(frame).first()["silhouette"]
    d = ((x[:, None] - x[None]) ** 2).sum(axis=2)
    s = []
    for i in range(len(x)):
        own = lab == lab[i]
        a = d[i, own].sum() / (own.sum() - 1)
        b = d[i, ~own].mean()
        s.append((b - a) / max(a, b))
    assert got == pytest.approx(np.mean(s), rel=1e-9)


def test_silhouette_scores_every_row(spark):
    frame = spark.range(12000).selectExpr("string(id) as customer_id", "int(id % 3) as cluster", "array(double(id % 3), 0d) as features")
    row = segments.silhouette(frame).first()
    assert (row["silhouette"], row["n"], row["distance"]) == (1.0, 12000, "squared_euclidean")
    assert segments.silhouette(frame.where("cluster = 1")).first()["silhouette"] is None
