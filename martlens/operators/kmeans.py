"""K-means from several starts at once.

Every pass over the rows moves the centres of all starts that have not settled
yet, so more starts or more values of k cost no further passes. A task returns
one small table of sums per cluster; the rows stay packed on the executors.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel, TaskContext
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.sql import DataFrame

_ROWS = 4096
_STARTS_AT_ONCE = 4


class Fit(NamedTuple):
    """Centres, the size of each cluster and the squared distances summed over all rows."""

    centres: np.ndarray
    sizes: np.ndarray
    cost: float


def _pack(batches):
    for batch in batches:
        for at in range(0, len(batch), _ROWS):
            part = batch.column(0).slice(at, _ROWS)
            yield pa.record_batch({"n": pa.array([len(part)]), "rows": pa.array([part.flatten().to_numpy().tobytes()])})


def _assigned(blocks: DataFrame, starts: Sequence[np.ndarray]) -> list[tuple[np.ndarray, np.ndarray, float]]:
    """For each set of centres: the sum and number of the rows nearest to each, and the total cost."""
    edges = np.cumsum([0, *(len(s) for s in starts)])
    centres = np.concatenate(starts)
    norms = (centres * centres).sum(axis=1)

    def nearest(batches):
        sums, counts, costs = np.zeros_like(centres), np.zeros(len(centres)), np.zeros(len(starts))
        for batch in batches:
            for n, rows in zip(batch["n"], batch["rows"], strict=True):
                x = np.frombuffer(rows.as_buffer(), np.float64).reshape(n.as_py(), -1)
                apart = norms - 2.0 * (x @ centres.T)
                own = (x * x).sum()
                for i, (a, b) in enumerate(zip(edges, edges[1:])):
                    label = apart[:, a:b].argmin(axis=1)
                    chosen = np.zeros((len(x), b - a))
                    chosen[np.arange(len(x)), label] = 1.0
                    sums[a:b] += chosen.T @ x
                    counts[a:b] += chosen.sum(axis=0)
                    costs[i] += own + apart[np.arange(len(x)), a + label].sum()
        yield pa.record_batch({"task": pa.array([TaskContext.get().partitionId()], pa.int32()),
                               **{k: pa.array([v.tobytes()]) for k, v in (("sums", sums), ("counts", counts), ("costs", costs))}})

    # Summed in the order of the tasks, so that settled centres stay exactly where they are.
    parts = sorted(blocks.mapInArrow(nearest, "task int, sums binary, counts binary, costs binary").collect())
    sums, counts, costs = (sum(np.frombuffer(p[c]) for p in parts) for c in ("sums", "counts", "costs"))
    sums = sums.reshape(centres.shape)
    return [(sums[a:b], counts[a:b], float(costs[i])) for i, (a, b) in enumerate(zip(edges, edges[1:]))]


def fit_all(vectors: DataFrame, ks: Sequence[int], seeds: Sequence[int], max_iter: int,
            features: str = "features", vec: str = "vec") -> dict[int, list[Fit]]:
    """Fits for every k from every seed, until no centre moves or ``max_iter`` passes are over.

    ``vectors`` has the features as an array and as a vector column. A cluster
    that loses all its rows keeps its centre.
    """
    plans = [(k, seed) for k in ks for seed in seeds]

    def start(plan: tuple[int, int]) -> np.ndarray:
        k, seed = plan
        return np.array(KMeans(k=k, seed=seed, maxIter=0, featuresCol=vec, initMode="k-means||").fit(vectors).clusterCenters())

    # Choosing a start takes many short jobs, which leave room for those of others.
    with ThreadPoolExecutor(_STARTS_AT_ONCE) as pool:
        centres = list(pool.map(start, plans))
    blocks = vectors.select(features).mapInArrow(_pack, "n long, rows binary").persist(StorageLevel.MEMORY_AND_DISK)
    fits: list[Fit | None] = [None] * len(plans)
    try:
        for step in range(max_iter + 1):
            live = [i for i, fit in enumerate(fits) if fit is None]
            if not live:
                break
            for i, (sums, sizes, cost) in zip(live, _assigned(blocks, [centres[i] for i in live]), strict=True):
                moved = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centres[i])
                if step == max_iter or np.array_equal(moved, centres[i]):
                    fits[i] = Fit(centres[i], sizes, cost)
                centres[i] = moved
    finally:
        blocks.unpersist()
    return {k: [fit for (other, _), fit in zip(plans, fits, strict=True) if other == k] for k in ks}


def best_fit(fits: Sequence[Fit], k: int) -> Fit:
    """The fit of least cost among those that use all ``k`` clusters."""
    used = [fit for fit in fits if len(fit.sizes) == k and fit.sizes.min() > 0]
    if not used:
        raise ValueError(f"no restart produced {k} non-empty clusters")
    return min(used, key=lambda fit: fit.cost)


def as_model(vectors: DataFrame, centres: np.ndarray, vec: str = "vec", prediction: str = "cluster") -> KMeansModel:
    """A Spark ML model with the given centres."""
    context = vectors.sparkSession.sparkContext
    jvm = context._jvm
    points = jvm.java.util.ArrayList()
    for centre in centres:
        values = context._gateway.new_array(jvm.double, len(centre))
        for i, value in enumerate(centre):
            values[i] = float(value)
        points.add(jvm.org.apache.spark.mllib.linalg.Vectors.dense(values))
    fitted = jvm.org.apache.spark.mllib.clustering.KMeansModel(points)
    model = KMeansModel(jvm.org.apache.spark.ml.clustering.KMeansModel(KMeans().uid, fitted))
    return model.setFeaturesCol(vec).setPredictionCol(prediction)
