"""Gradient-boosted trees for two classes, on rows packed as bins.

Each level of a tree takes one pass, in which a task returns one small table of
sums per node, feature and bin; nothing is shuffled. Trees come one after the
other for as long as the caller asks, so a longer fit goes on from a shorter
one. The loss and the trees' weights are those of Spark ML's ``GBTClassifier``,
and :func:`as_model` gives such a model.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BLOCK = 1 << 16
_QUANTILES = 1024
# Rounds after which margins are written down, and after which they are added up anew from the first tree.
_KEPT, _ANEW = 8, 64


class Tree(NamedTuple):
    """A tree whose node ``i`` has the children ``2 i + 1`` and ``2 i + 2``.

    Rows whose bin of ``feature`` is above ``cut`` go right; a node without a
    split (feature -1) hands its rows and its value to the left child.
    """

    feature: np.ndarray
    cut: np.ndarray
    value: np.ndarray
    gain: np.ndarray
    weight: np.ndarray
    count: np.ndarray


def _edges(rows: DataFrame, features: int, bins: int) -> list[np.ndarray]:
    """Per feature, ascending values at which it may be split: all of them where they are few, else quantiles."""
    columns = [F.col("f")[i] for i in range(features)]
    shares = ", ".join(f"{i / _QUANTILES}D" for i in range(_QUANTILES + 1))
    about = rows.agg(*[F.approx_count_distinct(c) for c in columns],
                     *[F.expr(f"percentile_approx(f[{i}], array({shares}), 10000)") for i in range(features)]).first()
    few = [i for i in range(features) if about[i] <= 2 * bins]
    exact = dict(zip(few, rows.agg(*[F.collect_set(columns[i]) for i in few]).first())) if few else {}
    edges = []
    for i in range(features):
        values = np.unique(exact[i] if len(exact.get(i, ())) else about[features + i] or [0.0])[:-1]
        if len(values) >= bins:
            values = values[np.linspace(0, len(values) - 1, bins - 1).round().astype(int)]
        edges.append(values)
    return edges


def _pack(batches: Iterator[pa.RecordBatch], edges: Sequence[np.ndarray]) -> Iterator[pa.RecordBatch]:
    def packed(parts):
        bins, signed = (np.concatenate(p, axis=-1) for p in zip(*parts))
        return pa.record_batch({"bins": pa.array([bins.tobytes()]), "signed": pa.array([signed.tobytes()])})

    parts, size = [], 0
    for batch in batches:
        if not len(batch):
            continue
        x = batch["f"].flatten().to_numpy().reshape(len(batch), -1)
        bins = np.stack([np.searchsorted(e, x[:, i]) for i, e in enumerate(edges)]).astype(np.uint8)
        weight = batch["weight"].to_numpy(zero_copy_only=False)
        parts.append((bins, np.where(batch["label"].to_numpy(zero_copy_only=False) == 1, weight, -weight)))
        size += len(batch)
        if size >= _BLOCK:
            yield packed(parts)
            parts, size = [], 0
    if parts:
        yield packed(parts)


def _unpack(row, features: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bins of a block by feature, the weights with the sign of the class, and the margins."""
    signed = np.frombuffer(row["signed"])
    return np.frombuffer(row["bins"], np.uint8).reshape(features, -1), signed, np.zeros(len(signed))


def _place(bins: np.ndarray, tree: Tree, depth: int) -> np.ndarray:
    """For every row, which of the nodes at ``depth`` it reaches."""
    at = np.zeros(bins.shape[1], np.uint8)
    for level in range(depth):
        right = np.zeros(len(at), bool)
        for j in range(1 << level):
            node = (1 << level) - 1 + j
            if tree.feature[node] >= 0:
                right |= (at == j) & (bins[tree.feature[node]] > np.uint8(tree.cut[node]))
        at = 2 * at + right
    return at


def _advance(block, trees: Sequence[Tree], steps: Sequence[float], depth: int):
    """The block with the trees' values added to its margins."""
    bins, signed, margin = block
    for tree, step in zip(trees, steps):
        margin = margin + (step * tree.value[(1 << depth) - 1:])[_place(bins, tree, depth)]
    return bins, signed, margin


def _sums(blocks, trees: Sequence[Tree], steps: Sequence[float], depth: int, growing: Tree, level: int, first: bool,
          rate: float, seed: tuple[int, int], width: int):
    """Weights, weighted residuals and numbers of the drawn rows by node, feature and bin."""
    nodes, total = 1 << level, None
    for block in blocks:
        bins, signed, margin = _advance(block, trees, steps, depth)
        features, n = bins.shape
        if total is None:
            total = np.zeros((3, nodes, features, width))
        weight, sign = np.abs(signed), np.sign(signed)
        residual = signed if first else 4.0 * signed / (1.0 + np.exp(np.minimum(2.0 * sign * margin, 700.0)))
        at = _place(bins, growing, level).astype(np.intp)
        if rate < 1.0:
            # Drawn from the block's own content, so every pass and every retry draws the same rows.
            draw = np.random.default_rng([*seed, int(bins[:, :: max(1, n // 997)].astype(np.int64).sum()), n])
            at[np.frombuffer(draw.bytes(2 * n), np.uint16) >= rate * 65536] = nodes
        at *= width * width
        # Two features share a table of both their bins, which is read along either side.
        for i in range(0, features, 2):
            pair = bins[i].astype(np.uint16) * np.uint16(width)
            if i + 1 < features:
                pair += bins[i + 1]
            cells = at + pair
            for stat, values in enumerate((weight, residual, None)):
                table = np.bincount(cells, values, (nodes + 1) * width * width)[:nodes * width * width].reshape(nodes, width, width)
                total[stat, :, i] += table.sum(axis=2)
                if i + 1 < features:
                    total[stat, :, i + 1] += table.sum(axis=1)
    if total is not None:
        yield total


def _split(tree: Tree, level: int, sums: np.ndarray, edges: Sequence[np.ndarray], params: dict, rng: np.random.Generator) -> None:
    """Choose the best split of every node of a level and note the values of its children."""
    _, nodes, features, width = sums.shape
    left = np.cumsum(sums, axis=3)
    whole = left[:, :, :1, -1:]
    right = whole - left
    with np.errstate(divide="ignore", invalid="ignore"):
        score = lambda s: np.where(s[0] > 0, s[1] ** 2 / s[0], 0.0)
        gain = (score(left) + score(right) - score(whole)) / whole[0]
    least = max(1, params["minInstancesPerNode"])
    allowed = (left[2] >= least) & (right[2] >= least) & (np.arange(width) < np.array([len(e) for e in edges])[:, None])
    share = int(np.ceil(float(params["featureSubsetStrategy"]) * features))
    chosen = rng.random((nodes, features)).argsort(axis=1).argsort(axis=1) < share
    gain = np.where(allowed & chosen[:, :, None] & (gain >= params["minInfoGain"]), gain, 0.0)
    for j in range(nodes):
        node = (1 << level) - 1 + j
        best = int(np.argmax(gain[j]))
        f, cut = divmod(best, width)
        tree.weight[node], tree.count[node] = whole[0, j, 0, 0], whole[2, j, 0, 0]
        tree.value[2 * node + 1] = tree.value[node]
        if gain[j, f, cut] > 1e-12:
            tree.feature[node], tree.cut[node], tree.gain[node] = f, cut, gain[j, f, cut]
            for child, side in ((2 * node + 1, left), (2 * node + 2, right)):
                tree.value[child] = side[1, j, f, cut] / side[0, j, f, cut]
                tree.weight[child], tree.count[child] = side[0, j, f, cut], side[2, j, f, cut]


def boost(train: DataFrame, params: dict, seed: int = 42) -> Iterator[tuple[dict, float]]:
    """The trees of a fit and their weights, one by one and without end.

    ``train`` has ``label``, ``weight`` and the vector ``features``; ``params``
    are named as in ``GBTClassifier``. A tree maps its nodes' numbers to
    (value, left child, right child, feature, threshold, gain, weight, rows).
    """
    context = train.sparkSession.sparkContext
    rows = train.select(vector_to_array("features").alias("f"), F.col("label").cast("double").alias("label"), F.col("weight").cast("double").alias("weight"))
    size, features = rows.agg(F.count(F.lit(1)), F.max(F.size("f"))).first()
    if not size:
        raise ValueError("no rows to train on")
    edges, depth, width = _edges(rows, features, params["maxBins"]), params["maxDepth"], params["maxBins"]
    parts = min(context.defaultParallelism, -(-size // _BLOCK))
    start = (rows.coalesce(max(parts, min(rows.rdd.getNumPartitions(), context.defaultParallelism)))
             .mapInArrow(partial(_pack, edges=edges), "bins binary, signed binary").repartition(parts)
             .rdd.map(partial(_unpack, features=features)).persist(StorageLevel.MEMORY_AND_DISK))
    blocks, trees, steps, kept = start, [], [], 0
    rng = np.random.default_rng(seed)
    try:
        while True:
            if len(trees) - kept == _KEPT:
                since = 0 if len(trees) % _ANEW == 0 else kept
                older, base = blocks, start if since == 0 else blocks
                blocks = base.map(partial(_advance, trees=trees[since:], steps=steps[since:], depth=depth)).persist(StorageLevel.MEMORY_AND_DISK)
                blocks.count()
                kept = len(trees)
                if older is not start:
                    older.unpersist()
            nodes = (2 << depth) - 1
            tree = Tree(np.full(nodes, -1), np.zeros(nodes, int), *(np.zeros(nodes) for _ in range(4)))
            for level in range(depth):
                sums = sum(blocks.mapPartitions(partial(
                    _sums, trees=trees[kept:], steps=steps[kept:], depth=depth, growing=tree, level=level, first=not trees,
                    rate=params["subsamplingRate"], seed=(seed, len(trees)), width=width)).collect())
                if level == 0:
                    tree.value[0] = sums[1, 0, 0].sum() / max(sums[0, 0, 0].sum(), 1e-300)
                _split(tree, level, sums, edges, params, rng)
            trees.append(tree)
            steps.append(params["stepSize"] if len(trees) > 1 else 1.0)
            yield _nodes(tree, edges), steps[-1]
    finally:
        blocks.unpersist()
        start.unpersist()


def _nodes(tree: Tree, edges: Sequence[np.ndarray]) -> dict:
    """The nodes that rows reach, numbered from the root in the order of a walk to the left first."""
    found: dict = {}

    def add(node: int) -> int:
        number, f = len(found), int(tree.feature[node])
        found[number] = ()
        about = (float(tree.gain[node]), float(tree.weight[node]), int(tree.count[node]))
        if f < 0:
            found[number] = (float(tree.value[node]), -1, -1, -1, None, *about)
        else:
            left, right = add(2 * node + 1), add(2 * node + 2)
            found[number] = (float(tree.value[node]), left, right, f, float(edges[f][tree.cut[node]]), *about)
        return number

    add(0)
    return found


def as_model(train: DataFrame, trees: Sequence[dict], steps: Sequence[float]) -> GBTClassificationModel:
    """A Spark ML model of the given trees."""
    context = train.sparkSession.sparkContext
    jvm, new_array = context._jvm, context._gateway.new_array
    node_of, impurity = jvm.org.apache.spark.ml.tree, jvm.org.apache.spark.mllib.tree.impurity
    internal, leaf, split, variance = node_of.InternalNode, node_of.LeafNode, node_of.ContinuousSplit, impurity.VarianceCalculator
    regression, uid = jvm.org.apache.spark.ml.regression.DecisionTreeRegressionModel, "dtr_boosted"
    width = len(train.select("features").first()[0])

    def build(tree: dict, number: int):
        value, left, right, feature, threshold, gain, weight, rows = tree[number]
        stats = new_array(jvm.double, 3)
        stats[0], stats[1], stats[2] = float(weight), value * weight, value * value * weight
        stats = variance(stats, rows)
        if left < 0:
            return leaf(value, 0.0, stats)
        return internal(value, 0.0, gain, build(tree, left), build(tree, right), split(feature, threshold), stats)

    models, weights = new_array(regression, len(trees)), new_array(jvm.double, len(trees))
    for i, (tree, step) in enumerate(zip(trees, steps, strict=True)):
        models[i], weights[i] = regression(f"{uid}_{i}", build(tree, 0), width), float(step)
    fitted = jvm.org.apache.spark.ml.classification.GBTClassificationModel("gbtc_boosted", models, weights, width, 2)
    return GBTClassificationModel(fitted)
