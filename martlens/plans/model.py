"""Repeat-purchase model: boosted trees on the time split, scores and explanations.

Training boosts trees with the minority class weighted by the negative/positive
ratio and stops early on the validation split; the result is a Spark ML model. The
fitted model is saved with its feature list, decision threshold and a
fingerprint of the training rows; later jobs reuse it while the fingerprint
matches.
"""

from __future__ import annotations

import json
import logging
import random
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing
from itertools import islice

import numpy as np
import pandas as pd
from pyspark import SparkContext
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martlens.functions.columns import churn_risk_tier
from martlens.operators import boosting, metrics
from martlens.operators.ranking import with_positions
from martlens.plans.churn import MODEL_FEATURES, ChurnData, class_weight_ratio
from martlens.plans.segments import fingerprint
from martlens.session import checkpoint_root, materialize, work_dir

log = logging.getLogger(__name__)

PERSON = "customer_unique_id"
DEFAULT_PARAMS = {"maxDepth": 4, "stepSize": 0.05, "subsamplingRate": 0.8,
                  "featureSubsetStrategy": "0.8", "minInstancesPerNode": 10, "maxIter": 1000,
                  "maxBins": 32, "minInfoGain": 0.0}


# Identifies the training procedure in saved-model fingerprints.
FIT_METHOD = "packed-bins-val-average-precision-patience-100"


def _assemble(frame: DataFrame, features=MODEL_FEATURES) -> DataFrame:
    cast = frame.select(*[c for c in frame.columns if c not in features],
                        *[F.col(c).cast("double").alias(c) for c in features])
    return VectorAssembler(inputCols=list(features), outputCol="features",
                           handleInvalid="error").transform(cast)


def training_frame(data: ChurnData) -> DataFrame:
    """Modelling rows with split, label, class weight and the feature vector."""
    modeling = data.modeling()
    split = data.split().select("customer_id", "split")
    ratio = class_weight_ratio(modeling).select(F.col("ratio").alias("__ratio"))
    rows = (modeling.join(split, "customer_id", "left").crossJoin(F.broadcast(ratio))
            .withColumn("label", F.col("returned").cast("double"))
            .withColumn("weight", F.when(F.col("returned") == 1,
                                         F.coalesce("__ratio", F.lit(1.0))).otherwise(1.0))
            .withColumn("is_val", F.col("split") == "val"))
    return _assemble(rows)


def fit_gbt(train: DataFrame, params: dict, seed: int = 42,
            validation: bool = False) -> GBTClassificationModel:
    extra = {"validationIndicatorCol": "is_val", "validationTol": 0.0} if validation else {}
    gbt = GBTClassifier(labelCol="label", featuresCol="features", weightCol="weight",
                        seed=seed, lossType="logistic", **extra, **params)
    return gbt.fit(train)


def tree_table(model_path: str, spark: SparkSession) -> tuple[list[dict], np.ndarray]:
    """Nodes of every tree of a saved boosted-tree model, and the tree weights.

    Read from the model's own files; the size is that of the model (trees x
    nodes), independent of the data.
    """
    nodes = spark.read.parquet(f"{model_path}/data").select(
        "treeID", "nodeData.id", "nodeData.prediction", "nodeData.leftChild",
        "nodeData.rightChild", "nodeData.split.featureIndex",
        F.col("nodeData.split.leftCategoriesOrThreshold").alias("thr")).collect()
    meta = spark.read.parquet(f"{model_path}/treesMetadata")
    tree_col, weight_col = meta.columns[0], meta.columns[-1]
    weights = meta.select(tree_col, weight_col).collect()
    w = np.zeros(len(weights))
    for r in weights:
        w[r[0]] = r[1]
    trees = [dict() for _ in range(len(w))]
    for r in nodes:
        trees[r["treeID"]][r["id"]] = (r["prediction"], r["leftChild"], r["rightChild"],
                                       r["featureIndex"], r["thr"][0] if r["thr"] else None)
    return trees, w


def _tree_arrays(tree: dict) -> tuple[np.ndarray, ...]:
    """The nodes of a tree as arrays by node id: prediction, left and right child, feature, threshold."""
    prediction, left, right, feature, threshold = zip(*(tree[n][:5] for n in range(len(tree))))
    return (np.array(prediction), np.array(left), np.array(right), np.array(feature),
            np.array([np.nan if t is None else t for t in threshold], dtype=float))


def leaf_values(tree: dict, x: np.ndarray) -> np.ndarray:
    """Prediction of one regression tree for every row of ``x``."""
    prediction, left, right, feature, threshold = _tree_arrays(tree)
    node, rows = np.zeros(len(x), dtype=np.int64), np.arange(len(x))
    while len(rows := rows[left[node[rows]] >= 0]):
        at = node[rows]
        node[rows] = np.where(x[rows, feature[at]] <= threshold[at], left[at], right[at])
    return prediction[node]


def _margins(pdf: pd.DataFrame, trees: list[dict], weights: np.ndarray) -> np.ndarray:
    """The margin of every row (second axis) after each round (first axis)."""
    x = np.stack(pdf["f"].to_numpy()).astype(float)
    return np.cumsum([w * leaf_values(t, x) for t, w in zip(trees, weights)], axis=0)


def round_losses(frame: DataFrame, trees: list[dict], weights: np.ndarray) -> list[float]:
    """Mean logistic loss of the rows of ``frame`` after each round, in one pass."""
    def losses(batches):
        total, rows = np.zeros(len(trees)), 0
        for pdf in batches:
            if len(pdf):
                signed = np.where(pdf["label"].to_numpy(dtype=float) == 1, 2.0, -2.0) * _margins(pdf, trees, weights)
                total, rows = total + 2.0 * np.logaddexp(0.0, -signed).sum(axis=1), rows + len(pdf)
        yield pd.DataFrame({"round": np.arange(len(trees)), "total": total, "n": rows})

    sums = (frame.select("label", vector_to_array("features").alias("f"))
            .mapInPandas(losses, "round int, total double, n long")
            .groupBy("round").agg((F.sum("total") / F.nullif(F.sum("n"), F.lit(0))).alias("loss")).collect())
    found = {r["round"]: r["loss"] for r in sums}
    return [float("nan") if found.get(i) is None else found[i] for i in range(len(trees))]


_CELLS = 64  # per unit of margin


def round_average_precision(frame: DataFrame, trees: list[dict], weights: np.ndarray,
                            slice_rows: int = 1 << 20, judged: int = 0) -> list[float | None]:
    """Average precision on ``frame`` after each round that follows the ``judged`` first; ``None`` without positive rows.

    What travels is each task's distinct margins of a round with their labels'
    counts, packed. They are ranked in slices of about ``slice_rows`` rows; counts
    by cells of the margin tell where to cut and how many rows rank above a slice.
    """
    rounds = len(trees) - judged
    rows = frame.where(F.col("label").isNotNull()).select("label", vector_to_array("features").alias("f"))

    def by_cell(batches):
        for pdf in batches:
            if len(pdf):
                positive = pdf["label"].to_numpy(dtype=float) == 1
                for i, margin in enumerate(_margins(pdf, trees, weights)[judged:]):
                    cells, at = np.unique(np.floor(margin * _CELLS).astype(np.int64), return_inverse=True)
                    yield pd.DataFrame({"round": i, "cell": cells, "pos": np.bincount(at, positive).astype(np.int64),
                                        "n": np.bincount(at)})

    positives, size = rows.agg(F.count_if(F.col("label") == 1), F.count(F.lit(1))).first()
    if not positives:
        return [None] * rounds
    # Of each slice: its lowest cell, and the positive and all rows that rank above it.
    slices = [[(np.iinfo(np.int64).min, 0, 0)]] * rounds
    if size > slice_rows:
        counts = (rows.mapInPandas(by_cell, "round int, cell long, pos long, n long")
                  .groupBy("round", "cell").agg(F.sum("pos").alias("pos"), F.sum("n").alias("n")).toPandas())
        slices = [_cut(c.sort_values("cell", ascending=False), slice_rows) for _, c in counts.groupby("round")]

    def by_slice(batches):
        for pdf in batches:
            if not len(pdf):
                continue
            positive = pdf["label"].to_numpy(dtype=float) == 1
            for i, margin in enumerate(_margins(pdf, trees, weights)[judged:]):
                values, at = np.unique(margin, return_inverse=True)
                pos, n = np.bincount(at, positive).astype(np.int32), np.bincount(at).astype(np.int32)
                lowest = np.array([s[0] for s in slices[i]])
                part = np.searchsorted(-lowest, -np.floor(values * _CELLS).astype(np.int64)) if len(lowest) > 1 else np.zeros(len(values), int)
                packed = [(i, int(p), *(v[part == p].tobytes() for v in (values, pos, n))) for p in np.unique(part)]
                yield pd.DataFrame(packed, columns=["round", "slice", "margins", "pos", "n"])

    def precision(pdf: pd.DataFrame) -> pd.DataFrame:
        i, part = int(pdf["round"].iloc[0]), int(pdf["slice"].iloc[0])
        margins, pos, n = (np.frombuffer(b"".join(pdf[c]), kind)
                           for c, kind in (("margins", np.float64), ("pos", np.int32), ("n", np.int32)))
        at = np.unique(-margins, return_inverse=True)[1]
        pos, n = np.bincount(at, pos), np.bincount(at, n)
        _, pos_above, above = slices[i][part]
        found = (pos * (pos_above + np.cumsum(pos)) / (above + np.cumsum(n))).sum()
        return pd.DataFrame({"round": [i], "s": [found]})

    sums = (rows.mapInPandas(by_slice, "round int, slice int, margins binary, pos binary, n binary")
            .groupBy("round", "slice").applyInPandas(precision, "round int, s double")
            .groupBy("round").agg(F.sum("s").alias("s")).collect())
    found = {r["round"]: r["s"] / positives for r in sums}
    return [found[i] for i in range(rounds)]


def _cut(cells: pd.DataFrame, slice_rows: int) -> list[tuple[int, int, int]]:
    """Slices of about ``slice_rows`` rows from the cells of one round, which come from the highest down."""
    cell, pos, n = (cells[c].to_numpy() for c in ("cell", "pos", "n"))
    pos_before, before = np.cumsum(pos) - pos, np.cumsum(n) - n
    first = np.flatnonzero(np.diff(before // slice_rows, prepend=-1))
    last = np.append(first[1:], len(cell)) - 1
    return [(int(cell[b]), int(pos_before[a]), int(before[a])) for a, b in zip(first, last)]


def first_trees(model: GBTClassificationModel, rounds: int) -> GBTClassificationModel:
    """The model as it was after its first ``rounds`` trees."""
    if rounds >= model.getNumTrees:
        return model
    java, context = model._java_obj, SparkContext._active_spark_context
    jvm, new_array = context._jvm, context._gateway.new_array
    trees = new_array(jvm.org.apache.spark.ml.regression.DecisionTreeRegressionModel, rounds)
    weights = new_array(jvm.double, rounds)
    all_trees, all_weights = java.trees(), java.treeWeights()
    for i in range(rounds):
        trees[i], weights[i] = all_trees[i], all_weights[i]
    cut = jvm.org.apache.spark.ml.classification.GBTClassificationModel(
        java.uid(), trees, weights, java.numFeatures(), java.numClasses())
    return GBTClassificationModel(cut)


def fit_with_patience(train: DataFrame, val: DataFrame, params: dict, patience: int = 100, max_rounds: int = 1000,
                      step_rounds: int = 50, seed: int = 42):
    """Boosted trees stopped ``patience`` rounds after the best validation average precision.

    Trees are added ``step_rounds`` at a time, and only the new rounds are
    judged, until the best round is ``patience`` rounds behind or ``max_rounds``
    is reached. Returns (the model cut at its best round, per-round validation
    AP list, best round).
    """
    trees, steps, curve, best = [], [], [], 0
    with closing(boosting.boost(train, params, seed)) as grown:
        while len(trees) < max_rounds and (not curve or best + patience > len(trees)):
            wanted = min(step_rounds, (best + patience if curve else max_rounds) - len(trees), max_rounds - len(trees))
            for tree, step in islice(grown, wanted):
                trees.append(tree)
                steps.append(step)
            new = round_average_precision(val, trees, np.array(steps), judged=len(curve))
            curve += [-1.0 if ap is None else ap for ap in new]
            best = int(np.argmax(curve)) + 1
    return boosting.as_model(train, trees[:best], steps[:best]), curve, best


def probability(model: GBTClassificationModel, frame: DataFrame) -> DataFrame:
    return model.transform(frame).withColumn(
        "return_probability", vector_to_array("probability")[1])


class RepeatModel:
    """The fitted repeat-purchase model of one source folder and its outputs."""

    def __init__(self, spark: SparkSession, source_dir: str, params: dict | None = None):
        self.spark = spark
        self.source_dir = source_dir
        self.data = ChurnData(spark, source_dir)
        self.params = dict(DEFAULT_PARAMS, **(params or {}))
        self.base = work_dir(spark, source_dir, "models", "repeat_gbt")
        self._frame: DataFrame | None = None
        self._model: GBTClassificationModel | None = None
        self._meta: dict | None = None

    def frame(self) -> DataFrame:
        if self._frame is None:
            self._frame = materialize(self.spark, self.source_dir, "churn_training",
                                      lambda: training_frame(self.data))
        return self._frame

    def model(self) -> GBTClassificationModel:
        if self._model is not None:
            return self._model
        frame = self.frame()
        digest = fingerprint(frame.select("customer_id", "split", "label", "weight",
                                          vector_to_array("features").alias("f")),
                             ["customer_id", "split", "label", "weight", "f"])
        digest = f"{digest}:{json.dumps(self.params, sort_keys=True)}:{FIT_METHOD}"
        try:
            meta = json.loads(self.spark.read.text(f"{self.base}/meta").first()["value"])
            if meta.get("digest") == digest:
                self._model = GBTClassificationModel.load(f"{self.base}/model")
                self._meta = meta
                return self._model
        except Exception:
            log.info("no saved repeat-purchase model under %s", self.base)
        train = frame.where(F.col("split") == "train")
        val_rows = frame.where(F.col("split") == "val")
        params = {k: v for k, v in self.params.items() if k != "maxIter"}
        model, curve, best_round = fit_with_patience(
            train, val_rows, params, max_rounds=int(self.params.get("maxIter", 1000)))
        model.write().overwrite().save(f"{self.base}/model")
        val = probability(model, frame.where(F.col("split") == "val"))
        sweep = metrics.threshold_sweep(val.select("label", F.col("return_probability")
                                                   .alias("score")))
        best = sweep.where("best").first()
        meta = {"digest": digest, "features": list(MODEL_FEATURES),
                "threshold": float(best["threshold"]) if best else 0.5,
                "trees": model.getNumTrees, "params": self.params,
                "best_round": best_round, "val_average_precision": curve}
        self.spark.createDataFrame([(json.dumps(meta),)], "value string").coalesce(1) \
            .write.mode("overwrite").text(f"{self.base}/meta")
        self._model, self._meta = model, meta
        return model

    def threshold(self) -> float:
        self.model()
        return float(self._meta["threshold"])

    def scored(self) -> DataFrame:
        """Every modelling row with its return probability."""
        return probability(self.model(), self.frame())


# --------------------------------------------------------------------------- outputs

def churn_scores(rm: RepeatModel) -> DataFrame:
    def build():
        t = rm.threshold()
        return rm.scored().select(
            PERSON, "customer_id", "returned", "churned", "return_probability",
            F.when(F.col("return_probability") >= F.lit(t), 1).otherwise(0).alias("will_return"),
            churn_risk_tier("return_probability").alias("churn_risk_tier"))
    return materialize(rm.spark, rm.source_dir, "churn_scores", build)


def learning_curve(rm: RepeatModel) -> DataFrame:
    """Log loss per boosting round on the train and validation rows, and the best round."""
    rm.model()
    frame = rm.frame()
    trees, weights = tree_table(f"{rm.base}/model", rm.spark)
    train, val = (round_losses(frame.where(F.col("split") == part), trees, weights) for part in ("train", "val"))
    curve = rm._meta.get("val_average_precision", [])
    best = rm._meta.get("best_round")
    rows = [(i + 1, float(t), float(v), float(curve[i]) if i < len(curve) else None,
             i + 1 == best) for i, (t, v) in enumerate(zip(train, val))]
    return rm.spark.createDataFrame(rows, "round int, train_loss double, val_loss double, "
                                          "val_average_precision double, best boolean")


def feature_importance(rm: RepeatModel) -> DataFrame:
    """Split-gain importance of each feature (sums to 1), ranked."""
    imp = rm.model().featureImportances.toArray()
    rows = sorted(zip(MODEL_FEATURES, imp), key=lambda r: (-r[1], r[0]))
    return rm.spark.createDataFrame(
        [(f, float(v), i + 1) for i, (f, v) in enumerate(rows)],
        "feature string, importance double, rank int")


def row_attribution(rm: RepeatModel) -> DataFrame:
    """Per-customer path attribution of the model margin: base + sum = margin.

    Each split on the way from a tree's root to the row's leaf moves the node
    value; the move is credited to the split feature (weighted by the tree
    weight). Trees are read from the saved model (bounded by its size) and
    shipped to the tasks; rows are scored in Arrow batches.
    """
    rm.model()
    trees, weights = tree_table(f"{rm.base}/model", rm.spark)
    base = float(sum(w * t[0][0] for t, w in zip(trees, weights)))
    names = list(MODEL_FEATURES)
    arrays = [_tree_arrays(tree) for tree in trees]

    def attribute(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            x = np.stack(pdf["f"].to_numpy()).astype(float)
            contrib = np.zeros_like(x)
            margin = np.full(len(x), base)
            for tree, w in zip(arrays, weights):
                prediction, left, right, feature, threshold = tree
                node, rows = np.zeros(len(x), dtype=np.int64), np.arange(len(x))
                while len(rows := rows[left[node[rows]] >= 0]):
                    at = node[rows]
                    following = np.where(x[rows, feature[at]] <= threshold[at], left[at], right[at])
                    contrib[rows, feature[at]] += w * (prediction[following] - prediction[at])
                    node[rows] = following
                margin += w * (prediction[node] - prediction[0])
            yield pd.DataFrame({"customer_id": pdf["customer_id"].to_numpy(dtype=object),
                                "base_value": np.full(len(x), base), "margin": margin,
                                "attribution": list(contrib)})

    frame = rm.frame().select("customer_id", vector_to_array("features").alias("f"))
    out = frame.mapInPandas(attribute, "customer_id string, base_value double, margin double, "
                                       "attribution array<double>")
    return out.select("customer_id", "base_value", "margin",
                      *[F.col("attribution")[i].alias(n) for i, n in enumerate(names)])


def example_case(rm: RepeatModel, high: float = 0.6) -> DataFrame:
    scored = rm.scored().where((F.col("split") == "test") & (F.col("returned") == 1))
    split = rm.data.split().select("customer_id", "split_position")
    rows = scored.join(split, "customer_id")
    pick = F.struct((~(F.col("return_probability") > high)).alias("weak"),
                    F.col("split_position").alias("p"))
    one = rows.agg(F.min_by(F.struct("customer_id", "returned", "return_probability"), pick)
                   .alias("c"))
    return one.where(F.col("c").isNotNull()).select(
        "c.customer_id", "c.returned", F.col("c.return_probability").alias("score"))


# --------------------------------------------------------------------------- oversampling

def _blocked_knn(points: DataFrame, k: int, block_size: int = 1024,
                 group_blocks: int = 8) -> DataFrame:
    """Exact k nearest neighbours (Euclidean) of every point among the points.

    Points are cut into blocks by a hash of their id, and blocks into groups of
    ``group_blocks``. A task pairs one home block with one group of blocks and
    keeps each home point's k best candidates there; the candidates are merged
    per point. Work is quadratic in the number of points; memory per task is
    bounded by (1 + group_blocks) blocks, and each point yields k candidates
    per group rather than per block.
    """
    n = points.count()
    nblocks = max(1, int(np.ceil(n / block_size)))
    ngroups = max(1, int(np.ceil(nblocks / group_blocks)))
    pts = points.withColumn("blk", F.pmod(F.xxhash64("id"), F.lit(nblocks)).cast("int"))
    pts = pts.withColumn("grp", (F.col("blk") / F.lit(group_blocks)).cast("int"))
    checkpoint_root(points.sparkSession)
    pts = pts.checkpoint(eager=True)
    spark = points.sparkSession
    # The task grid: every (home block, neighbour group) pair, nblocks * ngroups small rows.
    pairs = spark.range(nblocks).select(F.col("id").cast("int").alias("hb")).crossJoin(
        spark.range(ngroups).select(F.col("id").cast("int").alias("ng")))
    home = pairs.join(pts, pairs["hb"] == pts["blk"]).select("hb", "ng", F.lit(0).alias("role"),
                                                             "id", "v")
    nbr = pairs.join(pts, pairs["ng"] == pts["grp"]).select("hb", "ng", F.lit(1).alias("role"),
                                                            "id", "v")

    def best(pdf: pd.DataFrame) -> pd.DataFrame:
        h = pdf[pdf["role"] == 0]
        m = pdf[pdf["role"] == 1]
        hv = np.stack(h["v"].to_numpy()).astype(float)
        mv = np.stack(m["v"].to_numpy()).astype(float)
        d = np.maximum((hv * hv).sum(1)[:, None] + (mv * mv).sum(1)[None, :] - 2 * hv @ mv.T, 0)
        hid, mid = h["id"].to_numpy(), m["id"].to_numpy()
        d[hid[:, None] == mid[None, :]] = np.inf
        kk = min(k, d.shape[1])
        idx = np.argsort(d, axis=1, kind="stable")[:, :kk]
        dist = np.take_along_axis(d, idx, axis=1)
        ok = np.isfinite(dist)
        rows_h = np.repeat(hid, kk).reshape(len(hid), kk)[ok]
        return pd.DataFrame({"id": rows_h.astype(np.int64), "nbr": mid[idx][ok].astype(np.int64),
                             "d": dist[ok]})

    cands = (home.unionByName(nbr).groupBy("hb", "ng")
             .applyInPandas(best, "id long, nbr long, d double"))
    ranked = cands.withColumn("r", F.row_number().over(
        Window.partitionBy("id").orderBy("d", "nbr")))
    return ranked.where(F.col("r") <= k).select("id", "nbr", (F.col("r") - 1).alias("slot"))


def oversample_minority(train: DataFrame, k: int = 5, seed: int = 42) -> DataFrame:
    """Synthetic minority rows x + u (neighbour - x), u in [0, 1), until balanced.

    Base rows are taken round-robin in id order; the neighbour slot and u come
    from hashes of the synthetic row number, so the output does not depend on
    partitioning.
    """
    counts = train.agg(F.count_if(F.col("label") == 1).alias("pos"),
                       F.count_if(F.col("label") == 0).alias("neg")).first()
    pos, neg = counts["pos"], counts["neg"]
    minority, need = (1.0, neg - pos) if pos <= neg else (0.0, pos - neg)
    m = min(pos, neg)
    spark = train.sparkSession
    if need <= 0 or m == 0:
        return spark.createDataFrame([], "customer_id string, synthetic_index long, features "
                                         "array<double>, label double")
    rows = train.where(F.col("label") == minority).select(
        "customer_id", vector_to_array("features").alias("v"))
    ranked = with_positions(rows, [F.col("customer_id").asc()])
    pts = ranked.select((F.col("pos") - 1).alias("id"), "customer_id", "v")
    knn = _blocked_knn(pts.select("id", "v"), k)
    per_base = need // m
    extra = need % m
    base = pts.withColumn("copies", F.lit(per_base) + F.when(F.col("id") < extra, 1).otherwise(0))
    synth = base.where(F.col("copies") > 0).select(
        "id", "customer_id", "v", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)).alias("c"))
    synth = synth.withColumn("synthetic_index", F.col("c") * m + F.col("id"))
    kk = min(k, m - 1) if m > 1 else 1
    synth = synth.withColumn("slot", F.pmod(F.xxhash64("synthetic_index", F.lit(seed)), F.lit(kk)))
    synth = synth.withColumn(
        "u", (F.pmod(F.xxhash64("synthetic_index", F.lit(seed + 1)), F.lit(1 << 30))
              / float(1 << 30)))
    nbrs = knn.join(pts.select(F.col("id").alias("nbr"), F.col("v").alias("nv")), "nbr")
    joined = synth.join(nbrs, ["id", "slot"], "left")
    return joined.select(
        "customer_id", "synthetic_index",
        F.when(F.col("nv").isNull(), F.col("v")).otherwise(
            F.zip_with("v", "nv", lambda a, b: a + F.col("u") * (b - a))).alias("features"),
        F.lit(minority).alias("label"))


# --------------------------------------------------------------------------- search

SEARCH_SPACE = {
    "maxDepth": [3, 4, 5, 6],
    "stepSize": (0.01, 0.3),
    "subsamplingRate": (0.6, 1.0),
    "featureSubsetStrategy": ["0.6", "0.7", "0.8", "0.9", "1.0"],
    "minInstancesPerNode": [1, 5, 10, 20, 50],
    "maxIter": [50, 100, 200, 400],
    "maxBins": [16, 32, 64],
    "minInfoGain": (0.0, 0.01),
}


def draw_params(rng: random.Random) -> dict:
    out = {}
    for name, space in SEARCH_SPACE.items():
        if isinstance(space, list):
            out[name] = rng.choice(space)
        else:
            out[name] = round(rng.uniform(*space), 6)
    return out


SEARCH_SCHEMA = ("trial int, params string, val_average_precision double, val_roc_auc double, "
                 "trees int, best boolean")


def search_settings(train: DataFrame, val: DataFrame, trials: int = 50, seed: int = 7,
                    parallelism: int = 4) -> DataFrame:
    """Seeded random search maximising validation average precision; one row per trial.

    Trials are independent Spark jobs run from a small thread pool, as Spark
    ML's tuning does with ``parallelism``. Without a positive validation row no
    trial scores, and the first is the best.
    """
    rng = random.Random(seed)
    space = [draw_params(rng) for _ in range(trials)]
    both = with_validation(train, val).persist()

    def run(i_params):
        i, params = i_params
        model = fit_gbt(both, params, seed=seed, validation=True)
        scored = probability(model, val).select("label", F.col("return_probability")
                                                .alias("score"))
        ap = metrics.average_precision(scored).first()
        return (i + 1, json.dumps(params, sort_keys=True), ap["ap"] if ap else None,
                metrics.roc_auc(scored).first()["auc"], model.getNumTrees)

    try:
        with ThreadPoolExecutor(max_workers=parallelism) as pool:
            rows = list(pool.map(run, enumerate(space)))
    finally:
        both.unpersist()
    best = max(rows, key=lambda r: (r[2] if r[2] is not None else -1, -r[0]))[0]
    return train.sparkSession.createDataFrame(
        [(i, p, ap, auc, trees, i == best) for i, p, ap, auc, trees in rows], SEARCH_SCHEMA)


def with_validation(train: DataFrame, val: DataFrame) -> DataFrame:
    """Training rows and, marked, the validation rows that stop the boosting."""
    columns = ["label", "weight", "features"]
    return train.select(*columns, F.lit(False).alias("is_val")).union(
        val.select(*columns, F.lit(True).alias("is_val")))


def hyperparameter_search(rm: RepeatModel, trials: int = 50, seed: int = 7,
                          parallelism: int = 4) -> DataFrame:
    """The search over the weighted training rows."""
    frame = rm.frame()
    return search_settings(frame.where(F.col("split") == "train"), frame.where(F.col("split") == "val"),
                           trials, seed, parallelism)


# --------------------------------------------------------------------------- jobs

def repeat_purchase_model_job(spark, source_dir):
    rm = RepeatModel(spark, source_dir)
    rm.threshold()
    return rm.scored().where(F.col("split") == "test").select(PERSON, "return_probability")


def churn_scores_job(spark, source_dir):
    return churn_scores(RepeatModel(spark, source_dir))


def boosting_learning_curve_job(spark, source_dir):
    return learning_curve(RepeatModel(spark, source_dir))


def feature_importance_job(spark, source_dir):
    return feature_importance(RepeatModel(spark, source_dir))


def row_attribution_job(spark, source_dir):
    return row_attribution(RepeatModel(spark, source_dir))


def minority_oversample_job(spark, source_dir):
    rm = RepeatModel(spark, source_dir)
    return oversample_minority(rm.frame().where(F.col("split") == "train"))


def hyperparameter_search_job(spark, source_dir):
    return hyperparameter_search(RepeatModel(spark, source_dir))
