"""Customer segmentation: model-ready matrix, k-means segments, principal
components, density clusters, cluster profiles and separation tests.

The matrix is a column of ``array<double>`` per customer; Spark ML estimators
get it as a vector column. Fitted models are saved under the work folder
together with a fingerprint of their training rows, and reused while the
fingerprint matches, so downstream reports do not refit.
"""

from __future__ import annotations

import logging

import numpy as np
from pyspark.ml.clustering import KMeansModel
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.feature import PCA, StandardScaler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martlens.functions.columns import round_half_even
from martlens.operators import kmeans
from martlens.operators.dbscan import dbscan, dbscan_sweep
from martlens.operators.ranking import exact_quantiles
from martlens.operators.stats import adjusted_rand_index, kruskal_wallis
from martlens.plans.features import feature_store, spend_tiers
from martlens.plans.preprocessing import (CATEGORICAL_FEATURES, KEY, NUMERIC_FEATURES,
                                          fit_preprocessing)
from martlens.session import materialize, tables_dir, work_dir
from martlens.sources.raw import Shop
from martlens.sources.versioned import VersionedTable

log = logging.getLogger(__name__)

# Segment names for six clusters, from lowest to highest mean order value.
SIX_SEGMENT_NAMES = ("Budget Buyers", "Economy Shoppers", "Mainstream Buyers",
                     "Mid-Tier Shoppers", "Mainstream Plus", "Premium Buyers")


# --------------------------------------------------------------------------- matrix

def _codes(frame: DataFrame, column: str) -> DataFrame:
    """Sorted distinct values of a categorical column with 0-based codes.

    Built from the distinct values (a categorical domain), so the window that
    numbers them runs over the codebook, not over the customers.
    """
    return (frame.select(column).where(F.col(column).isNotNull()).distinct()
            .withColumn(f"__code_{column}",
                        (F.dense_rank().over(Window.orderBy(column)) - 1).cast("double")))


def feature_matrix(store: DataFrame) -> DataFrame:
    """Median-imputed, standardised numeric features then ordinal categorical codes.

    Standardisation uses the population deviation (0 where it is 0). A null
    categorical value takes the most frequent value before coding.
    """
    nulls = store.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in NUMERIC_FEATURES]).first()
    filled = store
    for c in NUMERIC_FEATURES:
        if nulls[c]:
            med = exact_quantiles(store, c, [0.5], names=[f"__med_{c}"])
            filled = filled.crossJoin(F.broadcast(med)).withColumn(
                c, F.coalesce(F.col(c).cast("double"), F.col(f"__med_{c}"))).drop(f"__med_{c}")
    moments = filled.agg(*[F.avg(c).alias(f"__mu_{c}") for c in NUMERIC_FEATURES],
                         *[F.stddev_pop(c).alias(f"__sd_{c}") for c in NUMERIC_FEATURES],
                         *[F.mode(c, True).alias(f"__mode_{c}") for c in CATEGORICAL_FEATURES])
    rows = filled.crossJoin(F.broadcast(moments))
    for c in CATEGORICAL_FEATURES:
        rows = rows.withColumn(c, F.coalesce(F.col(c), F.col(f"__mode_{c}")))
        rows = rows.join(F.broadcast(_codes(rows, c)), c, "left")
    scaled = [F.when(F.col(f"__sd_{c}") > 0,
                     (F.col(c).cast("double") - F.col(f"__mu_{c}")) / F.col(f"__sd_{c}"))
              .otherwise(F.lit(0.0)) for c in NUMERIC_FEATURES]
    codes = [F.col(f"__code_{c}") for c in CATEGORICAL_FEATURES]
    return rows.select(KEY, F.array(*scaled, *codes).alias("features"))


def matrix_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """The feature matrix of a source folder, written once per application."""
    return materialize(spark, source_dir, "feature_matrix",
                       lambda: feature_matrix(feature_store(spark, source_dir)))


def fingerprint(frame: DataFrame, columns: list[str]) -> str:
    """Order-independent digest of the rows (count plus sum of row hashes)."""
    row = frame.agg(F.count(F.lit(1)).alias("n"),
                    F.sum(F.xxhash64(*columns).cast("decimal(38,0)")).alias("h")).first()
    return f"{row['n']}:{row['h']}"


# --------------------------------------------------------------------------- k-means

def fit_best_kmeans(matrix: DataFrame, k: int, seeds, max_iter: int) -> KMeansModel:
    """The best of several seeded k-means fits of the ``features``."""
    vectors = matrix.select("features", array_to_vector("features").alias("vec")).persist()
    try:
        fits = kmeans.fit_all(vectors, [k], list(seeds), max_iter)[k]
        return kmeans.as_model(vectors, kmeans.best_fit(fits, k).centres)
    finally:
        vectors.unpersist()


def kmeans_model(spark: SparkSession, source_dir: str, matrix: DataFrame, k: int = 6,
                 restarts: int = 5, max_iter: int = 300) -> KMeansModel:
    """Best of ``restarts`` seeded k-means fits; saved and reused per training rows."""
    base = work_dir(spark, source_dir, "models", f"kmeans_k{k}")
    digest = fingerprint(matrix, [KEY, "features"])
    try:
        meta = spark.read.json(f"{base}/fingerprint").first()
        if meta is not None and meta["digest"] == digest:
            return KMeansModel.load(f"{base}/model")
    except Exception:
        log.info("no saved k-means model under %s", base)
    model = fit_best_kmeans(matrix, k, range(1, restarts + 1), max_iter)
    model.write().overwrite().save(f"{base}/model")
    spark.createDataFrame([(digest, k)], "digest string, k int").coalesce(1) \
        .write.mode("overwrite").json(f"{base}/fingerprint")
    return model


def assign_clusters(model: KMeansModel, matrix: DataFrame) -> DataFrame:
    vec = matrix.select(KEY, "features", array_to_vector("features").alias("vec"))
    return model.transform(vec).select(KEY, F.col("cluster").cast("int").alias("cluster"),
                                       "features")


def name_segments(clusters: DataFrame, store: DataFrame, k: int) -> DataFrame:
    """Name clusters by ascending mean avg_order_value (ties by cluster id)."""
    means = (clusters.join(store.select(KEY, "avg_order_value"), KEY)
             .groupBy("cluster").agg(F.avg("avg_order_value").alias("aov")))
    ranked = means.withColumn("__rank", F.row_number().over(Window.orderBy("aov", "cluster")))
    if k == len(SIX_SEGMENT_NAMES):
        names = F.element_at(F.array(*[F.lit(n) for n in SIX_SEGMENT_NAMES]), F.col("__rank"))
    else:
        names = F.concat(F.lit("segment_"), F.col("__rank").cast("string"))
    book = ranked.select("cluster", names.alias("segment"))
    return clusters.join(F.broadcast(book), "cluster", "left").select(KEY, "cluster", "segment")


class Segmentation:
    """Segmentation artefacts of one source folder."""

    def __init__(self, spark: SparkSession, source_dir: str, k: int = 6):
        self.spark = spark
        self.source_dir = source_dir
        self.k = k
        self._matrix: DataFrame | None = None
        self._segments: DataFrame | None = None

    def store(self) -> DataFrame:
        return feature_store(self.spark, self.source_dir)

    def matrix(self) -> DataFrame:
        if self._matrix is None:
            self._matrix = matrix_table(self.spark, self.source_dir)
        return self._matrix

    def segments(self) -> DataFrame:
        if self._segments is None:
            def build():
                model = kmeans_model(self.spark, self.source_dir, self.matrix(), self.k)
                clusters = assign_clusters(model, self.matrix())
                return name_segments(clusters, self.store(), self.k)
            self._segments = materialize(self.spark, self.source_dir, f"segments_k{self.k}", build)
        return self._segments

    def labelled_store(self) -> DataFrame:
        return self.segments().join(self.store(), KEY)


# --------------------------------------------------------------------------- PCA

def _pca_pipeline(matrix: DataFrame, k: int):
    vec = matrix.select(KEY, array_to_vector("features").alias("raw"))
    centred = StandardScaler(withMean=True, withStd=False, inputCol="raw",
                             outputCol="vec").fit(vec).transform(vec)
    model = PCA(k=k, inputCol="vec", outputCol="pcs").fit(centred)
    return model, centred


def pca_variance(matrix: DataFrame, k: int = 10) -> DataFrame:
    """Explained-variance ratio of the first k components and its running sum."""
    model, _ = _pca_pipeline(matrix, k)
    ratios = [float(v) for v in model.explainedVariance.toArray()]
    cumulative = np.cumsum(ratios).tolist()
    return matrix.sparkSession.createDataFrame(
        [(i + 1, r, c) for i, (r, c) in enumerate(zip(ratios, cumulative))],
        "component int, explained_variance_ratio double, cumulative_ratio double")


def pca_scores(matrix: DataFrame, k: int) -> DataFrame:
    """Projections of the centred feature vectors on the first k principal axes."""
    model, centred = _pca_pipeline(matrix, k)
    return model.transform(centred).select(KEY, vector_to_array("pcs").alias("pcs"))


def pca_embedding_2d(matrix: DataFrame) -> DataFrame:
    scores = pca_scores(matrix, 2)
    return scores.select(KEY, F.col("pcs")[0].alias("pca_x"), F.col("pcs")[1].alias("pca_y"))


# --------------------------------------------------------------------------- quality

def silhouette(labelled: DataFrame, label: str = "cluster") -> DataFrame:
    """Mean silhouette of all rows by squared Euclidean distance.

    Squared distances to a whole cluster follow from its size, sum and sum of
    squares, so the work grows with the rows and not with their pairs. Null
    for fewer than two clusters.
    """
    rows = labelled.select(F.col(label).cast("double").alias("prediction"), array_to_vector("features").alias("vec")).persist()
    try:
        n, clusters = rows.agg(F.count(F.lit(1)), F.count_distinct("prediction")).first()
        score = ClusteringEvaluator(featuresCol="vec", distanceMeasure="squaredEuclidean").evaluate(rows) if clusters > 1 else None
    finally:
        rows.unpersist()
    return labelled.sparkSession.createDataFrame([(score, n, "squared_euclidean")], "silhouette double, n bigint, distance string")


def elbow_sweep(matrix: DataFrame, ks=range(2, 11), restarts: int = 3, drop_rule: float = 15.0) -> DataFrame:
    """Within-cluster error and silhouette per k; the elbow is the first k whose
    error drop from the previous k is below ``drop_rule`` percent."""
    spark = matrix.sparkSession
    vectors = matrix.select(KEY, "features", array_to_vector("features").alias("vec")).persist()
    rows = []
    try:
        for k, fits in kmeans.fit_all(vectors, list(ks), range(1, restarts + 1), 300).items():
            best = kmeans.best_fit(fits, k)
            model = kmeans.as_model(vectors, best.centres)
            labelled = model.transform(vectors).select(
                KEY, F.col("cluster").cast("int").alias("cluster"), "features")
            sil = silhouette(labelled).first()["silhouette"]
            rows.append((k, best.cost, sil))
    finally:
        vectors.unpersist()
    out, previous = [], None
    for k, inertia, sil in rows:
        drop = None if previous is None else 100.0 * (previous - inertia) / previous
        out.append((k, inertia, sil, drop))
        previous = inertia
    elbow = next((k for k, _, _, d in out if d is not None and d < drop_rule), None)
    return spark.createDataFrame(
        [(k, i, s, d, k == elbow) for k, i, s, d in out],
        "k int, inertia double, silhouette double, drop_pct double, is_elbow boolean")


# --------------------------------------------------------------------------- profiles

PROFILE_MEANS = ("recency_days", "frequency", "monetary", "avg_order_value",
                 "category_diversity", "avg_review_score", "avg_delivery_delta",
                 "avg_installments", "high_installment_flag", "weekend_purchase_rate",
                 "freight_to_revenue_ratio", "tenure_days", "late_deliveries")


def _top_value(frame: DataFrame, group: str, column: str, out: str) -> DataFrame:
    counts = frame.where(F.col(column).isNotNull()).groupBy(group, column).agg(
        F.count(F.lit(1)).alias("__n"))
    return counts.groupBy(group).agg(
        F.min_by(column, F.struct((-F.col("__n")).alias("n"), F.col(column).alias("v")))
        .alias(out))


def cluster_profile(labelled: DataFrame, group: str = "cluster") -> DataFrame:
    rows = labelled.where(F.col(group).isNotNull())
    total = rows.agg(F.count(F.lit(1)).alias("__n"))
    means = rows.groupBy(group).agg(
        F.count(F.lit(1)).cast("long").alias("customer_count"),
        *[round_half_even(F.avg(c), 2).alias(c) for c in PROFILE_MEANS])
    out = (means.crossJoin(F.broadcast(total))
           .withColumn("pct_of_total",
                       round_half_even(F.col("customer_count") * 100.0 / F.col("__n"), 1))
           .join(_top_value(rows, group, "favourite_category", "top_category"), group, "left")
           .join(_top_value(rows, group, "preferred_payment", "top_payment"), group, "left"))
    return out.select(group, "customer_count", "pct_of_total", *PROFILE_MEANS,
                      "top_category", "top_payment")


def segment_business_summary(labelled: DataFrame, group: str = "segment") -> DataFrame:
    rows = labelled.where(F.col(group).isNotNull())
    total = rows.agg(F.sum("monetary").alias("__t"))
    per = rows.groupBy(group).agg(
        F.count(F.lit(1)).cast("long").alias("customers"),
        round_half_even(F.avg("monetary"), 2).alias("avg_monetary"),
        round_half_even(F.avg("avg_order_value"), 2).alias("avg_aov"),
        round_half_even(F.avg("avg_installments"), 2).alias("avg_installments"),
        round_half_even(F.avg("freight_to_revenue_ratio"), 2).alias("freight_ratio"),
        round_half_even(F.avg("avg_review_score"), 2).alias("avg_review"),
        F.sum("monetary").alias("__m"))
    return per.crossJoin(F.broadcast(total)).select(
        group, "customers", "avg_monetary", "avg_aov", "avg_installments", "freight_ratio",
        "avg_review", round_half_even(F.col("__m") * 100.0 / F.col("__t"), 1)
        .alias("revenue_share_pct"))


KRUSKAL_FEATURES = ("monetary", "recency_days", "frequency", "avg_review_score",
                    "category_diversity", "tenure_days")


def kruskal_by_group(labelled: DataFrame, group: str = "cluster") -> DataFrame:
    return kruskal_wallis(labelled, group, KRUSKAL_FEATURES, name="feature").select(
        "feature", "h", "dof", "p_value", "significant")


def segments_table(seg: Segmentation) -> DataFrame:
    """One row per customer: segment, spend tier, profile metrics and 2-D coordinates.

    The scaling behind the segments is saved beside the clustering model.
    """
    def build():
        VersionedTable(seg.spark, tables_dir(seg.spark, seg.source_dir, "models", "preprocessing")).replace(
            fit_preprocessing(seg.store()))
        emb = pca_embedding_2d(seg.matrix())
        tiers = spend_tiers(Shop(seg.spark, seg.source_dir)).select(KEY, "spend_tier")
        return (seg.store().join(seg.segments(), KEY, "left").join(emb, KEY, "left").join(tiers, KEY, "left")
                .select(KEY, "cluster", "segment", "spend_tier",
                        "recency_days", "frequency", "monetary", "avg_order_value",
                        "category_diversity", "avg_review_score", "tenure_days", "pca_x",
                        "pca_y"))
    return materialize(seg.spark, seg.source_dir, "customer_segments", build)


# --------------------------------------------------------------------------- density

DBSCAN_EPS = 1.8
DBSCAN_MIN_POINTS = 50
EPS_SWEEP = (1.0, 1.5, 1.8, 2.0, 2.5)


def density_clusters(matrix: DataFrame, eps: float = DBSCAN_EPS,
                     min_points: int = DBSCAN_MIN_POINTS, components: int = 10) -> DataFrame:
    return dbscan(pca_scores(matrix, components), KEY, "pcs", eps, min_points)


# --------------------------------------------------------------------------- jobs

def feature_matrix_job(spark, source_dir):
    return Segmentation(spark, source_dir).matrix()


def kmeans_segments_job(spark, source_dir):
    return Segmentation(spark, source_dir).segments()


def kmeans_elbow_sweep_job(spark, source_dir):
    return elbow_sweep(Segmentation(spark, source_dir).matrix())


def silhouette_score_job(spark, source_dir):
    seg = Segmentation(spark, source_dir)
    labelled = seg.segments().join(seg.matrix(), KEY)
    return silhouette(labelled)


def pca_variance_job(spark, source_dir):
    return pca_variance(Segmentation(spark, source_dir).matrix())


def pca_embedding_2d_job(spark, source_dir):
    return pca_embedding_2d(Segmentation(spark, source_dir).matrix())


def dbscan_clusters_job(spark, source_dir):
    return density_clusters(Segmentation(spark, source_dir).matrix())


def dbscan_eps_sweep_job(spark, source_dir):
    matrix = Segmentation(spark, source_dir).matrix()
    return dbscan_sweep(pca_scores(matrix, 10), KEY, "pcs", EPS_SWEEP, DBSCAN_MIN_POINTS)


def cluster_agreement_ari_job(spark, source_dir):
    seg = Segmentation(spark, source_dir)
    dense = density_clusters(seg.matrix()).select(KEY, F.col("label").alias("density_label"))
    both = seg.segments().join(dense, KEY)
    return adjusted_rand_index(both, "cluster", "density_label")


def cluster_profile_job(spark, source_dir):
    return cluster_profile(Segmentation(spark, source_dir).labelled_store())


def segment_business_summary_job(spark, source_dir):
    return segment_business_summary(Segmentation(spark, source_dir).labelled_store())


def kruskal_wallis_by_segment_job(spark, source_dir):
    return kruskal_by_group(Segmentation(spark, source_dir).labelled_store())


def customer_segments_table_job(spark, source_dir):
    return segments_table(Segmentation(spark, source_dir))
