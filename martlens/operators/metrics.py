"""Binary-classification metrics as aggregations over (label, score) rows.

Rows collapse to one row per distinct score with positive and negative
counts; cumulative counts over the score order then give every curve point,
the rank-sum ROC area and step-wise average precision in one pass, without
pairing rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martlens.operators.ranking import with_running_sums


def score_counts(frame: DataFrame, label: str = "label", score: str = "score",
                 group_cols: Sequence[str] = ()) -> DataFrame:
    """One row per distinct score (per group): positives ``pos`` and negatives ``neg``."""
    rows = frame.where(F.col(label).isNotNull() & F.col(score).isNotNull())
    return rows.groupBy(*group_cols, F.col(score).cast("double").alias("score")).agg(
        F.sum(F.when(F.col(label) == 1, 1).otherwise(0)).cast("long").alias("pos"),
        F.sum(F.when(F.col(label) == 1, 0).otherwise(1)).cast("long").alias("neg"))


def cumulative_desc(frame: DataFrame, label: str = "label", score: str = "score",
                    group_cols: Sequence[str] = ()) -> DataFrame:
    """Distinct scores, descending, with positives/negatives at or above each score."""
    counts = score_counts(frame, label, score, group_cols)
    run = with_running_sums(counts, [F.col("score").desc()], ["pos", "neg"], group_cols,
                            pos="_rank", count="_k")
    return run.select(*group_cols, "score", "pos", "neg", F.col("cum_pos").alias("tp"),
                      F.col("cum_neg").alias("fp"), F.col("total_pos").alias("n_pos"),
                      F.col("total_neg").alias("n_neg"))


def roc_auc(frame: DataFrame, label: str = "label", score: str = "score",
            group_cols: Sequence[str] = ()) -> DataFrame:
    """P(random positive scores above random negative), ties count one half."""
    cum = cumulative_desc(frame, label, score, group_cols)
    below = F.col("n_neg") - F.col("fp")
    agg = cum.groupBy(*group_cols).agg(
        F.sum(F.col("pos") * (below + 0.5 * F.col("neg"))).alias("u"),
        F.max("n_pos").alias("n_pos"), F.max("n_neg").alias("n_neg"))
    return agg.select(
        *group_cols, F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0),
                            F.col("u") / (F.col("n_pos") * F.col("n_neg"))).alias("auc"),
        F.coalesce("n_pos", F.lit(0)).cast("long").alias("n_pos"),
        F.coalesce("n_neg", F.lit(0)).cast("long").alias("n_neg"))


def average_precision(frame: DataFrame, label: str = "label", score: str = "score",
                      group_cols: Sequence[str] = ()) -> DataFrame:
    """Sum over distinct descending thresholds of (recall step) * precision."""
    cum = cumulative_desc(frame, label, score, group_cols)
    precision = F.col("tp") / (F.col("tp") + F.col("fp"))
    agg = cum.groupBy(*group_cols).agg(F.sum(F.col("pos") * precision).alias("s"),
                                       F.max("n_pos").alias("n_pos"))
    return agg.select(*group_cols,
                      F.when(F.col("n_pos") > 0, F.col("s") / F.col("n_pos")).alias("ap"))


def roc_curve(frame: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    """False and true positive rates per threshold; the rate of an absent class is null."""
    cum = cumulative_desc(frame, label, score)
    return cum.select(F.col("score").alias("threshold"),
                      F.try_divide("fp", "n_neg").alias("fpr"),
                      F.try_divide("tp", "n_pos").alias("tpr"))


def pr_curve(frame: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    """Precision and recall per threshold; recall is null without positives."""
    cum = cumulative_desc(frame, label, score)
    return cum.select(F.col("score").alias("threshold"),
                      (F.col("tp") / (F.col("tp") + F.col("fp"))).alias("precision"),
                      F.try_divide("tp", "n_pos").alias("recall"))


def confusion(frame: DataFrame, threshold: float = 0.5, label: str = "label",
              score: str = "score") -> DataFrame:
    """tn, fp, fn, tp of predicting positive when score >= threshold."""
    rows = frame.where(F.col(label).isNotNull() & F.col(score).isNotNull())
    pred = F.col(score) >= F.lit(threshold)
    pos = F.col(label) == 1
    return rows.agg(F.count_if(~pos & ~pred).alias("tn"), F.count_if(~pos & pred).alias("fp"),
                    F.count_if(pos & ~pred).alias("fn"), F.count_if(pos & pred).alias("tp"))


def _ratio(a, b):
    return F.when(b > 0, a / b).otherwise(F.lit(0.0))


def classification_report(conf: DataFrame) -> DataFrame:
    """Per-class precision/recall/F1/support, macro and weighted means, accuracy."""
    tn, fp, fn, tp = (F.col(c).cast("double") for c in ("tn", "fp", "fn", "tp"))
    p1, r1 = _ratio(tp, tp + fp), _ratio(tp, tp + fn)
    p0, r0 = _ratio(tn, tn + fn), _ratio(tn, tn + fp)
    base = conf.select(
        p1.alias("p1"), r1.alias("r1"), p0.alias("p0"), r0.alias("r0"),
        (tp + fn).alias("s1"), (tn + fp).alias("s0"), (tp + tn).alias("ok"))
    base = base.withColumn("f1", _ratio(2 * F.col("p1") * F.col("r1"), F.col("p1") + F.col("r1"))) \
               .withColumn("f0", _ratio(2 * F.col("p0") * F.col("r0"), F.col("p0") + F.col("r0")))
    n = F.col("s0") + F.col("s1")

    def wmean(a, b):
        return _ratio(F.col(a) * F.col("s0") + F.col(b) * F.col("s1"), n)

    acc = _ratio(F.col("ok"), n)

    def row(name, p, r, f, s):
        return F.struct(F.lit(name).alias("label"), p.alias("precision"), r.alias("recall"),
                        f.alias("f1"), s.cast("double").alias("support"))

    rows = F.array(
        row("0", F.col("p0"), F.col("r0"), F.col("f0"), F.col("s0")),
        row("1", F.col("p1"), F.col("r1"), F.col("f1"), F.col("s1")),
        row("macro avg", (F.col("p0") + F.col("p1")) / 2, (F.col("r0") + F.col("r1")) / 2,
            (F.col("f0") + F.col("f1")) / 2, n),
        row("weighted avg", wmean("p0", "p1"), wmean("r0", "r1"), wmean("f0", "f1"), n),
        row("accuracy", acc, acc, acc, n))
    return base.select(F.inline(rows)).select(
        "label", "precision", "recall", "f1", F.col("support").cast("long").alias("support"))


def f1_thresholds(start: float = 0.10, stop: float = 0.89, step: float = 0.01) -> list[float]:
    count = int(round((stop - start) / step)) + 1
    return [round(start + i * step, 10) for i in range(count)]


def threshold_sweep(frame: DataFrame, thresholds: Sequence[float] | None = None,
                    label: str = "label", score: str = "score") -> DataFrame:
    """F1 of the positive class at each threshold, and the best one.

    Each row is binned once by how many thresholds it clears; suffix sums over
    the bins give the counts at every threshold, so the rows are scanned once
    however many thresholds there are.
    """
    ts = list(thresholds or f1_thresholds())
    spark = frame.sparkSession
    rows = frame.where(F.col(label).isNotNull() & F.col(score).isNotNull())
    arr = F.array(*[F.lit(float(t)) for t in ts])
    cleared = F.size(F.filter(arr, lambda t: t <= F.col(score)))
    bins = rows.groupBy(cleared.alias("k")).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) != 1).alias("neg"))
    grid = spark.createDataFrame([(i + 1, float(t)) for i, t in enumerate(ts)],
                                 "k int, threshold double")
    totals = bins.agg(F.sum("pos").alias("P"))
    joined = grid.join(bins.withColumnRenamed("k", "kb"), F.col("kb") >= F.col("k"), "left") \
        .groupBy("k", "threshold").agg(F.coalesce(F.sum("pos"), F.lit(0)).alias("tp"),
                                        F.coalesce(F.sum("neg"), F.lit(0)).alias("fp"))
    scored = joined.crossJoin(F.broadcast(totals)).select(
        "k", "threshold",
        _ratio(2.0 * F.col("tp"), 2.0 * F.col("tp") + F.col("fp")
               + (F.coalesce("P", F.lit(0)) - F.col("tp"))).alias("f1"))
    best = Window.orderBy(F.desc("f1"), F.asc("threshold"))
    return scored.withColumn("best", F.row_number().over(best) == 1).select(
        "threshold", "f1", "best")
