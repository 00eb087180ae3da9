"""Repeat-purchase tables and evaluation metrics against their SQL statements."""

from __future__ import annotations

import os

import pytest

from martlens.operators import metrics
from martlens.plans import churn

JOBS = {
    "order_history": churn.order_history_job,
    "repeat_labels": churn.repeat_labels_job,
    "person_latest_customer_id": churn.person_latest_customer_id_job,
    "first_order_features": churn.first_order_features_job,
    "churn_modeling_table": churn.churn_modeling_table_job,
    "class_weight_ratio": churn.class_weight_ratio_job,
    "time_split": churn.time_split_job,
    "roc_auc_eval": churn.roc_auc_eval_job,
    "average_precision_eval": churn.average_precision_eval_job,
    "confusion_matrix_eval": churn.confusion_matrix_eval_job,
    "classification_report": churn.classification_report_job,
    "roc_curve_points": churn.roc_curve_points_job,
    "pr_curve_points": churn.pr_curve_points_job,
    "threshold_f1_sweep": churn.threshold_f1_sweep_job,
    "example_case_pick": churn.example_case_pick_job,
}


def test_metrics_on_hand_made_scores(spark):
    rows = [(1, 0.9), (1, 0.8), (0, 0.8), (0, 0.3), (1, 0.3), (0, 0.1), (0, None)]
    frame = spark.createDataFrame(rows, "label int, score double")
    auc = metrics.roc_auc(frame).first()
    pairs = [(p, n) for lp, p in rows if lp == 1 and p is not None
             for ln, n in rows if ln == 0 and n is not None]
    want = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p, n in pairs) / len(pairs)
    assert auc["auc"] == pytest.approx(want)
    ap = metrics.average_precision(frame).first()["ap"]
    assert ap == pytest.approx((1 / 3) * 1.0 + (1 / 3) * (2 / 3) + (1 / 3) * (3 / 5))
    conf = metrics.confusion(frame, 0.5).first()
    assert (conf["tn"], conf["fp"], conf["fn"], conf["tp"]) == (2, 1, 1, 2)
    sweep = metrics.threshold_sweep(frame).collect()
    assert len(sweep) == 80 and sum(r["best"] for r in sweep) == 1


def test_time_split_sizes_and_order(spark, root):
    split = churn.time_split_job(spark, os.path.join(root, "sf0.001")).collect()
    n = len(split)
    sizes = {s: sum(1 for r in split if r["split"] == s) for s in ("train", "val", "test")}
    assert sizes["train"] == int(0.7 * n) and sizes["train"] + sizes["val"] == int(0.85 * n)
    latest = {s: max(r["first_order_date"] for r in split if r["split"] == s) for s in sizes}
    earliest = {s: min(r["first_order_date"] for r in split if r["split"] == s) for s in sizes}
    assert latest["train"] <= earliest["val"] and latest["val"] <= earliest["test"]
