"""Inputs that are rare but legal: one class only, mostly equal values, line breaks in CSV fields."""

from __future__ import annotations

import numpy as np
import pytest

from martlens.functions.special import hyp2f1
from martlens.operators import metrics, ranking
from martlens.plans.churn import time_split
from martlens.sources.raw import read_raw


def test_curves_with_one_class(spark):
    for label, rate, other in ((1, "fpr", "tpr"), (0, "tpr", "fpr")):
        frame = spark.createDataFrame([(label, 0.3), (label, 0.7)], "label int, score double")
        rows = metrics.roc_curve(frame).collect()
        assert {r[rate] for r in rows} == {None} and max(r[other] for r in rows) == 1.0
        assert {r["recall"] is None for r in metrics.pr_curve(frame).collect()} == {label == 0}


def test_quantiles_of_mostly_equal_values(spark):
    values = [0.0] * 970 + [float(v) for v in range(1, 31)]
    frame = spark.createDataFrame([(v,) for v in values] + [(None,)], "v double").repartition(7)
    row = ranking.exact_quantiles(frame, "v", [0.0, 0.5, 0.97, 0.985, 1.0]).first()
    assert list(row) == pytest.approx(np.quantile(values, [0.0, 0.5, 0.97, 0.985, 1.0]).tolist())


def test_time_split_takes_exact_shares(spark):
    frame = spark.range(90).selectExpr("string(id) as customer_id", "string(id) as customer_unique_id",
                                       "date_add(date'2017-01-01', int(id)) as first_order_date", "0 as returned")
    assert {r["split"]: r["count"] for r in time_split(frame).groupBy("split").count().collect()} == {"train": 63, "val": 13, "test": 14}


def test_csv_fields_keep_line_breaks_and_quotes(spark, tmp_path):
    """The reviews are made up for the test."""
    (tmp_path / "reviews.csv").write_text(
        "review_id,order_id,review_score,review_comment_title,review_comment_message,review_creation_date,review_answer_timestamp\n"
        'r1,o1,5,,"first line\nsecond ""line""",2018-01-01 00:00:00,2018-01-02 00:00:00\nr2,o2,1,,plain,2018-01-01 00:00:00,2018-01-02 00:00:00\n')
    rows = {r["review_id"]: r["review_comment_message"] for r in read_raw(spark, str(tmp_path), "reviews").collect()}
    assert rows == {"r1": 'first line\nsecond "line"', "r2": "plain"}


def test_series_needs_an_argument_below_one():
    assert hyp2f1(1.0, 1.0, 2.0, np.array([0.999]))[0] == pytest.approx(-np.log(0.001) / 0.999)
    with pytest.raises(ValueError):
        hyp2f1(1.0, 1.0, 2.0, np.array([1.0]))
