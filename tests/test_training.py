"""The training run's choices and saved state, and the effect of single features, on small built rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F
from martlens.plans.churn import MODEL_FEATURES
from martlens.plans.model import  first_trees, fit_gbt, probability


def built_persons(spark, count=400):
    """Persons invented for the test: feature 2 decides mostly who returns, feature 5 is constant."""
    rng = np.random.default_rng(11)
    x = rng.normal(size=(count, len(MODEL_FEATURES)))
    x[:, 5] = 3.0
    label = (x[:, 2] + 0.3 * rng.normal(size=count) > 0.9).astype(float)
    split = ["train"] * (count // 2) + ["val"] * (count // 4) + ["test"] * (count - count // 2 - count // 4)
    rows = [(f"c{i:04d}", f"p{i:04d}", s, int(y), float(y), 3.0 if y else 1.0, v.tolist()) for i, (s, y, v) in enumerate(zip(split, label, x))]
    frame = spark.createDataFrame(rows, "customer_id string, customer_unique_id string, split string, returned int, label double, weight double, v array<double>")
    return frame.withColumn("features", array_to_vector("v")).drop("v")


@pytest.fixture(scope="module")
def persons(spark):
    return built_persons(spark).checkpoint()


@pytest.fixture(scope="module")
def model(persons):
    return fit_gbt(persons.where("split = 'train'"), {"maxIter": 12, "maxDepth": 3, "stepSize": 0.3})


def test_cut_model_equals_a_shorter_training(persons, model):
    short = fit_gbt(persons.where("split = 'train'"), {"maxIter": 4, "maxDepth": 3, "stepSize": 0.3})
    scores = lambda m: [r[0] for r in probability(m, persons).orderBy("customer_id").select("return_probability").collect()]
    assert scores(first_trees(model, 4)) == scores(short) != scores(model)
