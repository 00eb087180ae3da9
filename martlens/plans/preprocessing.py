"""Fitting and applying the scaling of customer features, as two steps.

What is fitted is one small table: it can be saved with a model and applied to
customers who come later, alone or together.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martlens.operators.ranking import exact_quantiles
from martlens.operators.stats import to_long

KEY = "customer_id"
NUMERIC_FEATURES = ("log_recency", "log_frequency", "log_monetary", "log_avg_order_value",
                    "category_diversity", "avg_review_score", "review_count", "is_reviewer",
                    "avg_delivery_days", "avg_delivery_delta", "late_deliveries",
                    "avg_installments", "max_installments", "high_installment_flag",
                    "weekend_purchase_rate", "freight_to_revenue_ratio", "tenure_days")
CATEGORICAL_FEATURES = ("preferred_payment", "favourite_category")


def fit_preprocessing(known: DataFrame) -> DataFrame:
    """The scaling and coding of customers like the known ones: kind, name, value, number and numbers.

    Kind ``scale`` holds a number's median, mean and deviation, ``usual`` the
    fill of a category and ``code`` the position of one of its values.
    A number without any value counts as 0, and one that never varies has a
    deviation of 1.
    """
    long = to_long(known, NUMERIC_FEATURES, "name", "v")
    filled = long.join(exact_quantiles(long, "v", [0.5], ["name"], ["median"]), "name", "left")
    value = F.coalesce("v", "median", F.lit(0.0))
    scale = filled.groupBy("name").agg(
        F.first("median").alias("median"), F.avg(value).alias("mean"), F.stddev_pop(value).alias("sd"), F.min(value).alias("least"), F.max(value).alias("most"))
    varies = F.col("least") < F.col("most")
    parts = [scale.select(F.lit("scale").alias("kind"), "name", F.lit(None).cast("string").alias("value"), F.lit(None).cast("int").alias("number"),
                          F.array(F.coalesce("median", F.lit(0.0)), F.when(varies, F.col("mean")).otherwise(F.col("least")),
                                  F.when(varies, F.col("sd")).otherwise(1.0)).alias("numbers"))]
    none = F.lit(None).cast("array<double>").alias("numbers")
    for name in CATEGORICAL_FEATURES:
        usual = known.agg(F.mode(name, True).alias("value"))
        parts.append(usual.select(F.lit("usual"), F.lit(name), "value", F.lit(None).cast("int"), none))
        book = known.select(F.col(name).alias("value")).where("value is not null").distinct()
        parts.append(book.select(F.lit("code"), F.lit(name), "value", (F.row_number().over(Window.orderBy("value")) - 1).cast("int"), none))
    return reduce(DataFrame.union, parts)


def apply_preprocessing(store: DataFrame, state: DataFrame) -> DataFrame:
    """Every customer with its ``features``, from the saved state; a category that no known customer has is -1."""
    scales = {row["name"]: row["numbers"] for row in state.where("kind = 'scale'").collect()}
    usual = {row["name"]: row["value"] for row in state.where("kind = 'usual'").collect()}
    numbers = []
    for name in NUMERIC_FEATURES:
        median, mean, deviation = scales[name]
        numbers.append((F.coalesce(F.col(name).cast("double"), F.lit(median)) - F.lit(mean)) / F.lit(deviation))
    rows, codes = store, []
    for name in CATEGORICAL_FEATURES:
        book = state.where((F.col("kind") == "code") & (F.col("name") == name)).select(F.col("value").alias(f"_{name}"), F.col("number").alias(f"_code_{name}"))
        rows = rows.join(book, F.coalesce(F.col(name), F.lit(usual[name])) == F.col(f"_{name}"), "left")
        codes.append(F.coalesce(F.col(f"_code_{name}"), F.lit(-1)).cast("double"))
    return rows.select(KEY, F.array(*numbers, *codes).alias("features"))
