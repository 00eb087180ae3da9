"""Placing later customers in the segments of known ones.

What is fitted on known customers (fills, means and deviations of the numbers,
positions of the categories, and the segments' centres) is written as one small
table. Later customers are scaled and placed from that table alone, so a
customer gets the same segment whoever else arrives, and no known one moves.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martlens.plans.features import feature_store
from martlens.plans.preprocessing import (CATEGORICAL_FEATURES, KEY, NUMERIC_FEATURES,
                                          apply_preprocessing, fit_preprocessing)
from martlens.plans.segments import assign_clusters, fit_best_kmeans, name_segments
from martlens.session import materialize, tables_dir
from martlens.sources.versioned import VersionedTable

#: Customers whose first order came by this day are known.
KNOWN_BY = dt.date(2018, 1, 1)


def fit_segments(known: DataFrame, target: VersionedTable, k: int = 6, restarts: int = 5) -> DataFrame:
    """Fit scaling and segments on known customers and save them; returns the known customers placed."""
    preprocessing = fit_preprocessing(known).checkpoint()
    matrix = apply_preprocessing(known, preprocessing).checkpoint()
    model = fit_best_kmeans(matrix, k, range(1, restarts + 1), 300)
    clusters = assign_clusters(model, matrix)
    named = name_segments(clusters, known, k).join(matrix, KEY).checkpoint()
    size = len(NUMERIC_FEATURES) + len(CATEGORICAL_FEATURES)
    centres = named.groupBy("cluster", "segment").agg(F.array(*(F.avg(F.col("features")[i]) for i in range(size))).alias("numbers"))
    target.replace(preprocessing.union(centres.select(F.lit("centre"), "segment", F.lit(None).cast("string"), "cluster", "numbers")))
    return named.select(KEY, "features", "cluster", "segment")


def _distance(features: Column, centre: list[float]) -> Column:
    gaps = F.zip_with(features, F.array(*map(F.lit, centre)), lambda a, b: (a - b) * (a - b))
    return F.aggregate(gaps, F.lit(0.0), lambda total, gap: total + gap)


def place_customers(store: DataFrame, saved: VersionedTable) -> DataFrame:
    """Each customer's features and the segment with the nearest centre, from what was saved; ties to the lower cluster."""
    state = saved.read()
    centres = state.where("kind = 'centre'").orderBy("number").collect()
    options = [F.struct(_distance(F.col("features"), row["numbers"]).alias("distance"), F.lit(row["number"]).alias("cluster"),
                        F.lit(row["name"]).alias("segment")) for row in centres]
    placed = apply_preprocessing(store, state).withColumn("nearest", F.array_min(F.array(*options)))
    return placed.select(KEY, "features", "nearest.cluster", "nearest.segment")


def new_customer_segments(store: DataFrame, target: VersionedTable, known_by: dt.date = KNOWN_BY, k: int = 6) -> DataFrame:
    """Segments of known customers, fitted and saved, and of all later ones, placed from what was saved."""
    is_known = F.coalesce(F.col("first_order_date") <= F.lit(known_by), F.lit(False))
    known = fit_segments(store.where(is_known), target, k)
    later = place_customers(store.where(~is_known), target)
    return known.withColumn("is_new", F.lit(False)).unionByName(later.withColumn("is_new", F.lit(True))).select(
        KEY, "is_new", "features", "cluster", "segment")


def new_customer_segments_job(spark: SparkSession, source_dir: str) -> DataFrame:
    target = VersionedTable(spark, tables_dir(spark, source_dir, "models", "segments"))
    return materialize(spark, source_dir, "new_customer_segments",
                       lambda: new_customer_segments(feature_store(spark, source_dir), target))
