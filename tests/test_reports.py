"""Monthly snapshots, cohorts, lanes and sellers against their SQL, and by their laws."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from martlens.plans import lifetime, snapshots
from martlens.sources.raw import Shop


def test_later_events_change_no_earlier_snapshot(spark, root):
    shop = Shop(spark, os.path.join(root, "odd"))
    end = spark.sql("select date'2018-10-31' as day")
    cut = dt.datetime(2018, 3, 1)
    build = lambda orders, reviews: snapshots.monthly_snapshots(orders, shop.customers, shop.items, reviews, end).where(
        F.col("snapshot_month") <= F.lit(cut.date())).drop("returned_90d")
    then = shop.orders.where(F.col("order_purchase_timestamp") < F.lit(cut)).withColumn("order_delivered_customer_date", F.when(
        F.col("order_delivered_customer_date") < F.lit(cut), F.col("order_delivered_customer_date")))
    now = sorted(map(tuple, build(shop.orders, shop.reviews).collect()), key=repr)
    assert now and now == sorted(map(tuple, build(then, shop.reviews.where(F.col("review_creation_date") < F.lit(cut))).collect()), key=repr)


def test_top_persons_breaks_ties_by_id(spark):
    rows = [(f"p{i:02d}", i % 2, 5.0 if i % 2 else None, 0.5, float(i // 3), float(i // 4)) for i in range(30)]
    clv = spark.createDataFrame(rows, "customer_unique_id string, frequency long, monetary_value double, prob_alive double, predicted_purchases_12m double, clv_12m double")
    got = lifetime.top_persons(clv).collect()
    want = {"purchases": sorted(rows, key=lambda r: (-r[4], r[0]))[:10], "value": sorted((r for r in rows if r[1]), key=lambda r: (-r[5], r[0]))[:10]}
    for name, best in want.items():
        assert [tuple(r)[1:] for r in sorted((r for r in got if r["ranking"] == name), key=lambda r: r["rank"])] == [(i + 1, *r) for i, r in enumerate(best)]
