"""Versioned tables and the order fact that is kept up to date on one."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from martlens.plans import order_updates, star
from martlens.plans.features import feature_store
from martlens.sources.raw import RAW_SCHEMAS, Shop
from martlens.sources.versioned import VersionedTable


def rows(frame):
    return sorted(map(tuple, frame.collect()), key=repr)


def test_readers_keep_their_version(spark, tmp_path):
    table = VersionedTable(spark, f"{tmp_path}/t")
    assert table.latest() is None
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(spark.createDataFrame([(1, "a")], "k int, v string"))
    before = table.read()
    table.replace(before.selectExpr("k + 1 as k", "v"))          # reads what it replaces
    assert rows(before) == [(1, "a")] and rows(table.read()) == [(2, "a")]
    table.replace(before.where("false"))
    assert table.read().columns == ["k", "v"] and rows(table.read()) == []


def test_stopped_write_changes_nothing(spark, tmp_path):
    table = VersionedTable(spark, f"{tmp_path}/t")
    table.replace(spark.createDataFrame([(1, "a")], "k int, v string"))
    broken = spark.createDataFrame([(2, "b"), (3, "c")], "k int, v string").withColumn(
        "v", F.when(F.col("k") < 3, F.col("v")).otherwise(F.raise_error(F.lit("stopped"))))
    with pytest.raises(Exception, match="stopped"):
        table.replace(broken)
    (tmp_path / "t" / "log" / "part-of-a-line.json").write_text('{"number": 9, "id"')
    assert rows(table.read()) == [(1, "a")]


def test_merge_rewrites_only_touched_parts(spark, tmp_path):
    table = VersionedTable(spark, f"{tmp_path}/t")
    part = F.coalesce("month", F.lit("none"))
    frame = lambda data: spark.createDataFrame(data, "k int, month string, v string")
    table.replace(frame([(1, "2018-01", "a"), (2, "2018-01", "b"), (3, "2018-02", "c"), (4, None, "d")]), part)
    old = {p["part"]: p["folder"] for p in table.latest()["parts"]}
    table.merge(frame([(2, "2018-03", "moved"), (5, None, "new")]), ["k"], part)
    assert rows(table.read()) == rows(frame([(1, "2018-01", "a"), (2, "2018-03", "moved"), (3, "2018-02", "c"), (4, None, "d"), (5, None, "new")]))
    new = {p["part"]: p["folder"] for p in table.latest()["parts"]}
    assert set(new) == {"2018-01", "2018-02", "2018-03", "none"} and {p for p in old if new[p] == old[p]} == {"2018-02"}
    number = table.latest()["number"]
    table.merge(frame([]), ["k"], part)
    assert table.latest()["number"] == number


def load(spark, orders, items=(), reviews=(), payments=()):
    return [spark.createDataFrame(list(data), RAW_SCHEMAS[name]) for name, data in
            (("shop_orders", orders), ("order_items", items), ("reviews", reviews), ("payments", payments))]


def test_order_fact_takes_changes_from_a_load(spark, tmp_path):
    day = lambda d, month=3: dt.datetime(2018, month, d)
    order = lambda i, status="shipped", delivered=None, bought=day(1): (i, f"c{i}", status, bought, None, None, delivered, day(20))
    line = lambda i, price: (i, 1, "p", "s", None, price, 1.0)
    review = lambda i, score, d: (f"r{d}", i, score, None, None, day(d), None)
    first = load(spark, [order("same"), order("late"), order("rated")], [line("same", 1.0), line("late", 2.0)], [review("rated", 5, 2)])
    second = load(spark, [order("late", "delivered", day(9)), order("rated"), order("new", bought=day(1, 4)), order("undated", bought=None)],
                  [line("late", 2.0), line("new", 4.0)], [review("rated", 5, 2), review("rated", 5, 3)])
    table = VersionedTable(spark, f"{tmp_path}/fact")
    order_updates.build_order_fact(table, *first)
    fact = order_updates.update_order_fact(table, *second)
    assert {r["order_id"]: (r["change"], r["order_status"], r["revenue"]) for r in fact.collect()} == {
        "same": ("unchanged", "shipped", 1.0), "late": ("updated", "delivered", 2.0), "rated": ("unchanged", "shipped", None),
        "new": ("inserted", "shipped", 4.0), "undated": ("inserted", "shipped", None)}
    version = table.latest()
    order_updates.update_order_fact(table, *second)
    assert table.latest() == version


def test_staging_and_star_tables_are_replaced(spark, root, tmp_path):
    target = f"{tmp_path}/star"
    counts = [rows(star.star_schema_build(spark, os.path.join(root, folder), target)) for folder in ("sf0.001", "odd", "sf0.001")]
    assert counts[0] == counts[2] != counts[1]
    fact = VersionedTable(spark, f"{target}/orders_fact")
    assert fact.latest()["number"] == 3
    assert fact.read().count() == star.orders_fact_job(spark, os.path.join(root, "sf0.001")).count()


def test_feature_store_follows_its_source(spark, root, tmp_path):
    source = f"{tmp_path}/shop"
    shop = Shop(spark, os.path.join(root, "sf0.001"))
    for name in ("order_items", "shop_customers", "products", "categories", "payments", "reviews"):
        shop.table(name).coalesce(1).write.parquet(f"{source}/{name}.parquet")
    delivered = shop.orders.where("order_status = 'delivered' and order_purchase_timestamp < '2018-01-01'")
    delivered.coalesce(1).write.parquet(f"{source}/shop_orders.parquet")
    before = feature_store(spark, source)
    size = before.count()
    assert feature_store(spark, source) is before
    shop.orders.where("order_purchase_timestamp >= '2018-01-01'").coalesce(1).write.mode("append").parquet(f"{source}/shop_orders.parquet")
    assert feature_store(spark, source).count() > size == before.count()
