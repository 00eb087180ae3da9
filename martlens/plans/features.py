"""Per-customer feature store: RFM plus category, review, delivery, payment,
weekend and freight behaviour, log transforms and imputation.

Every feature family is one aggregation keyed by the customer key (a
parameter: the per-order ``customer_id`` or the person ``customer_unique_id``).
Each family's output is hash-partitioned by that key, so folding the families
together with left joins reuses the partitioning instead of reshuffling.
Scalars (snapshot date, maxima, medians, modes) stay one-row DataFrames joined
with a broadcast, so the plan stays lazy and nothing passes through the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlens.functions.columns import (day_diff, is_weekend, ln1p, round_half_away,
                                        spend_tier, utc_date)
from martlens.operators.stats import describe, skewness
from martlens.plans.star import order_items_clean, products_clean
from martlens.session import materialize, written_copy
from martlens.sources.raw import Shop

DELIVERED = "delivered"


def snapshot_frame(orders: DataFrame) -> DataFrame:
    """One row ``snap``: the day after the latest purchase date of any status."""
    return orders.agg(F.date_add(F.max(utc_date("order_purchase_timestamp")), 1).alias("snap"))


def _keyed_orders(orders: DataFrame, customers: DataFrame | None, key: str) -> DataFrame:
    """Orders carrying the requested customer key column."""
    if key == "customer_id":
        return orders
    if customers is None:
        raise ValueError(f"key {key!r} needs the customers table")
    return orders.join(customers.select("customer_id", key), "customer_id")


def delivered_orders(orders: DataFrame, customers: DataFrame | None = None,
                     key: str = "customer_id") -> DataFrame:
    return _keyed_orders(orders, customers, key).where(F.col("order_status") == DELIVERED)


# --------------------------------------------------------------------------- families

def customer_rfm(orders: DataFrame, items: DataFrame, customers: DataFrame | None = None,
                 key: str = "customer_id", snapshot: DataFrame | None = None) -> DataFrame:
    """Recency, frequency and monetary value from delivered orders with lines.

    Lines are summed per order first (one row per order), then per customer, so
    frequency is the number of distinct orders without a distinct aggregate.
    """
    snap = snapshot if snapshot is not None else snapshot_frame(orders)
    order_rev = items.groupBy("order_id").agg(F.sum("price").alias("revenue"))
    per_order = (delivered_orders(orders, customers, key)
                 .where(F.col("order_purchase_timestamp").isNotNull())
                 .select(key, "order_id", utc_date("order_purchase_timestamp").alias("d"))
                 .join(order_rev, "order_id"))
    agg = per_order.groupBy(key).agg(
        F.max("d").alias("last_order_date"), F.min("d").alias("first_order_date"),
        F.count(F.lit(1)).alias("frequency"), F.sum("revenue").alias("monetary"),
        F.avg("revenue").alias("avg_order_value"))
    return agg.crossJoin(F.broadcast(snap)).select(
        key, F.datediff("snap", "last_order_date").cast("long").alias("recency_days"),
        F.col("frequency").cast("long").alias("frequency"),
        round_half_away("monetary", 2).alias("monetary"),
        round_half_away("avg_order_value", 2).alias("avg_order_value"),
        "first_order_date", "last_order_date",
        F.datediff("snap", "first_order_date").cast("long").alias("tenure_days"))


def _mode_per_key(frame: DataFrame, key: str, value: str, out: str) -> DataFrame:
    """Most frequent non-null ``value`` per key, ties to the smallest value.

    Counted per (key, value) first: the per-key state is one row per distinct
    value, and a hot key is combined map-side before the shuffle.
    """
    counts = frame.where(F.col(value).isNotNull()).groupBy(key, value).agg(
        F.count(F.lit(1)).alias("__n"))
    return counts.groupBy(key).agg(
        F.min_by(value, F.struct((-F.col("__n")).alias("n"), F.col(value).alias("v")))
        .alias(out))


def customer_category_features(orders: DataFrame, items: DataFrame, products: DataFrame,
                               categories: DataFrame, customers: DataFrame | None = None,
                               key: str = "customer_id") -> DataFrame:
    """Distinct categories bought and the favourite (most lines) category."""
    lines = (delivered_orders(orders, customers, key).select(key, "order_id")
             .join(items.select("order_id", "product_id"), "order_id")
             .join(products_clean(products, categories).select("product_id", "category_en"),
                   "product_id"))
    counts = lines.groupBy(key, "category_en").agg(F.count(F.lit(1)).alias("__n"))
    return counts.groupBy(key).agg(
        F.count(F.lit(1)).cast("long").alias("category_diversity"),
        F.min_by("category_en", F.struct((-F.col("__n")).alias("n"),
                                         F.col("category_en").alias("v")))
        .alias("favourite_category"))


def customer_review_features(orders: DataFrame, reviews: DataFrame,
                             customers: DataFrame | None = None,
                             key: str = "customer_id") -> DataFrame:
    """Mean review score, number of scored reviews and a reviewer flag."""
    per_order = reviews.groupBy("order_id").agg(
        F.sum("review_score").alias("s"), F.count("review_score").alias("c"))
    rows = (delivered_orders(orders, customers, key).select(key, "order_id")
            .join(per_order, "order_id", "left"))
    agg = rows.groupBy(key).agg(F.sum("s").alias("s"), F.sum("c").alias("c"))
    count = F.coalesce(F.col("c"), F.lit(0)).cast("long")
    return agg.select(
        key, round_half_away(F.col("s") / F.when(F.col("c") > 0, F.col("c")), 2)
        .alias("avg_review_score"),
        count.alias("review_count"), F.when(count > 0, 1).otherwise(0).alias("is_reviewer"))


def customer_delivery_features(orders: DataFrame, customers: DataFrame | None = None,
                               key: str = "customer_id") -> DataFrame:
    """Mean delivery time, mean delay versus estimate, late and total deliveries."""
    rows = (delivered_orders(orders, customers, key)
            .select(key, day_diff("order_purchase_timestamp", "order_delivered_customer_date")
                    .alias("days"),
                    day_diff("order_delivered_customer_date", "order_estimated_delivery_date")
                    .alias("delta"))
            .where(F.col("days").isNotNull()))
    return rows.groupBy(key).agg(
        round_half_away(F.avg("days"), 1).alias("avg_delivery_days"),
        round_half_away(F.avg("delta"), 1).alias("avg_delivery_delta"),
        F.count_if(F.col("delta") < 0).cast("long").alias("late_deliveries"),
        F.count(F.lit(1)).cast("long").alias("total_delivered_orders"))


def customer_payment_features(orders: DataFrame, payments: DataFrame,
                              customers: DataFrame | None = None,
                              key: str = "customer_id") -> DataFrame:
    """Preferred payment type and instalment behaviour."""
    rows = (delivered_orders(orders, customers, key).select(key, "order_id")
            .join(payments.select("order_id", "payment_type", "payment_installments"),
                  "order_id"))
    stats = rows.groupBy(key).agg(
        round_half_away(F.avg("payment_installments"), 1).alias("avg_installments"),
        F.max("payment_installments").alias("max_installments"),
        F.max(F.when(F.col("payment_installments") > 6, 1).otherwise(0))
        .alias("high_installment_flag"))
    preferred = _mode_per_key(rows, key, "payment_type", "preferred_payment")
    return stats.join(preferred, key, "left").select(
        key, "preferred_payment", "avg_installments", "max_installments",
        "high_installment_flag")


def customer_weekend_rate(orders: DataFrame, customers: DataFrame | None = None,
                          key: str = "customer_id") -> DataFrame:
    """Share of delivered orders placed on a Saturday or Sunday."""
    flag = F.when(is_weekend("order_purchase_timestamp"), 1.0).otherwise(0.0)
    return (delivered_orders(orders, customers, key).groupBy(key)
            .agg(round_half_away(F.avg(flag), 3).alias("weekend_purchase_rate")))


def customer_freight_ratio(orders: DataFrame, items: DataFrame,
                           customers: DataFrame | None = None,
                           key: str = "customer_id") -> DataFrame:
    """Freight as a share of total line value (null when that total is 0)."""
    per_order = order_items_clean(items).groupBy("order_id").agg(
        F.sum("freight_value").alias("f"), F.sum("total_item_value").alias("t"))
    rows = delivered_orders(orders, customers, key).select(key, "order_id").join(
        per_order, "order_id")
    agg = rows.groupBy(key).agg(F.sum("f").alias("f"), F.sum("t").alias("t"))
    return agg.select(key, round_half_away(F.col("f") / F.when(F.col("t") != 0, F.col("t")), 4)
                      .alias("freight_to_revenue_ratio"))


# --------------------------------------------------------------------------- store

MEDIAN_FILLED = ("avg_review_score", "avg_delivery_days", "avg_delivery_delta",
                 "late_deliveries", "freight_to_revenue_ratio")
CONSTANT_FILLS = {"review_count": 0, "is_reviewer": 0, "high_installment_flag": 0,
                  "avg_installments": 1.0, "max_installments": 1, "category_diversity": 1,
                  "favourite_category": "unknown", "monetary": 0.0, "avg_order_value": 0.0,
                  "log_monetary": 0.0, "log_avg_order_value": 0.0}
MODE_FILLED = ("preferred_payment",)

FEATURE_COLUMNS = [
    "recency_days", "frequency", "monetary", "avg_order_value", "first_order_date",
    "last_order_date", "tenure_days", "category_diversity", "favourite_category",
    "avg_review_score", "review_count", "is_reviewer", "avg_delivery_days",
    "avg_delivery_delta", "late_deliveries", "preferred_payment", "avg_installments",
    "max_installments", "high_installment_flag", "weekend_purchase_rate",
    "freight_to_revenue_ratio", "log_frequency", "log_monetary", "log_avg_order_value",
    "log_recency"]


def _spend_floor(c: str):
    """Spend for the log features: refunds floor at 0, unpriced spend stays null until it is filled."""
    return F.when(F.col(c).isNotNull(), F.greatest(F.col(c), F.lit(0.0)))


def folded_features(shop: Shop, key: str = "customer_id") -> DataFrame:
    """RFM rows left-joined with the other feature families, plus log columns.

    Spend can be negative (refund lines carry negative prices); the log columns
    take ln(1 + max(x, 0)) so they stay defined; spend over lines without a
    price is null and counts as 0.
    """
    customers = shop.customers if key != "customer_id" else None
    o = shop.orders
    frames = [
        customer_category_features(o, shop.items, shop.products, shop.categories, customers, key),
        customer_review_features(o, shop.reviews, customers, key),
        customer_delivery_features(o, customers, key).drop("total_delivered_orders"),
        customer_payment_features(o, shop.payments, customers, key),
        customer_weekend_rate(o, customers, key),
        customer_freight_ratio(o, shop.items, customers, key),
    ]
    base = customer_rfm(o, shop.items, customers, key)
    folded = reduce(lambda acc, f: acc.join(f, key, "left"), frames, base)
    top = folded.agg(F.max("recency_days").alias("__max_rec"))
    return (folded.crossJoin(F.broadcast(top))
            .withColumn("late_deliveries", F.col("late_deliveries").cast("double"))
            .withColumn("log_frequency", ln1p("frequency"))
            .withColumn("log_monetary", ln1p(_spend_floor("monetary")))
            .withColumn("log_avg_order_value", ln1p(_spend_floor("avg_order_value")))
            .withColumn("log_recency", ln1p(F.col("__max_rec") - F.col("recency_days")))
            .select(key, *FEATURE_COLUMNS))


def impute_features(folded: DataFrame) -> DataFrame:
    """Fill nulls: medians, constants and the most frequent payment type.

    A customer whose lines all name unknown products has no favourite category;
    it gets 'unknown', the name used for untranslated categories.

    The medians are exact (mean of the two middle values); the filled columns
    are rounded, so the per-value state of the exact percentile stays small.
    """
    stats = folded.agg(
        *[F.percentile(c, 0.5).alias(f"__med_{c}") for c in MEDIAN_FILLED],
        *[F.mode(c, True).alias(f"__mode_{c}") for c in MODE_FILLED])
    filled = folded.crossJoin(F.broadcast(stats))
    for c in MEDIAN_FILLED:
        filled = filled.withColumn(c, F.coalesce(F.col(c), F.col(f"__med_{c}")))
    for c in MODE_FILLED:
        filled = filled.withColumn(c, F.coalesce(F.col(c), F.col(f"__mode_{c}")))
    for c, v in CONSTANT_FILLS.items():
        filled = filled.withColumn(c, F.coalesce(F.col(c), F.lit(v).cast(folded.schema[c].dataType)))
    return filled.select(*folded.columns)


def null_report(frame: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Columns holding nulls with their null counts (one scan, unpivoted)."""
    cols = columns or frame.columns
    counts = frame.agg(*[F.count_if(F.col(c).isNull()).alias(f"__n{i}")
                         for i, c in enumerate(cols)])
    stacked = ", ".join(f"'{c}', `__n{i}`" for i, c in enumerate(cols))
    return (counts.select(F.expr(f"stack({len(cols)}, {stacked}) as (column_name, nulls)"))
            .select("column_name", F.col("nulls").cast("long").alias("nulls"))
            .where(F.col("nulls") > 0))


def assert_no_nulls(frame: DataFrame) -> None:
    remaining = null_report(frame).collect()
    if remaining:
        raise ValueError("feature table still holds nulls: "
                         + ", ".join(f"{r['column_name']}={r['nulls']}" for r in remaining))


def build_feature_store(shop: Shop, key: str = "customer_id"):
    """Fold, transform and impute; the checks run on the written table.

    Returns ``(frame, check)`` for :func:`martlens.session.materialize`: the
    check fails on any remaining null and on a row count that differs from
    the RFM base after reload. The folded rows are written first, so that their
    joins run once for the fill values and the filled table together.
    """
    store = impute_features(written_copy(folded_features(shop, key), shop.source_dir, "folded_features"))
    base = customer_rfm(shop.orders, shop.items,
                        shop.customers if key != "customer_id" else None, key)

    def check(written: DataFrame) -> None:
        assert_no_nulls(written)
        if written.count() != base.count():
            raise ValueError("feature table row count differs from the RFM base after reload")

    return store, check


def feature_store(spark: SparkSession, source_dir: str) -> DataFrame:
    """The customer feature table of a source folder, built again when its files change."""
    return materialize(spark, source_dir, "customer_features",
                       lambda: build_feature_store(Shop(spark, source_dir)))


# --------------------------------------------------------------------------- jobs

def customer_rfm_job(spark, source_dir):
    shop = Shop(spark, source_dir)
    return customer_rfm(shop.orders, shop.items)


def customer_category_features_job(spark, source_dir):
    shop = Shop(spark, source_dir)
    return customer_category_features(shop.orders, shop.items, shop.products, shop.categories)


def customer_review_features_job(spark, source_dir):
    shop = Shop(spark, source_dir)
    return customer_review_features(shop.orders, shop.reviews)


def customer_delivery_features_job(spark, source_dir):
    return customer_delivery_features(Shop(spark, source_dir).orders)


def customer_payment_features_job(spark, source_dir):
    shop = Shop(spark, source_dir)
    return customer_payment_features(shop.orders, shop.payments)


def customer_weekend_rate_job(spark, source_dir):
    return customer_weekend_rate(Shop(spark, source_dir).orders)


def customer_freight_ratio_job(spark, source_dir):
    shop = Shop(spark, source_dir)
    return customer_freight_ratio(shop.orders, shop.items)


def customer_feature_store_job(spark, source_dir):
    return feature_store(spark, source_dir)


def feature_null_report_job(spark, source_dir):
    return null_report(folded_features(Shop(spark, source_dir)))


def spend_tier_table(rfm: DataFrame, cuts=(80.0, 130.0, 150.0), key: str = "customer_id"):
    return rfm.select(key, "monetary", spend_tier("monetary", cuts).alias("spend_tier"))


def spend_tiers(shop: Shop) -> DataFrame:
    """Each customer's tier from their spend as it is, before missing spend is filled for the models."""
    return spend_tier_table(customer_rfm(shop.orders, shop.items))


def spend_tier_job(spark, source_dir):
    return spend_tiers(Shop(spark, source_dir))


# --------------------------------------------------------------------------- profiles

_NOT_NUMERIC = {"customer_id", "first_order_date", "last_order_date", "favourite_category",
                "preferred_payment"}
SKEW_COLUMNS = ("recency_days", "frequency", "monetary", "avg_order_value", "log_frequency",
                "log_monetary", "log_avg_order_value", "log_recency")


def feature_describe_job(spark, source_dir):
    store = feature_store(spark, source_dir)
    return describe(store, [c for c in store.columns if c not in _NOT_NUMERIC])


def feature_skewness_job(spark, source_dir):
    return skewness(feature_store(spark, source_dir), SKEW_COLUMNS)
