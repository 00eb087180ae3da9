"""Batch ETL: raw extracts -> staged tables -> typed views -> star schema.

DataFrame-level builders take and return DataFrames; the ``*_job`` functions
take ``(spark, source_dir)``, read the raw folder and return the result.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlens.functions.columns import day_diff, dow_sunday0, utc_date
from martlens.sources.raw import RAW_TABLES, Shop, read_raw
from martlens.sources.versioned import VersionedTable
from martlens.session import configure, fresh_dir, tables_dir

log = logging.getLogger(__name__)


def _union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


# --------------------------------------------------------------------------- staging

def _row_count(name: str, table: DataFrame) -> DataFrame:
    """Rows of a written table (Parquet keeps them in its footers, so no column is read)."""
    return table.groupBy().agg(F.count(F.lit(1)).cast("long").alias("rows")).select(
        F.lit(name).alias("table_name"), "rows")


def stage_raw(spark: SparkSession, source_dir: str, staging_dir: str,
              tables: tuple[str, ...] = RAW_TABLES) -> DataFrame:
    """Copy each present raw table, typed, to a versioned table ``staging_dir/<name>``.

    A table that was staged before is replaced. Returns one row per staged table
    with its row count.
    """
    configure(spark)
    counts = []
    for name in tables:
        frame = read_raw(spark, source_dir, name)
        if frame is None:
            log.info("skip absent input %s", name)
            continue
        counts.append(_row_count(name, VersionedTable(spark, f"{staging_dir}/{name}").replace(frame)))
    if not counts:
        return spark.createDataFrame([], "table_name string, rows bigint")
    return _union_all(counts)


def staged_shop(spark: SparkSession, staging_dir: str) -> Shop:
    """The staged raw tables, as a folder of raw tables reads."""
    tables = {name: VersionedTable(spark, f"{staging_dir}/{name}") for name in RAW_TABLES}
    return Shop(spark, staging_dir, {name: table.read() if table.latest() else None
                                     for name, table in tables.items()})


def raw_ingest_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return stage_raw(spark, source_dir, tables_dir(spark, source_dir, "staged"))


def raw_profile(frames: dict[str, DataFrame]) -> DataFrame:
    """Type, row count and null count of every column of every table.

    One aggregation per table (a single scan), unpivoted with ``stack``.
    """
    parts = []
    for name, frame in frames.items():
        cols = frame.columns
        aggs = [F.count(F.lit(1)).alias("__rows")] + [
            F.count_if(F.col(c).isNull()).alias(f"__n{i}") for i, c in enumerate(cols)]
        stacked = ", ".join(
            f"'{c}', '{frame.schema[c].dataType.simpleString()}', `__n{i}`"
            for i, c in enumerate(cols))
        parts.append(
            frame.agg(*aggs)
            .select(F.lit(name).alias("table_name"), F.col("__rows").cast("long").alias("rows"),
                    F.expr(f"stack({len(cols)}, {stacked}) as (column_name, data_type, nulls)"))
            .select("table_name", "column_name", "data_type", "rows",
                    F.col("nulls").cast("long").alias("nulls")))
    return _union_all(parts)


def raw_profile_job(spark: SparkSession, source_dir: str) -> DataFrame:
    shop = Shop(spark, source_dir)
    frames = {n: shop.raw(n) for n in RAW_TABLES if shop.raw(n) is not None}
    return raw_profile(frames)


# --------------------------------------------------------------------------- typed views

def orders_clean(orders: DataFrame) -> DataFrame:
    """Orders with readable timestamp names and two day differences."""
    return orders.select(
        "order_id", "customer_id", "order_status",
        F.col("order_purchase_timestamp").alias("purchased_at"),
        F.col("order_approved_at").alias("approved_at"),
        F.col("order_delivered_carrier_date").alias("dispatched_at"),
        F.col("order_delivered_customer_date").alias("delivered_at"),
        F.col("order_estimated_delivery_date").alias("estimated_at"),
        day_diff("order_purchase_timestamp", "order_delivered_customer_date")
        .alias("actual_delivery_days"),
        day_diff("order_delivered_customer_date", "order_estimated_delivery_date")
        .alias("delivery_delta_days"))


def order_items_clean(items: DataFrame) -> DataFrame:
    """Order lines with the line total (price plus freight)."""
    return items.select(
        "order_id", "order_item_id", "product_id", "seller_id",
        F.col("shipping_limit_date").alias("shipping_limit_at"),
        "price", "freight_value",
        (F.col("price") + F.col("freight_value")).alias("total_item_value"))


def products_clean(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Products with the English category ('unknown' when untranslated).

    The category lookup holds one row per source name, so the left join never
    multiplies products; the planner broadcasts it when its size allows.
    """
    cats = categories.select(
        F.col("product_category_name").alias("__cat"),
        F.col("product_category_name_english").alias("__cat_en"))
    return (products.join(cats, products["product_category_name"] == cats["__cat"], "left")
            .select("product_id",
                    F.coalesce(F.col("__cat_en"), F.lit("unknown")).alias("category_en"),
                    F.col("product_weight_g").alias("weight_g"),
                    F.col("product_length_cm").alias("length_cm"),
                    F.col("product_height_cm").alias("height_cm"),
                    F.col("product_width_cm").alias("width_cm"),
                    F.col("product_photos_qty").alias("photos_qty"),
                    F.col("product_description_lenght").alias("desc_length")))


def dim_product(products: DataFrame, categories: DataFrame) -> DataFrame:
    clean = products_clean(products, categories)
    return clean.withColumn(
        "volume_cm3",
        F.col("length_cm").cast("long") * F.col("height_cm").cast("long")
        * F.col("width_cm").cast("long"))


def dim_customer(customers: DataFrame) -> DataFrame:
    return customers.select(
        "customer_id", "customer_unique_id",
        F.col("customer_zip_code_prefix").alias("zip"),
        F.col("customer_city").alias("city"), F.col("customer_state").alias("state"))


def dim_seller(sellers: DataFrame) -> DataFrame:
    return sellers.select(
        "seller_id", F.col("seller_zip_code_prefix").alias("zip"),
        F.col("seller_city").alias("city"), F.col("seller_state").alias("state"))


def dim_date(orders: DataFrame) -> DataFrame:
    """One row per calendar day between the first and last purchase date.

    The bounds come from one aggregate row; the exploded spine holds one row per
    day, so its size is the length of the calendar, not of the data.
    """
    bounds = orders.agg(F.min(utc_date("order_purchase_timestamp")).alias("lo"),
                        F.max(utc_date("order_purchase_timestamp")).alias("hi"))
    spine = bounds.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.expr("interval 1 day"))).alias("date"))
    month = F.month("date")
    return spine.select(
        "date", F.year("date").alias("year"), month.alias("month"),
        F.quarter("date").alias("quarter"), F.weekofyear("date").alias("week_of_year"),
        dow_sunday0("date").alias("day_of_week"),
        F.date_format("date", "MMMM").alias("month_name"),
        F.date_format("date", "EEEE").alias("day_name"),
        F.dayofweek("date").isin(1, 7).alias("is_weekend"),
        month.isin(11, 12, 1).alias("is_peak_season"))


def geolocation_dedup(geolocation: DataFrame) -> DataFrame:
    """One point per zip prefix: mean coordinates, greatest city and state."""
    return (geolocation.groupBy(F.col("geolocation_zip_code_prefix").alias("zip"))
            .agg(F.avg("geolocation_lat").alias("lat"), F.avg("geolocation_lng").alias("lng"),
                 F.max("geolocation_city").alias("city"),
                 F.max("geolocation_state").alias("state")))


def bridge_order_items(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Line grain with the order's customer and purchase date (inner join)."""
    lines = order_items_clean(items)
    heads = orders.select("order_id", "customer_id",
                          utc_date("order_purchase_timestamp").alias("order_date"))
    return lines.join(heads, "order_id").select(
        "order_id", "order_item_id", "product_id", "seller_id", "customer_id", "order_date",
        "price", "freight_value", "total_item_value")


# --------------------------------------------------------------------------- order facts

_FACT_KEYS = ["order_id", "customer_id", "order_status", "order_date", "delivered_date",
              "estimated_date", "actual_delivery_days", "delivery_delta_days"]
_FACT_COLUMNS = _FACT_KEYS + ["item_count", "revenue", "freight_revenue", "gmv",
                              "avg_item_price", "review_score", "payment_type",
                              "payment_installments"]


def _order_heads(orders: DataFrame) -> DataFrame:
    clean = orders_clean(orders)
    return clean.select(
        "order_id", "customer_id", "order_status",
        utc_date("purchased_at").alias("order_date"),
        utc_date("delivered_at").alias("delivered_date"),
        utc_date("estimated_at").alias("estimated_date"),
        "actual_delivery_days", "delivery_delta_days")


def _line_totals(lines: DataFrame) -> DataFrame:
    """Per order: line count, price/freight/total sums and priced-line count."""
    return lines.groupBy("order_id").agg(
        F.count("order_item_id").alias("n_items"),
        F.sum("price").alias("s_price"), F.sum("freight_value").alias("s_freight"),
        F.sum(F.col("price") + F.col("freight_value")).alias("s_total"),
        F.count("price").alias("n_price"))


def orders_fact(orders: DataFrame, items: DataFrame, reviews: DataFrame,
                payments: DataFrame) -> DataFrame:
    """Order fact with the source's fan-out kept.

    The source joins lines, reviews and payments to each order before grouping,
    so every line measure is repeated once per (review, payment) pair of the
    order. The same numbers come from aggregating each side per order first and
    scaling by the multiplicities, which never materialises the
    lines x reviews x payments product.
    """
    line_tot = _line_totals(items)
    rev = (reviews.groupBy("order_id", "review_score")
           .agg(F.count(F.lit(1)).alias("r_mult")))
    pay = (payments.groupBy("order_id", "payment_type", "payment_installments")
           .agg(F.count(F.lit(1)).alias("p_mult")))
    rows = (_order_heads(orders).join(line_tot, "order_id", "left")
            .join(rev, "order_id", "left").join(pay, "order_id", "left"))
    mult = F.coalesce("r_mult", F.lit(1)) * F.coalesce("p_mult", F.lit(1))
    grouped = rows.groupBy(*_FACT_KEYS, "review_score", "payment_type",
                           "payment_installments").agg(
        F.sum(F.coalesce("n_items", F.lit(0)) * mult).alias("item_count"),
        F.sum(F.col("s_price") * mult).alias("revenue"),
        F.sum(F.col("s_freight") * mult).alias("freight_revenue"),
        F.sum(F.col("s_total") * mult).alias("gmv"),
        F.sum(F.col("n_price") * mult).alias("__n_price"))
    return grouped.select(
        *_FACT_KEYS, F.col("item_count").cast("long").alias("item_count"),
        "revenue", "freight_revenue", "gmv",
        (F.col("revenue") / F.when(F.col("__n_price") > 0, F.col("__n_price")))
        .alias("avg_item_price"),
        "review_score", "payment_type", "payment_installments")


def orders_fact_dedup(orders: DataFrame, items: DataFrame, reviews: DataFrame,
                      payments: DataFrame) -> DataFrame:
    """Order fact with one row per order and each distinct line counted once.

    Review: latest creation date, then smallest review_id, then smallest
    score. Payment: smallest payment_sequential. Both picks are single
    aggregates (``min_by``) so a hot order is combined map-side.
    """
    line_tot = _line_totals(items.dropDuplicates())
    review_order = F.struct(
        F.coalesce(-F.unix_micros("review_creation_date"), F.lit(2 ** 63 - 1)).alias("d"),
        F.col("review_id"), F.col("review_score"))
    rev = reviews.groupBy("order_id").agg(
        F.min_by("review_score", review_order).alias("review_score"))
    pay_order = F.struct("payment_sequential", "payment_type", "payment_installments")
    pay = payments.groupBy("order_id").agg(
        F.min_by(F.struct("payment_type", "payment_installments"), pay_order).alias("p"))
    rows = (_order_heads(orders).join(line_tot, "order_id", "left")
            .join(rev, "order_id", "left").join(pay, "order_id", "left"))
    return rows.select(
        *_FACT_KEYS, F.coalesce("n_items", F.lit(0)).cast("long").alias("item_count"),
        F.col("s_price").alias("revenue"), F.col("s_freight").alias("freight_revenue"),
        F.col("s_total").alias("gmv"),
        (F.col("s_price") / F.when(F.col("n_price") > 0, F.col("n_price")))
        .alias("avg_item_price"),
        "review_score", F.col("p.payment_type").alias("payment_type"),
        F.col("p.payment_installments").alias("payment_installments"))


# --------------------------------------------------------------------------- quality

QUALITY_RULES = (
    "Orphan order_items (no parent order)",
    "Orphan orders (no customer)",
    "Orphan order_items (no product)",
    "Orders with null order_id",
    "Orders with null purchased_at",
    "Negative prices in order_items",
    "Delivered before purchased (data error)",
)


def quality_report(orders: DataFrame, items: DataFrame, customers: DataFrame,
                   products: DataFrame) -> DataFrame:
    """Seven referential and value checks, PASS when no row violates a rule.

    Rules over one table are fused into one aggregate; the three referential
    rules are anti joins (a null key matches nothing, so it counts).
    """
    order_rules = orders.agg(
        F.count_if(F.col("order_id").isNull()).alias("r3"),
        F.count_if(F.col("order_purchase_timestamp").isNull()).alias("r4"),
        F.count_if(F.col("order_delivered_customer_date")
                   < F.col("order_purchase_timestamp")).alias("r6"))
    item_rules = items.agg(F.count_if(F.col("price") < 0).alias("r5"))
    orphan_items = items.select("order_id").join(
        orders.select("order_id"), "order_id", "left_anti").agg(F.count(F.lit(1)).alias("r0"))
    orphan_orders = orders.select("customer_id").join(
        customers.select("customer_id"), "customer_id", "left_anti").agg(
        F.count(F.lit(1)).alias("r1"))
    orphan_products = items.select("product_id").join(
        products.select("product_id"), "product_id", "left_anti").agg(
        F.count(F.lit(1)).alias("r2"))
    one = (orphan_items.crossJoin(orphan_orders).crossJoin(orphan_products)
           .crossJoin(order_rules).crossJoin(item_rules))
    stacked = ", ".join(f"{i}, '{rule}', r{i}" for i, rule in enumerate(QUALITY_RULES))
    return (one.select(F.expr(f"stack({len(QUALITY_RULES)}, {stacked}) "
                              "as (rule_order, rule, violations)"))
            .select("rule", F.col("violations").cast("long").alias("violations"),
                    F.when(F.col("violations") == 0, "PASS").otherwise("WARN").alias("status"),
                    "rule_order")
            .orderBy("rule_order").drop("rule_order"))


def quality_verdict(report: DataFrame) -> bool:
    """True when every rule passes (one tiny aggregate over seven rows)."""
    return report.agg(F.count_if(F.col("status") != "PASS").alias("w")).first()["w"] == 0


def quality_report_job(spark: SparkSession, source_dir: str) -> DataFrame:
    shop = Shop(spark, source_dir)
    report = quality_report(shop.orders, shop.items, shop.customers, shop.products)
    log.info("quality verdict: %s", "PASS" if quality_verdict(report) else "WARN")
    return report


_ORDER_REASONS = ("null_order_id", "null_purchase_time", "delivered_before_purchase",
                  "orders_without_customer")
_LINE_REASONS = ("items_without_order", "items_without_product", "negative_price")


def quarantine_split(orders: DataFrame, items: DataFrame, customers: DataFrame,
                     products: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Split orders and lines into accepted rows and a quarantine with reasons.

    Returns ``(accepted_orders, accepted_items, quarantine)``; the first failing
    check (in rule order) is the reason. Existence flags come from left joins
    against de-duplicated key sets, so no input row is multiplied.
    """
    known_customers = customers.select(
        F.col("customer_id").alias("__cid")).dropDuplicates().withColumn("__has_c", F.lit(True))
    o = orders.join(known_customers, orders["customer_id"] == F.col("__cid"), "left")
    order_reason = (
        F.when(F.col("order_id").isNull(), F.lit(_ORDER_REASONS[0]))
        .when(F.col("order_purchase_timestamp").isNull(), F.lit(_ORDER_REASONS[1]))
        .when(F.col("order_delivered_customer_date") < F.col("order_purchase_timestamp"),
              F.lit(_ORDER_REASONS[2]))
        .when(F.col("__has_c").isNull(), F.lit(_ORDER_REASONS[3])))
    o = o.withColumn("reason", order_reason).drop("__cid", "__has_c")

    known_orders = orders.select(
        F.col("order_id").alias("__oid")).dropDuplicates().withColumn("__has_o", F.lit(True))
    known_products = products.select(
        F.col("product_id").alias("__pid")).dropDuplicates().withColumn("__has_p", F.lit(True))
    i = (items.join(known_orders, items["order_id"] == F.col("__oid"), "left")
         .join(known_products, items["product_id"] == F.col("__pid"), "left"))
    line_reason = (
        F.when(F.col("__has_o").isNull(), F.lit(_LINE_REASONS[0]))
        .when(F.col("__has_p").isNull(), F.lit(_LINE_REASONS[1]))
        .when(F.col("price") < 0, F.lit(_LINE_REASONS[2])))
    i = i.withColumn("reason", line_reason).drop("__oid", "__has_o", "__pid", "__has_p")

    accepted_orders = o.where(F.col("reason").isNull()).select(*orders.columns)
    accepted_items = i.where(F.col("reason").isNull()).select(*items.columns)
    quarantine = (
        o.where(F.col("reason").isNotNull()).select(
            F.lit("shop_orders").alias("source"), "order_id",
            F.lit(None).cast("int").alias("order_item_id"), "reason")
        .unionByName(i.where(F.col("reason").isNotNull()).select(
            F.lit("order_items").alias("source"), "order_id", "order_item_id", "reason")))
    return accepted_orders, accepted_items, quarantine


def orders_quarantine_job(spark: SparkSession, source_dir: str) -> DataFrame:
    shop = Shop(spark, source_dir)
    acc_o, acc_i, quarantine = quarantine_split(shop.orders, shop.items, shop.customers,
                                                shop.products)
    out = fresh_dir(spark, source_dir, "quarantine")
    acc_o.write.parquet(f"{out}/accepted_orders")
    acc_i.write.parquet(f"{out}/accepted_order_items")
    quarantine.write.parquet(f"{out}/rejected")
    return spark.read.parquet(f"{out}/rejected")


# --------------------------------------------------------------------------- batch build

def star_schema_build(spark: SparkSession, source_dir: str, target_dir: str) -> DataFrame:
    """Raw folder -> staged tables -> star schema tables + quality report.

    Every table under ``target_dir`` is a versioned table, and each write
    replaces what an earlier run left, so a run after a stop gives the same
    tables. Later stages read the staged copies, which cuts lineage back to the
    raw files.
    """
    staged_dir = f"{target_dir}/staged"
    stage_raw(spark, source_dir, staged_dir)
    staged = staged_shop(spark, staged_dir)
    outputs = {
        "geolocation_clean": lambda: geolocation_dedup(staged.geolocation),
        "dim_customer": lambda: dim_customer(staged.customers),
        "dim_product": lambda: dim_product(staged.products, staged.categories),
        "dim_seller": lambda: dim_seller(staged.sellers),
        "dim_date": lambda: dim_date(staged.orders),
        "orders_fact": lambda: orders_fact(staged.orders, staged.items, staged.reviews,
                                           staged.payments),
        "bridge_order_items": lambda: bridge_order_items(staged.items, staged.orders),
    }
    counts = [_row_count(name, VersionedTable(spark, f"{target_dir}/{name}").replace(build()))
              for name, build in outputs.items()]
    report = VersionedTable(spark, f"{target_dir}/quality_report").replace(
        quality_report(staged.orders, staged.items, staged.customers, staged.products))
    log.info("quality verdict: %s", "PASS" if quality_verdict(report) else "WARN")
    return _union_all(counts)


def star_schema_build_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return star_schema_build(spark, source_dir, tables_dir(spark, source_dir, "star"))


# --------------------------------------------------------------------------- small jobs

def purchase_date_range(orders: DataFrame) -> DataFrame:
    return orders.agg(F.min("order_purchase_timestamp").alias("first_purchase"),
                      F.max("order_purchase_timestamp").alias("last_purchase"),
                      F.count(F.lit(1)).cast("long").alias("orders"))


def snapshot_date(orders: DataFrame) -> DataFrame:
    """One row: the day after the latest purchase (all statuses)."""
    return orders.agg(F.date_add(F.max(utc_date("order_purchase_timestamp")), 1)
                      .alias("snapshot"))


def distinct_delivered_customers(orders: DataFrame) -> DataFrame:
    return (orders.where(F.col("order_status") == "delivered")
            .agg(F.count_distinct("customer_id").cast("long").alias("customers")))


def orders_clean_job(spark, source_dir):
    return orders_clean(Shop(spark, source_dir).orders)


def order_items_clean_job(spark, source_dir):
    return order_items_clean(Shop(spark, source_dir).items)


def products_clean_job(spark, source_dir):
    shop = Shop(spark, source_dir)
    return products_clean(shop.products, shop.categories)


def dim_product_job(spark, source_dir):
    shop = Shop(spark, source_dir)
    return dim_product(shop.products, shop.categories)


def dim_customer_job(spark, source_dir):
    return dim_customer(Shop(spark, source_dir).customers)


def dim_seller_job(spark, source_dir):
    return dim_seller(Shop(spark, source_dir).sellers)


def dim_date_job(spark, source_dir):
    return dim_date(Shop(spark, source_dir).orders)


def geolocation_dedup_job(spark, source_dir):
    return geolocation_dedup(Shop(spark, source_dir).geolocation)


def orders_fact_job(spark, source_dir):
    shop = Shop(spark, source_dir)
    return orders_fact(shop.orders, shop.items, shop.reviews, shop.payments)


def orders_fact_dedup_job(spark, source_dir):
    shop = Shop(spark, source_dir)
    return orders_fact_dedup(shop.orders, shop.items, shop.reviews, shop.payments)


def bridge_order_items_job(spark, source_dir):
    shop = Shop(spark, source_dir)
    return bridge_order_items(shop.items, shop.orders)


def purchase_date_range_job(spark, source_dir):
    return purchase_date_range(Shop(spark, source_dir).orders)


def snapshot_date_job(spark, source_dir):
    return snapshot_date(Shop(spark, source_dir).orders)


def distinct_delivered_customers_job(spark, source_dir):
    return distinct_delivered_customers(Shop(spark, source_dir).orders)

