"""Each person's history as it was known on the first of every month.

A model that learns from today's features of past customers sees events that
came after the moment it should predict from. Here every event counts from the
month after it became known, and the label looks only ahead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martlens.functions.columns import utc_date
from martlens.plans.features import snapshot_frame
from martlens.plans.star import orders_clean
from martlens.sources.raw import Shop

PERSON = "customer_unique_id"
MONTH = "snapshot_month"


def _next_month(moment):
    """The first snapshot that lies after a moment."""
    return F.add_months(F.trunc(moment, "month"), 1)


def monthly_snapshots(orders: DataFrame, customers: DataFrame, items: DataFrame, reviews: DataFrame,
                      end: DataFrame, days: int = 90) -> DataFrame:
    """One row per month and person with a delivered order by then: what was known, and whether they buy again.

    Events are first summed per person and the month from which they are known.
    Running sums over a person's months then carry them forward, so no event
    meets more than one month. ``returned_90d`` tells whether an order was
    purchased within ``days`` from the snapshot; snapshots whose ``days`` reach
    past ``end`` (one row, one date) are left out.
    """
    lines = items.groupBy("order_id").agg(F.coalesce(F.sum("price"), F.lit(0.0)).alias("spend"))
    bought = (orders_clean(orders).where("order_status = 'delivered' and purchased_at is not null")
              .join(customers.select("customer_id", PERSON), "customer_id").join(lines, "order_id"))
    known = bought.where("delivered_at is not null").withColumn("known_at", F.greatest("purchased_at", "delivered_at"))
    facts = known.select(PERSON, _next_month(F.col("known_at")).alias(MONTH), "spend", utc_date("purchased_at").alias("day"),
                         (F.coalesce(F.col("delivery_delta_days"), F.lit(0)) < 0).cast("long").alias("late"), F.lit(1).alias("orders"),
                         F.lit(0.0).alias("score"), F.lit(0).alias("scores"))
    scored = reviews.where("review_score is not null and review_creation_date is not null").join(known.select("order_id", PERSON, "known_at"), "order_id")
    marks = scored.select(PERSON, _next_month(F.greatest("known_at", "review_creation_date")).alias(MONTH), F.lit(0.0), F.lit(None).cast("date"),
                          F.lit(0), F.lit(0), F.col("review_score").cast("double"), F.lit(1))
    sums = ("spend", "late", "orders", "score", "scores")
    monthly = facts.union(marks).groupBy(PERSON, MONTH).agg(*(F.sum(c).alias(c) for c in sums), F.min("day").alias("first"), F.max("day").alias("last"))

    limit = F.broadcast(end.select(F.trunc(F.date_sub(end.columns[0], days), "month").alias("until")))
    months = monthly.groupBy(PERSON).agg(F.min(MONTH).alias("since")).crossJoin(limit).where("since <= until").select(
        PERSON, F.explode(F.sequence("since", "until", F.expr("interval 1 month"))).alias(MONTH))
    so_far = Window.partitionBy(PERSON).orderBy(MONTH)
    history = months.join(monthly, [PERSON, MONTH], "left").select(
        PERSON, MONTH, *(F.sum(c).over(so_far).alias(c) for c in sums), F.min("first").over(so_far).alias("first"), F.max("last").over(so_far).alias("last"))

    month = F.trunc("purchased_at", "month")
    earlier = F.sequence(F.trunc(F.date_sub(F.to_date("purchased_at"), days), "month"), month, F.expr("interval 1 month"))
    ahead = bought.select(PERSON, "purchased_at", F.explode(earlier).alias(MONTH)).where(
        F.col("purchased_at") < F.date_add(MONTH, days).cast("timestamp")).select(PERSON, MONTH).distinct().withColumn("again", F.lit(1))
    return history.join(ahead, [PERSON, MONTH], "left").select(
        MONTH, PERSON, F.col("orders").alias("orders_before"), F.col("spend").alias("spend_before"),
        F.datediff(MONTH, "first").alias("days_since_first"), F.datediff(MONTH, "last").alias("days_since_last"),
        F.col("late").alias("late_deliveries"), F.when(F.col("scores") > 0, F.col("score") / F.col("scores")).alias("avg_review_score"),
        F.coalesce("again", F.lit(0)).alias("returned_90d"))


def monthly_churn_snapshots_job(spark: SparkSession, source_dir: str) -> DataFrame:
    shop = Shop(spark, source_dir)
    return monthly_snapshots(shop.orders, shop.customers, shop.items, shop.reviews, snapshot_frame(shop.orders))
