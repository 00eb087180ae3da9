"""Keeping the written order fact up to date from loads of new and changed orders.

The fact is a versioned table filed by purchase month. A load holds some orders,
each with all its lines, reviews and payments as they are now. Only the load is
aggregated; its rows are compared with the written ones, and just the months in
which a row is new or differs are written again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlens.plans.star import orders_fact_dedup
from martlens.sources.versioned import VersionedTable

KEY = "order_id"
#: Sums over the same lines may differ by this share, since their order is free.
ROUNDING = 1e-9


def purchase_month() -> Column:
    return F.coalesce(F.date_format("order_date", "yyyy-MM"), F.lit("undated"))


def build_order_fact(table: VersionedTable, orders: DataFrame, items: DataFrame, reviews: DataFrame,
                     payments: DataFrame) -> DataFrame:
    """Write the fact of a first load; every row counts as ``unchanged``."""
    fact = orders_fact_dedup(orders, items, reviews, payments)
    return table.replace(fact.withColumn("change", F.lit("unchanged")), purchase_month())


def _differs(name: str, kind: str) -> Column:
    new, old = F.col(f"new.{name}"), F.col(f"old.{name}")
    if kind != "double":
        return ~new.eqNullSafe(old)
    near = F.abs(new - old) <= ROUNDING * F.greatest(F.abs(new), F.abs(old))
    return ~F.coalesce(near, new.isNull() & old.isNull())


def update_order_fact(table: VersionedTable, orders: DataFrame, items: DataFrame, reviews: DataFrame,
                      payments: DataFrame) -> DataFrame:
    """Bring the written fact up to date from one load and return it.

    ``change`` says how each order came to be as it is: ``inserted`` or
    ``updated`` by a load, or ``unchanged`` since the first. Orders that a load
    shows as they are written are left alone, so applying a load twice changes
    nothing.
    """
    new = orders_fact_dedup(orders, items, reviews, payments)
    columns = new.columns
    both = new.alias("new").join(table.read().alias("old"), F.col(f"new.{KEY}").eqNullSafe(F.col(f"old.{KEY}")), "left")
    differs = F.lit(False)
    for name, kind in new.dtypes:
        differs = differs | _differs(name, kind)
    change = F.when(F.col("old.change").isNull(), "inserted").when(differs, "updated")
    changes = both.select(*(F.col(f"new.{c}").alias(c) for c in columns), change.alias("change")).where(F.col("change").isNotNull())
    return table.merge(changes, [KEY], purchase_month())
