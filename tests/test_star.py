"""Star-schema jobs against their SQL statements, on clean and odd data."""

from __future__ import annotations

import os

import pytest

from martlens.plans import reference_sql, star
from tests.compare import duck

JOBS = {
    "orders_clean": star.orders_clean_job,
    "order_items_clean": star.order_items_clean_job,
    "products_clean": star.products_clean_job,
    "dim_product": star.dim_product_job,
    "dim_customer": star.dim_customer_job,
    "dim_seller": star.dim_seller_job,
    "dim_date": star.dim_date_job,
    "geolocation_dedup": star.geolocation_dedup_job,
    "orders_fact": star.orders_fact_job,
    "orders_fact_dedup": star.orders_fact_dedup_job,
    "bridge_order_items": star.bridge_order_items_job,
    "quality_report": star.quality_report_job,
    "purchase_date_range": star.purchase_date_range_job,
    "snapshot_date": star.snapshot_date_job,
    "distinct_delivered_customers": star.distinct_delivered_customers_job,
    "orders_quarantine": star.orders_quarantine_job,
}


def test_raw_ingest_counts_every_row(spark, root):
    source = os.path.join(root, "odd")
    got = {r["table_name"]: r["rows"] for r in star.raw_ingest_job(spark, source).collect()}
    con = duck(source)
    for name, rows in got.items():
        assert rows == con.execute(f"SELECT COUNT(*) FROM {name}").fetchone()[0]
    assert len(got) == 9
    again = {r["table_name"]: r["rows"] for r in star.raw_ingest_job(spark, source).collect()}
    assert again == got


def test_raw_ingest_skips_absent_tables(spark, root, tmp_path):
    import shutil
    src = tmp_path / "partial"
    src.mkdir()
    for name in ("shop_orders", "categories"):
        shutil.copy(os.path.join(root, "sf0.001", f"{name}.parquet"), src / f"{name}.parquet")
    got = star.stage_raw(spark, str(src), str(tmp_path / "staged"))
    assert sorted(r["table_name"] for r in got.collect()) == ["categories", "shop_orders"]


def test_raw_profile_counts_nulls(spark, root):
    source = os.path.join(root, "odd")
    prof = star.raw_profile_job(spark, source)
    con = duck(source)
    rows = {(r["table_name"], r["column_name"]): r for r in prof.collect()}
    assert rows[("shop_orders", "order_purchase_timestamp")]["data_type"] == "timestamp"
    assert rows[("order_items", "order_item_id")]["data_type"] == "int"
    for (table, column), r in rows.items():
        want = con.execute(f"SELECT COUNT(*), COUNT(*) - COUNT({column}) FROM {table}").fetchone()
        assert (r["rows"], r["nulls"]) == want


def test_star_schema_build_counts(spark, root, tmp_path):
    source = os.path.join(root, "sf0.001")
    got = {r["table_name"]: r["rows"]
           for r in star.star_schema_build(spark, source, str(tmp_path / "star")).collect()}
    con = duck(source)
    assert got["dim_customer"] == con.execute("SELECT COUNT(*) FROM shop_customers").fetchone()[0]
    assert got["orders_fact"] == con.execute(
        f"SELECT COUNT(*) FROM ({reference_sql('orders_fact')})").fetchone()[0]
    assert set(got) == {"geolocation_clean", "dim_customer", "dim_product", "dim_seller",
                        "dim_date", "orders_fact", "bridge_order_items"}
