"""Feature families and the feature store against their SQL statements."""

from __future__ import annotations

import os

import pytest

from martlens.plans import features, reference_sql
from tests.compare import assert_same, duck

JOBS = {
    "customer_rfm": features.customer_rfm_job,
    "customer_category_features": features.customer_category_features_job,
    "customer_review_features": features.customer_review_features_job,
    "customer_delivery_features": features.customer_delivery_features_job,
    "customer_payment_features": features.customer_payment_features_job,
    "customer_weekend_rate": features.customer_weekend_rate_job,
    "customer_freight_ratio": features.customer_freight_ratio_job,
    "spend_tier": features.spend_tier_job,
    "customer_feature_store": features.customer_feature_store_job,
    "feature_describe": features.feature_describe_job,
    "feature_skewness": features.feature_skewness_job,
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_sql(spark, root, folder, name):
    source = os.path.join(root, folder)
    assert_same(JOBS[name](spark, source), duck(source), reference_sql(name))


def test_person_key_groups_customer_ids(spark, root):
    from martlens.sources.raw import Shop
    shop = Shop(spark, os.path.join(root, "sf0.001"))
    per_person = features.customer_rfm(shop.orders, shop.items, shop.customers,
                                       key="customer_unique_id")
    assert per_person.columns[0] == "customer_unique_id"
    assert per_person.count() == per_person.select("customer_unique_id").distinct().count()
    known = shop.orders.join(shop.customers.select("customer_id"), "customer_id", "left_semi")
    per_id = features.customer_rfm(known, shop.items)
    assert per_id.agg({"frequency": "sum"}).first()[0] == \
        per_person.agg({"frequency": "sum"}).first()[0]


def test_null_gate_raises(spark):
    frame = spark.createDataFrame([("a", 1.0), ("b", None)], "customer_id string, x double")
    with pytest.raises(ValueError):
        features.assert_no_nulls(frame)
    assert [r["column_name"] for r in features.null_report(frame).collect()] == ["x"]


def test_null_report_names_log_columns_of_unpriced_spend(spark, root):
    nulls = {r["column_name"]: r["nulls"] for r in features.feature_null_report_job(spark, os.path.join(root, "odd")).collect()}
    assert nulls["log_monetary"] == nulls["monetary"] > 0
    assert nulls["log_avg_order_value"] == nulls["avg_order_value"]
