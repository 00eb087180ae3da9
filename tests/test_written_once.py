"""Tables that several steps scan are written once, not joined anew for each of them."""

from __future__ import annotations

import datetime as dt

import pytest

from martlens.plans.churn import ChurnData
from martlens.plans.features import build_feature_store
from martlens.plans.lifetime import LifetimeData
from martlens.sources.raw import RAW_SCHEMAS, Shop


@pytest.fixture(scope="module")
def shop_dir(spark, tmp_path_factory):
    """A shop of three orders, invented for the test."""
    folder = str(tmp_path_factory.mktemp("shop"))
    day = lambda n: dt.datetime(2018, 1, 1) + dt.timedelta(days=n)
    rows = {
        "shop_orders": [(f"o{i}", f"c{i}", "delivered", day(150 * i), day(150 * i), day(150 * i + 1), day(150 * i + 4), day(150 * i + 9)) for i in range(3)],
        "order_items": [(f"o{i}", 1, "p", "s", day(150 * i), 10.0 + i, 2.0) for i in range(3)],
        "shop_customers": [(f"c{i}", f"u{i}", "01001", "town", "SP") for i in range(3)],
        "products": [("p", "toys", 1, 1, 1, 100, 1, 1, 1)], "categories": [("toys", "toys")],
        "payments": [(f"o{i}", 1, "card", 1, 12.0 + i) for i in range(3)],
        "reviews": [(f"r{i}", f"o{i}", 5, None, None, day(150 * i + 5), day(150 * i + 6)) for i in range(3)],
    }
    for name, values in rows.items():
        spark.createDataFrame(values, RAW_SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")
    return folder


def _sources(frame) -> set[str]:
    return {path.rstrip("/").split("/")[-3] for path in frame.inputFiles()}


def test_feature_store_is_filled_from_written_rows(spark, shop_dir):
    store, _ = build_feature_store(Shop(spark, shop_dir))
    assert _sources(store) == {"folded_features"}


def test_lifetime_summary_is_written(spark, shop_dir):
    assert _sources(LifetimeData(spark, shop_dir).summary()) == {"rft_summary"}


def test_modelling_rows_and_split_come_from_written_tables(spark, shop_dir):
    data = ChurnData(spark, shop_dir)
    assert _sources(data.modeling()) == {"churn_modeling_90"}
    assert _sources(data.people()) == {"labelled_people_90"}
