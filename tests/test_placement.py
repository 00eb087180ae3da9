"""Placing new customers from the saved state of known ones, against NumPy, and the spend tier of unpriced customers."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pytest

from martlens.plans import churn, placement, segments
from martlens.plans.features import spend_tier_job
from martlens.sources.versioned import VersionedTable

NUMBERS = segments.NUMERIC_FEATURES


def built_customers(count: int, start: int, day: dt.date, payments: list) -> list[tuple]:
    rng = np.random.default_rng(start)
    values = np.round(rng.normal(size=(count, len(NUMBERS))) + 6 * rng.integers(0, 3, (count, 1)), 2)
    values[:, 4] = 2.0
    return [(f"c{start + i:05d}", day, float(v[2]), payments[i % len(payments)], "books" if i % 2 else "toys", *map(float, v)) for i, v in enumerate(values)]


@pytest.fixture(scope="module")
def fitted(spark, tmp_path_factory):
    schema = "customer_id string, first_order_date date, avg_order_value double, preferred_payment string, favourite_category string, " + \
        ", ".join(f"{c} double" for c in NUMBERS)
    known = built_customers(240, 0, dt.date(2018, 1, 1), ["card", "card", "slip"])
    new = built_customers(60, 1000, dt.date(2018, 1, 2), ["card", "coupon", None])
    new.append(("c9", None, *new[0][2:5], *[None] * len(NUMBERS)))
    target = VersionedTable(spark, str(tmp_path_factory.mktemp("state") / "t"))
    store = spark.createDataFrame(known + new, schema)
    return known, new, store, target, placement.new_customer_segments(store, target, k=3).collect()


def test_features_are_scaled_by_known_customers_only(fitted):
    known, new, _, _, rows = fitted
    x = np.array([r[5:] for r in known])
    mean, sd, median = x.mean(0), x.std(0), np.median(x, axis=0)
    sd[4] = 1.0
    got = {r["customer_id"]: r for r in rows}
    assert len(got) == len(rows) == len(known) + len(new) and {r[0] for r in new} == {i for i, r in got.items() if r["is_new"]}
    for row in known + new:
        values = np.array([median[i] if v is None else v for i, v in enumerate(row[5:])])
        codes = [{"card": 0, "slip": 1, None: 0}.get(row[3], -1), {"books": 0, "toys": 1}[row[4]]]
        assert got[row[0]]["features"] == pytest.approx([*((values - mean) / sd), *codes], abs=1e-9)


def test_new_customers_go_to_the_nearest_centre_of_known_members(fitted):
    rows = fitted[-1]
    members = {c: np.array([r["features"] for r in rows if not r["is_new"] and r["cluster"] == c]).mean(0) for c in range(3)}
    for r in rows:
        away = {c: float(((np.array(r["features"]) - m) ** 2).sum()) for c, m in members.items()}
        assert away[r["cluster"]] <= min(away.values()) + 1e-9
    assert len({(r["cluster"], r["segment"]) for r in rows}) == 3


def test_a_customer_placed_alone_gets_the_same_row(spark, fitted):
    _, new, store, target, rows = fitted
    saved = VersionedTable(spark, target.path)       # as a later application opens it
    want = {r["customer_id"]: (r["features"], r["cluster"], r["segment"]) for r in rows}
    for name in (new[1][0], "c9"):
        alone = placement.place_customers(store.where(store["customer_id"] == name), saved).collect()
        assert [tuple(r) for r in alone] == [(name, *want[name])]
    assert target.latest()["number"] == 1


def test_unpriced_customers_have_the_high_tier_everywhere(spark, root):
    source = os.path.join(root, "odd")
    tiers = {r["customer_id"]: r["spend_tier"] for r in spend_tier_job(spark, source).collect()}
    unpriced = {r["customer_id"] for r in spend_tier_job(spark, source).where("monetary is null").collect()}
    assert unpriced and {tiers[c] for c in unpriced} == {"high"}
    table = churn.churn_modeling_table_job(spark, source).collect()
    assert all(r["spend_tier"] == tiers[r["customer_id"]] for r in table)
