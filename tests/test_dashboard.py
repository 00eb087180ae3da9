"""Every dashboard panel against plain Python, on customers built for the test with nulls and ties."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from martlens.plans import dashboard
from martlens.sources.versioned import VersionedTable

SCHEMA = ("customer_id string, segment string, spend_tier string, monetary double, avg_order_value double, avg_review_score double, frequency bigint, "
          "recency_days bigint, preferred_payment string, favourite_category string, return_probability double, churn_risk_tier string, churn_pct double, "
          "clv_12m double, avg_delivery_days double, avg_delivery_delta double")
NAMES = [column.split()[0] for column in SCHEMA.split(", ")]


def customers(count: int = 230) -> list[dict]:
    rng = random.Random(8)
    maybe = lambda value: None if rng.random() < 0.1 else value
    rows = []
    for i in range(count):
        p = maybe(round(rng.random(), 2))
        values = (f"c{i:04d}", maybe(rng.choice("ABC")), rng.choice(["low", "high"]), float(rng.randint(0, 60)), maybe(float(rng.randint(0, 9))),
                  maybe(float(rng.randint(1, 5))), rng.randint(1, 3), rng.randint(0, 400), maybe(rng.choice(["card", "slip", "cash"])),
                  maybe(f"k{rng.randint(0, 20):02d}"), p, rng.choice(["Low", "Medium", "High", "Critical", "Unknown"]), 100 * (1 - (0.5 if p is None else p)),
                  maybe(float(rng.randint(0, 30))), maybe(rng.random() * 9), maybe(rng.random() * 9))
        rows.append(dict(zip(NAMES, values, strict=True)))
    return rows


KEPT = [r for r in customers() if r["segment"] and r["churn_risk_tier"] != "Unknown"]
mean = lambda values: (lambda v: sum(v) / len(v) if v else None)([x for x in values if x is not None])
column = lambda rows, name: [r[name] for r in rows]
near = lambda value: pytest.approx(value, abs=1e-9)


@pytest.fixture(scope="module")
def master(spark):
    return spark.createDataFrame([tuple(r.values()) for r in customers()], SCHEMA).repartition(4).checkpoint()


@pytest.fixture(scope="module")
def panels(master, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("panels"))
    report = {r["panel"]: r for r in dashboard.refresh_panels(master, folder).collect()}
    tables = {name: [r.asDict() for r in VersionedTable(master.sparkSession, f"{folder}/{name}").read().collect()] for name in report}
    return folder, report, tables


def by(rows: list[dict], name: str) -> dict:
    out: dict = {}
    for r in rows:
        out.setdefault(r[name], []).append(r)
    return out


def test_report_names_all_panels(panels):
    _, report, tables = panels
    assert set(report) == set(dashboard.PANELS) and len(report) == 15
    assert all((r["rows"], r["customers"], r["status"]) == (len(tables[name]), len(KEPT), "ok") for name, r in report.items())


def test_kpis(panels):
    row, = panels[2]["dashboard_kpis"]
    assert tuple(row.values()) == near((len(KEPT), sum(column(KEPT, "monetary")), *(mean(column(KEPT, c)) for c in (
        "avg_order_value", "churn_pct", "clv_12m", "avg_review_score"))))


def test_segment_panel_and_rankings(panels):
    total, want = sum(column(KEPT, "monetary")), {}
    for name, rows in by(KEPT, "segment").items():
        means = [round(mean(column(rows, c)), 2) for c in ("monetary", "avg_order_value", "avg_review_score", "recency_days", "avg_delivery_delta", "churn_pct", "clv_12m")]
        want[name] = (len(rows), sum(column(rows, "monetary")), *means, round(100 * sum(column(rows, "monetary")) / total, 1))
    order = sorted(want, key=lambda s: (-want[s][2], s))
    assert {r["segment"]: tuple(r.values())[1:] for r in panels[2]["segment_panel"]} == {s: near((*v, order.index(s) + 1)) for s, v in want.items()}
    revenue = sorted(want, key=lambda s: (want[s][1], s))
    review = {s: mean(column(rows, "avg_review_score")) for s, rows in by(KEPT, "segment").items()}
    ranks = {s: (revenue.index(s) + 1, sorted(review, key=lambda x: (review[x], x)).index(s) + 1) for s in want}
    assert {r["segment"]: (r["revenue_rank"], r["review_rank"]) for r in panels[2]["segment_rankings"]} == ranks


def test_box_stats(panels):
    got = {(r["metric"], r["segment"]): tuple(r.values())[2:] for r in panels[2]["segment_box_stats"]}
    want = {}
    for segment, rows in by(KEPT, "segment").items():
        for metric in ("monetary", "avg_order_value", "avg_review_score", "recency_days", "avg_delivery_days", "clv_12m"):
            v = np.array([x for x in column(rows, metric) if x is not None], float)
            q1, q2, q3 = np.quantile(v, [0.25, 0.5, 0.75])
            low, high = v[v >= q1 - 1.5 * (q3 - q1)].min(), v[v <= q3 + 1.5 * (q3 - q1)].max()
            want[metric, segment] = near((len(v), v.min(), q1, q2, q3, v.max(), low, high, int(((v < low) | (v > high)).sum())))
    assert got == want


def test_risk_panels(panels):
    tiers = Counter(column(KEPT, "churn_risk_tier"))
    assert {r["churn_risk_tier"]: (r["customers"], r["pct"]) for r in panels[2]["risk_tier_kpis"]} == {
        t: (tiers[t], near(100 * tiers[t] / len(KEPT))) for t in ("Critical", "High", "Medium", "Low")}
    assert {(r["segment"], r["churn_risk_tier"]): r["customers"] for r in panels[2]["risk_by_segment"]} == Counter((r["segment"], r["churn_risk_tier"]) for r in KEPT)
    known = [r for r in KEPT if r["return_probability"] is not None]
    bins = panels[2]["probability_histogram"]
    assert sum(r["customers"] for r in bins) == len(known)
    for r in bins:
        inside = [k for k in known if r["bin_lo"] - 1e-9 <= k["return_probability"] <= r["bin_hi"] + 1e-9 and k["churn_risk_tier"] == r["churn_risk_tier"]]
        assert 1 <= r["bin"] <= 50 and r["customers"] <= len(inside)
    middle = np.median(column(KEPT, "monetary"))
    risky = sorted((r for r in KEPT if r["monetary"] > middle and r["churn_risk_tier"] in ("Critical", "High")), key=lambda r: (-r["monetary"], r["customer_id"]))
    assert [r["customer_id"] for r in sorted(panels[2]["at_risk_customers"], key=lambda r: r["rank"])] == column(risky[:100], "customer_id")


def test_value_panels(panels):
    values = [r["clv_12m"] for r in KEPT if r["clv_12m"] is not None]
    row, = panels[2]["clv_kpis"]
    assert tuple(row.values()) == near((sum(values), mean(values), np.median(values), np.quantile(values, 0.9)))
    counts, edges = np.histogram(values, 60)
    assert [(r["bin"], r["count"]) for r in sorted(panels[2]["value_histogram"], key=lambda r: r["bin"])] == list(enumerate(counts.tolist(), 1))
    shares = 100 * np.cumsum(sorted(values, reverse=True)) / sum(values)
    curve = sorted(panels[2]["pareto_curve"], key=lambda r: r["position"])
    assert column(curve, "cum_clv_pct") == near(shares.tolist()) and [r["position"] for r in curve if r["mark_20"]] == [int(0.2 * len(values)) + 1]


def test_payment_and_category_panels(panels):
    paid = Counter(r["preferred_payment"] for r in KEPT if r["preferred_payment"])
    order = sorted(paid, key=lambda p: (-paid[p], p))
    assert {r["preferred_payment"]: (r["customers"], r["pct"], r["position"]) for r in panels[2]["payment_mix"]} == {
        p: (n, near(100 * n / sum(paid.values())), order.index(p) + 1) for p, n in paid.items()}
    groups = by([r for r in KEPT if r["favourite_category"]], "favourite_category")
    best = sorted(groups, key=lambda c: (-len(groups[c]), c))[:15]
    assert len(groups) > 15
    assert [(r["favourite_category"], r["customers"], r["revenue"]) for r in sorted(panels[2]["top_categories"], key=lambda r: r["position"])] == [
        (c, len(groups[c]), near(sum(column(groups[c], "monetary")))) for c in best]


def test_export_and_sample_hold_the_chosen_rows(panels, master):
    rows = {r["customer_id"]: r for r in KEPT}
    assert {r["customer_id"]: r["return_probability"] for r in panels[2]["filtered_export"]} == {i: near(r["return_probability"]) if r["return_probability"] is not None else None for i, r in rows.items()}
    assert {r["customer_id"] for r in panels[2]["scatter_sample"]} == set(rows)
    some = lambda frame: {r["customer_id"] for r in dashboard.scatter_sample(frame, 20).collect()}
    assert len(some(master)) == 20 and some(master) == some(master.repartition(7))


def test_a_choice_that_matches_nobody_keeps_the_panels(panels, master):
    folder = panels[0]
    assert [tuple(r) for r in dashboard.refresh_panels(master, folder, segments=["Z"]).collect()] == [("dashboard_filter", 0, 0, "empty")]
    table = VersionedTable(master.sparkSession, f"{folder}/dashboard_kpis")
    assert table.latest()["number"] == 1
    report = dashboard.refresh_panels(master, folder, segments=["A"], lo=10, hi=40).collect()
    chosen = [r for r in KEPT if r["segment"] == "A" and 10 <= r["monetary"] <= 40]
    assert {r["customers"] for r in report} == {len(chosen)} and table.read().first()["customers"] == len(chosen) and table.latest()["number"] == 2


def test_filter_options(master):
    options = dashboard.filter_options(master).collect()
    assert [r["value"] for r in sorted((r for r in options if r["filter"] == "segment"), key=lambda r: r["position"])] == ["A", "B", "C"]
