"""Hand-built feeds with answers worked out from the definitions."""

from __future__ import annotations

import datetime as dt

import pytest

from stockflow.operators import causes, delivery, inventory, quality, silver
from stockflow.plans import pipeline
from tests.fixtures import hand_feeds


@pytest.fixture(scope="module")
def feeds(spark):
    return hand_feeds(spark)


@pytest.fixture(scope="module")
def daily(feeds):
    return pipeline.daily_from_feeds(feeds).cache()


@pytest.fixture(scope="module")
def exposure(feeds):
    layer = pipeline.silver_tables(feeds)
    return causes.stockout_exposure(layer["orders"], layer["inventory"])


def test_daily_table_rows(daily):
    cols = [
        "region", "date", "order_count", "demand_qty", "on_time_orders", "late_orders",
        "undelivered_orders", "avg_lead_time", "avg_delay", "max_delay", "supply_gap",
    ]
    got = [tuple(r) for r in daily.orderBy("region", "date").select(*cols).collect()]
    d = dt.date.fromisoformat
    assert got == [
        ("EU", d("2023-03-30"), 3, 50, 1, 2, 0, 7.0, 2.0, 3, None),
        ("EU", d("2023-03-31"), 0, 0, 0, 0, 0, None, None, None, 160),
        ("EU", d("2023-04-01"), 2, 55, 0, 1, 1, 8.0, 3.0, 3, -45),
        ("EU", d("2023-04-03"), 0, 0, 0, 0, 0, None, None, None, 15),
        ("NA", d("2023-03-30"), 0, 0, 0, 0, 0, None, None, None, None),
        ("NA", d("2023-03-31"), 2, 70, 1, 1, 0, 4.0, -1.0, 1, 20),
        ("NA", d("2023-04-01"), 0, 0, 0, 0, 0, None, None, None, None),
    ]


def test_quality_profiles(feeds):
    keys = {r.table_name: r.groups for r in quality.duplicate_key_groups(feeds).collect()}
    assert keys == {"orders": 2, "production": 0, "inventory": 1}
    rules = {(r.table_name, r.rule): r.rows for r in quality.rule_violations(feeds["inventory"], feeds["production"]).collect()}
    assert rules == {
        ("inventory", "non_positive_stock"): 2,
        ("inventory", "overflow"): 3,
        ("production", "over_capacity"): 1,
    }
    classes = {r.table_name: tuple(r)[1:] for r in quality.duplicate_classification_all(feeds).collect()}
    assert classes["orders"] == (2, 1, 1, 2)
    removed = {r.table_name: r.removed for r in quality.layer_reconciliation(feeds, pipeline.silver_tables(feeds)).collect()}
    assert removed == {"orders": 0, "production": 1, "inventory": 1}


def test_second_plant_dropped_and_zero_capacity(feeds):
    rows = silver.enrich_production(feeds["production"]).where("region = 'NA'").orderBy("date").collect()
    assert [(r.plant, r.utilization_rate) for r in rows] == [("P_NA", 0.6), ("P_NA", None)]


def test_delivery_figures(daily):
    s = delivery.otif_summary(daily).first()
    assert (s.orders, s.on_time, s.otif_pct, s.avg_delay, s.median_delay) == (7, 2, 28.57, 1.33, 2.0)
    assert s.p90_delay == pytest.approx(2.8)
    assert [tuple(r) for r in delivery.otif_by_quarter(daily).collect()] == [("Q1", 40.0), ("Q2", 0.0)]


def test_imbalance_and_correlation(daily):
    assert tuple(inventory.imbalance_kpis(daily).first()) == (2, 135)
    pair = inventory.imbalance_by_pair(inventory.imbalance_events(daily)).first()
    assert (pair.route, pair.days, pair.avg_idle_stock) == ("NA -> EU", 2, 136.0)
    corr = inventory.stock_correlation(daily).first()
    assert (corr.region_a, corr.region_b, corr.corr) == ("NA", "EU", -0.88)


def test_exposure_and_scenarios(daily, exposure):
    flags = sorted((r.order_id, r.had_stockout) for r in exposure.collect())
    assert flags == [
        (1, True), (2, True), (2, True), (3, False), (4, False), (6, True), (7, False), (7, False)
    ]
    impact = {r.had_stockout: (r.orders, r.share_pct, r.otif_pct) for r in causes.exposure_impact(exposure).collect()}
    assert impact == {True: (4, 50.0, 25.0), False: (4, 50.0, 75.0)}
    assert tuple(causes.stockout_free_otif(daily, exposure).first()) == (28.6, 57.1, 28.5)
    assert [r.otif_pct for r in causes.sla_scenarios(daily).collect()] == [42.9, 42.9, 71.4, 85.7, 85.7]
