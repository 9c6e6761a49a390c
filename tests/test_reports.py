"""Composite reports carry exactly the figures of the operators they combine."""

from __future__ import annotations

import pytest

from stockflow.operators import causes, delivery, inventory, quality
from stockflow.plans import dashboard, pipeline, reviews
from stockflow.plans.report import to_report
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
    return causes.stockout_exposure(layer["orders"], layer["inventory"]).cache()


def _entries(report, section):
    return sorted(
        (r.item, r.metric, r.value, r.text) for r in report.where(f"section = '{section}'").collect()
    )


def _same(report, section, part, keys=()):
    assert _entries(report, section) == _entries(to_report(part, section, keys), section)


def test_report_rows_keep_numbers_and_text(spark):
    df = spark.createDataFrame([("EU", 3, 1.5, True)], "region string, n long, x double, flag boolean")
    rows = [tuple(r) for r in to_report(df, "s", ["region"]).collect()]
    assert rows == [
        ("s", "region=EU", "n", 3.0, None),
        ("s", "region=EU", "x", 1.5, None),
        ("s", "region=EU", "flag", None, "true"),
    ]


def test_stockout_impact_study(daily, exposure):
    report = reviews.stockout_impact_study(daily, exposure)
    assert _entries(report, "exposure") == [
        ("", "delivered_rows", 8.0, None),
        ("", "exposed_order_ids", 3.0, None),
        ("", "exposed_rows", 4.0, None),
    ]
    _same(report, "exposure_impact", causes.exposure_impact(exposure), ["had_stockout"])
    _same(report, "stockout_free_otif", causes.stockout_free_otif(daily, exposure))


def test_bronze_anomaly_review(feeds):
    report = reviews.bronze_anomaly_review(feeds)
    _same(report, "grid_completeness", quality.grid_completeness(feeds["inventory"]))
    _same(report, "stockout_anomalies", quality.stockout_anomalies(feeds["inventory"]), ["region", "product"])
    _same(report, "duplicate_classification", quality.duplicate_classification_all(feeds), ["table_name"])
    repeated = _entries(report, "repeated_order_ids")
    assert repeated == [("order_id=2", "rows", 2.0, None), ("order_id=7", "rows", 2.0, None)]


def test_tabs_match_their_operators(daily, exposure):
    request = dashboard.Request(regions=None, products=None, start=None, end=None)
    sliced = request.slice(daily)
    problem = dashboard.problem_tab(sliced)
    _same(problem, "delivery_kpis", delivery.delivery_kpis(sliced))
    _same(problem, "otif_matrix", delivery.otif_matrix(sliced), ["product", "region"])
    stock = dashboard.stock_tab(sliced)
    _same(stock, "imbalance_kpis", inventory.imbalance_kpis(sliced))
    _same(stock, "stock_correlation", inventory.stock_correlation(sliced), ["product", "region_a", "region_b"])
    tab = dashboard.causes_tab(sliced, exposure)
    _same(tab, "delay_kpis", causes.delay_kpis(sliced))
    _same(tab, "stockout_free_otif", causes.stockout_free_otif(sliced, exposure))
