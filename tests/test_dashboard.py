"""Dashboard slices and reports: empty and one-region slices, wide matrices."""

from __future__ import annotations

import pytest

from stockflow import jobs
from stockflow.operators import causes, delivery, inventory
from stockflow.operators.matrix import to_wide
from stockflow.plans import dashboard, pipeline, slices
from stockflow.sources import tables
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


def test_empty_slice_gives_null_what_if_and_zero_imbalance(daily, exposure):
    what_if = causes.sliced_stockout_free_otif(daily, exposure, ["XX"], None, None, None).collect()
    assert [tuple(r) for r in what_if] == [(None, None, None)]
    empty = dashboard.Request(regions=["XX"]).slice(daily)
    assert tuple(inventory.imbalance_kpis(empty).first()) == (0, 0)


def test_both_regions_must_be_in_the_slice(daily):
    one_region = dashboard.Request(regions=["NA"], products=None, start=None, end=None).slice(daily)
    assert inventory.imbalance_events(one_region).count() == 0
    both = dashboard.Request(regions=["NA", "EU"], products=["A"], start=None, end=None).slice(daily)
    assert inventory.imbalance_events(both).count() == 2


def test_slice_keeps_the_gap_of_the_whole_table(daily):
    later = dashboard.Request(regions=None, products=None, start="2023-03-31", end=None).slice(daily)
    first_eu = later.where("region = 'EU'").orderBy("date").first()
    # The previous stock day lies outside the slice, yet the gap uses it.
    assert first_eu.supply_gap == 160


def test_wide_matrix(daily):
    wide = to_wide(delivery.otif_matrix(daily), "product", "region", "otif_pct", ["EU", "NA"])
    assert [tuple(r) for r in wide.collect()] == [("A", 20.0, 50.0)]


def test_stored_answers_equal_each_request_on_its_own(spark, sample_dir):
    requests = {
        **slices.DEFAULT_SLICES,
        "nothing": dashboard.Request(["XX"], None, None, None),
        "spring": dashboard.Request(["NA", "EU"], ["A"], "2024-03-01", "2024-05-31"),
    }
    jobs.refresh_dashboard(spark, sample_dir)
    report = jobs.dashboard_answers(spark, sample_dir, requests)
    got = {r.request: tuple(r)[1:] for r in report.collect()}
    plan = report._jdf.queryExecution().toString()
    assert "order_book" not in plan and "stock_positions" not in plan
    feeds = tables.read_feeds(spark, sample_dir)
    layer = pipeline.silver_tables(feeds)
    daily, exposure = pipeline.daily_from_silver(layer).cache(), causes.stockout_exposure(layer["orders"], layer["inventory"])
    for name, request in requests.items():
        cut = request.slice(daily)
        orders = cut.groupBy().sum("order_count").first()[0] or 0
        parts = [causes.delay_kpis(cut), inventory.imbalance_kpis(cut), causes.stockout_free_otif(cut, exposure)]
        assert got[name] == (orders, *[value for part in parts for value in part.first()]), name
    daily.unpersist()


def test_dashboard_request_report(daily, exposure):
    request = dashboard.Request(regions=["NA", "EU"], products=["A"], start="2023-03-01", end="2023-04-30")
    report = dashboard.dashboard_request(daily, exposure, request)
    assert report.columns == ["tab", "section", "item", "metric", "value", "text"]
    tabs = {r.tab for r in report.select("tab").distinct().collect()}
    assert tabs == {"problem", "stock", "causes", "recommendations"}
    kpi = {
        r.metric: r.value
        for r in report.where("section = 'stockout_free_otif'").collect()
    }
    assert kpi == {"current_pct": 28.6, "potential_pct": 57.1, "gain_pp": 28.5}
