"""Physical plans: no row-at-a-time Python, pushdown to the scan, no pair blow-ups."""

from __future__ import annotations

import pytest

from stockflow import jobs
from stockflow.plans.dashboard import Request
from stockflow.session import lake_root
from stockflow.sources.lake import Lake


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


LAZY_JOBS = [
    "daily_orders", "filter_slice", "otif_by_region", "otif_matrix", "delivery_kpis",
    "imbalance_events", "imbalance_kpis", "imbalance_by_donor", "stockout_exposure",
    "stockout_free_otif", "sla_scenarios", "duplicate_classification", "conflicting_duplicates",
    "lead_time_histogram", "utilization_matrix", "stock_correlation",
]


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_no_row_at_a_time_python(spark, sample_dir, name):
    plan = _plan(getattr(jobs, name)(spark, sample_dir))
    assert "BatchEvalPython" not in plan
    if name != "stock_correlation":
        assert "FlatMapGroupsInPandas" not in plan and "ArrowEvalPython" not in plan


def test_slice_filters_reach_the_scan(spark, sample_dir):
    daily = jobs.gold_daily_table(spark, sample_dir)
    plan = _plan(Request().slice(daily).select("date", "region", "order_count"))
    assert "PushedFilters: [IsNotNull(region), IsNotNull(product)" in plan or "In(region" in plan
    assert "ReadSchema: struct<date:date,region:string,product:string,order_count:bigint>" in plan
    assert Lake(spark, lake_root(spark, sample_dir)).read("gold", "daily_table").count() > 0


def test_imbalance_kpis_never_join_pairs(spark, sample_dir):
    plan = _plan(jobs.imbalance_kpis(spark, sample_dir))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan


def test_exposure_uses_an_equi_join(spark, sample_dir):
    plan = _plan(jobs.stockout_exposure(spark, sample_dir))
    assert "CartesianProduct" not in plan
    # The only nested-loop joins attach one-row aggregates (the first stock date).
    assert plan.count("BroadcastNestedLoopJoin") <= 2


def test_unused_branches_are_not_scanned(spark, sample_dir):
    # Cached tables from other tests would stand in for the scans.
    spark.catalog.clearCache()
    plan = _plan(jobs.stockout_frequency(spark, sample_dir))
    assert "stock_positions.parquet" in plan
    assert "plant_output.parquet" not in plan
    assert "order_book.parquet" not in plan
