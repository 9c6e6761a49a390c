"""Every job against DuckDB SQL that states the same result over the raw tables.

The SQL constants live beside each operator; they are written independently of
the Spark plans (for example the stockout exposure as a plain range join and
the imbalance figures from the explicit pair list).
"""

from __future__ import annotations

import datetime as dt
import math
import re

import duckdb
import pytest

from stockflow import jobs
from stockflow.operators import (
    causes,
    delivery,
    distributions,
    episodes,
    fulfilment,
    gold,
    inventory,
    outlook,
    policies,
    production,
    quality,
    silver,
    transfers,
)
from stockflow.plans import slices

RAW_TABLES = ("order_book", "plant_output", "stock_positions", "landing_lines", "delivery_receipts")

REFERENCE_SQL = {
    "silver_orders": silver.SILVER_ORDERS_SQL,
    "silver_production": silver.SILVER_PRODUCTION_SQL,
    "silver_inventory": silver.SILVER_INVENTORY_SQL,
    "distinct_orders": silver.DISTINCT_ORDERS_SQL,
    "daily_orders": gold.DAILY_ORDERS_SQL,
    "gold_daily_table": gold.GOLD_DAILY_TABLE_SQL,
    "filter_slice": gold.FILTER_SLICE_SQL,
    "filter_domain": gold.FILTER_DOMAIN_SQL,
    "period_labels": gold.PERIOD_LABELS_SQL,
    "bronze_load_and_profile": quality.BRONZE_LOAD_AND_PROFILE_SQL,
    "silver_refine": quality.SILVER_REFINE_SQL,
    "full_refresh_run": quality.FULL_REFRESH_RUN_SQL,
    "row_counts": quality.ROW_COUNTS_SQL,
    "null_counts": quality.NULL_COUNTS_SQL,
    "duplicate_key_groups": quality.DUPLICATE_KEY_GROUPS_SQL,
    "rule_violations": quality.RULE_VIOLATIONS_SQL,
    "grid_completeness": quality.GRID_COMPLETENESS_SQL,
    "value_counts": quality.VALUE_COUNTS_SQL,
    "stockout_anomalies": quality.STOCKOUT_ANOMALIES_SQL,
    "overflow_anomalies": quality.OVERFLOW_ANOMALIES_SQL,
    "overcapacity_anomalies": quality.OVERCAPACITY_ANOMALIES_SQL,
    "duplicate_rows": quality.DUPLICATE_ROWS_SQL,
    "duplicate_classification": quality.DUPLICATE_CLASSIFICATION_SQL,
    "conflicting_duplicates": quality.CONFLICTING_DUPLICATES_SQL,
    "obt_quality": inventory.OBT_QUALITY_SQL,
    "inventory_summary": inventory.INVENTORY_SUMMARY_SQL,
    "stockout_frequency": inventory.STOCKOUT_FREQUENCY_SQL,
    "overflow_frequency": inventory.OVERFLOW_FREQUENCY_SQL,
    "region_stock_profile": inventory.REGION_STOCK_PROFILE_SQL,
    "flag_rate_by_region_period": inventory.FLAG_RATE_BY_REGION_PERIOD_SQL,
    "overflow_rate_by_region_period": inventory.OVERFLOW_RATE_BY_REGION_PERIOD_SQL,
    "stockout_by_product_period": inventory.STOCKOUT_BY_PRODUCT_PERIOD_SQL,
    "stockout_days_by_region": inventory.STOCKOUT_DAYS_BY_REGION_SQL,
    "imbalance_events": inventory.IMBALANCE_EVENTS_SQL,
    "imbalance_kpis": inventory.IMBALANCE_KPIS_SQL,
    "imbalance_by_donor": inventory.IMBALANCE_BY_DONOR_SQL,
    "imbalance_by_pair": inventory.IMBALANCE_BY_PAIR_SQL,
    "stock_correlation": inventory.STOCK_CORRELATION_SQL,
    "negative_gap_days": inventory.NEGATIVE_GAP_DAYS_SQL,
    "sliced_imbalance_kpis": inventory.SLICED_IMBALANCE_KPIS_SQL,
    "delivery_summary": delivery.DELIVERY_SUMMARY_SQL,
    "otif_summary": delivery.OTIF_SUMMARY_SQL,
    "otif_by_region": delivery.OTIF_BY_REGION_SQL,
    "otif_by_product": delivery.OTIF_BY_PRODUCT_SQL,
    "otif_by_month": delivery.OTIF_BY_MONTH_SQL,
    "otif_by_quarter": delivery.OTIF_BY_QUARTER_SQL,
    "otif_period_ranking": delivery.OTIF_PERIOD_RANKING_SQL,
    "otif_vs_overall": delivery.OTIF_VS_OVERALL_SQL,
    "otif_vs_overall_quarter": delivery.OTIF_VS_OVERALL_QUARTER_SQL,
    "otif_period_ranking_month": delivery.OTIF_PERIOD_RANKING_MONTH_SQL,
    "otif_matrix": delivery.OTIF_MATRIX_SQL,
    "delivery_kpis": delivery.DELIVERY_KPIS_SQL,
    "sla_check": delivery.SLA_CHECK_SQL,
    "undelivered_by_segment": delivery.UNDELIVERED_BY_SEGMENT_SQL,
    "plant_utilization": production.PLANT_UTILIZATION_SQL,
    "plant_region_utilization": production.PLANT_REGION_UTILIZATION_SQL,
    "utilization_matrix": production.UTILIZATION_MATRIX_SQL,
    "stockout_exposure": causes.STOCKOUT_EXPOSURE_SQL,
    "exposure_impact": causes.EXPOSURE_IMPACT_SQL,
    "otif_by_same_day_stockout": causes.OTIF_BY_SAME_DAY_STOCKOUT_SQL,
    "delay_kpis": causes.DELAY_KPIS_SQL,
    "stockout_delay_by_period": causes.STOCKOUT_DELAY_BY_PERIOD_SQL,
    "stockout_free_otif": causes.STOCKOUT_FREE_OTIF_SQL,
    "sliced_stockout_free_otif": causes.SLICED_STOCKOUT_FREE_OTIF_SQL,
    "sla_scenarios": causes.SLA_SCENARIOS_SQL,
    "excess_production_histogram": distributions.EXCESS_PRODUCTION_HISTOGRAM_SQL,
    "lead_time_histogram": distributions.LEAD_TIME_HISTOGRAM_SQL,
    "delay_histogram": distributions.DELAY_HISTOGRAM_SQL,
    "warehouse_utilization_histogram": distributions.WAREHOUSE_UTILIZATION_HISTOGRAM_SQL,
    "order_fulfilment": fulfilment.ORDER_FULFILMENT_SQL,
    "otif_in_full": fulfilment.OTIF_IN_FULL_SQL,
    "order_backlog": fulfilment.ORDER_BACKLOG_SQL,
    "promise_review": policies.PROMISE_REVIEW_SQL,
    "transfer_plan": transfers.TRANSFER_PLAN_SQL,
    "stockout_episodes": episodes.STOCKOUT_EPISODES_SQL,
    "replenishment_policy": policies.REPLENISHMENT_POLICY_SQL,
    "chosen_slices_report": slices.CHOSEN_SLICES_REPORT_SQL,
    "late_order_causes": causes.LATE_ORDER_CAUSES_SQL,
    "demand_forecast": outlook.DEMAND_FORECAST_SQL,
    "stockout_warning": outlook.STOCKOUT_WARNING_SQL,
}


def _normal(value):
    if isinstance(value, float):
        return "nan" if math.isnan(value) else round(value, 9)
    if isinstance(value, dt.datetime):
        return value.date()
    return value


def _sort_key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


@pytest.fixture(scope="module")
def duck(sample_dir):
    con = duckdb.connect()
    for table in RAW_TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM '{sample_dir}/{table}.parquet'")
    yield con
    con.close()


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_job_matches_reference_sql(spark, duck, sample_dir, name):
    result = getattr(jobs, name)(spark, sample_dir)
    got = [tuple(_normal(v) for v in row) for row in result.collect()]
    expected_cursor = duck.execute(REFERENCE_SQL[name])
    expected = [tuple(_normal(v) for v in row) for row in expected_cursor.fetchall()]
    assert result.columns == [d[0] for d in expected_cursor.description]
    assert sorted(got, key=_sort_key) == sorted(expected, key=_sort_key)
    # A final ORDER BY (not one inside a window) fixes the row order too.
    if re.search(r"ORDER BY [^)]*$", REFERENCE_SQL[name].strip()):
        assert got == expected


# Jobs re-checked on the small copy of the tables with NULLs, repeated rows and
# repeated keys, when that folder is present beside the samples.
ODD_CASES = [
    "silver_production", "silver_inventory", "daily_orders", "gold_daily_table",
    "null_counts", "duplicate_key_groups", "duplicate_classification", "conflicting_duplicates",
    "value_counts", "stockout_exposure", "stockout_free_otif", "imbalance_kpis",
    "imbalance_by_donor", "stock_correlation", "plant_utilization", "otif_matrix",
    "delivery_kpis", "lead_time_histogram",
    "order_fulfilment", "otif_in_full", "order_backlog", "promise_review", "transfer_plan",
    "stockout_episodes", "replenishment_policy", "chosen_slices_report",
    "late_order_causes", "demand_forecast", "stockout_warning",
]


@pytest.fixture(scope="module")
def odd_dir(data_root):
    folder = data_root / "odd"
    if not folder.exists():
        pytest.skip("no odd sample beside the scale factors")
    return str(folder)


@pytest.fixture(scope="module")
def odd_duck(odd_dir):
    con = duckdb.connect()
    for table in RAW_TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM '{odd_dir}/{table}.parquet'")
    yield con
    con.close()


@pytest.mark.parametrize("name", ODD_CASES)
def test_job_matches_reference_sql_on_odd_rows(spark, odd_duck, odd_dir, name):
    result = getattr(jobs, name)(spark, odd_dir)
    got = [tuple(_normal(v) for v in row) for row in result.collect()]
    expected = [tuple(_normal(v) for v in row) for row in odd_duck.execute(REFERENCE_SQL[name]).fetchall()]
    assert sorted(got, key=_sort_key) == sorted(expected, key=_sort_key)
