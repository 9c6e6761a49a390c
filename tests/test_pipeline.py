"""The full-refresh pipeline: written layers, report round trip, reruns."""

from __future__ import annotations

import pytest

from stockflow.operators import quality
from stockflow.plans import pipeline
from stockflow.sources import tables
from stockflow.sources.lake import Lake


@pytest.fixture(scope="module")
def feeds(spark, sample_dir):
    return tables.read_feeds(spark, sample_dir)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_run_writes_every_layer_and_reruns_overwrite(spark, feeds, tmp_path):
    root = str(tmp_path / "lake")
    first = pipeline.run_pipeline(spark, feeds, root).first()
    lake = Lake(spark, root)
    counts = {
        (layer, name): lake.read(layer, name).count()
        for layer, name in [
            ("bronze", "orders"), ("bronze", "production"), ("bronze", "inventory"),
            ("silver", "orders"), ("silver", "production"), ("silver", "inventory"),
            ("gold", "daily_table"),
        ]
    }
    assert counts[("bronze", "orders")] == first.orders_rows == counts[("silver", "orders")]
    assert counts[("bronze", "inventory")] - counts[("silver", "inventory")] == first.inventory_duplicates_removed
    assert counts[("gold", "daily_table")] == counts[("silver", "inventory")]
    gold_before = _rows(lake.read("gold", "daily_table"))

    second = pipeline.run_pipeline(spark, feeds, root).first()
    assert second == first
    for (layer, name), n in counts.items():
        assert lake.read(layer, name).count() == n
    assert _rows(lake.read("gold", "daily_table")) == gold_before


def test_restart_after_partial_run_leaves_clean_tables(spark, feeds, tmp_path):
    root = str(tmp_path / "lake")
    lake = Lake(spark, root)
    # A run stopped after bronze, with a silver table left from other data.
    pipeline.write_bronze(lake, feeds)
    lake.write(feeds["orders"].limit(5), "silver", "orders")
    pipeline.run_pipeline(spark, feeds, root)
    assert lake.read("silver", "orders").count() == feeds["orders"].count()


def test_gold_is_written_sorted(spark, feeds, tmp_path):
    lake = Lake(spark, str(tmp_path / "lake"))
    stored = pipeline.write_gold(lake, pipeline.silver_tables(feeds))
    keys = [(r.region, r.product, r.date) for r in stored.select("region", "product", "date").collect()]
    assert keys == sorted(keys)


def test_quality_report_json_round_trip(spark, feeds, tmp_path):
    lake = Lake(spark, str(tmp_path / "lake"))
    report = quality.quality_report(feeds)
    assert _rows(lake.write_quality_report(report)) == _rows(report)
    metrics = {(r.table_name, r.metric) for r in report.collect()}
    assert ("inventory", "negative_stock_records") in metrics
    assert ("production", "over_capacity_records") in metrics
