"""Laws the jobs must keep on any input, checked on the sample and on made-up rows."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from stockflow import schemas
from stockflow.operators import causes, distributions, inventory, silver
from stockflow.plans import pipeline
from stockflow.sources import tables


@pytest.fixture(scope="module")
def feeds(spark, sample_dir):
    return tables.read_feeds(spark, sample_dir)


@pytest.fixture(scope="module")
def layer(feeds):
    return {k: v.cache() for k, v in pipeline.silver_tables(feeds).items()}


@pytest.fixture(scope="module")
def daily(layer):
    return pipeline.daily_from_silver(layer).cache()


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_dedup_is_idempotent_and_partition_independent(feeds, layer):
    once = layer["inventory"]
    again = silver.enrich_inventory(once.select(*schemas.INVENTORY.fieldNames()))
    shuffled = silver.enrich_inventory(feeds["inventory"].repartition(7, "stock_level"))
    assert _rows(once) == _rows(again) == _rows(shuffled)
    keys = once.groupBy(*schemas.CELL).count().where("count > 1").count()
    assert keys == 0


def test_daily_rows_equal_silver_inventory_rows(layer, daily):
    assert daily.count() == layer["inventory"].count()


def test_order_outcomes_add_up(daily):
    totals = daily.agg(
        F.sum("order_count"), F.sum("on_time_orders"), F.sum("late_orders"), F.sum("undelivered_orders")
    ).first()
    orders, on_time, late, undelivered = totals
    # Orders without a promised date are neither on time nor late.
    assert on_time + late + undelivered <= orders


def test_exposure_has_one_row_per_delivered_row(layer):
    exposure = causes.stockout_exposure(layer["orders"], layer["inventory"])
    delivered = layer["orders"].where("actual_delivery_date IS NOT NULL").count()
    assert exposure.count() == delivered
    # Rows sharing an order id share the flag.
    mixed = exposure.groupBy("order_id").agg(F.countDistinct("had_stockout").alias("n")).where("n > 1")
    assert mixed.count() == 0


def test_sla_scenarios_never_fall(daily):
    rates = [r.otif_pct for r in causes.sla_scenarios(daily, (5, 6, 7, 8, 10, 15)).collect()]
    assert rates == sorted(rates)


@pytest.mark.parametrize(
    "histogram, source, count",
    [
        (distributions.lead_time_histogram, "orders", "lead_time_days IS NOT NULL"),
        (distributions.delay_histogram, "orders", "delay_days IS NOT NULL"),
        (
            distributions.warehouse_utilization_histogram,
            "inventory",
            "warehouse_utilization BETWEEN -0.5 AND 2.0",
        ),
    ],
)
def test_histogram_bins_cover_every_value(layer, histogram, source, count):
    bins = histogram(layer[source])
    assert bins.agg(F.sum("rows")).first()[0] == layer[source].where(count).count()


def test_histogram_of_one_value_has_one_bin(spark):
    df = spark.createDataFrame([(3,), (3,), (None,)], "x int")
    assert [tuple(r) for r in distributions.histogram(df, "x", 10, integral=True).collect()] == [
        (0, 3.0, 3.0, 2)
    ]
    empty = spark.createDataFrame([], "x int")
    assert distributions.histogram(empty, "x", 10, integral=True).count() == 0


def test_imbalance_figures_equal_the_event_list(daily):
    """The pair-free KPIs equal the same figures taken from the explicit events."""
    events = inventory.imbalance_events(daily)
    by_events = events.agg(
        F.countDistinct("date"), F.coalesce(F.floor(F.avg("idle_stock")).cast("long"), F.lit(0))
    ).first()
    assert tuple(inventory.imbalance_kpis(daily).first()) == tuple(by_events)
    donor = events.groupBy("product", "overflow_region").agg(
        F.countDistinct("date").alias("days"), F.round(F.avg("idle_stock"), 0).alias("avg_idle_stock")
    )
    assert _rows(inventory.imbalance_by_donor(daily)) == _rows(donor)
    assert events.where("overflow_region = stockout_region").count() == 0


def test_correlation_against_numpy(daily):
    got = {
        (r.product, r.region_a, r.region_b): r.corr for r in inventory.stock_correlation(daily).collect()
    }
    pdf = daily.select("product", "region", "date", "stock_level").toPandas()
    for (product, a, b), corr in got.items():
        sa = pdf[(pdf["product"] == product) & (pdf["region"] == a)].set_index("date")["stock_level"]
        sb = pdf[(pdf["product"] == product) & (pdf["region"] == b)].set_index("date")["stock_level"]
        both = sa.to_frame("a").join(sb.to_frame("b"), how="inner").dropna()
        if len(both) < 2 or both["a"].nunique() < 2 or both["b"].nunique() < 2:
            assert corr is None
        else:
            assert corr == pytest.approx(np.corrcoef(both["a"], both["b"])[0, 1], abs=0.0051)


def test_constant_series_has_no_correlation(spark):
    rows = [
        (dt.date(2024, 1, i), region, "A", stock)
        for i in range(1, 5)
        for region, stock in (("EU", 10), ("NA", i))
    ]
    daily = spark.createDataFrame(rows, "date date, region string, product string, stock_level int")
    assert [tuple(r) for r in inventory.stock_correlation(daily).collect()] == [("A", "NA", "EU", None)]


def test_grid_holds_every_pair(spark):
    from stockflow.operators.matrix import complete_grid

    rates = spark.createDataFrame(
        [("A", "EU", 1.0), ("A", "NA", 2.0), ("B", "NA", 3.0), ("C", "EU", None)],
        "product string, region string, rate double",
    )
    assert _rows(complete_grid(rates, "product", "region", "rate")) == [
        ("A", "EU", 1.0), ("A", "NA", 2.0), ("B", "EU", None), ("B", "NA", 3.0),
        ("C", "EU", None), ("C", "NA", None),
    ]


def test_duplicate_review_with_null_keys(spark):
    from stockflow.operators import quality

    # Made-up production rows: a NULL plant repeats, one copy disagrees.
    rows = [
        (dt.date(2024, 1, 1), None, "NA", "A", 5, 10),
        (dt.date(2024, 1, 1), None, "NA", "A", 6, 10),
        (dt.date(2024, 1, 1), "P_NA", "NA", "A", 5, 10),
        (dt.date(2024, 1, 2), "P_NA", "NA", "A", 5, 10),
        (dt.date(2024, 1, 2), "P_NA", "NA", "A", 5, None),
    ]
    df = spark.createDataFrame(rows, schemas.PRODUCTION)
    key = schemas.PRODUCTION_KEY
    assert quality.duplicate_rows(df, key).count() == 4
    conflicting = quality.conflicting_duplicates(df, key).collect()
    assert [(r.plant, r.produced_quantity) for r in conflicting] == [(None, 5), (None, 6)]
    summary = quality.duplicate_classification(df, key, "production").first()
    assert (summary.groups, summary.identical, summary.conflicting, summary.conflicting_rows) == (2, 1, 1, 2)


@pytest.mark.parametrize("offset", [0, 1 << 40])
def test_correlation_exact_paths_agree_with_numpy(offset):
    import pandas as pd

    from stockflow.operators.inventory import _product_correlations

    rng = np.random.default_rng(7)
    days = [dt.date(2024, 1, 1) + dt.timedelta(days=i) for i in range(60)]
    rows = []
    for region in ("EU", "NA", "APAC"):
        for day, v in zip(days, rng.integers(-500, 500, size=len(days))):
            rows.append(("A", region, day, int(v) + offset))
    rows.append(("A", "LATAM", days[0], 5))  # one date only: no correlation
    pdf = pd.DataFrame(rows, columns=["product", "region", "date", "stock_level"])
    got = {(r.region_a, r.region_b): r.corr for r in _product_correlations(pdf).itertuples()}
    assert len(got) == 6
    for (a, b), corr in got.items():
        if "LATAM" in (a, b):
            assert corr is None or pd.isna(corr)
            continue
        sa = pdf[pdf.region == a].set_index("date").stock_level.astype(float)
        sb = pdf[pdf.region == b].set_index("date").stock_level.astype(float)
        assert corr == pytest.approx(np.corrcoef(sa - offset, sb - offset)[0, 1], abs=1e-9)
