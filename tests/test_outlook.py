"""Forecasts and warnings: accuracy on days they haven't seen, and no look ahead."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from stockflow.operators import outlook, silver
from stockflow.sources import tables

ORIGIN = dt.date(2025, 11, 6)
WARNED_FROM = dt.date(2025, 7, 1)


def test_forecast_beats_repeating_the_last_week(spark, sample_dir):
    orders = silver.enrich_orders(tables.read_orders(spark, sample_dir))
    forecast = outlook.demand_forecast(orders, ORIGIN).where("actual_qty is not null")
    last = (
        orders.where(F.col("order_date").between(ORIGIN - dt.timedelta(7), ORIGIN - dt.timedelta(1)))
        .groupBy(F.col("region").alias("r"), F.col("product").alias("p"))
        .agg(F.sum("quantity").alias("last_qty"))
    )
    same = F.col("region").eqNullSafe(F.col("r")) & F.col("product").eqNullSafe(F.col("p"))
    ours, plain = (
        forecast.join(last, same, "left")
        .agg(
            F.sum(F.abs(F.col("forecast_qty") - F.col("actual_qty"))),
            F.sum(F.abs(F.coalesce("last_qty", F.lit(0)) - F.col("actual_qty"))),
        )
        .first()
    )
    assert ours <= 0.85 * plain


def test_later_orders_change_no_forecast(spark, sample_dir):
    orders = silver.enrich_orders(tables.read_orders(spark, sample_dir))
    columns = ["region", "product", "week_start", "forecast_qty"]
    whole = outlook.demand_forecast(orders, ORIGIN).select(columns)
    before = outlook.demand_forecast(orders.where(F.col("order_date") < ORIGIN), ORIGIN).select(columns)
    assert whole.count() > 0 and whole.exceptAll(before).isEmpty() and before.exceptAll(whole).isEmpty()


def test_risk_beats_the_overall_share(spark, sample_dir):
    stock = silver.enrich_inventory(tables.read_inventory(spark, sample_dir))
    past = outlook.stockout_warning(stock.where(F.col("date") < WARNED_FROM), dt.date(2000, 1, 1))
    share = past.agg(F.avg(F.col("followed").cast("int"))).first()[0]
    came = F.col("followed").cast("int")
    ours, plain = (
        outlook.stockout_warning(stock, WARNED_FROM)
        .where("followed is not null")
        .agg(F.avg((F.col("risk") - came) ** 2), F.avg((share - came) ** 2))
        .first()
    )
    assert ours <= 0.85 * plain


def test_later_stock_changes_no_risk(spark, sample_dir):
    stock = silver.enrich_inventory(tables.read_inventory(spark, sample_dir))
    until = dt.date(2025, 8, 15)
    columns = ["date", "region", "product", "risk", "helper_region"]
    whole = outlook.stockout_warning(stock).where(F.col("date") <= until).select(columns)
    before = outlook.stockout_warning(stock.where(F.col("date") <= until)).select(columns)
    assert whole.count() > 0 and whole.exceptAll(before).isEmpty() and before.exceptAll(whole).isEmpty()


def test_no_history_gives_an_even_risk(spark):
    # Made-up stock: one day, with no day before the origin to learn from.
    rows = [(dt.date(2025, 8, 1), "EU", "A", 5, 10), (dt.date(2025, 8, 1), "NA", "A", 20, 10)]
    stock = silver.enrich_inventory(spark.createDataFrame(rows, "date date, region string, product string, stock_level int, warehouse_capacity int"))
    found = {r.region: r for r in outlook.stockout_warning(stock).collect()}
    assert found["EU"].risk == 0.5 and found["EU"].followed is None and found["EU"].helper_region == "NA"
    assert found["NA"].helper_region is None
