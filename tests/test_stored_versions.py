"""Stored tables survive later writes; exact sums, stockout intervals and stray line ends."""

from __future__ import annotations

import datetime as dt

import numpy as np

from stockflow.operators.causes import stockout_exposure, stockout_free_otif
from stockflow.operators.inventory import stock_correlation
from stockflow.sources.lake import Lake
from stockflow.sources.landing import _valid, split_fields
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType


def test_earlier_results_stay_readable(spark, tmp_path):
    lake = Lake(spark, str(tmp_path / "lake"))
    first = lake.write(spark.range(3), "silver", "t")
    second = lake.write(spark.range(5), "silver", "t")
    # A version without its end mark, as a stopped run leaves it.
    (tmp_path / "lake/silver/t/v99999999999999999999-x").mkdir()
    assert (first.count(), second.count(), lake.read("silver", "t").count()) == (3, 5, 5)


def test_storage_stays_level_over_many_refreshes(spark, tmp_path):
    lake = Lake(spark, str(tmp_path / "lake"))
    other_run = Lake(spark, lake.root).write(spark.range(2), "gold", "t")
    for size in range(10):
        latest = lake.write(spark.range(size), "gold", "t")
        lake.write_together({"a": spark.range(size), "b": spark.range(1)}, "gold", "set")
        lake.remove_replaced()
        assert latest.count() == lake.read("gold", "t").count() == size
    assert len(list((tmp_path / "lake/gold/t").glob("v*"))) == 2 and other_run.count() == 2
    assert len(list((tmp_path / "lake/gold/set").glob("v*"))) == 1


def test_tables_of_two_runs_are_never_mixed(spark, tmp_path):
    lake = Lake(spark, str(tmp_path / "lake"))
    lake.write_together({"a": spark.range(3), "b": spark.range(3)}, "gold", "set")
    # A run that stops after its first table leaves no end mark.
    spark.range(9).write.parquet(str(tmp_path / "lake/gold/set/v99999999999999999999-x/a"))
    assert [df.count() for df in lake.read_together(["a", "b"], "gold", "set").values()] == [3, 3]


def test_correlation_is_exact_for_large_stocks(spark):
    rng = np.random.default_rng(1)
    stocks = {r: (2**30 + rng.integers(-50, 50, 40)).tolist() for r in ("NA", "EU")}
    days = [dt.date(2024, 1, 1) + dt.timedelta(n) for n in range(40)]
    rows = [("A", r, d, int(v)) for r, s in stocks.items() for d, v in zip(days, s)]
    got = stock_correlation(spark.createDataFrame(rows, "product string, region string, date date, stock_level int"))
    assert got.first()["corr"] == round(float(np.corrcoef(*(np.array(s) - 2**30 for s in stocks.values()))[0, 1]), 2)


def test_exposure_with_an_early_stockout_and_a_missing_order_date(spark):
    day = lambda n: dt.date(2024, 1, n)
    orders = [(1, "EU", "A", day(3), day(6), True), (2, "EU", "A", None, day(6), False), (3, "EU", "A", day(6), day(9), True)]
    stock = [("EU", "A", dt.date(1900, 1, 1), True), ("EU", "A", day(5), True), ("EU", "A", day(8), False)]
    got = stockout_exposure(
        spark.createDataFrame(orders, "order_id long, region string, product string, order_date date, actual_delivery_date date, on_time boolean"),
        spark.createDataFrame(stock, "region string, product string, date date, stockout_flag boolean"),
    )
    assert {r.order_id: r.had_stockout for r in got.collect()} == {1: True, 2: False, 3: False}


def test_what_if_takes_region_and_product_separately(spark):
    # EU-B has no stock row, but EU and B both occur: its order counts.
    day = dt.date(2024, 1, 1)
    daily = spark.createDataFrame(
        [("EU", "A", day, 2, 0), ("NA", "B", day, 2, 0)],
        "region string, product string, date date, order_count long, on_time_orders long",
    )
    exposure = spark.createDataFrame(
        [(1, "EU", "A", day, False, True), (2, "EU", "B", day, True, False)],
        "order_id long, region string, product string, order_date date, on_time boolean, had_stockout boolean",
    )
    # One exposed late order of four would have been on time: 100 * (0 + 1 * (1 - 0)) / 4.
    assert stockout_free_otif(daily, exposure).first()["potential_pct"] == 25.0


def test_stray_carriage_returns_belong_to_the_value(spark):
    row = spark.createDataFrame([('5\r,"N\rA"', "5\r")], "line string, number string")
    fields, valid = row.select(split_fields(F.col("line")), _valid(F.col("number"), IntegerType())).first()
    assert fields == ["5\r", "N\rA"] and valid is False
