"""How often, and how wide, rows move between tasks, on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from stockflow import schemas
from stockflow.operators import causes, silver
from stockflow.plans import pipeline, slices


def day(n: int) -> dt.date:
    return dt.date(2024, 3, 1) + dt.timedelta(days=n)


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def feeds(spark):
    rng = random.Random(8)
    cells = [(day(d), r, p) for d in range(20) for r in ("EU", "NA", "APAC") for p in "xyz"]
    orders = [
        (i // 2, rng.choice(["EU", "NA", None]), rng.choice("xyz"), day(n := rng.randint(0, 19)), day(n + 5), rng.choice([None, day(n + rng.randint(-1, 9))]), 3)
        for i in range(400)
    ]
    stock = [(*c, rng.choice([None, -1, 0, 5, 9, 12]), 10) for c in rng.sample(cells, 150) + cells[:40]]
    output = [(d, "P1", r, p, rng.randint(1, 9), 8) for d, r, p in rng.sample(cells, 120)]
    return {
        "orders": spark.createDataFrame(orders + orders[:50], schemas.ORDERS),
        "production": spark.createDataFrame(output, schemas.PRODUCTION),
        "inventory": spark.createDataFrame(stock, schemas.INVENTORY),
    }


def test_daily_rows_move_once_for_supply_gap_and_order(feeds):
    daily = pipeline.daily_from_feeds(feeds, in_order=True)
    assert plan_of(daily).count("rangepartitioning(region") == 1
    assert "Exchange hashpartitioning(region" not in plan_of(daily)
    rows = [tuple(r) for r in daily.collect()]
    assert [(r[1], r[2], r[0]) for r in rows] == sorted((r[1], r[2], r[0]) for r in rows)
    assert sorted(rows, key=str) == sorted(map(tuple, pipeline.daily_from_feeds(feeds).collect()), key=str)


def test_exposure_adds_up_before_it_moves_to_the_answers(feeds):
    layer = pipeline.silver_tables(feeds)
    exposure = causes.stockout_exposure(layer["orders"], layer["inventory"])
    plan = plan_of(slices.stored_answers(pipeline.daily_from_silver(layer), exposure))
    moved = [line for line in plan.splitlines() if "Exchange hashpartitioning(request" in line]
    assert moved and not any("order_date" in line for line in moved)


def test_rows_out_of_stock_are_enough_for_the_exposure(feeds):
    orders, stock = silver.enrich_orders(feeds["orders"]), feeds["inventory"]
    found, expected = (
        sorted(map(tuple, causes.stockout_exposure(orders, silver.enrich_inventory(rows)).collect()), key=str)
        for rows in (stock.where("stock_level <= 0"), stock)
    )
    assert found == expected and {r[-1] for r in found} == {True, False}


def test_distinct_orders_look_for_copies_after_the_rows_are_dealt_out(feeds):
    kept = silver.distinct_orders(feeds["orders"])
    assert plan_of(kept).rindex("HashAggregate") < plan_of(kept).index("Exchange")
    assert sorted(map(tuple, kept.collect()), key=str) == sorted({tuple(r) for r in feeds["orders"].collect()}, key=str)


def test_orders_are_not_sorted_to_find_their_stockouts(feeds):
    exposure = causes.stockout_exposure(silver.enrich_orders(feeds["orders"]), silver.enrich_inventory(feeds["inventory"]))
    assert "SortMergeJoin" not in plan_of(exposure)
