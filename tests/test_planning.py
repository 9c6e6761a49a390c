"""Transfers, episodes, fulfilment and policies on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

from stockflow import schemas
from stockflow.operators import episodes, fulfilment, policies, silver, transfers
from stockflow.plans import slices
from stockflow.plans.dashboard import Request

DAY = dt.date(2024, 3, 30)


def after(days: int) -> dt.date:
    return DAY + dt.timedelta(days=days)


def test_transfers_equal_a_match_unit_by_unit(spark):
    rng = random.Random(4)
    rows = []
    for day in range(40):
        for region in "ABCDEFG"[: rng.randint(1, 7)]:
            stock = rng.choice([None, 0, 0, -3, rng.randint(-6, 30), rng.randint(10, 14)])
            rows.append((after(day), region, "x", stock, rng.choice([None, 0, -2, 5, 10, 12])))
    plan = transfers.transfer_plan(silver.enrich_inventory(spark.createDataFrame(rows, schemas.INVENTORY))).collect()
    expected = Counter()
    days = defaultdict(lambda: ([], []))
    for date, region, _, stock, room in rows:
        if stock is not None and stock <= 0:
            days[date][1].append((stock - 1, region))
        elif stock is not None and room is not None and stock > max(room, 0):
            days[date][0].append((max(room, 0) - stock, region))
    for date, (offers, needs) in days.items():
        offered = [region for less, region in sorted(offers) for _ in range(-less)]
        needed = [region for less, region in sorted(needs) for _ in range(-less)]
        expected.update((date, giver, taker) for giver, taker in zip(offered, needed))
    assert {(r.date, r.from_region, r.to_region): r.units for r in plan} == dict(expected)
    assert len(plan) == len(expected) > 20


def test_episode_goes_on_over_a_missing_day_and_ends_at_an_unknown_one(spark):
    flags = {0: True, 1: True, 4: True, 5: None, 6: True, 7: False, 9: True}
    daily = [(after(d), "EU", "x", -d, flag, False, 2, 1) for d, flag in flags.items()]
    daily += [(after(d), "NA", "x", 9, False, d in (1, 6), 0, 0) for d in range(8)]
    daily += [(after(1), None, "x", 9, False, True, 0, 0)]
    columns = "date date, region string, product string, stock_level int, stockout_flag boolean, overflow_flag boolean, order_count long, late_orders long"
    found = episodes.stockout_episodes(spark.createDataFrame(daily, columns)).orderBy("start_date").collect()
    assert [tuple(r) for r in found] == [
        ("EU", "x", after(0), after(4), 3, -4, 6, 3, 1, False),
        ("EU", "x", after(6), after(6), 1, -6, 2, 1, 1, False),
        ("EU", "x", after(9), after(9), 1, -9, 2, 1, 0, True),
    ]


ORDERS = [
    # order_id, region, product, ordered, promised, delivered, quantity
    (1, "EU", "x", after(0), after(5), after(4), 10),
    (1, "EU", "x", after(0), after(5), after(4), 12),
    (2, "EU", "x", after(0), after(5), None, 5),
    (3, "EU", "x", after(1), None, after(3), None),
    (4, None, "x", after(1), after(2), None, 7),
]
RECEIPTS = [
    (1, 1, after(3), 8), (2, 1, after(4), 4), (3, 1, after(9), -2), (4, 2, after(6), 5),
    (5, None, after(1), 99), (6, 77, after(1), 99), (7, 3, None, None),
]


def test_returns_unknown_orders_and_unrecorded_deliveries(spark):
    orders = silver.enrich_orders(spark.createDataFrame(ORDERS, schemas.ORDERS))
    receipts = spark.createDataFrame(RECEIPTS, schemas.RECEIPTS)
    got = fulfilment.order_fulfilment(orders, receipts).select(
        "order_id", "quantity", "received_qty", "last_receipt_date", "in_full", "otif", "status"
    )
    assert sorted(map(tuple, got.collect()), key=str) == [
        (1, 10, 10, after(9), True, True, "delivered"),
        (1, 12, 10, after(9), False, False, "delivered"),
        (2, 5, 5, after(6), True, False, "unrecorded"),
        (3, None, 0, None, None, False, "delivered"),
        (4, 7, 0, None, False, False, "open"),
    ]
    rates = [tuple(r)[2:] for r in fulfilment.otif_in_full(fulfilment.order_fulfilment(orders, receipts)).collect()]
    assert rates == [(1, 0, 0, 0, 0.0, 0.0, 20.0), (4, 2, 2, 1, 50.0, 25.0, 20.0)]


def test_backlog_changes_by_what_opens_and_closes(spark):
    orders = silver.enrich_orders(spark.createDataFrame([*ORDERS, (9, "NA", "y", after(8), None, None, 1)], schemas.ORDERS))
    backlog = fulfilment.order_backlog(orders, spark.createDataFrame(RECEIPTS, schemas.RECEIPTS)).collect()
    europe = {(r.date - DAY).days: (r.open_orders, r.overdue_orders, r.open_units) for r in backlog if r.region == "EU"}
    assert europe == {0: (3, 0, 27), 1: (4, 0, 27), 2: (4, 0, 27), 3: (3, 0, 27), 4: (1, 0, 5), 5: (1, 0, 5)}
    unknown = {(r.date - DAY).days: r.overdue_orders for r in backlog if r.region is None}
    assert unknown == {1: 0, 2: 0, **{d: 1 for d in range(3, 9)}}


def test_quantiles_never_fall_as_the_share_grows(spark):
    rng = random.Random(5)
    rows = [(i, "EU", rng.choice("xyz"), DAY, after(5), after(int(rng.gammavariate(2, 3))), 1) for i in range(600)]
    orders = silver.enrich_orders(spark.createDataFrame(rows, schemas.ORDERS))
    times = defaultdict(list)
    for row in rows:
        times[row[2]].append((row[5] - DAY).days)
    before = {}
    for percent in (50, 80, 90, 95, 100):
        found = {r["product"]: r.promise_days for r in policies.promise_review(orders, percent / 100).collect()}
        for product, days in times.items():
            assert found[product] == sorted(days)[-(-len(days) * percent // 100) - 1]
            assert found[product] >= before.get(product, 0)
        before = found


def test_more_requests_need_no_more_scans(spark, tmp_path):
    columns = "date date, region string, product string, order_count long, on_time_orders long, stockout_flag boolean, overflow_flag boolean"
    rows = [(after(d), r, "x", 2, 1, r == "EU", r == "NA" and d == 3) for d in range(9) for r in ("NA", "EU")]
    spark.createDataFrame(rows, columns).write.parquet(str(tmp_path / "daily"))
    daily = spark.read.parquet(str(tmp_path / "daily"))
    requests = {f"from {d}": Request(None, None, str(after(d)), None) for d in range(30)}
    report = slices.chosen_slices_report(daily, requests)
    assert report._jdf.queryExecution().executedPlan().toString().count("FileScan") == 1
    got = {(r.request, r.period): (r.orders, r.stockout_pct, r.imbalance_days) for r in report.collect()}
    assert got["from 0", "Q1"] == (8, 50.0, 0) and got["from 0", "Q2"] == (28, 50.0, 1)
    assert ("from 9", "Q2") not in got and len(got) == 11
