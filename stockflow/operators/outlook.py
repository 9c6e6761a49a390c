"""Looking ahead: weekly demand forecasts and warnings of stockouts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockflow.operators.silver import SILVER_INVENTORY_SQL

EPOCH = "1970-01-01"
YEAR = 52
# Stock is told apart in steps of a twentieth of the warehouse's capacity.
STEPS = 20
# The share of all days counts as much as so many days at a stock level.
PRIOR_DAYS = 5


def demand_forecast(
    silver_orders: DataFrame, origin: dt.date = dt.date(2025, 11, 6), weeks: int = 8, history: int = 8
) -> DataFrame:
    """Expected and actual demand of each region and product in each of the ``weeks`` from ``origin`` on.

    The forecast is a pair's mean weekly demand over the last ``history`` weeks, times
    the season: how total demand went on from the same weeks of the year before.
    Without such weeks the mean stands alone. Only orders before ``origin`` count
    towards it. ``actual_qty`` is NULL for a week that isn't over.
    """
    week = F.floor(F.datediff("order_date", F.lit(origin)) / 7)
    placed = silver_orders.select("region", "product", "order_date", week.alias("week"), F.col("quantity").cast("long").alias("quantity"))

    def demand(first: int | Column, last: int | Column) -> Column:
        return F.coalesce(F.sum(F.when(F.col("week").between(first, last), F.col("quantity"))), F.lit(0))

    season = [F.try_divide(demand(w - YEAR, w - YEAR) * history, demand(-history - YEAR, -1 - YEAR)) for w in range(weeks)]
    total = placed.agg(F.max("order_date").alias("latest"))
    seasons = placed.where("week < 0").agg(F.array(*season).alias("season"))
    pairs = (
        placed.groupBy("region", "product")
        .agg(
            F.min("order_date").alias("first"),
            demand(-history, -1).alias("recent"),
            F.array(*[demand(w, w) for w in range(weeks)]).alias("actual"),
        )
        .where(F.col("first") < F.lit(origin))
    )
    by_week = pairs.select("region", "product", "recent", F.posexplode("actual").alias("week", "actual"))
    start = F.date_add(F.lit(origin), F.col("week") * 7)
    factor = F.coalesce(F.get("season", F.col("week")), F.lit(1.0))
    return by_week.crossJoin(F.broadcast(total)).crossJoin(F.broadcast(seasons)).select(
        "region",
        "product",
        start.alias("week_start"),
        F.greatest(F.col("recent") / history * factor, F.lit(0.0)).alias("forecast_qty"),
        F.when(F.date_add(start, 6) <= F.col("latest"), F.col("actual")).alias("actual_qty"),
    )


def helper_regions(silver_inventory: DataFrame) -> DataFrame:
    """(date, product, helpers): the two regions whose stock exceeds capacity most, largest excess first.

    Two are enough to find the best one other than any given region.
    """
    excess = F.col("stock_level").cast("long") - F.col("warehouse_capacity")
    ranked = F.array_sort(F.collect_list(F.struct((-excess).alias("less"), "region")))
    return (
        silver_inventory.where(F.col("overflow_flag") & F.col("region").isNotNull())
        .groupBy("date", "product")
        .agg(F.slice(ranked, 1, 2)["region"].alias("helpers"))
    )


def stockout_warning(silver_inventory: DataFrame, origin: dt.date = dt.date(2025, 7, 1), horizon: int = 7) -> DataFrame:
    """Each stocked day's risk of a stockout within ``horizon`` days, from ``origin`` on.

    The risk is how often a stockout followed in time on days before ``origin`` with
    about the same stock for the warehouse's capacity; only days whose outcome was known by
    then count. ``followed`` tells what happened, NULL if that isn't known yet.
    ``helper_region`` is the other region with most stock above capacity that day.
    """
    ahead = Window.partitionBy("region", "product").orderBy(F.datediff("date", F.lit(EPOCH).cast("date")))
    out = F.coalesce("stockout_flag", F.lit(False))
    step = F.least(F.floor(F.try_divide("stock_level", "warehouse_capacity") * STEPS), F.lit(STEPS))
    stocked = silver_inventory.select(
        "date",
        "region",
        "product",
        "stock_level",
        F.coalesce(F.max(out).over(ahead.rangeBetween(1, horizon)), F.lit(False)).alias("followed"),
        F.when(F.col("warehouse_capacity") > 0, step).otherwise(-1).alias("step"),
    ).where("stock_level > 0")

    known = stocked.where(F.date_add("date", horizon) < F.lit(origin))
    steps = known.groupBy("step").agg(F.count_if("followed").alias("hits"), F.count("*").alias("days"))
    overall = steps.agg(((F.coalesce(F.sum("hits"), F.lit(0)) + 1) / (F.coalesce(F.sum("days"), F.lit(0)) + 2)).alias("share"))
    latest = silver_inventory.agg(F.max("date").alias("latest"))
    hits, days = F.coalesce("hits", F.lit(0)), F.coalesce("days", F.lit(0))
    other = F.filter("helpers", lambda r: ~r.eqNullSafe(F.col("region")))
    recent = silver_inventory.where(F.col("date") >= F.lit(origin))
    return (
        stocked.where(F.col("date") >= F.lit(origin))
        .join(F.broadcast(steps), "step", "left")
        .crossJoin(F.broadcast(overall))
        .crossJoin(F.broadcast(latest))
        .join(helper_regions(recent), ["date", "product"], "left")
        .select(
            "date",
            "region",
            "product",
            "stock_level",
            ((hits + F.col("share") * PRIOR_DAYS) / (days + PRIOR_DAYS)).alias("risk"),
            F.when(F.date_add("date", horizon) <= F.col("latest"), F.col("followed")).alias("followed"),
            F.get(other, F.lit(0)).alias("helper_region"),
        )
    )


# DuckDB SQL stating both results over the raw tables, one week or day at a time.
DEMAND_FORECAST_SQL = """
WITH o AS (SELECT region, product, order_date AS d, quantity AS q, DATE '2025-11-06' AS origin FROM order_book),
pairs AS (
    SELECT region, product, sum(q) FILTER (WHERE d >= origin - 56) / 8.0 AS level
    FROM o WHERE d < origin GROUP BY region, product),
weeks AS (SELECT CAST(DATE '2025-11-06' + 7 * k AS DATE) AS week_start FROM (SELECT unnest(range(8))::INT AS k)),
season AS (
    SELECT week_start,
           (SELECT coalesce(sum(q), 0) FROM o WHERE d BETWEEN week_start - 364 AND week_start - 358) * 8.0
           / nullif((SELECT sum(q) FROM o WHERE d BETWEEN origin - 420 AND origin - 365), 0) AS factor
    FROM weeks)
SELECT p.region, p.product, week_start, greatest(coalesce(level, 0) * coalesce(factor, 1), 0)::DOUBLE AS forecast_qty,
       CASE WHEN week_start + 6 <= (SELECT max(d) FROM o) THEN (
           SELECT coalesce(sum(q), 0) FROM o
           WHERE o.region IS NOT DISTINCT FROM p.region AND o.product IS NOT DISTINCT FROM p.product
             AND d BETWEEN week_start AND week_start + 6) END::BIGINT AS actual_qty
FROM pairs p CROSS JOIN season
"""

STOCKOUT_WARNING_SQL = f"""
WITH i AS (
    SELECT *, CASE WHEN warehouse_capacity > 0
                   THEN least(floor(stock_level::DOUBLE / warehouse_capacity * 20), 20) ELSE -1 END AS step
    FROM ({SILVER_INVENTORY_SQL})),
days AS (
    SELECT *, EXISTS (SELECT 1 FROM i o WHERE o.region = i.region AND o.product = i.product AND o.stockout_flag
                                          AND o.date BETWEEN i.date + 1 AND i.date + 7) AS hit
    FROM i WHERE stock_level > 0),
past AS (SELECT * FROM days WHERE date + 7 < DATE '2025-07-01'),
overall AS (SELECT (count(*) FILTER (WHERE hit) + 1) / (count(*) + 2) AS share FROM past)
SELECT date, region, product, stock_level,
       ((SELECT count(*) FROM past p WHERE p.step = d.step AND hit) + 5 * share)
       / ((SELECT count(*) FROM past p WHERE p.step = d.step) + 5) AS risk,
       CASE WHEN date + 7 <= (SELECT max(date) FROM i) THEN hit END AS followed,
       (SELECT arg_min(region, (warehouse_capacity - stock_level, region)) FROM i o
        WHERE o.date = d.date AND o.product = d.product AND o.region <> d.region AND o.overflow_flag) AS helper_region
FROM days d, overall WHERE date >= DATE '2025-07-01'
"""
