"""Gold layer: the daily order roll-up and the one big daily table.

The daily table has one row per silver inventory cell (date, region, product),
matched with that cell's silver production row and its order roll-up, plus the
supply gap. Orders are rolled up *before* the join: the aggregation is split
into a partial (map-side) and a final step, so even a product holding a large
share of all orders reaches the join as one row per cell and day.

Plan shape: the three inputs are each shuffled once on the cell key and joined
co-partitioned; only the supply-gap window shuffles again, by (region,
product), over rows already bounded to one per series and day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockflow import schemas
from stockflow.functions import GRAINS, mean_rounded, period_label, sql_round_ratio
from stockflow.operators.silver import (
    SILVER_INVENTORY_SQL,
    SILVER_ORDERS_SQL,
    SILVER_PRODUCTION_SQL,
)

COUNTERS = ("order_count", "demand_qty", "on_time_orders", "late_orders", "undelivered_orders")
PRODUCTION_COLUMNS = (
    "plant",
    "produced_quantity",
    "production_capacity",
    "utilization_rate",
    "over_capacity",
)


def daily_orders(silver_orders: DataFrame) -> DataFrame:
    """Roll silver orders up to one row per (order date, region, product).

    Copies count as separate orders. demand_qty is NULL when no quantity is
    known; the means skip undelivered rows and are rounded to 2 decimals,
    halves away from zero, from the exact mean.
    """
    return (
        silver_orders.groupBy(F.col("order_date").alias("date"), "region", "product")
        .agg(
            F.count(F.lit(1)).alias("order_count"),
            F.sum("quantity").alias("demand_qty"),
            F.count_if(F.col("on_time")).alias("on_time_orders"),
            F.count_if(F.col("delay_days") > 0).alias("late_orders"),
            F.count_if(F.col("actual_delivery_date").isNull()).alias("undelivered_orders"),
            mean_rounded("lead_time_days", 2).alias("avg_lead_time"),
            mean_rounded("delay_days", 2).alias("avg_delay"),
            F.max("delay_days").alias("max_delay"),
        )
    )


def supply_gap(daily: DataFrame) -> Column:
    """Output + previous stock row of the series - demand, per (region, product).

    The previous row is the preceding stock day present in the table, not the
    previous calendar day; the first row of a series has a NULL gap. A row
    without a date comes last.
    """
    previous_stock = F.lag("stock_level").over(
        Window.partitionBy("region", "product").orderBy(F.col("date").asc_nulls_last())
    )
    return (
        F.col("produced_quantity").cast("long")
        + previous_stock.cast("long")
        - F.col("demand_qty").cast("long")
    )


def daily_table(
    silver_inventory: DataFrame, silver_production: DataFrame, orders_by_day: DataFrame, in_order: bool = False
) -> DataFrame:
    """The one big daily table (OBT): inventory cells + production + orders + gap.

    Production and orders are left-joined on exact (date, region, product);
    NULL keys match nothing. The order counters are 0 without a match, the
    means and max stay NULL. Rows equal the silver inventory rows. ``in_order``
    returns them sorted by region, product and date.
    """
    production = silver_production.select(*schemas.CELL, *PRODUCTION_COLUMNS)
    joined = silver_inventory.join(production, list(schemas.CELL), "left").join(
        orders_by_day, list(schemas.CELL), "left"
    )
    filled = joined.withColumns(
        {c: F.coalesce(F.col(c), F.lit(0).cast("long")) for c in COUNTERS}
    )
    if in_order:
        # Ranges of whole series serve the supply gap's window too, so the wide rows move once for both.
        filled = filled.repartitionByRange("region", "product")
    daily = filled.withColumn("supply_gap", supply_gap(filled)).select(*schemas.DAILY_COLUMNS)
    return daily.sortWithinPartitions("region", "product", F.col("date").asc_nulls_last()) if in_order else daily


def slice_condition(
    regions: Sequence[str] | None = None,
    products: Sequence[str] | None = None,
    start: str | None = None,
    end: str | None = None,
    date_col: str = "date",
) -> Column:
    """Whether a row lies in the chosen regions, products and inclusive date range.

    ``None`` leaves a dimension unfiltered. Membership is exact and NULL is never
    a member: such a row's condition is NULL.
    """
    cond = F.lit(True)
    if regions is not None:
        cond = cond & F.col("region").isin(list(regions))
    if products is not None:
        cond = cond & F.col("product").isin(list(products))
    if start is not None:
        cond = cond & (F.col(date_col) >= F.to_date(F.lit(start)))
    if end is not None:
        cond = cond & (F.col(date_col) <= F.to_date(F.lit(end)))
    return cond


def filter_slice(
    daily: DataFrame,
    regions: Sequence[str] | None = None,
    products: Sequence[str] | None = None,
    start: str | None = None,
    end: str | None = None,
    date_col: str = "date",
) -> DataFrame:
    """Cut a table to a slice, see ``slice_condition``.

    Computed columns such as the supply gap keep the values they had over the
    whole table, since the slice applies afterwards.
    """
    return daily.where(slice_condition(regions, products, start, end, date_col))


def filter_domain(daily: DataFrame) -> DataFrame:
    """Values a user may filter on: regions, products, first and last date.

    Returns (dimension, value) rows: one per distinct non-NULL region and
    product, plus ``first_date`` and ``last_date`` written yyyy-MM-dd.
    """
    regions = (
        daily.select(F.lit("region").alias("dimension"), F.col("region").alias("value"))
        .where(F.col("value").isNotNull())
        .distinct()
    )
    products = (
        daily.select(F.lit("product").alias("dimension"), F.col("product").alias("value"))
        .where(F.col("value").isNotNull())
        .distinct()
    )
    bounds = daily.agg(F.min("date").alias("first_date"), F.max("date").alias("last_date"))
    dates = bounds.select(
        F.inline(
            F.array(
                F.struct(
                    F.lit("first_date").alias("dimension"),
                    F.date_format("first_date", "yyyy-MM-dd").alias("value"),
                ),
                F.struct(
                    F.lit("last_date").alias("dimension"),
                    F.date_format("last_date", "yyyy-MM-dd").alias("value"),
                ),
            )
        )
    ).where(F.col("value").isNotNull())
    return regions.unionByName(products).unionByName(dates)


def add_period(df: DataFrame, grain: str = "quarter", date_col: str = "date") -> DataFrame:
    """Add a ``period`` label at quarter (``Q1``..``Q4``) or month (yyyy-MM) grain."""
    if grain not in GRAINS:
        raise ValueError(f"grain must be one of {GRAINS}, got {grain!r}")
    return df.withColumn("period", period_label(date_col, grain))


def active(daily: DataFrame) -> DataFrame:
    """Rows of the daily table with at least one order placed."""
    return daily.where(F.col("order_count") > 0)


# DuckDB SQL for the daily table over the raw tables, as common table
# expressions (silver_orders, silver_production, silver_inventory,
# daily_orders, daily) that the test SQL of every daily-table query extends.
DAILY_ORDERS_SELECT_SQL = f"""
SELECT order_date AS date, region, product,
       count(*) AS order_count,
       sum(quantity) AS demand_qty,
       count(*) FILTER (WHERE on_time) AS on_time_orders,
       count(*) FILTER (WHERE delay_days > 0) AS late_orders,
       count(*) FILTER (WHERE actual_delivery_date IS NULL) AS undelivered_orders,
       {sql_round_ratio("sum(lead_time_days)", "count(lead_time_days)", 2)} AS avg_lead_time,
       {sql_round_ratio("sum(delay_days)", "count(delay_days)", 2)} AS avg_delay,
       max(delay_days) AS max_delay
FROM silver_orders
GROUP BY order_date, region, product
"""

DAILY_TABLE_CTES_SQL = f"""
WITH silver_orders AS ({SILVER_ORDERS_SQL}),
silver_production AS ({SILVER_PRODUCTION_SQL}),
silver_inventory AS ({SILVER_INVENTORY_SQL}),
daily_orders AS ({DAILY_ORDERS_SELECT_SQL}),
daily AS (
    SELECT i.date, i.region, i.product, i.stock_level, i.warehouse_capacity,
           i.stockout_flag, i.overflow_flag, i.warehouse_utilization,
           p.plant, p.produced_quantity, p.production_capacity, p.utilization_rate,
           p.over_capacity,
           coalesce(o.order_count, 0) AS order_count,
           coalesce(o.demand_qty, 0) AS demand_qty,
           coalesce(o.on_time_orders, 0) AS on_time_orders,
           coalesce(o.late_orders, 0) AS late_orders,
           coalesce(o.undelivered_orders, 0) AS undelivered_orders,
           o.avg_lead_time, o.avg_delay, o.max_delay,
           p.produced_quantity
             + lag(i.stock_level) OVER (PARTITION BY i.region, i.product ORDER BY i.date)
             - coalesce(o.demand_qty, 0) AS supply_gap
    FROM silver_inventory i
    LEFT JOIN silver_production p
      ON p.date = i.date AND p.region = i.region AND p.product = i.product
    LEFT JOIN daily_orders o
      ON o.date = i.date AND o.region = i.region AND o.product = i.product
),
active AS (SELECT * FROM daily WHERE order_count > 0)
"""

DAILY_ORDERS_SQL = f"WITH silver_orders AS ({SILVER_ORDERS_SQL}) {DAILY_ORDERS_SELECT_SQL}"

GOLD_DAILY_TABLE_SQL = DAILY_TABLE_CTES_SQL + "SELECT * FROM daily ORDER BY region, product, date"

FILTER_SLICE_SQL = DAILY_TABLE_CTES_SQL + """
SELECT * FROM daily
WHERE region IN ('NA', 'EU') AND product IN ('A', 'B')
  AND date BETWEEN DATE '2024-04-01' AND DATE '2024-09-30'
"""

FILTER_DOMAIN_SQL = DAILY_TABLE_CTES_SQL + """
SELECT DISTINCT 'region' AS dimension, region AS value FROM daily WHERE region IS NOT NULL
UNION ALL
SELECT DISTINCT 'product', product FROM daily WHERE product IS NOT NULL
UNION ALL
SELECT 'first_date', strftime(min(date), '%Y-%m-%d') FROM daily HAVING count(*) > 0
UNION ALL
SELECT 'last_date', strftime(max(date), '%Y-%m-%d') FROM daily HAVING count(*) > 0
"""

PERIOD_LABELS_SQL = DAILY_TABLE_CTES_SQL + """
SELECT date, region, product, 'Q' || CAST(quarter(date) AS VARCHAR) AS period FROM daily
"""
