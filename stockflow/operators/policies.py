"""Policies set from past demand and delivery times: reorder points and delivery promises."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockflow.functions import count_true, discrete_quantile, pct, period_label, sql_pct
from stockflow.operators.gold import DAILY_TABLE_CTES_SQL
from stockflow.operators.silver import SILVER_ORDERS_SQL

EPOCH = "1970-01-01"


def covered_demand(silver_inventory: DataFrame, daily_orders: DataFrame, cover_days: int) -> DataFrame:
    """Stock rows with ``need``: their series' demand over ``cover_days`` calendar days from the row's date on.

    Days without orders count as 0. Rows whose last covered day lies behind the
    latest order date are left out, because their demand isn't complete. Stock and
    demand rows are laid in one table, so a frame over days needs no join.
    """
    none = F.lit(None)
    stock = silver_inventory.select("region", "product", "date", "stock_level", none.cast("long").alias("demand"), F.lit(True).alias("is_stock"))
    demand = daily_orders.select("region", "product", "date", none.cast("int").alias("stock_level"), F.col("demand_qty").alias("demand"), F.lit(False).alias("is_stock"))
    day = F.datediff("date", F.lit(EPOCH).cast("date"))
    ahead = Window.partitionBy("region", "product").orderBy(day).rangeBetween(0, cover_days - 1)
    needs = stock.union(demand).withColumn("need", F.coalesce(F.sum("demand").over(ahead), F.lit(0)))
    last = daily_orders.agg(F.max("date").alias("last"))
    return (
        needs.where("is_stock")
        .crossJoin(F.broadcast(last))
        .where(F.date_add("date", cover_days - 1) <= F.col("last"))
        .select("region", "product", "date", "stock_level", "need")
    )


def replenishment_policy(
    silver_inventory: DataFrame, daily_orders: DataFrame, cover_days: int = 5, service: float = 0.95
) -> DataFrame:
    """Per region, product and calendar quarter: the stock that covers the coming demand on most days.

    ``reorder_point`` is the smallest need that at least ``service`` of the days
    don't exceed, and ``short_days`` counts days whose stock was below their need.
    """
    needs = covered_demand(silver_inventory, daily_orders, cover_days).withColumn("period", period_label("date"))
    short = F.count_if(F.col("stock_level") < F.col("need"))
    keys = ["region", "product", "period"]
    found = discrete_quantile(needs, keys, "need", service, "reorder_point", {"short_days": short})
    return found.select(*keys, F.col("rows").alias("days"), "reorder_point", "short_days")


def promise_review(silver_orders: DataFrame, target: float = 0.9) -> DataFrame:
    """Per region and product: the days that ``target`` of the delivered orders needed, longest first.

    ``promise_pct`` is the share of orders that such a promise would have kept (1 dp).
    """
    delivered = silver_orders.where(F.col("actual_delivery_date").isNotNull())
    keys = ["region", "product"]
    found = discrete_quantile(delivered, keys, "lead_time_days", target, "promise_days", {"kept": count_true("on_time")})
    return found.select(
        *keys,
        F.col("rows").alias("delivered"),
        pct("kept", "rows", 1).alias("on_time_pct"),
        "promise_days",
        pct("covered", "rows", 1).alias("promise_pct"),
    ).orderBy(F.desc("promise_days"), F.col("region").asc_nulls_last(), F.col("product").asc_nulls_last())


# DuckDB SQL stating each query over the raw tables; a quantile is a row of the sorted group.
REPLENISHMENT_POLICY_SQL = DAILY_TABLE_CTES_SQL + """,
needs AS (
    SELECT i.region, i.product, 'Q' || quarter(i.date) AS period, i.stock_level,
           coalesce((SELECT sum(quantity) FROM order_book o
                     WHERE o.region = i.region AND o.product = i.product
                       AND o.order_date BETWEEN i.date AND i.date + 4), 0)::BIGINT AS need
    FROM silver_inventory i WHERE i.date + 4 <= (SELECT max(order_date) FROM order_book)),
lists AS (
    SELECT region, product, period, count(*) AS days, list_sort(list(need)) AS sorted,
           count(*) FILTER (WHERE stock_level < need) AS short_days
    FROM needs GROUP BY region, product, period)
SELECT region, product, period, days, sorted[(days * 95 + 99) // 100] AS reorder_point, short_days FROM lists
"""

PROMISE_REVIEW_SQL = f"""
WITH lists AS (
    SELECT region, product, count(*) AS delivered, count(*) FILTER (WHERE on_time) AS kept,
           list_sort(list(lead_time_days)) AS sorted
    FROM ({SILVER_ORDERS_SQL}) WHERE actual_delivery_date IS NOT NULL GROUP BY region, product),
promised AS (SELECT *, sorted[(delivered * 9 + 9) // 10] AS promise_days FROM lists)
SELECT region, product, delivered, {sql_pct("kept", "delivered", 1)} AS on_time_pct, promise_days,
       {sql_pct("len(list_filter(sorted, lambda x: x <= promise_days))", "delivered", 1)} AS promise_pct
FROM promised ORDER BY promise_days DESC, region, product
"""
