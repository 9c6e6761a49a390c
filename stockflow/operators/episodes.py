"""Stockout episodes: runs of stock days without stock."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockflow.operators.gold import DAILY_TABLE_CTES_SQL


def stockout_episodes(daily: DataFrame) -> DataFrame:
    """One row per longest run of neighbouring stockout rows of a region and product.

    Gives its first and last date, rows, lowest stock, orders placed and late
    orders during it, days on which another region overflowed with the product,
    and whether it still goes on at the series' last row. A day without a row
    doesn't end an episode; a row with an unknown flag does.

    Rows between episodes number them: all rows of one run have equally many such
    rows before them. One window per series finds the runs; overflow is counted per
    date and product before it is joined to the stockout rows.
    """
    series = Window.partitionBy("region", "product").orderBy("date")
    out = F.coalesce("stockout_flag", F.lit(False))
    runs = daily.select(
        "date",
        "region",
        "product",
        "stock_level",
        "order_count",
        "late_orders",
        F.coalesce("overflow_flag", F.lit(False)).alias("own_overflow"),
        out.alias("out"),
        F.count_if(~out).over(series).alias("run"),
        F.lead(F.lit(1)).over(series).isNull().alias("is_last"),
    ).where("out")
    idle = (
        daily.where(F.col("overflow_flag") & F.col("region").isNotNull())
        .groupBy("date", "product")
        .agg(F.count(F.lit(1)).alias("overflows"))
    )
    elsewhere = F.coalesce(F.col("overflows") > F.col("own_overflow").cast("long"), F.lit(False))
    return (
        runs.join(idle, ["date", "product"], "left")
        .groupBy("region", "product", "run")
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            F.count(F.lit(1)).alias("days"),
            F.min("stock_level").alias("lowest_stock"),
            F.sum("order_count").alias("orders"),
            F.sum("late_orders").alias("late_orders"),
            F.count_if(elsewhere).alias("idle_elsewhere_days"),
            F.bool_or("is_last").alias("ongoing"),
        )
        .drop("run")
    )


# DuckDB SQL: an episode starts where the row before is no stockout; each row belongs to the latest start.
STOCKOUT_EPISODES_SQL = DAILY_TABLE_CTES_SQL + """,
marked AS (
    SELECT *, lag(stockout_flag) OVER s IS NOT TRUE AND stockout_flag AS begins,
           date = max(date) OVER (PARTITION BY region, product) AS is_last
    FROM daily WINDOW s AS (PARTITION BY region, product ORDER BY date)),
placed AS (
    SELECT *, max(CASE WHEN begins THEN date END) OVER (PARTITION BY region, product ORDER BY date) AS start_date
    FROM marked)
SELECT region, product, start_date, max(date) AS end_date, count(*) AS days, min(stock_level) AS lowest_stock,
       sum(order_count)::BIGINT AS orders, sum(late_orders)::BIGINT AS late_orders,
       count(*) FILTER (WHERE EXISTS (
           SELECT 1 FROM daily o
           WHERE o.date = p.date AND o.product = p.product AND o.region <> p.region AND o.overflow_flag)) AS idle_elsewhere_days,
       bool_or(is_last) AS ongoing
FROM placed p WHERE stockout_flag GROUP BY region, product, start_date
"""
