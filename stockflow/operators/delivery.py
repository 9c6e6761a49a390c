"""Delivery performance: on-time rates (OTIF), delays and lead times.

OTIF here is 100 * on-time orders / orders over *active* daily rows (rows with
at least one order); undelivered orders count as failures. It measures
punctuality only, since delivered quantities are not recorded. Delay
statistics over the daily table are unweighted means of the cells' already
rounded ``avg_delay`` values.

Every grouped metric is one hash aggregation with map-side partial
aggregation; the windows used for ranks and whole-result figures run only over
the aggregated rows (a handful per region, product or period).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockflow.functions import (
    mean_of_hundredths,
    mean_rounded,
    pct,
    period_label,
    round_ratio,
    sql_mean_of_hundredths,
    sql_pct,
    sql_round_ratio,
)
from stockflow.operators.gold import DAILY_TABLE_CTES_SQL, active
from stockflow.operators.matrix import complete_grid
from stockflow.operators.rollup import summed
from stockflow.operators.silver import SILVER_ORDERS_SQL


def _orders() -> Column:
    return F.sum("order_count")


def _on_time() -> Column:
    return F.sum("on_time_orders")


def delivery_summary(silver_orders: DataFrame) -> DataFrame:
    """Order-level figures over delivered rows (undelivered ones left out).

    delivered, on_time, on_time_pct, avg_lead_time and avg_delay (1 decimal).
    """
    delivered = silver_orders.where(F.col("lead_time_days").isNotNull())
    return delivered.agg(
        F.count(F.lit(1)).alias("delivered"),
        F.count_if(F.col("on_time")).alias("on_time"),
        mean_rounded("lead_time_days", 1).alias("avg_lead_time"),
        mean_rounded("delay_days", 1).alias("avg_delay"),
    ).select(
        "delivered",
        "on_time",
        pct("on_time", "delivered", 1).alias("on_time_pct"),
        "avg_lead_time",
        "avg_delay",
    )


def otif_summary(daily: DataFrame) -> DataFrame:
    """Overall OTIF (2 dp) with mean, median and P90 of the active cells' avg_delay.

    Percentiles are exact and continuous (linear interpolation); the value set
    is 2-decimal means, so the exact percentile state stays small.
    """
    rows = active(daily)
    stats = rows.agg(
        _orders().alias("orders"),
        _on_time().alias("on_time"),
        mean_of_hundredths("avg_delay", 2).alias("avg_delay"),
        F.percentile(F.col("avg_delay"), F.array(F.lit(0.5), F.lit(0.9))).alias("_p"),
    )
    return stats.select(
        "orders",
        "on_time",
        pct("on_time", "orders", 2).alias("otif_pct"),
        "avg_delay",
        F.col("_p")[0].alias("median_delay"),
        F.col("_p")[1].alias("p90_delay"),
    )


def otif_by(
    daily: DataFrame, keys: Sequence[str], digits: int = 2, with_delay: bool = True
) -> DataFrame:
    """OTIF per group of active rows: orders, on_time, otif_pct and avg_delay."""
    aggs = [_orders().alias("orders"), _on_time().alias("on_time")]
    if with_delay:
        aggs.append(mean_of_hundredths("avg_delay", 2).alias("avg_delay"))
    grouped = active(daily).groupBy(*keys).agg(*aggs)
    cols = [*keys, "orders", "on_time", pct("on_time", "orders", digits).alias("otif_pct")]
    if with_delay:
        cols.append("avg_delay")
    return grouped.select(*cols)


def otif_by_region(daily: DataFrame) -> DataFrame:
    """OTIF per region, worst first."""
    return otif_by(daily, ["region"]).orderBy(
        F.col("otif_pct").asc_nulls_last(), F.col("region").asc_nulls_last()
    )


def otif_by_product(daily: DataFrame) -> DataFrame:
    """OTIF per product, worst first."""
    return otif_by(daily, ["product"]).orderBy(
        F.col("otif_pct").asc_nulls_last(), F.col("product").asc_nulls_last()
    )


def otif_by_month(daily: DataFrame) -> DataFrame:
    """Monthly OTIF trend; month is the first day of the calendar month."""
    with_month = daily.withColumn("month", F.trunc("date", "month"))
    return otif_by(with_month, ["month"]).orderBy("month")


def otif_by_period(daily: DataFrame, grain: str = "quarter", digits: int = 2) -> DataFrame:
    """OTIF per reporting period: (period, otif_pct)."""
    labelled = daily.withColumn("period", period_label("date", grain))
    return otif_by(labelled, ["period"], digits=digits, with_delay=False).select(
        "period", "otif_pct"
    )


def otif_by_quarter(daily: DataFrame) -> DataFrame:
    """Seasonal profile: OTIF per calendar quarter with years pooled (2 dp)."""
    return otif_by_period(daily, "quarter", 2).orderBy("period")


def otif_period_ranking(daily: DataFrame, grain: str = "quarter") -> DataFrame:
    """Periods ranked by OTIF (1 dp) against the plain mean of the period rates.

    is_worst marks exactly one row: the lowest rate, ties to the smallest label.
    """
    periods = otif_by_period(daily, grain, 1)
    whole = Window.partitionBy()
    ranked = Window.orderBy(F.col("otif_pct").asc_nulls_last(), F.col("period").asc_nulls_last())
    return (
        periods.withColumn(
            "mean_pct",
            F.sum(F.round(F.col("otif_pct") * 10).cast("long")).over(whole)
            / (F.count("otif_pct").over(whole) * 10.0),
        )
        .withColumn("below_mean", F.col("otif_pct") < F.col("mean_pct"))
        .withColumn("is_worst", F.row_number().over(ranked) == 1)
        .orderBy(F.col("otif_pct").asc_nulls_last(), F.col("period").asc_nulls_last())
    )


def otif_vs_overall(daily: DataFrame, by: str = "region") -> DataFrame:
    """Each region's or quarter's OTIF against the pooled OTIF, with the spread."""
    if by == "region":
        keyed = active(daily).withColumn("group_key", F.col("region"))
    elif by == "quarter":
        keyed = active(daily).withColumn("group_key", period_label("date", "quarter"))
    else:
        raise ValueError("by must be 'region' or 'quarter'")
    groups = keyed.groupBy("group_key").agg(
        _orders().alias("orders"), _on_time().alias("on_time")
    )
    whole = Window.partitionBy()
    return (
        groups.withColumn("otif_pct", pct("on_time", "orders", 2))
        .withColumn(
            "overall_pct",
            pct(F.sum("on_time").over(whole), F.sum("orders").over(whole), 2),
        )
        .select(
            "group_key",
            "otif_pct",
            "overall_pct",
            (F.col("otif_pct") < F.col("overall_pct")).alias("below_overall"),
            F.min("otif_pct").over(whole).alias("min_pct"),
            F.max("otif_pct").over(whole).alias("max_pct"),
        )
        .orderBy(F.col("group_key").asc_nulls_last())
    )


def otif_matrix(daily: DataFrame) -> DataFrame:
    """OTIF (1 dp) for every product and region among active rows, in long form.

    The grid is complete: a pair without active rows has a NULL rate. Use
    :func:`to_wide` for the product by region matrix.
    """
    rows = active(daily)
    rates = rows.groupBy("product", "region").agg(
        pct(_on_time(), _orders(), 1).alias("otif_pct")
    )
    return complete_grid(rates, "product", "region", "otif_pct").orderBy(
        F.col("product").asc_nulls_last(), F.col("region").asc_nulls_last()
    )


def delivery_kpis(daily: DataFrame, sla_days: int = 5) -> DataFrame:
    """Headline delivery figures in one row (1 dp).

    otif_pct, lead_time = sla_days + mean avg_delay, q3_pct (0 when there is no
    third-quarter order) and its gap to otif_pct, and the worst product by
    rounded rate (ties to the smallest label).
    """
    rows = active(summed(daily))
    q3 = F.quarter("date") == 3
    overall = rows.agg(
        pct(_on_time(), _orders(), 1).alias("otif_pct"),
        F.sum(F.when(q3, F.col("on_time_orders"))).alias("_q3_on_time"),
        F.sum(F.when(q3, F.col("order_count"))).alias("_q3_orders"),
        F.sum("delay").alias("_delay_h"),
        F.sum("delays").alias("_delay_n"),
    )
    worst = (
        rows.groupBy("product")
        .agg(pct(_on_time(), _orders(), 1).alias("rate"))
        .agg(F.min(F.struct(F.col("rate"), F.col("product"))).alias("_w"))
    )
    # The lead time is rounded from the exact mean of hundredths plus the SLA.
    lead_time = round_ratio(
        F.col("_delay_h") + F.col("_delay_n") * (100 * sla_days), F.col("_delay_n") * 100, 1
    )
    q3_pct = F.coalesce(pct("_q3_on_time", "_q3_orders", 1), F.lit(0.0))
    # Both sides are one-row aggregates.
    return overall.crossJoin(F.broadcast(worst)).select(
        "otif_pct",
        lead_time.alias("lead_time"),
        q3_pct.alias("q3_pct"),
        F.round(q3_pct - F.col("otif_pct"), 1).alias("q3_delta_pp"),
        F.col("_w.product").alias("worst_product"),
        F.col("_w.rate").alias("worst_pct"),
    )


def sla_check(silver_orders: DataFrame) -> DataFrame:
    """Promised lead time (requested - ordered) against the actual lead time.

    Over delivered rows: sla_min, sla_max, avg_sla and avg_lead_time (1 dp) and
    their gap computed from the two rounded means.
    """
    delivered = silver_orders.where(F.col("actual_delivery_date").isNotNull())
    promised = F.datediff("requested_delivery_date", "order_date")
    stats = delivered.agg(
        F.min(promised).alias("sla_min"),
        F.max(promised).alias("sla_max"),
        mean_rounded(promised, 1).alias("avg_sla"),
        mean_rounded("lead_time_days", 1).alias("avg_lead_time"),
    )
    return stats.select(
        "sla_min",
        "sla_max",
        "avg_sla",
        "avg_lead_time",
        F.round(F.col("avg_lead_time") - F.col("avg_sla"), 1).alias("gap"),
    )


def undelivered_by_segment(daily: DataFrame) -> DataFrame:
    """(region, product) segments with undelivered orders, most first.

    total_undelivered sums the segments; total_pct is its share of all orders
    in the table (1 dp).
    """
    segments = daily.groupBy("region", "product").agg(
        F.sum("undelivered_orders").alias("undelivered"),
        _orders().alias("_orders"),
    )
    # Whole-table totals are one-row aggregates broadcast back to the segments,
    # so the number of segments never has to fit in one task.
    totals = segments.agg(
        F.sum("_orders").alias("_all_orders"),
        F.sum(F.when(F.col("undelivered") > 0, F.col("undelivered"))).alias("total_undelivered"),
    )
    return (
        # The second condition always holds; it has both branches read the same columns, and so one shuffle.
        segments.where((F.col("undelivered") > 0) & (F.col("_orders") > 0))
        .crossJoin(F.broadcast(totals))
        .select(
            "region",
            "product",
            "undelivered",
            "total_undelivered",
            pct("total_undelivered", "_all_orders", 1).alias("total_pct"),
        )
        .orderBy(
            F.col("undelivered").desc(),
            F.col("region").asc_nulls_last(),
            F.col("product").asc_nulls_last(),
        )
    )


# DuckDB SQL stating each delivery query over the raw tables; it extends the
# daily-table CTEs (daily, active) of the gold module.
_OTIF = sql_pct("sum(on_time_orders)", "sum(order_count)", 2)
_OTIF_1DP = sql_pct("sum(on_time_orders)", "sum(order_count)", 1)
_MEAN_DELAY = sql_mean_of_hundredths("avg_delay", 2)


def _otif_by_sql(key_expr: str, key: str, order: str) -> str:
    return DAILY_TABLE_CTES_SQL + f"""
SELECT {key_expr} AS {key},
       CAST(sum(order_count) AS BIGINT) AS orders,
       CAST(sum(on_time_orders) AS BIGINT) AS on_time,
       {_OTIF} AS otif_pct,
       {_MEAN_DELAY} AS avg_delay
FROM active GROUP BY 1 ORDER BY {order}
"""


DELIVERY_SUMMARY_SQL = f"""
WITH silver_orders AS ({SILVER_ORDERS_SQL})
SELECT count(*) AS delivered,
       count(*) FILTER (WHERE on_time) AS on_time,
       {sql_pct("count(*) FILTER (WHERE on_time)", "count(*)", 1)} AS on_time_pct,
       {sql_round_ratio("sum(lead_time_days)", "count(lead_time_days)", 1)} AS avg_lead_time,
       {sql_round_ratio("sum(delay_days)", "count(delay_days)", 1)} AS avg_delay
FROM silver_orders WHERE lead_time_days IS NOT NULL
"""

OTIF_SUMMARY_SQL = DAILY_TABLE_CTES_SQL + f"""
SELECT CAST(sum(order_count) AS BIGINT) AS orders,
       CAST(sum(on_time_orders) AS BIGINT) AS on_time,
       {_OTIF} AS otif_pct,
       {_MEAN_DELAY} AS avg_delay,
       quantile_cont(avg_delay, 0.5) AS median_delay,
       quantile_cont(avg_delay, 0.9) AS p90_delay
FROM active
"""

OTIF_BY_REGION_SQL = _otif_by_sql("region", "region", "otif_pct, region")
OTIF_BY_PRODUCT_SQL = _otif_by_sql("product", "product", "otif_pct, product")
OTIF_BY_MONTH_SQL = _otif_by_sql("CAST(date_trunc('month', date) AS DATE)", "month", "month")

OTIF_BY_QUARTER_SQL = DAILY_TABLE_CTES_SQL + f"""
SELECT 'Q' || CAST(quarter(date) AS VARCHAR) AS period, {_OTIF} AS otif_pct
FROM active GROUP BY 1 ORDER BY 1
"""

def _period_ranking_sql(period_expr: str) -> str:
    return DAILY_TABLE_CTES_SQL + f""",
periods AS (
    SELECT {period_expr} AS period, {_OTIF_1DP} AS otif_pct
    FROM active GROUP BY 1),
ranked AS (
    SELECT period, otif_pct,
           CAST(sum(CAST(round(otif_pct * 10) AS BIGINT)) OVER () AS DOUBLE)
               / (10 * count(*) OVER ()) AS mean_pct,
           row_number() OVER (ORDER BY otif_pct, period) = 1 AS is_worst
    FROM periods)
SELECT period, otif_pct, mean_pct, otif_pct < mean_pct AS below_mean, is_worst
FROM ranked ORDER BY otif_pct, period
"""


OTIF_PERIOD_RANKING_SQL = _period_ranking_sql("'Q' || CAST(quarter(date) AS VARCHAR)")
OTIF_PERIOD_RANKING_MONTH_SQL = _period_ranking_sql("strftime(date, '%Y-%m')")

def _vs_overall_sql(key_expr: str) -> str:
    return DAILY_TABLE_CTES_SQL + f""",
groups AS (
    SELECT {key_expr} AS group_key, sum(order_count) AS n, sum(on_time_orders) AS k
    FROM active GROUP BY 1),
rated AS (
    SELECT group_key,
           {sql_pct("k", "n", 2)} AS otif_pct,
           {sql_pct("sum(k) OVER ()", "sum(n) OVER ()", 2)} AS overall_pct
    FROM groups)
SELECT group_key, otif_pct, overall_pct, otif_pct < overall_pct AS below_overall,
       min(otif_pct) OVER () AS min_pct, max(otif_pct) OVER () AS max_pct
FROM rated ORDER BY group_key
"""


OTIF_VS_OVERALL_SQL = _vs_overall_sql("region")
OTIF_VS_OVERALL_QUARTER_SQL = _vs_overall_sql("'Q' || CAST(quarter(date) AS VARCHAR)")

OTIF_MATRIX_SQL = DAILY_TABLE_CTES_SQL + f""",
rates AS (
    SELECT product, region, sum(on_time_orders) AS k, sum(order_count) AS n
    FROM active GROUP BY ALL),
products AS (SELECT DISTINCT product FROM active),
regions AS (SELECT DISTINCT region FROM active WHERE region IS NOT NULL)
SELECT p.product, r.region, {sql_pct("rates.k", "rates.n", 1)} AS otif_pct
FROM products p CROSS JOIN regions r
LEFT JOIN rates ON rates.product IS NOT DISTINCT FROM p.product AND rates.region = r.region
ORDER BY 1, 2
"""

DELIVERY_KPIS_SQL = DAILY_TABLE_CTES_SQL + f""",
overall AS (
    SELECT {_OTIF_1DP} AS otif_pct,
           {sql_round_ratio("sum(CAST(round(avg_delay * 100) AS BIGINT)) + 500 * count(avg_delay)",
                            "100 * count(avg_delay)", 1)} AS lead_time,
           coalesce({sql_pct("sum(on_time_orders) FILTER (WHERE quarter(date) = 3)",
                             "sum(order_count) FILTER (WHERE quarter(date) = 3)", 1)}, 0.0) AS q3_pct
    FROM active),
products AS (SELECT product, {_OTIF_1DP} AS rate FROM active GROUP BY product),
worst AS (SELECT product, rate FROM products ORDER BY rate, product LIMIT 1)
SELECT otif_pct, lead_time, q3_pct, round(q3_pct - otif_pct, 1) AS q3_delta_pp,
       worst.product AS worst_product, worst.rate AS worst_pct
FROM overall LEFT JOIN worst ON TRUE
"""

SLA_CHECK_SQL = f"""
WITH silver_orders AS ({SILVER_ORDERS_SQL}),
promised AS (
    SELECT date_diff('day', order_date, requested_delivery_date) AS s, lead_time_days
    FROM silver_orders WHERE actual_delivery_date IS NOT NULL),
stats AS (
    SELECT CAST(min(s) AS INTEGER) AS sla_min, CAST(max(s) AS INTEGER) AS sla_max,
           {sql_round_ratio("sum(s)", "count(s)", 1)} AS avg_sla,
           {sql_round_ratio("sum(lead_time_days)", "count(lead_time_days)", 1)} AS avg_lead_time
    FROM promised)
SELECT sla_min, sla_max, avg_sla, avg_lead_time, round(avg_lead_time - avg_sla, 1) AS gap FROM stats
"""

UNDELIVERED_BY_SEGMENT_SQL = DAILY_TABLE_CTES_SQL + f""",
segments AS (SELECT region, product, sum(undelivered_orders) AS u FROM daily GROUP BY ALL),
totals AS (SELECT sum(order_count) AS n FROM daily)
SELECT region, product, CAST(u AS BIGINT) AS undelivered,
       CAST(sum(u) OVER () AS BIGINT) AS total_undelivered,
       {sql_pct("sum(u) OVER ()", "totals.n", 1)} AS total_pct
FROM segments, totals WHERE u > 0
ORDER BY undelivered DESC, region, product
"""
