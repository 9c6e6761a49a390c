"""Reports over slices of the daily table that users choose, many in one run.

Every daily row is marked with the requests that it belongs to, so the table is
read once, however many requests there are and however much they overlap.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.functions import count_true, pct, period_label, sql_pct
from stockflow.operators import causes
from stockflow.operators.gold import DAILY_TABLE_CTES_SQL, slice_condition
from stockflow.plans.dashboard import Request

# All data by quarter, one region by month, and two products over fifteen months.
DEFAULT_SLICES = {
    "all": Request(None, None, None, None),
    "na_monthly": Request(["NA"], None, None, None, "month"),
    "two_products": Request(None, ["A", "B"], "2024-06-01", "2025-08-31"),
}


def in_requests(daily: DataFrame, requests: dict[str, Request], date_col: str = "date") -> DataFrame:
    """Each row once per request that it belongs to, with the ``request`` and its ``period``."""
    marks = [
        F.when(
            slice_condition(r.regions, r.products, r.start, r.end, date_col),
            F.struct(F.lit(name).alias("request"), period_label(date_col, r.grain).alias("period")),
        )
        for name, r in requests.items()
    ]
    return daily.select("*", F.inline(F.array_compact(F.array(*marks))))


def chosen_slices_report(daily: DataFrame, requests: dict[str, Request] = DEFAULT_SLICES) -> DataFrame:
    """Headline figures per request and period: orders, on-time, stockout and overflow rates (1 dp).

    ``imbalance_days`` counts dates on which, within the slice, one region
    overflows while another is out of the same product. Rows are summed up per
    date and product first, which decides that without pairing regions.
    """
    over = F.coalesce("overflow_flag", F.lit(False))
    out = F.coalesce("stockout_flag", F.lit(False))
    named = F.col("region").isNotNull()
    cells = in_requests(
        daily.select("date", "region", "product", "order_count", "on_time_orders", "stockout_flag", "overflow_flag"), requests
    )
    days = cells.groupBy("request", "period", "date", "product").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("order_count").alias("orders"),
        F.sum("on_time_orders").alias("on_time"),
        count_true("stockout_flag").alias("outs"),
        count_true("overflow_flag").alias("overs"),
        # Pairs of an overflowing and an empty region, less those of a region with itself.
        (F.count_if(over & named) * F.count_if(out & named) - F.count_if(over & out & named)).alias("pairs"),
    )
    sums = days.groupBy("request", "period").agg(
        *[F.sum(c).alias(c) for c in ("rows", "orders", "on_time", "outs", "overs")],
        F.countDistinct(F.when((F.col("pairs") > 0) & F.col("product").isNotNull(), F.col("date"))).alias("imbalance_days"),
    )
    return sums.select(
        "request",
        "period",
        "orders",
        pct("on_time", "orders", 1).alias("otif_pct"),
        pct("outs", "rows", 1).alias("stockout_pct"),
        pct("overs", "rows", 1).alias("overflow_pct"),
        "imbalance_days",
    )


def stored_answers(daily: DataFrame, exposure: DataFrame, requests: dict[str, Request] = DEFAULT_SLICES) -> DataFrame:
    """One row per request from a stored daily table and a stored stockout exposure.

    Gives orders, the share of late orders and of days with a stockout, imbalance
    days with the mean idle stock, and the on-time rate now and without stockouts.
    A request without rows has 0 orders. Both tables are read a fixed number of
    times: sums per date and product answer all but the last three columns.
    """
    out, over = F.coalesce("stockout_flag", F.lit(False)), F.coalesce("overflow_flag", F.lit(False))
    named = F.col("region").isNotNull() & F.col("product").isNotNull()
    stock = F.col("stock_level").cast("long")
    placed = F.col("order_count") > 0
    cells = in_requests(daily, requests).groupBy("request", "date", "product").agg(
        F.sum("order_count").alias("_n"),
        F.sum(F.when(placed, F.col("on_time_orders"))).alias("_k"),
        F.sum(F.when(placed, F.col("late_orders"))).alias("late"),
        F.bool_or(out).alias("out"),
        F.count_if(out & named).alias("outs"),
        F.count_if(over & named).alias("overs"),
        F.count_if(over & out & named).alias("both"),
        F.coalesce(F.sum(F.when(over & named, stock)), F.lit(0)).alias("over_stock"),
        F.coalesce(F.sum(F.when(over & out & named, stock)), F.lit(0)).alias("both_stock"),
    )
    # Every overflowing region counts once per empty region other than itself.
    events = F.col("outs") * F.col("overs") - F.col("both")
    idle = F.col("outs") * F.col("over_stock") - F.col("both_stock")
    days = cells.groupBy("request", "date").agg(
        *[F.sum(c).alias(c) for c in ("_n", "_k", "late")],
        F.bool_or("out").alias("out"),
        F.sum(events).alias("events"),
        F.sum(idle).alias("idle"),
    )
    sums = days.groupBy("request").agg(
        *[F.sum(c).alias(c) for c in ("_n", "_k", "late", "events", "idle")],
        F.count("date").alias("days"),
        F.count_if("out").alias("out_days"),
        F.count_if(F.col("events") > 0).alias("imbalance_days"),
    )

    # Exposure counts where its region and product occur in the slice, between the slice's first and last date.
    seen = in_requests(daily.select("region", "product", "date"), requests).groupBy("request", "region", "product").agg(
        F.min("date").alias("first"), F.max("date").alias("last")
    )
    bounds = seen.groupBy("request").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    # The dates are checked first, so orders add up per region and product before they move.
    exposed = (
        in_requests(exposure, requests, "order_date")
        .join(F.broadcast(bounds), "request")
        .where(F.col("order_date").between(F.col("first"), F.col("last")))
        .groupBy("request", "region", "product")
        .agg(*causes.exposure_counts())
    )
    counts = ["_e", "_ke", "_u", "_ku"]
    met = (
        exposed.join(seen.select("request", "region").distinct(), ["request", "region"], "left_semi")
        .join(seen.select("request", "product").distinct(), ["request", "product"], "left_semi")
        .groupBy("request")
        .agg(*[F.sum(c).alias(c) for c in counts])
    )
    names = daily.sparkSession.createDataFrame([(name,) for name in requests], "request string")
    answers = names.join(sums, "request", "left").join(met, "request", "left")
    return answers.fillna(0, counts).select(
        "request",
        F.coalesce("_n", F.lit(0)).alias("orders"),
        pct("late", "_n", 1).alias("late_pct"),
        F.coalesce(pct("out_days", "days", 1), F.lit(0.0)).alias("stockout_day_pct"),
        F.coalesce("imbalance_days", F.lit(0)).alias("imbalance_days"),
        F.coalesce(F.call_function("div", F.col("idle"), F.nullif(F.col("events"), F.lit(0))), F.lit(0)).alias("avg_idle_stock"),
        *causes.stockout_free_rates(),
    )


# DuckDB SQL for the default requests: each slice on its own, with regions paired.
CHOSEN_SLICES_REPORT_SQL = DAILY_TABLE_CTES_SQL + f""",
cut AS (
    SELECT 'all' AS request, 'Q' || quarter(date) AS period, * FROM daily
    UNION ALL SELECT 'na_monthly', strftime(date, '%Y-%m'), * FROM daily WHERE region = 'NA'
    UNION ALL SELECT 'two_products', 'Q' || quarter(date), * FROM daily
    WHERE product IN ('A', 'B') AND date BETWEEN DATE '2024-06-01' AND DATE '2025-08-31'),
uneven AS (
    SELECT a.request, a.period, count(DISTINCT a.date) AS days
    FROM cut a JOIN cut b ON a.request = b.request AND a.date = b.date AND a.product = b.product AND a.region <> b.region
    WHERE a.overflow_flag AND b.stockout_flag GROUP BY ALL)
SELECT c.request, c.period, sum(order_count)::BIGINT AS orders, {sql_pct("sum(on_time_orders)", "sum(order_count)", 1)} AS otif_pct,
       {sql_pct("count(*) FILTER (WHERE stockout_flag)", "count(*)", 1)} AS stockout_pct,
       {sql_pct("count(*) FILTER (WHERE overflow_flag)", "count(*)", 1)} AS overflow_pct,
       coalesce(any_value(u.days), 0) AS imbalance_days
FROM cut c LEFT JOIN uneven u ON u.request = c.request AND u.period = c.period
GROUP BY c.request, c.period
"""
