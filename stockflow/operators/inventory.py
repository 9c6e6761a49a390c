"""Stock metrics: stockout and overflow rates, regional imbalance, correlation.

An *imbalance event* is a day and product on which one region's warehouse
overflows while another region is out of stock: stock that could have been
moved sat idle. The event list itself is a join of the overflow rows with the
stockout rows of the same day and product. The headline figures (days, mean
idle stock, per-donor figures) only need the number of stockout partners of
each overflow row, so they are computed from per-(date, product) counts and
never build the pairs.

The stock correlation between regions runs one Arrow batch per product: the
pairwise sums over common dates are Gram matrices (numpy), so region pairs are
only ever formed as the output rows.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockflow.functions import (
    count_true,
    mean_of_ratios,
    pct,
    period_label,
    round_double,
    round_ratio,
    sql_mean_of_ratios,
    sql_pct,
    sql_round_ratio,
)
from stockflow.operators.gold import DAILY_TABLE_CTES_SQL
from stockflow.operators.rollup import summed
from stockflow.operators.silver import SILVER_INVENTORY_SQL


def inventory_summary(silver_inventory: DataFrame) -> DataFrame:
    """Stockout and overflow counts and mean warehouse utilization (3 dp)."""
    return silver_inventory.agg(
        count_true("stockout_flag").alias("stockouts"),
        count_true("overflow_flag").alias("overflows"),
        mean_of_ratios("stock_level", "warehouse_capacity", 3).alias("avg_utilization"),
        F.count(F.lit(1)).alias("rows"),
    )


def _flag_frequency(daily: DataFrame, flag: str, name: str) -> DataFrame:
    grouped = daily.groupBy("region", "product").agg(
        F.count(F.lit(1)).alias("days"), count_true(flag).alias(f"{name}_days")
    )
    return grouped.withColumn(f"{name}_pct", pct(f"{name}_days", "days", 2)).orderBy(
        F.col(f"{name}_pct").desc(),
        F.col("region").asc_nulls_last(),
        F.col("product").asc_nulls_last(),
    )


def stockout_frequency(daily: DataFrame) -> DataFrame:
    """Share of stock days out of stock per region and product (2 dp), highest first."""
    return _flag_frequency(daily, "stockout_flag", "stockout")


def overflow_frequency(daily: DataFrame) -> DataFrame:
    """Share of stock days above capacity per region and product (2 dp), highest first."""
    return _flag_frequency(daily, "overflow_flag", "overflow")


def region_stock_profile(daily: DataFrame) -> DataFrame:
    """Per region: stockout and overflow shares (1 dp) and mean stock (whole units)."""
    grouped = daily.groupBy("region").agg(
        F.count(F.lit(1)).alias("_rows"),
        count_true("stockout_flag").alias("_out"),
        count_true("overflow_flag").alias("_over"),
        F.sum("stock_level").alias("_stock"),
        F.count("stock_level").alias("_stock_n"),
    )
    return grouped.select(
        "region",
        pct("_out", "_rows", 1).alias("stockout_pct"),
        pct("_over", "_rows", 1).alias("overflow_pct"),
        round_ratio("_stock", "_stock_n", 0).alias("avg_stock"),
    ).orderBy(F.col("stockout_pct").desc(), F.col("region").asc_nulls_last())


FLAGS = {"stockout": "outs", "overflow": "overs"}


def flag_rate_by_region_period(
    daily: DataFrame, flag: str = "stockout", grain: str = "quarter"
) -> DataFrame:
    """Heat-map data: stockout or overflow rate (1 dp) per region and period."""
    if flag not in FLAGS:
        raise ValueError(f"flag must be one of {tuple(FLAGS)}")
    labelled = summed(daily).withColumn("period", period_label("date", grain))
    return (
        labelled.groupBy("region", "period")
        .agg(F.sum("rows").alias("_rows"), F.sum(FLAGS[flag]).alias("_hits"))
        .select("region", "period", pct("_hits", "_rows", 1).alias("rate_pct"))
        .orderBy(F.col("region").asc_nulls_last(), F.col("period").asc_nulls_last())
    )


def stockout_by_product_period(daily: DataFrame, grain: str = "quarter") -> DataFrame:
    """Stockout rate (1 dp) per product and period."""
    labelled = summed(daily).withColumn("period", period_label("date", grain))
    return (
        labelled.groupBy("product", "period")
        .agg(F.sum("rows").alias("_rows"), F.sum("outs").alias("_hits"))
        .select("product", "period", pct("_hits", "_rows", 1).alias("stockout_pct"))
        .orderBy(F.col("product").asc_nulls_last(), F.col("period").asc_nulls_last())
    )


def stockout_days_by_region(daily: DataFrame) -> DataFrame:
    """Distinct stockout dates per region; is_worst marks the most (ties: smallest label)."""
    days = (
        summed(daily).where(F.col("outs") > 0)
        .select("region", "date")
        .distinct()
        .groupBy("region")
        .agg(F.count(F.lit(1)).alias("days"))
    )
    worst = Window.orderBy(F.col("days").desc(), F.col("region").asc_nulls_last())
    return days.withColumn("is_worst", F.row_number().over(worst) == 1).orderBy(
        F.col("days").desc(), F.col("region").asc_nulls_last()
    )


def imbalance_events(daily: DataFrame) -> DataFrame:
    """One row per (overflowing region, empty region) pair on a day and product.

    idle_stock is the donor's whole stock, not its excess. A donor facing two
    empty regions gives two rows. Both sides are filtered before the equi-join
    on (date, product), so only flagged rows are shuffled.
    """
    over = daily.where(F.col("overflow_flag")).select(
        "date",
        "product",
        F.col("region").alias("overflow_region"),
        F.col("stock_level").alias("idle_stock"),
    )
    out = daily.where(F.col("stockout_flag")).select(
        "date", "product", F.col("region").alias("stockout_region")
    )
    return over.join(out, ["date", "product"], "inner").where(
        F.col("overflow_region") != F.col("stockout_region")
    ).select("date", "product", "overflow_region", "stockout_region", "idle_stock")


def donor_partners(daily: DataFrame) -> DataFrame:
    """Overflow rows with their number of stockout partners (``partners`` > 0).

    The partners of an overflow row are the stockout rows of the same date and
    product in another region. Cells are unique, so the only same-region
    stockout row a donor could meet is itself; the count is therefore the
    (date, product) stockout count minus the donor's own stockout flag. Rows
    with a NULL region or product never pair.
    """
    outs = (
        daily.where(F.col("stockout_flag") & F.col("region").isNotNull())
        .groupBy("date", "product")
        .agg(F.count(F.lit(1)).alias("_outs"))
    )
    donors = daily.where(F.col("overflow_flag") & F.col("region").isNotNull()).select(
        "date",
        "product",
        "region",
        "stock_level",
        F.coalesce(F.col("stockout_flag"), F.lit(False)).alias("_self_out"),
    )
    return (
        donors.join(outs, ["date", "product"], "inner")
        .withColumn("partners", F.col("_outs") - F.col("_self_out").cast("long"))
        .where(F.col("partners") > 0)
        .select("date", "product", "region", "stock_level", "partners")
    )


def imbalance_kpis(daily: DataFrame) -> DataFrame:
    """Days with any imbalance event and mean idle stock per event.

    The mean weights each donor by its number of partners (as the event list
    does), is cut toward zero to an integer, and is 0 without events.
    """
    pairs = donor_partners(daily)
    stats = pairs.agg(
        F.countDistinct("date").alias("days"),
        F.sum(F.col("stock_level").cast("long") * F.col("partners")).alias("_idle"),
        F.sum("partners").alias("_events"),
    )
    return stats.select(
        "days",
        F.coalesce(F.call_function("div", F.col("_idle"), F.col("_events")), F.lit(0))
        .cast("long")
        .alias("avg_idle_stock"),
    )


def imbalance_by_donor(daily: DataFrame) -> DataFrame:
    """Per product and overflowing region: event days and mean idle stock (0 dp)."""
    pairs = donor_partners(daily)
    grouped = pairs.groupBy("product", F.col("region").alias("overflow_region")).agg(
        F.countDistinct("date").alias("days"),
        F.sum(F.col("stock_level").cast("long") * F.col("partners")).alias("_idle"),
        F.sum("partners").alias("_events"),
    )
    return grouped.select(
        "product",
        "overflow_region",
        "days",
        round_ratio("_idle", "_events", 0).alias("avg_idle_stock"),
    ).orderBy(
        F.col("product").asc_nulls_last(),
        F.col("days").desc(),
        F.col("overflow_region").asc_nulls_last(),
    )


def imbalance_by_pair(events: DataFrame) -> DataFrame:
    """Transfer candidates per product and region pair, most days first.

    route reads ``overflow -> stockout``; mean_days and mean_idle_stock are the
    plain means over all output rows (of the rounded avg_idle_stock).
    """
    grouped = events.groupBy("product", "overflow_region", "stockout_region").agg(
        F.countDistinct("date").alias("days"),
        F.sum(F.col("idle_stock").cast("long")).alias("_idle"),
        F.count(F.lit(1)).alias("_n"),
    )
    pairs = grouped.select(
        "product",
        "overflow_region",
        "stockout_region",
        F.concat_ws(" -> ", "overflow_region", "stockout_region").alias("route"),
        "days",
        round_ratio("_idle", "_n", 0).alias("avg_idle_stock"),
    )
    # The means over all pairs are a one-row aggregate broadcast back, so the
    # pair table (which grows with the product range) is never gathered in one task.
    means = pairs.agg(
        F.avg("days").alias("mean_days"), F.avg("avg_idle_stock").alias("mean_idle_stock")
    )
    return pairs.crossJoin(F.broadcast(means)).orderBy(
        F.col("days").desc(), F.col("product").asc_nulls_last(), F.col("route")
    )


CORRELATION_SCHEMA = "product string, region_a string, region_b string, corr double"


def _product_correlations(pdf: pd.DataFrame) -> pd.DataFrame:
    """Pearson correlation of every region pair of one product over common dates."""
    product = pdf["product"].iloc[0]
    regions = np.array(sorted(pdf["region"].unique()), dtype=object)
    dates = pd.Index(sorted(pdf["date"].unique()))
    present = pdf[pdf["stock_level"].notna()]
    r_idx = pd.Index(regions).get_indexer(present["region"])
    d_idx = dates.get_indexer(present["date"])
    values = present["stock_level"].astype("int64").to_numpy()

    # Each value is high * 2^16 + low, so all sums over the dates stay exact in
    # int64; the halves are put together as Python integers, once per pair.
    high = np.zeros((len(dates), len(regions)), np.int64)
    low, m = np.zeros_like(high), np.zeros_like(high)
    high[d_idx, r_idx], low[d_idx, r_idx], m[d_idx, r_idx] = values >> 16, values & 0xFFFF, 1

    # Regions are sorted, so i > j gives region_a > region_b: each pair once.
    i, j = np.tril_indices(len(regions), k=-1)

    def joined(*parts: np.ndarray) -> np.ndarray:
        """The sum of parts[p] * 2^(16 p)."""
        return sum(part.astype(object) << (16 * p) for p, part in enumerate(parts))

    both = m.T @ m  # common dates of (a, b)
    cross = high.T @ low
    square = [(x * y).T @ m for x, y in ((low, low), (2 * high, low), (high, high))]
    total = [x.T @ m for x in (low, high)]
    k = both[i, j].astype(object)
    # Sums of each of the two over the dates where the other is present.
    sa, sb = joined(*(t[i, j] for t in total)), joined(*(t[j, i] for t in total))
    sab = joined((low.T @ low)[i, j], cross[i, j] + cross[j, i], (high.T @ high)[i, j])
    cov = k * sab - sa * sb
    var_a = k * joined(*(s[i, j] for s in square)) - sa * sa
    var_b = k * joined(*(s[j, i] for s in square)) - sb * sb
    defined = ((k >= 2) & (var_a > 0) & (var_b > 0)).astype(bool)
    scale = np.sqrt(var_a.astype(float)) * np.sqrt(var_b.astype(float))
    corr = np.where(defined, cov.astype(float) / np.where(defined, scale, 1.0), np.nan)
    return pd.DataFrame(
        {
            "product": product,
            "region_a": regions[i],
            "region_b": regions[j],
            "corr": pd.Series(corr).where(defined, None),
        }
    )


def stock_correlation(daily: DataFrame) -> DataFrame:
    """Pearson correlation (2 dp) of daily stock between every two regions per product.

    Pairs have region_a > region_b by code point; the correlation is over the
    dates where both have a stock value, NULL with fewer than two such dates or
    a constant series. One group per product holds at most one row per date
    and region (cells are unique), so the group size is bounded by the
    calendar times the region count.
    """
    series = daily.where(F.col("product").isNotNull() & F.col("region").isNotNull()).select(
        "product", "region", "date", "stock_level"
    )
    corr = series.groupBy("product").applyInPandas(_product_correlations, CORRELATION_SCHEMA)
    return corr.select(
        "product", "region_a", "region_b", round_double("corr", 2).alias("corr")
    ).orderBy("product", "region_a", "region_b")


def negative_gap_days(daily: DataFrame) -> DataFrame:
    """Days with supply_gap < 0 per region and product, most first."""
    return (
        daily.groupBy("region", "product")
        .agg(F.count_if(F.col("supply_gap") < 0).alias("short_days"), F.count(F.lit(1)).alias("days"))
        .orderBy(
            F.col("short_days").desc(),
            F.col("region").asc_nulls_last(),
            F.col("product").asc_nulls_last(),
        )
    )


def obt_quality(daily: DataFrame) -> DataFrame:
    """Share of orders never delivered (1 dp) and rows with strictly negative stock."""
    stats = daily.agg(
        F.sum("order_count").alias("orders"),
        F.sum("undelivered_orders").alias("undelivered"),
        F.count_if(F.col("stock_level") < 0).alias("negative_stock_rows"),
    )
    return stats.select(
        "orders",
        "undelivered",
        pct("undelivered", "orders", 1).alias("undelivered_pct"),
        "negative_stock_rows",
    )


# DuckDB SQL stating each stock query over the raw tables; it extends the
# daily-table CTEs (daily, active) of the gold module. Imbalance figures are
# computed here from the explicit pair join, as the definition states them.
INVENTORY_SUMMARY_SQL = f"""
WITH silver_inventory AS ({SILVER_INVENTORY_SQL})
SELECT count(*) FILTER (WHERE stockout_flag) AS stockouts,
       count(*) FILTER (WHERE overflow_flag) AS overflows,
       {sql_mean_of_ratios("stock_level", "warehouse_capacity", 3)} AS avg_utilization,
       count(*) AS rows
FROM silver_inventory
"""


def _frequency_sql(flag: str, name: str) -> str:
    return DAILY_TABLE_CTES_SQL + f"""
SELECT region, product, count(*) AS days, count(*) FILTER (WHERE {flag}) AS {name}_days,
       {sql_pct(f"count(*) FILTER (WHERE {flag})", "count(*)", 2)} AS {name}_pct
FROM daily GROUP BY ALL ORDER BY {name}_pct DESC, region, product
"""


STOCKOUT_FREQUENCY_SQL = _frequency_sql("stockout_flag", "stockout")
OVERFLOW_FREQUENCY_SQL = _frequency_sql("overflow_flag", "overflow")

REGION_STOCK_PROFILE_SQL = DAILY_TABLE_CTES_SQL + f"""
SELECT region,
       {sql_pct("count(*) FILTER (WHERE stockout_flag)", "count(*)", 1)} AS stockout_pct,
       {sql_pct("count(*) FILTER (WHERE overflow_flag)", "count(*)", 1)} AS overflow_pct,
       {sql_round_ratio("sum(stock_level)", "count(stock_level)", 0)} AS avg_stock
FROM daily GROUP BY region ORDER BY stockout_pct DESC, region
"""

def _flag_rate_sql(flag: str) -> str:
    return DAILY_TABLE_CTES_SQL + f"""
SELECT region, 'Q' || CAST(quarter(date) AS VARCHAR) AS period,
       {sql_pct(f"count(*) FILTER (WHERE {flag})", "count(*)", 1)} AS rate_pct
FROM daily GROUP BY 1, 2 ORDER BY 1, 2
"""


FLAG_RATE_BY_REGION_PERIOD_SQL = _flag_rate_sql("stockout_flag")
OVERFLOW_RATE_BY_REGION_PERIOD_SQL = _flag_rate_sql("overflow_flag")

STOCKOUT_BY_PRODUCT_PERIOD_SQL = DAILY_TABLE_CTES_SQL + f"""
SELECT product, 'Q' || CAST(quarter(date) AS VARCHAR) AS period,
       {sql_pct("count(*) FILTER (WHERE stockout_flag)", "count(*)", 1)} AS stockout_pct
FROM daily GROUP BY 1, 2 ORDER BY 1, 2
"""

STOCKOUT_DAYS_BY_REGION_SQL = DAILY_TABLE_CTES_SQL + """,
days AS (SELECT region, count(DISTINCT date) AS days FROM daily WHERE stockout_flag GROUP BY region)
SELECT region, days, row_number() OVER (ORDER BY days DESC, region) = 1 AS is_worst
FROM days ORDER BY days DESC, region
"""

_EVENTS_CTE = """,
events AS (
    SELECT a.date, a.product, a.region AS overflow_region, b.region AS stockout_region,
           a.stock_level AS idle_stock
    FROM {source} a JOIN {source} b
      ON a.date = b.date AND a.product = b.product AND a.region <> b.region
    WHERE a.overflow_flag AND b.stockout_flag)
"""

_KPIS_SELECT = """
SELECT count(DISTINCT date) AS days,
       coalesce(CAST(CASE WHEN sum(idle_stock) < 0 THEN -((-sum(idle_stock)) // count(*))
                          ELSE sum(idle_stock) // count(*) END AS BIGINT), 0) AS avg_idle_stock
FROM events
"""

IMBALANCE_EVENTS_SQL = DAILY_TABLE_CTES_SQL + _EVENTS_CTE.format(source="daily") + """
SELECT * FROM events
"""

IMBALANCE_KPIS_SQL = DAILY_TABLE_CTES_SQL + _EVENTS_CTE.format(source="daily") + _KPIS_SELECT

SLICED_IMBALANCE_KPIS_SQL = (
    DAILY_TABLE_CTES_SQL
    + """,
slice AS (
    SELECT * FROM daily
    WHERE region IN ('NA', 'EU') AND product IN ('A', 'B')
      AND date BETWEEN DATE '2024-04-01' AND DATE '2024-09-30')"""
    + _EVENTS_CTE.format(source="slice")
    + _KPIS_SELECT
)

IMBALANCE_BY_DONOR_SQL = DAILY_TABLE_CTES_SQL + _EVENTS_CTE.format(source="daily") + f"""
SELECT product, overflow_region, count(DISTINCT date) AS days,
       {sql_round_ratio("sum(idle_stock)", "count(*)", 0)} AS avg_idle_stock
FROM events GROUP BY ALL ORDER BY product, days DESC, overflow_region
"""

IMBALANCE_BY_PAIR_SQL = DAILY_TABLE_CTES_SQL + _EVENTS_CTE.format(source="daily") + f""",
pairs AS (
    SELECT product, overflow_region, stockout_region,
           overflow_region || ' -> ' || stockout_region AS route,
           count(DISTINCT date) AS days,
           {sql_round_ratio("sum(idle_stock)", "count(*)", 0)} AS avg_idle_stock
    FROM events GROUP BY ALL)
SELECT *, avg(days) OVER () AS mean_days, avg(avg_idle_stock) OVER () AS mean_idle_stock
FROM pairs ORDER BY days DESC, product, route
"""

STOCK_CORRELATION_SQL = DAILY_TABLE_CTES_SQL + """,
series AS (
    SELECT product, region, date, stock_level FROM daily
    WHERE product IS NOT NULL AND region IS NOT NULL),
members AS (SELECT DISTINCT product, region FROM series),
pairs AS (
    SELECT a.product, a.region AS region_a, b.region AS region_b
    FROM members a JOIN members b ON a.product = b.product AND a.region > b.region),
stats AS (
    SELECT a.product, a.region AS region_a, b.region AS region_b, count(*) AS n,
           var_pop(a.stock_level) AS va, var_pop(b.stock_level) AS vb,
           corr(a.stock_level, b.stock_level) AS r
    FROM series a JOIN series b
      ON a.product = b.product AND a.date = b.date AND a.region > b.region
    WHERE a.stock_level IS NOT NULL AND b.stock_level IS NOT NULL
    GROUP BY ALL)
SELECT pairs.product, pairs.region_a, pairs.region_b,
       CASE WHEN n >= 2 AND va > 0 AND vb > 0 THEN round(r, 2) END AS corr
FROM pairs LEFT JOIN stats USING (product, region_a, region_b)
ORDER BY 1, 2, 3
"""

NEGATIVE_GAP_DAYS_SQL = DAILY_TABLE_CTES_SQL + """
SELECT region, product, count(*) FILTER (WHERE supply_gap < 0) AS short_days, count(*) AS days
FROM daily GROUP BY ALL ORDER BY short_days DESC, region, product
"""

OBT_QUALITY_SQL = DAILY_TABLE_CTES_SQL + f"""
SELECT CAST(sum(order_count) AS BIGINT) AS orders,
       CAST(sum(undelivered_orders) AS BIGINT) AS undelivered,
       {sql_pct("sum(undelivered_orders)", "sum(order_count)", 1)} AS undelivered_pct,
       count(*) FILTER (WHERE stock_level < 0) AS negative_stock_rows
FROM daily
"""
