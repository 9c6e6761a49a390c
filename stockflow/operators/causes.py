"""Root causes and what-if scenarios: stockouts against punctuality.

Stockout exposure asks, for every delivered order, whether its region and
product ran out of stock on any day between its order date and its delivery
date. Written naively that is a range join: each order against every stockout
day of its series, and a hot product makes one join key huge.

Here it becomes an exact equi-join. Each stockout day ``s`` of a series, with
previous stockout day ``p``, owns the calendar days ``(p, s]``: for any order
placed on one of them, ``s`` is the next stockout on or after the order date.
Exploding those intervals gives one row per (region, product, day) with its
next stockout date, at most one calendar per series. An order then looks up
its own order day (clamped to the first stock date) and is exposed when that
next stockout falls on or before its delivery date. One match per order row,
no residual predicate, and AQE can split a skewed join key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockflow.functions import (
    count_true,
    pct,
    period_label,
    round_ratio,
    sql_mean_of_hundredths,
    sql_pct,
    sql_round_ratio,
)
from stockflow.operators.gold import DAILY_TABLE_CTES_SQL, active, filter_slice
from stockflow.operators.rollup import roll_up, summed
from stockflow.operators.silver import SILVER_INVENTORY_SQL, SILVER_ORDERS_SQL


def next_stockout_calendar(silver_inventory: DataFrame, delivered: DataFrame, kinds: Sequence[str] = ()) -> DataFrame:
    """(region, product, day, next_stockout) for the days on which an order could meet that stockout.

    Stockouts that differ in a column of ``kinds`` have calendars of their own, with those columns.

    An interval starts after the series' previous stockout, and no earlier than
    the longest delivery time before this one: an order placed before that had
    arrived. Stockout cells with a NULL region or product are left out, since
    they can match no order.
    """
    longest = delivered.agg(
        F.greatest(F.max(F.datediff("actual_delivery_date", "order_date")), F.lit(0)).alias("_longest")
    )
    outs = silver_inventory.where(
        F.col("stockout_flag") & F.col("region").isNotNull() & F.col("product").isNotNull()
    ).select("region", "product", *kinds, "date")
    previous = F.lag("date").over(Window.partitionBy("region", "product", *kinds).orderBy("date"))
    intervals = outs.withColumn("_previous", previous).crossJoin(F.broadcast(longest))
    start = F.greatest(F.date_add("_previous", 1), F.date_sub("date", F.col("_longest")))
    return intervals.select(
        "region",
        "product",
        *kinds,
        F.explode(F.sequence(start, F.col("date"))).alias("day"),
        F.col("date").alias("next_stockout"),
    )


def stockout_exposure(silver_orders: DataFrame, silver_inventory: DataFrame) -> DataFrame:
    """One row per delivered order row with had_stockout for its order id.

    A row is exposed when a stockout day of its region and product lies
    between its order date and delivery date, both included; a delivery before
    its order date matches nothing. The flag is shared by every delivered row
    of the same order_id.
    """
    delivered = silver_orders.where(F.col("actual_delivery_date").isNotNull()).select(
        "order_id", "region", "product", "order_date", "actual_delivery_date", "on_time"
    )
    # Calendar days and exposed ids come once each, so their parts are even and fit a
    # hash table: the orders, many times more, need no sorting for either join.
    calendar = next_stockout_calendar(silver_inventory, delivered).hint("shuffle_hash")
    exposed_ids = (
        delivered.withColumn("day", F.col("order_date"))
        .join(calendar, ["region", "product", "day"], "inner")
        .where(F.col("next_stockout") <= F.col("actual_delivery_date"))
        .select(F.col("order_id").alias("_exposed_id"))
        .distinct()
    )
    # Distinct ids are combined map-side, so many copies of one id cost one row
    # per task; the join back by id is one AQE can split on a hot id.
    return delivered.join(
        exposed_ids.hint("shuffle_hash"), delivered["order_id"] == exposed_ids["_exposed_id"], "left"
    ).select(
        "order_id",
        "region",
        "product",
        "order_date",
        "on_time",
        F.col("_exposed_id").isNotNull().alias("had_stockout"),
    )


def exposure_impact(exposure: DataFrame) -> DataFrame:
    """Size, share and on-time rate (1 dp) of exposed and unexposed delivered rows."""
    groups = exposure.groupBy("had_stockout").agg(
        F.count(F.lit(1)).alias("orders"), count_true("on_time").alias("_on_time")
    )
    whole = Window.partitionBy()
    return groups.select(
        "had_stockout",
        "orders",
        pct("orders", F.sum("orders").over(whole), 1).alias("share_pct"),
        pct("_on_time", "orders", 1).alias("otif_pct"),
    ).orderBy("had_stockout")


def coverable_stockouts(silver_inventory: DataFrame) -> DataFrame:
    """Stockout rows with ``coverable``: whether another region's stock of the product overflowed that day."""
    idle = (
        silver_inventory.where("overflow_flag and region is not null")
        .groupBy("date", "product")
        .agg(F.count(F.lit(1)).alias("_overflows"))
    )
    own = F.coalesce("overflow_flag", F.lit(False)).cast("long")
    return (
        silver_inventory.where("stockout_flag")
        .join(idle, ["date", "product"], "left")
        .withColumn("coverable", F.coalesce(F.col("_overflows") > own, F.lit(False)))
    )


def late_order_causes(silver_orders: DataFrame, silver_inventory: DataFrame) -> DataFrame:
    """Late order rows per region, product and likely cause, with their delay and share (1 dp).

    An order meets the stockouts of its region and product between order and delivery;
    rows of one order_id share what any of them meets. ``misplaced``: on one of those days
    another region had more stock than room. ``short``: no region had. ``no_stockout``: it met none.
    """
    delivered = silver_orders.where(F.col("actual_delivery_date").isNotNull())
    calendar = next_stockout_calendar(coverable_stockouts(silver_inventory), delivered, ["coverable"])
    met = (
        delivered.select("order_id", "region", "product", F.col("order_date").alias("day"), "actual_delivery_date")
        .join(calendar, ["region", "product", "day"])
        .where(F.col("next_stockout") <= F.col("actual_delivery_date"))
        .groupBy("order_id")
        .agg(F.bool_or("coverable").alias("coverable"))
    )
    cause = F.when(F.col("coverable"), "misplaced").when(~F.col("coverable"), "short").otherwise("no_stockout")
    late = delivered.where("delay_days > 0").select("order_id", "region", "product", "delay_days")
    pair = Window.partitionBy("region", "product")
    return (
        late.join(met, "order_id", "left")
        .groupBy("region", "product", cause.alias("cause"))
        .agg(F.count(F.lit(1)).alias("late_orders"), F.sum("delay_days").alias("delay_days"))
        .withColumn("share_pct", pct("late_orders", F.sum("late_orders").over(pair), 1))
    )


def otif_by_same_day_stockout(daily: DataFrame) -> DataFrame:
    """OTIF (1 dp) of orders placed on stockout days against the other days."""
    stats = active(summed(daily)).agg(
        F.sum("out_on_time").alias("_k_with"),
        F.sum("out_orders").alias("_n_with"),
        (F.sum("on_time_orders") - F.sum("out_on_time")).alias("_k_without"),
        (F.sum("order_count") - F.sum("out_orders")).alias("_n_without"),
    )
    return stats.select(
        F.coalesce(pct("_k_with", "_n_with", 1), F.lit(0.0)).alias("otif_with"),
        F.coalesce(pct("_k_without", "_n_without", 1), F.lit(0.0)).alias("otif_without"),
    )


def delay_kpis(daily: DataFrame) -> DataFrame:
    """Late orders as a share of orders, and stockout dates as a share of all dates (1 dp)."""
    stats = summed(daily).agg(
        F.sum(F.when(F.col("order_count") > 0, F.col("late_orders"))).alias("_late"),
        F.sum(F.when(F.col("order_count") > 0, F.col("order_count"))).alias("_orders"),
        F.countDistinct(F.when(F.col("outs") > 0, F.col("date"))).alias("_out_days"),
        F.countDistinct("date").alias("_days"),
    )
    return stats.select(
        pct("_late", "_orders", 1).alias("late_pct"),
        F.coalesce(pct("_out_days", "_days", 1), F.lit(0.0)).alias("stockout_day_pct"),
    )


def stockout_delay_by_period(daily: DataFrame, grain: str = "quarter") -> DataFrame:
    """Per period: stockout share of rows (1 dp), mean daily delay (2 dp), peak marker."""
    labelled = summed(daily).withColumn("period", period_label("date", grain))
    grouped = labelled.groupBy("period").agg(
        pct(F.sum("outs"), F.sum("rows"), 1).alias("stockout_pct"),
        round_ratio(F.sum("delay"), F.sum("delays") * 100, 2).alias("avg_delay"),
    )
    peak = Window.orderBy(F.col("stockout_pct").desc_nulls_last(), F.col("period").asc_nulls_last())
    return grouped.withColumn("is_peak", F.row_number().over(peak) == 1).orderBy(
        F.col("period").asc_nulls_last()
    )


def stockout_free_otif(daily: DataFrame, exposure: DataFrame) -> DataFrame:
    """What-if OTIF if exposed orders were on time as often as unexposed ones.

    current = 100 K / N over active rows; potential = 100 (K + E (u - e)) / N,
    where E counts exposed rows and e, u are the on-time shares of exposed and
    unexposed rows (0 for an empty group). Exposure rows count when their
    region and product occur in ``daily`` and their order date lies within its
    first and last date. The potential is rounded from its exact rational value.
    """
    # A small roll-up answers what was ordered, and which regions, products and dates occur.
    cells = roll_up(daily, ["region", "product"])
    totals = active(cells).agg(F.sum("order_count").alias("_n"), F.sum("on_time_orders").alias("_k"))
    bounds = cells.agg(F.min("first_date").alias("_lo"), F.max("last_date").alias("_hi"))
    kept = (
        exposure.join(cells.select("region").distinct(), "region", "left_semi")
        .join(cells.select("product").distinct(), "product", "left_semi")
        .crossJoin(F.broadcast(bounds))
        .where(F.col("order_date").between(F.col("_lo"), F.col("_hi")))
    )
    groups = kept.agg(*exposure_counts())
    return totals.crossJoin(F.broadcast(groups)).select(*stockout_free_rates())


def exposure_counts() -> list[Column]:
    """Aggregates: exposed rows, those on time, unexposed rows, those on time."""
    met, on_time = F.col("had_stockout"), F.coalesce(F.col("on_time"), F.lit(False))
    counts = {"_e": met, "_ke": met & on_time, "_u": ~met, "_ku": ~met & on_time}
    return [F.count_if(rows).alias(name) for name, rows in counts.items()]


def stockout_free_rates() -> list[Column]:
    """current_pct, potential_pct and gain_pp from summed counts.

    ``_n`` and ``_k`` count orders and those on time; ``_e``, ``_ke``, ``_u`` and
    ``_ku`` count exposed and unexposed delivered rows and those on time.
    """
    wide = "decimal(38,0)"
    n, k, e, ke, u, ku = (F.col(c).cast(wide) for c in ("_n", "_k", "_e", "_ke", "_u", "_ku"))
    # 100 (K - ke + E ku / U) / N as one fraction; with U = 0 the u term is 0.
    numerator = F.when(u > 0, ((k - ke) * u + e * ku) * 100).otherwise((k - ke) * 100)
    denominator = F.when(u > 0, u * n).otherwise(n)
    current = pct("_k", "_n", 1)
    potential = round_ratio(numerator, denominator, 1, wide=True)
    return [
        current.alias("current_pct"),
        potential.alias("potential_pct"),
        F.round(potential - current, 1).alias("gain_pp"),
    ]


def sliced_stockout_free_otif(
    daily: DataFrame,
    exposure: DataFrame,
    regions: Sequence[str] | None,
    products: Sequence[str] | None,
    start: str | None,
    end: str | None,
) -> DataFrame:
    """The stockout what-if for one dashboard slice.

    Exposure is computed over all data first, so a stockout outside the slice
    still exposes an order; it is then cut to the slice's observed regions,
    products and date bounds.
    """
    return stockout_free_otif(filter_slice(daily, regions, products, start, end), exposure)


SLA_DAYS = (5, 6, 7, 8, 10)


def sla_scenarios(
    daily: DataFrame, slas: Sequence[int] = SLA_DAYS, base_sla: int = 5
) -> DataFrame:
    """OTIF (1 dp) if each promise in ``slas`` replaced the ``base_sla`` promise.

    Late orders of a cell count as on time when the cell's mean delay is at
    most ``sla - base_sla``; roll-ups know this for ``rollup.GRACE_DAYS`` only. One
    pass computes every scenario.
    """
    rows = active(summed(daily, [s - base_sla for s in slas]))
    sums = [F.sum(f"late_within_{s - base_sla}").alias(f"_extra_{i}") for i, s in enumerate(slas)]
    stats = rows.agg(
        F.sum("order_count").alias("_n"), F.sum("on_time_orders").alias("_k"), *sums
    )
    scenarios = F.array(
        *[
            F.struct(
                F.lit(int(s)).alias("sla_days"),
                pct(F.col("_k") + F.coalesce(F.col(f"_extra_{i}"), F.lit(0)), "_n", 1).alias(
                    "otif_pct"
                ),
            )
            for i, s in enumerate(slas)
        ]
    )
    return stats.select(F.inline(scenarios)).orderBy("sla_days")


# DuckDB SQL stating each cause and scenario query over the raw tables. The
# exposure looks for a stockout day per row, without the calendar used above.
_EXPOSURE_CTES = """,
empty_days AS (SELECT region AS r, product AS p, date AS day FROM silver_inventory WHERE stockout_flag),
rows_met AS (
    SELECT o.*, EXISTS (
        SELECT 1 FROM empty_days
        WHERE r = o.region AND p = o.product AND day >= o.order_date AND day <= o.actual_delivery_date) AS met
    FROM silver_orders o WHERE o.actual_delivery_date IS NOT NULL),
exposure AS (
    SELECT order_id, region, product, order_date, on_time,
           order_id IS NOT NULL AND bool_or(met) OVER (PARTITION BY order_id) AS had_stockout
    FROM rows_met)
"""

STOCKOUT_EXPOSURE_SQL = DAILY_TABLE_CTES_SQL + _EXPOSURE_CTES + "SELECT * FROM exposure"

EXPOSURE_IMPACT_SQL = DAILY_TABLE_CTES_SQL + _EXPOSURE_CTES + f""",
groups AS (
    SELECT had_stockout, count(*) AS orders, count(*) FILTER (WHERE on_time) AS k
    FROM exposure GROUP BY had_stockout)
SELECT had_stockout, orders, {sql_pct("orders", "sum(orders) OVER ()", 1)} AS share_pct,
       {sql_pct("k", "orders", 1)} AS otif_pct
FROM groups ORDER BY had_stockout
"""

LATE_ORDER_CAUSES_SQL = f"""
WITH o AS ({SILVER_ORDERS_SQL}), i AS ({SILVER_INVENTORY_SQL}),
outs AS (
    SELECT date, region, product,
           EXISTS (SELECT 1 FROM i x WHERE x.date = i.date AND x.product = i.product
                                       AND x.region <> i.region AND x.overflow_flag) AS coverable
    FROM i WHERE stockout_flag),
met AS (
    SELECT order_id, bool_or(coverable) AS coverable
    FROM o JOIN outs s ON s.region = o.region AND s.product = o.product
                      AND s.date BETWEEN o.order_date AND o.actual_delivery_date
    GROUP BY order_id),
late AS (
    SELECT region, product, delay_days,
           CASE coverable WHEN true THEN 'misplaced' WHEN false THEN 'short' ELSE 'no_stockout' END AS cause
    FROM o LEFT JOIN met USING (order_id) WHERE delay_days > 0)
SELECT region, product, cause, count(*) AS late_orders, sum(delay_days)::BIGINT AS delay_days,
       {sql_pct("count(*)", "sum(count(*)) OVER (PARTITION BY region, product)", 1)} AS share_pct
FROM late GROUP BY region, product, cause
"""

OTIF_BY_SAME_DAY_STOCKOUT_SQL = DAILY_TABLE_CTES_SQL + f"""
SELECT coalesce({sql_pct("sum(on_time_orders) FILTER (WHERE stockout_flag)",
                         "sum(order_count) FILTER (WHERE stockout_flag)", 1)}, 0.0) AS otif_with,
       coalesce({sql_pct("sum(on_time_orders) FILTER (WHERE NOT coalesce(stockout_flag, FALSE))",
                         "sum(order_count) FILTER (WHERE NOT coalesce(stockout_flag, FALSE))", 1)},
                0.0) AS otif_without
FROM active
"""

DELAY_KPIS_SQL = DAILY_TABLE_CTES_SQL + f"""
SELECT {sql_pct("sum(late_orders) FILTER (WHERE order_count > 0)",
                "sum(order_count) FILTER (WHERE order_count > 0)", 1)} AS late_pct,
       coalesce({sql_pct("count(DISTINCT date) FILTER (WHERE stockout_flag)",
                         "count(DISTINCT date)", 1)}, 0.0) AS stockout_day_pct
FROM daily
"""

STOCKOUT_DELAY_BY_PERIOD_SQL = DAILY_TABLE_CTES_SQL + f""",
periods AS (
    SELECT 'Q' || CAST(quarter(date) AS VARCHAR) AS period,
           {sql_pct("count(*) FILTER (WHERE stockout_flag)", "count(*)", 1)} AS stockout_pct,
           {sql_mean_of_hundredths("avg_delay", 2)} AS avg_delay
    FROM daily GROUP BY 1)
SELECT period, stockout_pct, avg_delay,
       row_number() OVER (ORDER BY stockout_pct DESC, period) = 1 AS is_peak
FROM periods ORDER BY period
"""


def _stockout_free_sql(source: str) -> str:
    return f""",
totals AS (SELECT sum(order_count) AS n, sum(on_time_orders) AS k FROM {source} WHERE order_count > 0),
bounds AS (SELECT min(date) AS lo, max(date) AS hi FROM {source}),
kept AS (
    SELECT x.* FROM exposure x, bounds
    WHERE x.region IN (SELECT region FROM {source}) AND x.product IN (SELECT product FROM {source})
      AND x.order_date BETWEEN bounds.lo AND bounds.hi),
groups AS (
    SELECT count(*) FILTER (WHERE had_stockout) AS e,
           count(*) FILTER (WHERE had_stockout AND on_time) AS ke,
           count(*) FILTER (WHERE NOT had_stockout) AS u,
           count(*) FILTER (WHERE NOT had_stockout AND on_time) AS ku
    FROM kept),
rates AS (
    SELECT {sql_pct("k", "n", 1)} AS current_pct,
           CASE WHEN u > 0
                THEN {sql_round_ratio("100 * ((k - ke) * u + e * ku)", "u * n", 1)}
                ELSE {sql_round_ratio("100 * (k - ke)", "n", 1)} END AS potential_pct
    FROM totals, groups)
SELECT current_pct, potential_pct, round(potential_pct - current_pct, 1) AS gain_pp FROM rates
"""


STOCKOUT_FREE_OTIF_SQL = DAILY_TABLE_CTES_SQL + _EXPOSURE_CTES + _stockout_free_sql("daily")

SLICED_STOCKOUT_FREE_OTIF_SQL = (
    DAILY_TABLE_CTES_SQL
    + _EXPOSURE_CTES
    + """,
slice AS (
    SELECT * FROM daily
    WHERE region IN ('NA', 'EU') AND product IN ('A', 'B')
      AND date BETWEEN DATE '2024-04-01' AND DATE '2024-09-30')"""
    + _stockout_free_sql("slice")
)

SLA_SCENARIOS_SQL = DAILY_TABLE_CTES_SQL + f"""
SELECT s.sla_days,
       {sql_pct("sum(on_time_orders) + coalesce(sum(late_orders) FILTER (WHERE avg_delay <= s.sla_days - 5), 0)",
                "sum(order_count)", 1)} AS otif_pct
FROM active, (VALUES (5), (6), (7), (8), (10)) AS s(sla_days)
GROUP BY s.sla_days ORDER BY s.sla_days
"""
