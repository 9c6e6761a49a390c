"""Silver layer: cleaning and enrichment of the raw feeds.

Orders keep every row (copies included) and gain lead time, signed delay and an
on-time flag. Production and inventory keep one row per daily cell
(date, region, product) and gain capacity ratios and flags.

Deduplication is a top-1 per key written as an aggregation (the minimum of a
struct of the ranking columns), so each task combines its copies before the
shuffle and a hot key ships at most one row per map task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow import schemas


def enrich_orders(orders: DataFrame) -> DataFrame:
    """Silver orders: every order row plus lead_time_days, delay_days, on_time.

    lead_time_days = delivered - ordered and delay_days = delivered - promised,
    in days (negative when early); on_time = delay_days <= 0. Each is NULL when
    an operand is NULL, so an undelivered order has all three NULL.
    """
    delivered = F.col("actual_delivery_date")
    delay = F.datediff(delivered, F.col("requested_delivery_date"))
    return orders.select(
        *[F.col(c) for c in schemas.ORDERS.fieldNames()],
        F.datediff(delivered, F.col("order_date")).alias("lead_time_days"),
        delay.alias("delay_days"),
        (delay <= 0).alias("on_time"),
    )


def distinct_orders(orders: DataFrame) -> DataFrame:
    """Drop order rows that are exact copies of another row (opt-in cleaning).

    NULLs compare equal and text is exact, so rows differing only by a NULL,
    by case or by a trailing space all stay. Rows are dealt out before copies are
    dropped: nearly all differ, so looking for copies while reading would hold
    every row of an input split in memory and remove next to nothing.
    """
    columns = schemas.ORDERS.fieldNames()
    return orders.select(*columns).repartition(*columns).distinct()


def dedup_by_key(df: DataFrame, key: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Keep one row per ``key``: the first by ``order_by`` ascending, NULLs last.

    NULL keys group together. The survivor is the smallest of a struct of
    (is-NULL flag, value) pairs over ``order_by`` and then every other column,
    so it is fully determined: the result does not depend on partitioning and
    applying it twice changes nothing. As an aggregation it is combined
    map-side (a hot key ships one row per task), and its output is known to be
    unique on ``key``, which lets Spark drop a left join to it when a query
    reads none of its columns.
    """
    rest = [c for c in df.columns if c not in key and c not in order_by]
    ranked = [*order_by, *rest]
    fields = []
    for i, c in enumerate(ranked):
        fields += [F.col(c).isNull().alias(f"_n{i}"), F.col(c).alias(f"_v{i}")]
    first = df.groupBy(*key).agg(F.min(F.struct(*fields)).alias("_first"))
    return first.select(
        *key, *[F.col(f"_first._v{i}").alias(c) for i, c in enumerate(ranked)]
    ).select(*df.columns)


def enrich_production(production: DataFrame) -> DataFrame:
    """Silver production: one row per (date, region, product) with utilization.

    The survivor of a repeated cell is the first by plant, produced_quantity,
    production_capacity (ascending, NULLs last), so a second plant reporting a
    cell already reported is dropped. utilization_rate = output / capacity is
    NULL for zero capacity; over_capacity = output > capacity.
    """
    kept = dedup_by_key(
        production.select(*schemas.PRODUCTION.fieldNames()),
        schemas.CELL,
        ("plant", "produced_quantity", "production_capacity"),
    )
    out, cap = F.col("produced_quantity"), F.col("production_capacity")
    return kept.select(
        *schemas.PRODUCTION.fieldNames(),
        F.try_divide(out.cast("double"), F.when(cap != 0, cap)).alias("utilization_rate"),
        (out > cap).alias("over_capacity"),
    )


def enrich_inventory(inventory: DataFrame) -> DataFrame:
    """Silver inventory: one row per (date, region, product) with stock flags.

    The survivor of a repeated cell is the first by stock_level, then
    warehouse_capacity (ascending, NULLs last). stockout_flag = stock <= 0,
    overflow_flag = stock > capacity, warehouse_utilization = stock / capacity
    (NULL for zero capacity).
    """
    kept = dedup_by_key(
        inventory.select(*schemas.INVENTORY.fieldNames()),
        schemas.CELL,
        ("stock_level", "warehouse_capacity"),
    )
    stock, cap = F.col("stock_level"), F.col("warehouse_capacity")
    return kept.select(
        *schemas.INVENTORY.fieldNames(),
        (stock <= 0).alias("stockout_flag"),
        (stock > cap).alias("overflow_flag"),
        F.try_divide(stock.cast("double"), F.when(cap != 0, cap)).alias("warehouse_utilization"),
    )


# DuckDB SQL stating each silver table over the raw tables (order_book,
# plant_output, stock_positions), used to test the Spark plans.
SILVER_ORDERS_SQL = """
SELECT order_id, region, product, order_date, requested_delivery_date, actual_delivery_date,
       quantity,
       CAST(date_diff('day', order_date, actual_delivery_date) AS INTEGER) AS lead_time_days,
       CAST(date_diff('day', requested_delivery_date, actual_delivery_date) AS INTEGER) AS delay_days,
       date_diff('day', requested_delivery_date, actual_delivery_date) <= 0 AS on_time
FROM order_book
"""

SILVER_PRODUCTION_SQL = """
SELECT date, plant, region, product, produced_quantity, production_capacity,
       CASE WHEN production_capacity <> 0
            THEN CAST(produced_quantity AS DOUBLE) / production_capacity END AS utilization_rate,
       produced_quantity > production_capacity AS over_capacity
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY date, region, product
        ORDER BY plant ASC NULLS LAST, produced_quantity ASC NULLS LAST,
                 production_capacity ASC NULLS LAST) AS rn
    FROM plant_output)
WHERE rn = 1
"""

SILVER_INVENTORY_SQL = """
SELECT date, region, product, stock_level, warehouse_capacity,
       stock_level <= 0 AS stockout_flag,
       stock_level > warehouse_capacity AS overflow_flag,
       CASE WHEN warehouse_capacity <> 0
            THEN CAST(stock_level AS DOUBLE) / warehouse_capacity END AS warehouse_utilization
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY date, region, product
        ORDER BY stock_level ASC NULLS LAST, warehouse_capacity ASC NULLS LAST) AS rn
    FROM stock_positions)
WHERE rn = 1
"""

DISTINCT_ORDERS_SQL = "SELECT DISTINCT * FROM order_book"
