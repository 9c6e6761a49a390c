"""Stock redistribution: which region sends how many units to which."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockflow.operators.silver import SILVER_INVENTORY_SQL


def transfer_plan(silver_inventory: DataFrame) -> DataFrame:
    """(date, product, from_region, to_region, units) that end as many stockouts as stock allows.

    A region above its capacity offers the excess, and one without stock needs as
    many units as end its stockout. Offers are laid end to end, largest first, and
    so are needs; where the two lines overlap, units move. Ties go to the smaller
    region name. Days and products stand alone.

    The lines are never cut into units. Their ends, sorted together, split them into
    stretches with one giver and one taker each, which the next end of either kind
    names. That takes one shuffle by date and product.
    """
    stock, room = F.col("stock_level").cast("long"), F.greatest(F.col("warehouse_capacity"), F.lit(0))
    excess = F.when(F.col("warehouse_capacity").isNotNull(), stock - room)
    sides = silver_inventory.select(
        "date",
        "product",
        "region",
        (stock <= 0).alias("needs"),
        F.when(stock <= 0, 1 - stock).otherwise(excess).alias("units"),
    ).where("units > 0")

    cell = Window.partitionBy("date", "product")
    line = cell.orderBy("needs", F.desc("units"), "region").rowsBetween(Window.unboundedPreceding, 0)
    end = F.when(F.col("needs"), F.sum(F.when(F.col("needs"), F.col("units"))).over(line)).otherwise(F.sum("units").over(line))
    ends = sides.withColumn("end", end)

    forward = cell.orderBy("end", "needs")
    onward = forward.rowsBetween(0, Window.unboundedFollowing)
    owner = F.struct("region")
    stretches = ends.select(
        "date",
        "product",
        F.first(F.when(~F.col("needs"), owner), ignorenulls=True).over(onward).alias("giver"),
        F.first(F.when(F.col("needs"), owner), ignorenulls=True).over(onward).alias("taker"),
        (F.col("end") - F.coalesce(F.lag("end").over(forward), F.lit(0))).alias("units"),
    )
    return stretches.where("giver is not null and taker is not null and units > 0").select(
        "date", "product", F.col("giver.region").alias("from_region"), F.col("taker.region").alias("to_region"), "units"
    )


# DuckDB SQL: both lines as ranges of unit numbers, joined where they overlap.
TRANSFER_PLAN_SQL = f"""
WITH silver_inventory AS ({SILVER_INVENTORY_SQL}),
offers AS (
    SELECT date, product, region, stock_level::BIGINT - greatest(warehouse_capacity, 0) AS n,
           sum(n) OVER (PARTITION BY date, product ORDER BY n DESC, region ROWS UNBOUNDED PRECEDING) AS last
    FROM silver_inventory
    WHERE warehouse_capacity IS NOT NULL AND stock_level > greatest(warehouse_capacity, 0)),
needs AS (
    SELECT date, product, region, 1 - stock_level::BIGINT AS n,
           sum(n) OVER (PARTITION BY date, product ORDER BY n DESC, region ROWS UNBOUNDED PRECEDING) AS last
    FROM silver_inventory WHERE stock_level <= 0)
SELECT o.date, o.product, o.region AS from_region, w.region AS to_region,
       (least(o.last, w.last) - greatest(o.last - o.n, w.last - w.n))::BIGINT AS units
FROM offers o JOIN needs w ON o.date = w.date AND o.product = w.product
WHERE least(o.last, w.last) > greatest(o.last - o.n, w.last - w.n)
"""
