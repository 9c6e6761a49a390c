"""Equal-width histograms as tables: (bin, lower, upper, rows).

Bins run from the minimum to the maximum value; the last bin is closed, so the
maximum lands in bin n - 1, and empty bins are kept with 0 rows. When every
value is equal there is one bin. The minimum and maximum come from a one-row
aggregate; binning is a column expression and the counts a partial
aggregation, so nothing but n rows ever leaves the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockflow.operators.silver import SILVER_INVENTORY_SQL

HISTOGRAM_SCHEMA = "bin int, lower double, upper double, rows bigint"


def histogram(values: DataFrame, col: str, bins: int, integral: bool = False) -> DataFrame:
    """Histogram of the non-NULL ``col`` values in ``bins`` equal-width bins.

    ``integral`` bins whole numbers with exact integer arithmetic; otherwise
    the bin is computed in double precision.
    """
    x = values.select(F.col(col).alias("x")).where(F.col("x").isNotNull())
    stats = x.agg(F.min("x").alias("lo"), F.max("x").alias("hi"), F.count(F.lit(1)).alias("n"))
    lo, hi = F.col("lo"), F.col("hi")
    if integral:
        span = F.when(hi > lo, hi.cast("long") - lo.cast("long"))
        raw: Column = F.call_function("div", (F.col("x").cast("long") - lo.cast("long")) * bins, span)
    else:
        raw = F.floor((F.col("x") - lo) * bins / F.when(hi > lo, hi - lo))
    bin_of = F.when(hi == lo, F.lit(0)).otherwise(F.least(raw, F.lit(bins - 1))).cast("int")
    counts = x.crossJoin(F.broadcast(stats)).select(bin_of.alias("bin")).groupBy("bin").agg(
        F.count(F.lit(1)).alias("rows")
    )
    last = F.when(hi == lo, F.lit(0)).otherwise(F.lit(bins - 1))
    grid = stats.where(F.col("n") > 0).select(
        F.explode(F.sequence(F.lit(0), last)).alias("bin"),
        lo.cast("double").alias("lo"),
        hi.cast("double").alias("hi"),
    )

    def edge(b: Column) -> Column:
        return F.col("lo") + b * (F.col("hi") - F.col("lo")) / bins

    return (
        grid.join(counts, "bin", "left")
        .select(
            F.col("bin").cast("int").alias("bin"),
            edge(F.col("bin")).alias("lower"),
            edge(F.col("bin") + 1).alias("upper"),
            F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"),
        )
        .orderBy("bin")
    )


def excess_production_histogram(production: DataFrame, bins: int = 40) -> DataFrame:
    """How far raw output exceeds capacity (positive excess only), 40 bins."""
    excess = production.select(
        (F.col("produced_quantity") - F.col("production_capacity")).alias("excess")
    ).where(F.col("excess") > 0)
    return histogram(excess, "excess", bins, integral=True)


def lead_time_histogram(silver_orders: DataFrame, bins: int = 30) -> DataFrame:
    """Lead time in days of delivered orders (negative ones included), 30 bins."""
    return histogram(silver_orders, "lead_time_days", bins, integral=True)


def delay_histogram(silver_orders: DataFrame, bins: int = 40) -> DataFrame:
    """Signed delay against the promised date of delivered orders, 40 bins."""
    return histogram(silver_orders, "delay_days", bins, integral=True)


def warehouse_utilization_histogram(
    silver_inventory: DataFrame, bins: int = 50, low: float = -0.5, high: float = 2.0
) -> DataFrame:
    """Warehouse utilization kept within [low, high], 50 bins over the kept range."""
    kept = silver_inventory.where(
        F.col("warehouse_utilization").between(F.lit(low), F.lit(high))
    )
    return histogram(kept, "warehouse_utilization", bins)


# DuckDB SQL stating each histogram over the raw tables.
def _histogram_sql(values_sql: str, bins: int, integral: bool) -> str:
    if integral:
        raw = f"((x - lo) * {bins}) // (hi - lo)"
    else:
        raw = f"floor((x - lo) * {bins} / (hi - lo))"
    return f"""
WITH v AS ({values_sql}),
stats AS (SELECT min(x) AS lo, max(x) AS hi, count(*) AS n FROM v),
binned AS (
    SELECT CAST(CASE WHEN hi = lo THEN 0 ELSE least({raw}, {bins - 1}) END AS INTEGER) AS bin
    FROM v, stats),
counts AS (SELECT bin, count(*) AS rows FROM binned GROUP BY bin),
grid AS (
    SELECT CAST(unnest(range(0, CASE WHEN hi = lo THEN 1 ELSE {bins} END)) AS INTEGER) AS bin,
           CAST(lo AS DOUBLE) AS lo, CAST(hi AS DOUBLE) AS hi
    FROM stats WHERE n > 0)
SELECT grid.bin, lo + grid.bin * (hi - lo) / {bins} AS lower,
       lo + (grid.bin + 1) * (hi - lo) / {bins} AS upper,
       coalesce(counts.rows, 0) AS rows
FROM grid LEFT JOIN counts ON counts.bin = grid.bin ORDER BY grid.bin
"""


EXCESS_PRODUCTION_HISTOGRAM_SQL = _histogram_sql(
    "SELECT produced_quantity - production_capacity AS x FROM plant_output "
    "WHERE produced_quantity - production_capacity > 0",
    40,
    True,
)

LEAD_TIME_HISTOGRAM_SQL = _histogram_sql(
    "SELECT date_diff('day', order_date, actual_delivery_date) AS x FROM order_book "
    "WHERE actual_delivery_date IS NOT NULL",
    30,
    True,
)

DELAY_HISTOGRAM_SQL = _histogram_sql(
    "SELECT date_diff('day', requested_delivery_date, actual_delivery_date) AS x FROM order_book "
    "WHERE actual_delivery_date IS NOT NULL AND requested_delivery_date IS NOT NULL",
    40,
    True,
)

WAREHOUSE_UTILIZATION_HISTOGRAM_SQL = _histogram_sql(
    f"SELECT warehouse_utilization AS x FROM ({SILVER_INVENTORY_SQL}) "
    "WHERE warehouse_utilization BETWEEN -0.5 AND 2.0",
    50,
    False,
)
