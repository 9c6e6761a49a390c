"""Roll-ups of the daily table that keep every figure that can be summed.

A dashboard asks many small questions of one slice. Most of them need sums only,
so the slice is rolled up once and the questions read the small result. A daily
row counts as a roll-up of itself: operators call ``summed`` first and work on
both alike.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockflow.functions import hundredths

# Days by which a longer promise may exceed the present one; late orders are kept for each.
GRACE_DAYS = (0, 1, 2, 3, 5)
SUMS = (
    *("order_count", "on_time_orders", "late_orders", "rows", "outs", "overs"),
    *("out_orders", "out_on_time", "delay", "delays", *(f"late_within_{d}" for d in GRACE_DAYS)),
)


def summed(daily: DataFrame, grace_days: Sequence[int] = GRACE_DAYS) -> DataFrame:
    """Daily rows with what their flags and means add to a sum; roll-ups stay as they are.

    ``rows`` counts daily rows, ``outs`` and ``overs`` those out of stock or above
    capacity, ``out_orders`` and ``out_on_time`` the orders of the former, and
    ``delay`` and ``delays`` sum and count the mean delays in hundredths of a day.
    ``late_within_N`` counts late orders of cells whose mean delay is N days at most,
    for each N in ``grace_days``.
    """
    if "rows" in daily.columns:
        return daily

    def flag(name: str) -> Column:
        return F.coalesce(F.col(name), F.lit(False)) if name in daily.columns else F.lit(False)

    def part(rows: Column, value: str) -> Column:
        return F.when(rows, F.col(value)).otherwise(F.lit(0)).cast("long")

    out, over, placed = flag("stockout_flag"), flag("overflow_flag"), F.col("order_count") > 0
    added = {"rows": F.lit(1).cast("long"), "outs": out.cast("long"), "overs": over.cast("long")}
    added |= {"first_date": F.col("date"), "last_date": F.col("date")}
    if "order_count" in daily.columns:
        added |= {"out_orders": part(out & placed, "order_count"), "out_on_time": part(out & placed, "on_time_orders")}
    if "avg_delay" in daily.columns:
        added |= {"delay": hundredths("avg_delay"), "delays": F.col("avg_delay").isNotNull().cast("long")}
        added |= {
            f"late_within_{days}": part(placed & (F.col("avg_delay") <= float(days)), "late_orders") for days in grace_days
        }
    return daily.withColumns(added)


def roll_up(daily: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``summed`` rows added up per ``keys``; ``date`` is kept if it is a key."""
    rows = summed(daily)
    sums = [c for c in rows.columns if c in SUMS]
    return rows.groupBy(*keys).agg(
        *[F.sum(c).alias(c) for c in sums], F.min("first_date").alias("first_date"), F.max("last_date").alias("last_date")
    )


def by_month(daily: DataFrame) -> DataFrame:
    """One row per month, region and product; ``date`` is the month's first day."""
    months = summed(daily).withColumn("date", F.trunc("date", "month").cast("date"))
    return roll_up(months, ["date", "region", "product"])


def by_day(daily: DataFrame) -> DataFrame:
    """One row per date and region, all products together."""
    return roll_up(daily, ["date", "region"])
