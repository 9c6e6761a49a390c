"""Exact discrete quantiles from value counts.

The smallest value that at least a given share of a group's rows don't exceed.
Rows are first counted per value, map-side too, so a group with very many rows
costs one row per distinct value, and no group's rows are sorted.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def discrete_quantile(
    rows: DataFrame, keys: Sequence[str], value: str, share: float, name: str, sums: dict[str, Column]
) -> DataFrame:
    """Per group of ``keys``: ``rows``, the quantile as ``name``, ``covered`` and the ``sums``.

    ``covered`` counts the rows that don't exceed the quantile. ``sums`` are
    further aggregates of the rows by name, which must be counts or sums. ``share``
    is taken as the decimal it is written as, so that 0.95 of 20 rows are 19.
    """
    part = Fraction(str(share))
    counted = rows.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("rows"), *[c.alias(n) for n, c in sums.items()])
    group = Window.partitionBy(*keys)
    placed = counted.select(
        "*", F.sum("rows").over(group.orderBy(value)).alias("_up_to"), F.sum("rows").over(group).alias("_all")
    )
    enough = F.col("_up_to") * part.denominator >= F.col("_all") * part.numerator
    return placed.groupBy(*keys).agg(
        F.sum("rows").alias("rows"),
        F.min(F.when(enough, F.col(value))).alias(name),
        F.min(F.when(enough, F.col("_up_to"))).alias("covered"),
        *[F.sum(n).alias(n) for n in sums],
    )
