"""Long and wide shapes for small matrices (product x region, plant x product)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def complete_grid(rates: DataFrame, long_key: str, short_key: str, value: str) -> DataFrame:
    """Long-form matrix over every (long_key, short_key) pair seen in ``rates``.

    ``rates`` holds at most one ``value`` per pair; the grid's two domains are
    the distinct keys it holds, so a pair missing from it gets NULL.
    ``short_key`` is the small dimension (regions or plants, a few dozen): its
    labels are gathered into one row, which every row of the large dimension
    explodes, filling missing pairs from a map of its own.
    """
    pairs = rates.select(long_key, short_key, value)
    shorts = pairs.select(short_key).where(F.col(short_key).isNotNull()).distinct()
    per_long = pairs.groupBy(long_key).agg(
        F.map_from_entries(
            F.collect_list(F.when(F.col(short_key).isNotNull(), F.struct(short_key, value)))
        ).alias("_values")
    )
    columns = shorts.agg(F.sort_array(F.collect_list(short_key)).alias("_columns"))
    return (
        per_long.crossJoin(F.broadcast(columns))
        .select(long_key, F.explode("_columns").alias(short_key), "_values")
        .select(long_key, short_key, F.col("_values")[F.col(short_key)].alias(value))
    )


def to_wide(
    long: DataFrame,
    row_key: str,
    col_key: str,
    value: str,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Pivot a long (row_key, col_key, value) table to one column per ``columns``.

    Pass ``columns`` (for example the regions from ``filter_domain``) to fix the
    matrix shape; without it Spark lists the distinct values itself.
    """
    grouped = long.groupBy(row_key)
    pivoted = grouped.pivot(col_key, list(columns)) if columns is not None else grouped.pivot(col_key)
    return pivoted.agg(F.first(value)).orderBy(row_key)
