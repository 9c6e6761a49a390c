"""Long-form reports that stack many small result tables into one DataFrame.

A dashboard tab or a review is a set of small tables (KPI rows, rankings,
matrices). Stacked as (section, item, metric, value, text) rows they form one
DataFrame that one Spark job computes and one writer can store; numeric
columns land in ``value`` and everything else, as text, in ``text``.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

REPORT_COLUMNS = ("section", "item", "metric", "value", "text")


def to_report(df: DataFrame, section: str, keys: Sequence[str] = ()) -> DataFrame:
    """One report row per (row, non-key column) of ``df``.

    ``item`` names the row by its keys as ``key=value`` pairs (empty for a
    one-row table).
    """
    key_parts = [
        F.concat(F.lit(f"{k}="), F.coalesce(F.col(k).cast("string"), F.lit("NULL"))) for k in keys
    ]
    item = F.concat_ws(", ", *key_parts) if key_parts else F.lit("")
    entries = []
    for field in df.schema.fields:
        if field.name in keys:
            continue
        numeric = isinstance(field.dataType, NumericType)
        entries.append(
            F.struct(
                F.lit(field.name).alias("metric"),
                (F.col(field.name).cast("double") if numeric else F.lit(None).cast("double")).alias("value"),
                (F.lit(None).cast("string") if numeric else F.col(field.name).cast("string")).alias("text"),
            )
        )
    return df.select(
        F.lit(section).alias("section"), item.alias("item"), F.inline(F.array(*entries))
    )


def stack(parts: Sequence[DataFrame]) -> DataFrame:
    """Union report parts into one report."""
    return reduce(lambda a, b: a.unionByName(b), parts)
