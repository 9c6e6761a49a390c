"""Reporting-period labels used by the dashboard and the trend queries."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

GRAINS = ("quarter", "month")


def period_label(date_col: Column | str, grain: str = "quarter") -> Column:
    """Label a date with its reporting period.

    ``quarter`` gives ``Q1`` to ``Q4`` with years pooled, so July of every year
    is ``Q3``; ``month`` gives ``yyyy-MM``. A NULL date has a NULL label.
    """
    d = F.col(date_col) if isinstance(date_col, str) else date_col
    if grain == "quarter":
        return F.concat(F.lit("Q"), F.quarter(d).cast("string"))
    if grain == "month":
        return F.date_format(d, "yyyy-MM")
    raise ValueError(f"grain must be one of {GRAINS}, got {grain!r}")
