"""Expressions shared by the operators: exact rounding, period labels and discrete quantiles."""

from stockflow.functions.periods import GRAINS, period_label
from stockflow.functions.quantiles import discrete_quantile
from stockflow.functions.rounding import (
    count_true,
    hundredths,
    mean_of_hundredths,
    mean_of_ratios,
    mean_rounded,
    pct,
    round_double,
    round_ratio,
    sql_mean_of_hundredths,
    sql_mean_of_ratios,
    sql_pct,
    sql_round_ratio,
)

__all__ = [
    "GRAINS",
    "count_true",
    "discrete_quantile",
    "hundredths",
    "mean_of_hundredths",
    "mean_of_ratios",
    "mean_rounded",
    "pct",
    "period_label",
    "round_double",
    "round_ratio",
    "sql_mean_of_hundredths",
    "sql_mean_of_ratios",
    "sql_pct",
    "sql_round_ratio",
]
