"""Exact decimal rounding for reported ratios and means.

Every percentage and mean the library reports is rounded to a fixed number of
decimals, halves away from zero, from the *exact* rational value. Rounding a
double (``round(a / b, k)``) can land on the wrong side of a tie because the
double is not the exact ratio, so ratios of integral columns are rounded with
integer arithmetic instead:

    round(a / b, k) = sign(a) * floor((2 * 10^k * |a| + b) / (2 * b)) / 10^k

for b > 0. All arithmetic stays in 64-bit integers inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_ratio(
    num: Column | str, den: Column | str, digits: int, wide: bool = False
) -> Column:
    """``num / den`` rounded to ``digits`` decimals, halves away from zero.

    Both operands must be integral. The result is a DOUBLE, NULL when either
    operand is NULL or the denominator is not positive. ``wide`` computes in
    DECIMAL(38, 0) for operands that may exceed 64 bits once scaled.
    """
    kind = "decimal(38,0)" if wide else "long"
    n = _col(num).cast(kind)
    d = _col(den).cast(kind)
    scale = 10**digits
    magnitude = F.call_function("div", F.abs(n) * (2 * scale) + d, d * 2)
    signed = F.when(n < 0, -magnitude).otherwise(magnitude)
    return F.when(d > 0, signed.cast("double") / F.lit(float(scale)))


def pct(part: Column | str, whole: Column | str, digits: int) -> Column:
    """``100 * part / whole`` rounded exactly; NULL when ``whole`` is 0."""
    return round_ratio(_col(part).cast("long") * 100, whole, digits)


def hundredths(c: Column | str) -> Column:
    """A value already rounded to 2 decimals as an exact integer count of hundredths."""
    return F.round(_col(c) * 100).cast("long")


def mean_of_hundredths(c: Column | str, digits: int = 2) -> Column:
    """Aggregate: exact mean of a 2-decimal column, rounded to ``digits`` decimals.

    The mean is taken over non-NULL values and is NULL when there are none.
    """
    h = hundredths(c)
    return round_ratio(F.sum(h), F.count(h) * 100, digits)


def mean_rounded(c: Column | str, digits: int) -> Column:
    """Aggregate: exact mean of an integral column, rounded to ``digits`` decimals."""
    v = _col(c).cast("long")
    return round_ratio(F.sum(v), F.count(v), digits)


def round_double(c: Column | str, digits: int) -> Column:
    """Round a floating value to ``digits`` decimals, halves away from zero."""
    return F.round(_col(c), digits)


def count_true(c: Column | str) -> Column:
    """Aggregate: rows where the boolean is true; NULL counts as false."""
    return F.count_if(F.coalesce(_col(c), F.lit(False)))


def sql_round_ratio(num: str, den: str, digits: int) -> str:
    """DuckDB SQL text for :func:`round_ratio` (integral ``num`` and ``den``)."""
    scale = 10**digits
    return (
        f"(CASE WHEN ({den}) > 0 THEN (CASE WHEN ({num}) < 0 THEN -1 ELSE 1 END) "
        f"* ((2 * {scale} * abs({num}) + ({den})) // (2 * ({den}))) / {scale} END)"
    )


def sql_pct(part: str, whole: str, digits: int) -> str:
    """DuckDB SQL text for :func:`pct`."""
    return sql_round_ratio(f"100 * ({part})", whole, digits)


def sql_mean_of_hundredths(col: str, digits: int = 2) -> str:
    """DuckDB SQL text for :func:`mean_of_hundredths` (an aggregate)."""
    return sql_round_ratio(
        f"sum(CAST(round({col} * 100) AS BIGINT))", f"100 * count({col})", digits
    )


# Decimals kept when averaging ratios; the mean is snapped to this many places
# before its final rounding, so float-free sums land exactly on true ties.
_SNAP_DIGITS = 12


def mean_of_ratios(num: Column | str, den: Column | str, digits: int) -> Column:
    """Aggregate: mean of ``num / den`` over rows where both are set and den != 0.

    Each ratio is a DECIMAL(38, 20) of the integral operands and the average
    keeps 24 places, so the mean is within 1e-18 of the exact rational mean;
    snapping it to 12 places before rounding to ``digits`` (halves away from
    zero) reproduces exact ties such as 69/80 = 0.8625 -> 0.863, which a
    double-precision average can miss.
    """
    n, d = _col(num), _col(den)
    ratio = F.when(d != 0, n.cast("decimal(18,0)") / d.cast("decimal(19,0)"))
    return F.round(F.round(F.avg(ratio), _SNAP_DIGITS), digits).cast("double")


def sql_mean_of_ratios(num: str, den: str, digits: int) -> str:
    """DuckDB SQL text for :func:`mean_of_ratios` (double average snapped to 10 places)."""
    return (
        f"CAST(round(CAST(round(avg(CASE WHEN ({den}) <> 0 THEN CAST({num} AS DOUBLE) / ({den}) END), 10)"
        f" AS DECIMAL(38, 10)), {digits}) AS DOUBLE)"
    )
