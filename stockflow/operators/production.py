"""Plant metrics: how hard plants run against their daily capacity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.functions import count_true, mean_of_ratios, pct, sql_mean_of_ratios, sql_pct
from stockflow.operators.gold import DAILY_TABLE_CTES_SQL
from stockflow.operators.matrix import complete_grid
from stockflow.operators.silver import SILVER_PRODUCTION_SQL


def plant_utilization(silver_production: DataFrame) -> DataFrame:
    """Per plant and product: mean utilization (3 dp) and share of days over capacity (1 dp)."""
    grouped = silver_production.groupBy("plant", "product").agg(
        mean_of_ratios("produced_quantity", "production_capacity", 3).alias("avg_utilization"),
        count_true("over_capacity").alias("_over"),
        F.count(F.lit(1)).alias("_rows"),
    )
    return grouped.select(
        "plant", "product", "avg_utilization", pct("_over", "_rows", 1).alias("over_capacity_pct")
    ).orderBy(F.col("plant").asc_nulls_last(), F.col("product").asc_nulls_last())


def plant_region_utilization(daily: DataFrame) -> DataFrame:
    """Per plant, region and product of the daily table: days, mean use, days over capacity."""
    grouped = (
        daily.where(F.col("plant").isNotNull())
        .groupBy("plant", "region", "product")
        .agg(
            F.count(F.lit(1)).alias("days"),
            mean_of_ratios("produced_quantity", "production_capacity", 4).alias("avg_utilization"),
            count_true("over_capacity").alias("over_days"),
        )
    )
    return grouped.select(
        "plant",
        "region",
        "product",
        "days",
        "avg_utilization",
        "over_days",
        pct("over_days", "days", 2).alias("over_pct"),
    ).orderBy(
        F.col("avg_utilization").desc_nulls_last(),
        F.col("plant").asc_nulls_last(),
        F.col("region").asc_nulls_last(),
        F.col("product").asc_nulls_last(),
    )


def utilization_matrix(daily: DataFrame) -> DataFrame:
    """Mean utilization (4 dp) for every plant and product pair, in long form.

    The grid is complete over the plants and products of rows with a plant; a
    pair with no rows or no values is NULL. Plants (one or two per region) are
    the small dimension spread over every product. Pivot with ``to_wide`` for
    the plant by product matrix.
    """
    rows = daily.where(F.col("plant").isNotNull())
    rates = rows.groupBy("plant", "product").agg(
        mean_of_ratios("produced_quantity", "production_capacity", 4).alias("avg_utilization")
    )
    grid = complete_grid(
        rates.where(F.col("product").isNotNull()), "product", "plant", "avg_utilization"
    )
    return grid.select("plant", "product", "avg_utilization").orderBy(
        F.col("plant").asc_nulls_last(), F.col("product").asc_nulls_last()
    )


# DuckDB SQL stating each plant query over the raw tables.
PLANT_UTILIZATION_SQL = f"""
WITH silver_production AS ({SILVER_PRODUCTION_SQL})
SELECT plant, product, {sql_mean_of_ratios("produced_quantity", "production_capacity", 3)} AS avg_utilization,
       {sql_pct("count(*) FILTER (WHERE over_capacity)", "count(*)", 1)} AS over_capacity_pct
FROM silver_production GROUP BY ALL ORDER BY plant, product
"""

PLANT_REGION_UTILIZATION_SQL = DAILY_TABLE_CTES_SQL + f"""
SELECT plant, region, product, count(*) AS days,
       {sql_mean_of_ratios("produced_quantity", "production_capacity", 4)} AS avg_utilization,
       count(*) FILTER (WHERE over_capacity) AS over_days,
       {sql_pct("count(*) FILTER (WHERE over_capacity)", "count(*)", 2)} AS over_pct
FROM daily WHERE plant IS NOT NULL GROUP BY ALL
ORDER BY avg_utilization DESC NULLS LAST, plant, region, product
"""

UTILIZATION_MATRIX_SQL = DAILY_TABLE_CTES_SQL + f""",
rows AS (SELECT * FROM daily WHERE plant IS NOT NULL),
rates AS (
    SELECT plant, product, {sql_mean_of_ratios("produced_quantity", "production_capacity", 4)} AS avg_utilization
    FROM rows GROUP BY ALL),
plants AS (SELECT DISTINCT plant FROM rows),
products AS (SELECT DISTINCT product FROM rows WHERE product IS NOT NULL)
SELECT p.plant, q.product, rates.avg_utilization
FROM plants p CROSS JOIN products q
LEFT JOIN rates ON rates.plant = p.plant AND rates.product = q.product
ORDER BY 1, 2
"""
