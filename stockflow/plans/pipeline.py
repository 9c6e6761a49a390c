"""The full-refresh batch pipeline: raw feeds -> bronze -> silver -> gold.

Each stage reads only what the previous stage of the *same run* wrote, and
every table is overwritten whole, so a repeated run, or one restarted after a
stop at any point, leaves exactly the tables of one clean run.

Bronze is the raw feeds typed and unrepaired, profiled into a quality report
(saved as nested JSON). Silver deduplicates the daily cells and adds flags and
ratios. Gold is the one big daily table, written sorted by region, product and
date so that readers filtering on a region or product skip whole row groups.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.operators import gold, quality, silver
from stockflow.sources.lake import Lake

FEEDS = ("orders", "production", "inventory")


def silver_tables(bronze: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """The three silver tables as lazy plans over the bronze tables."""
    return {
        "orders": silver.enrich_orders(bronze["orders"]),
        "production": silver.enrich_production(bronze["production"]),
        "inventory": silver.enrich_inventory(bronze["inventory"]),
    }


def daily_from_silver(silver_layer: Mapping[str, DataFrame], in_order: bool = False) -> DataFrame:
    """The daily table as a lazy plan over the silver tables; ``in_order`` sorts it by region, product, date."""
    return gold.daily_table(
        silver_layer["inventory"],
        silver_layer["production"],
        gold.daily_orders(silver_layer["orders"]),
        in_order,
    )


def daily_from_feeds(feeds: Mapping[str, DataFrame], in_order: bool = False) -> DataFrame:
    """The daily table straight from the raw feeds, in one lazy plan."""
    return daily_from_silver(silver_tables(feeds), in_order)


def write_bronze(lake: Lake, feeds: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Write the typed raw feeds as bronze tables; return them as stored."""
    return {name: lake.write(feeds[name], "bronze", name) for name in FEEDS}


def bronze_load_and_profile(lake: Lake, feeds: Mapping[str, DataFrame]) -> tuple[dict[str, DataFrame], DataFrame]:
    """Bronze tables plus the quality report, both written; the report read back from JSON."""
    bronze = write_bronze(lake, feeds)
    report = lake.write_quality_report(quality.quality_report(bronze))
    return bronze, report


def write_silver(lake: Lake, bronze: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Write the three silver tables from bronze; return them as stored."""
    planned = silver_tables(bronze)
    return {name: lake.write(planned[name], "silver", name) for name in FEEDS}


def silver_refine(lake: Lake, bronze: Mapping[str, DataFrame]) -> tuple[dict[str, DataFrame], DataFrame]:
    """Silver tables written, with (table_name, before, after, removed) per feed."""
    refined = write_silver(lake, bronze)
    return refined, quality.layer_reconciliation(bronze, refined)


def write_gold(lake: Lake, silver_layer: Mapping[str, DataFrame]) -> DataFrame:
    """Write the daily table sorted by region, product, date; return it as stored."""
    return lake.write(daily_from_silver(silver_layer, in_order=True), "gold", "daily_table")


def run_pipeline(spark: SparkSession, feeds: Mapping[str, DataFrame], root: str) -> DataFrame:
    """Full rebuild of every layer under ``root``; one summary row.

    Returns orders_rows, production_rows, inventory_rows and the duplicates
    removed from production and inventory by silver.
    """
    lake = Lake(spark, root)
    bronze, _ = bronze_load_and_profile(lake, feeds)
    refined, reconciliation = silver_refine(lake, bronze)
    write_gold(lake, refined)
    # The counts are taken from the written tables, so the summary reports
    # exactly what this run stored.
    counts = reconciliation.groupBy().pivot("table_name", list(FEEDS)).agg(
        F.first("before").alias("before"), F.first("removed").alias("removed")
    )
    return counts.select(
        F.col("orders_before").alias("orders_rows"),
        F.col("production_before").alias("production_rows"),
        F.col("inventory_before").alias("inventory_rows"),
        F.col("production_removed").alias("production_duplicates_removed"),
        F.col("inventory_removed").alias("inventory_duplicates_removed"),
    )
