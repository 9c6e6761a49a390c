"""Analyst reviews that combine several queries into one report.

* The bronze anomaly review looks at the raw feeds: grid completeness, value
  frequencies, stock and capacity anomalies, and repeated keys.
* The stockout impact study flags every delivered order that met a stockout,
  compares the two groups and estimates the on-time rate without stockouts.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.operators import causes, quality
from stockflow.plans.report import stack, to_report


def bronze_anomaly_review(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Raw-layer review of the three feeds in report form."""
    inv, prod, orders = feeds["inventory"], feeds["production"], feeds["orders"]
    return stack(
        [
            to_report(quality.grid_completeness(inv), "grid_completeness"),
            to_report(quality.value_counts(inv), "value_counts", ["column_name", "value"]),
            to_report(quality.stockout_anomalies(inv), "stockout_anomalies", ["region", "product"]),
            to_report(quality.overflow_anomalies(inv), "overflow_anomalies", ["region", "product"]),
            to_report(quality.overcapacity_anomalies(prod), "overcapacity_anomalies", ["plant", "product"]),
            to_report(quality.duplicate_key_groups(feeds), "duplicate_key_groups", ["table_name"]),
            to_report(
                quality.duplicate_classification_all(feeds), "duplicate_classification", ["table_name"]
            ),
            to_report(
                quality.duplicate_rows(orders).groupBy("order_id").agg(F.count(F.lit(1)).alias("rows")),
                "repeated_order_ids",
                ["order_id"],
            ),
        ]
    )


def stockout_impact_study(daily: DataFrame, exposure: DataFrame) -> DataFrame:
    """Exposure of delivered orders, group comparison and the stockout-free estimate."""
    exposed = exposure.agg(
        F.count(F.lit(1)).alias("delivered_rows"),
        F.count_if(F.col("had_stockout")).alias("exposed_rows"),
        F.countDistinct(F.when(F.col("had_stockout"), F.col("order_id"))).alias("exposed_order_ids"),
    )
    return stack(
        [
            to_report(exposed, "exposure"),
            to_report(causes.exposure_impact(exposure), "exposure_impact", ["had_stockout"]),
            to_report(causes.stockout_free_otif(daily, exposure), "stockout_free_otif"),
        ]
    )
