"""Readers for the three raw feeds stored as Parquet tables.

The feeds live in one folder as ``order_book``, ``plant_output`` and
``stock_positions`` (plus ``landing_lines`` for the raw CSV landing area).
Each reader selects the feed's columns by name and casts them to the declared
schema, so an extra or reordered column in a file never shifts the data, and
Catalyst prunes every column a query does not use straight at the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stockflow import schemas

ORDERS_TABLE = "order_book"
PRODUCTION_TABLE = "plant_output"
INVENTORY_TABLE = "stock_positions"
LANDING_TABLE = "landing_lines"
RECEIPTS_TABLE = "delivery_receipts"

# Feed name used in reports -> raw table name.
FEED_TABLES = {
    "orders": ORDERS_TABLE,
    "production": PRODUCTION_TABLE,
    "inventory": INVENTORY_TABLE,
}


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Select ``schema``'s columns by name and cast each to its declared type."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return conform(spark.read.parquet(table_path(source_dir, ORDERS_TABLE)), schemas.ORDERS)


def read_production(spark: SparkSession, source_dir: str) -> DataFrame:
    return conform(
        spark.read.parquet(table_path(source_dir, PRODUCTION_TABLE)), schemas.PRODUCTION
    )


def read_inventory(spark: SparkSession, source_dir: str) -> DataFrame:
    return conform(
        spark.read.parquet(table_path(source_dir, INVENTORY_TABLE)), schemas.INVENTORY
    )


def read_receipts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Goods receipts as signed by the customers; an order may have several or none."""
    return conform(spark.read.parquet(table_path(source_dir, RECEIPTS_TABLE)), schemas.RECEIPTS)


def read_landing_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(source_dir, LANDING_TABLE)).select(
        F.col("line_id").cast("long"),
        F.col("file_name").cast("string"),
        F.col("feed").cast("string"),
        F.col("line_no").cast("int"),
        F.col("line").cast("string"),
    )


def read_feeds(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """The three raw feeds keyed by report name: orders, production, inventory."""
    return {
        "orders": read_orders(spark, source_dir),
        "production": read_production(spark, source_dir),
        "inventory": read_inventory(spark, source_dir),
    }
