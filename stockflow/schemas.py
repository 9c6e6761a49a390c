"""Table schemas of the three feeds and of every layer derived from them."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


ORDERS = _schema(
    ("order_id", LongType()),
    ("region", StringType()),
    ("product", StringType()),
    ("order_date", DateType()),
    ("requested_delivery_date", DateType()),
    ("actual_delivery_date", DateType()),
    ("quantity", IntegerType()),
)

PRODUCTION = _schema(
    ("date", DateType()),
    ("plant", StringType()),
    ("region", StringType()),
    ("product", StringType()),
    ("produced_quantity", IntegerType()),
    ("production_capacity", IntegerType()),
)

INVENTORY = _schema(
    ("date", DateType()),
    ("region", StringType()),
    ("product", StringType()),
    ("stock_level", IntegerType()),
    ("warehouse_capacity", IntegerType()),
)

RECEIPTS = _schema(
    ("receipt_id", LongType()),
    ("order_id", LongType()),
    ("received_date", DateType()),
    ("received_quantity", IntegerType()),
)

SILVER_ORDERS = StructType(
    ORDERS.fields
    + [
        StructField("lead_time_days", IntegerType(), True),
        StructField("delay_days", IntegerType(), True),
        StructField("on_time", BooleanType(), True),
    ]
)

SILVER_PRODUCTION = StructType(
    PRODUCTION.fields
    + [
        StructField("utilization_rate", DoubleType(), True),
        StructField("over_capacity", BooleanType(), True),
    ]
)

SILVER_INVENTORY = StructType(
    INVENTORY.fields
    + [
        StructField("stockout_flag", BooleanType(), True),
        StructField("overflow_flag", BooleanType(), True),
        StructField("warehouse_utilization", DoubleType(), True),
    ]
)

# Checked (never enforced) keys of the raw feeds, as the quality report uses them.
ORDERS_KEY = ("order_id",)
PRODUCTION_KEY = ("date", "plant", "product")
INVENTORY_KEY = ("date", "region", "product")

# A daily cell: one stock position of one product in one region on one day.
CELL = ("date", "region", "product")

# Columns of the daily table, in order.
DAILY_COLUMNS = (
    "date",
    "region",
    "product",
    "stock_level",
    "warehouse_capacity",
    "stockout_flag",
    "overflow_flag",
    "warehouse_utilization",
    "plant",
    "produced_quantity",
    "production_capacity",
    "utilization_rate",
    "over_capacity",
    "order_count",
    "demand_qty",
    "on_time_orders",
    "late_orders",
    "undelivered_orders",
    "avg_lead_time",
    "avg_delay",
    "max_delay",
    "supply_gap",
)
