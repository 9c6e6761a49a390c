"""Small hand-built feeds with known answers, used across the tests.

All rows are made up for the tests: two regions, one product, five days.
Order 2 is an exact copy, 5 is undelivered, 6 is placed on the last stockout
day, and 7 is a conflicting copy with no stock cell. Production has output
equal to capacity, a zero capacity, a second plant and a missing cell.
Inventory has stock at capacity, zero and negative stock, a skipped day and a
duplicate.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from stockflow import schemas


def d(text: str | None) -> dt.date | None:
    return dt.date.fromisoformat(text) if text else None


ORDER_ROWS = [
    (1, "EU", "A", d("2023-03-30"), d("2023-04-04"), d("2023-04-04"), 10),
    (2, "EU", "A", d("2023-03-30"), d("2023-04-04"), d("2023-04-07"), 20),
    (2, "EU", "A", d("2023-03-30"), d("2023-04-04"), d("2023-04-07"), 20),
    (3, "NA", "A", d("2023-03-31"), d("2023-04-05"), d("2023-04-02"), 30),
    (4, "NA", "A", d("2023-03-31"), d("2023-04-05"), d("2023-04-06"), 40),
    (5, "EU", "A", d("2023-04-01"), d("2023-04-06"), None, 50),
    (6, "EU", "A", d("2023-04-01"), d("2023-04-06"), d("2023-04-09"), 5),
    (7, "EU", "A", d("2023-04-02"), d("2023-04-07"), d("2023-04-07"), 15),
    (7, "EU", "A", d("2023-04-02"), d("2023-04-07"), d("2023-04-07"), 16),
]

PRODUCTION_ROWS = [
    (d("2023-03-30"), "P_EU", "EU", "A", 50, 50),
    (d("2023-03-31"), "P_EU", "EU", "A", 60, 50),
    (d("2023-04-01"), "P_EU", "EU", "A", 10, 50),
    (d("2023-04-03"), "P_EU", "EU", "A", 20, 50),
    (d("2023-03-30"), "P_NA", "NA", "A", 30, 50),
    (d("2023-03-31"), "P_NA", "NA", "A", 0, 0),
    (d("2023-03-31"), "P_NA2", "NA", "A", 45, 50),
]

INVENTORY_ROWS = [
    (d("2023-03-30"), "EU", "A", 100, 100),
    (d("2023-03-31"), "EU", "A", 0, 100),
    (d("2023-04-01"), "EU", "A", -5, 100),
    (d("2023-04-03"), "EU", "A", 40, 100),
    (d("2023-03-30"), "NA", "A", 90, 100),
    (d("2023-03-31"), "NA", "A", 120, 100),
    (d("2023-04-01"), "NA", "A", 151, 100),
    (d("2023-04-01"), "NA", "A", 151, 100),
]


def hand_feeds(spark: SparkSession) -> dict[str, DataFrame]:
    return {
        "orders": spark.createDataFrame(ORDER_ROWS, schemas.ORDERS),
        "production": spark.createDataFrame(PRODUCTION_ROWS, schemas.PRODUCTION),
        "inventory": spark.createDataFrame(INVENTORY_ROWS, schemas.INVENTORY),
    }
