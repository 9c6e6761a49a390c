"""What customers received: complete deliveries, true OTIF and the order backlog.

Goods receipts are summed up per order number before they meet the orders, so a
number with very many receipts costs one row per task, and receipts without a
number are left out of the shuffle. Copies of an order each see all its receipts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockflow.functions import count_true, pct, sql_pct
from stockflow.operators.silver import SILVER_ORDERS_SQL


def receipts_by_order(receipts: DataFrame) -> DataFrame:
    """(order_id, received_qty, last_receipt_date): units sent back count as negative."""
    return (
        receipts.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.sum("received_quantity").alias("received_qty"), F.max("received_date").alias("last_receipt_date"))
    )


def with_receipts(silver_orders: DataFrame, receipts: DataFrame) -> DataFrame:
    """Silver orders with ``received_qty`` (0 without receipts), ``last_receipt_date`` and ``status``.

    An order without a delivery date of which units arrived is ``unrecorded``;
    without either it is ``open``.
    """
    received = F.coalesce("received_qty", F.lit(0)).cast("long")
    status = (
        F.when(F.col("actual_delivery_date").isNotNull(), "delivered")
        .when(F.col("received_qty") > 0, "unrecorded")
        .otherwise("open")
    )
    joined = silver_orders.join(receipts_by_order(receipts), "order_id", "left")
    return joined.withColumn("received_qty", received).withColumn("status", status)


def order_fulfilment(silver_orders: DataFrame, receipts: DataFrame) -> DataFrame:
    """One row per order row: units received, complete or not, on time or not, and status.

    ``in_full`` asks for exactly the ordered quantity and is NULL where that is
    unknown. ``otif`` is true only for orders known to be on time and in full.
    """
    in_full = F.col("received_qty") == F.col("quantity")
    return with_receipts(silver_orders, receipts).select(
        "order_id",
        "region",
        "product",
        "order_date",
        "quantity",
        "received_qty",
        "last_receipt_date",
        "on_time",
        in_full.alias("in_full"),
        F.coalesce(F.col("on_time") & in_full, F.lit(False)).alias("otif"),
        "status",
    )


def otif_in_full(fulfilment: DataFrame) -> DataFrame:
    """True OTIF per region and product beside punctuality alone (2 dp), worst first.

    Undelivered orders count as failures. ``overall_otif_pct`` is the rate over
    all orders, repeated on every row.
    """
    groups = fulfilment.groupBy("region", "product").agg(
        F.count(F.lit(1)).alias("orders"),
        count_true("on_time").alias("on_time_orders"),
        count_true("in_full").alias("in_full_orders"),
        count_true("otif").alias("otif_orders"),
    )
    overall = groups.agg(pct(F.sum("otif_orders"), F.sum("orders"), 2).alias("overall_otif_pct"))
    return (
        groups.crossJoin(F.broadcast(overall))
        .select(
            *groups.columns,
            pct("on_time_orders", "orders", 2).alias("on_time_pct"),
            pct("otif_orders", "orders", 2).alias("otif_pct"),
            "overall_otif_pct",
        )
        .orderBy("otif_pct", F.col("region").asc_nulls_last(), F.col("product").asc_nulls_last())
    )


def order_backlog(silver_orders: DataFrame, receipts: DataFrame) -> DataFrame:
    """Open and overdue orders and their units at the close of each day, per region and product.

    An order is open from its order date to the day before it closes: on its
    delivery date or, if none was recorded but units arrived, on its last receipt.
    Others stay open up to the latest order date.

    Each order only adds to three days (opened, overdue, closed). Running totals
    per region and product then give every day's level, so the work doesn't grow
    with the time that orders wait.
    """
    orders = with_receipts(silver_orders, receipts)
    arrived = F.when(F.col("status") == "unrecorded", F.col("last_receipt_date"))
    closes = F.coalesce("actual_delivery_date", arrived)
    spans = orders.select(
        "region",
        "product",
        F.col("order_date").alias("opens"),
        closes.alias("closes"),
        F.greatest("order_date", F.date_add("requested_delivery_date", 1)).alias("late_from"),
        F.col("requested_delivery_date").isNotNull().alias("promised"),
        F.coalesce("quantity", F.lit(0)).cast("long").alias("units"),
    ).where("closes is null or closes > opens")

    def change(day: str, opened: str, overdue: str, units: str) -> str:
        return f"struct({day} as date, {opened} as opened, {overdue} as overdue, {units} as units)"

    late = "promised and (closes is null or closes > late_from)"
    changes = spans.select(
        "region",
        "product",
        F.inline(
            F.expr(
                f"array({change('opens', '1L', '0L', 'units')},"
                f" {change(f'if({late}, late_from, null)', '0L', '1L', '0L')},"
                f" {change('closes', '-1L', f'if({late}, -1L, 0L)', '-units')})"
            )
        ),
    ).where("date is not null")
    daily = changes.groupBy("region", "product", "date").agg(*[F.sum(c).alias(c) for c in ("opened", "overdue", "units")])
    last = silver_orders.agg(F.max("order_date").alias("last"))
    series = Window.partitionBy("region", "product").orderBy("date")
    levels = daily.crossJoin(F.broadcast(last)).select(
        "region",
        "product",
        "date",
        F.least(F.coalesce(F.date_sub(F.lead("date").over(series), 1), F.col("last")), F.col("last")).alias("until"),
        F.sum("opened").over(series).alias("open_orders"),
        F.sum("overdue").over(series).alias("overdue_orders"),
        F.sum("units").over(series).alias("open_units"),
    )
    # A level holds until the next change, at most to the latest order date.
    return levels.where("open_orders > 0 and until >= date").select(
        F.explode(F.sequence("date", "until")).alias("date"), "region", "product", "open_orders", "overdue_orders", "open_units"
    )


# DuckDB SQL stating each query over the raw tables.
_FULFILMENT_CTES_SQL = f"""
WITH silver_orders AS ({SILVER_ORDERS_SQL}),
received AS (
    SELECT o.*,
           coalesce((SELECT sum(received_quantity) FROM delivery_receipts r WHERE r.order_id = o.order_id), 0)::BIGINT
               AS received_qty,
           (SELECT max(received_date) FROM delivery_receipts r WHERE r.order_id = o.order_id) AS last_receipt_date
    FROM silver_orders o),
fulfilment AS (
    SELECT order_id, region, product, order_date, quantity, received_qty, last_receipt_date, on_time,
           received_qty = quantity AS in_full, coalesce(on_time AND received_qty = quantity, FALSE) AS otif,
           CASE WHEN actual_delivery_date IS NOT NULL THEN 'delivered'
                WHEN received_qty > 0 THEN 'unrecorded' ELSE 'open' END AS status,
           actual_delivery_date, requested_delivery_date
    FROM received)
"""

ORDER_FULFILMENT_SQL = _FULFILMENT_CTES_SQL + """
SELECT * EXCLUDE (actual_delivery_date, requested_delivery_date) FROM fulfilment
"""

OTIF_IN_FULL_SQL = _FULFILMENT_CTES_SQL + f""",
counted AS (
    SELECT region, product, count(*) AS orders, count(*) FILTER (WHERE on_time) AS on_time_orders,
           count(*) FILTER (WHERE in_full) AS in_full_orders, count(*) FILTER (WHERE otif) AS otif_orders
    FROM fulfilment GROUP BY region, product)
SELECT *, {sql_pct("on_time_orders", "orders", 2)} AS on_time_pct, {sql_pct("otif_orders", "orders", 2)} AS otif_pct,
       (SELECT {sql_pct("sum(otif_orders)", "sum(orders)", 2)} FROM counted) AS overall_otif_pct
FROM counted ORDER BY otif_pct, region, product
"""

ORDER_BACKLOG_SQL = _FULFILMENT_CTES_SQL + """,
days AS (
    SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE AS date FROM order_book)
SELECT d.date, f.region, f.product, count(*) AS open_orders,
       count(*) FILTER (WHERE f.requested_delivery_date < d.date) AS overdue_orders,
       coalesce(sum(f.quantity), 0)::BIGINT AS open_units
FROM fulfilment f JOIN days d
  ON d.date >= f.order_date
 AND d.date < coalesce(f.actual_delivery_date, CASE WHEN f.status = 'unrecorded' THEN f.last_receipt_date END, DATE '9999-01-01')
GROUP BY ALL
"""
