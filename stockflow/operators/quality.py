"""Data-quality profiling of the raw feeds and of the layers built from them.

Profiles never fail a load; they report. Each per-table profile is one pass:
row count, a NULL count per column and the rule counts share a single
aggregation, and the repeated-key figures come from one grouping on the key
with map-side partial aggregation. Feeds are named ``orders``, ``production``
and ``inventory`` in every report.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockflow import schemas
from stockflow.functions import mean_rounded, sql_round_ratio

# Checked key of each feed. Production is checked by plant while silver
# deduplicates it by region, so two plants serving a cell are not a repeat here.
FEED_KEYS = {
    "orders": schemas.ORDERS_KEY,
    "production": schemas.PRODUCTION_KEY,
    "inventory": schemas.INVENTORY_KEY,
}


def _union(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def rule_columns(table_name: str) -> dict[str, Column]:
    """Business-rule counters of a feed: metric name -> count expression."""
    if table_name == "inventory":
        return {
            "negative_stock_records": F.count_if(F.col("stock_level") <= 0),
            "overflow_records": F.count_if(F.col("stock_level") > F.col("warehouse_capacity")),
        }
    if table_name == "production":
        return {
            "over_capacity_records": F.count_if(
                F.col("produced_quantity") > F.col("production_capacity")
            )
        }
    return {}


def table_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Long profile of one feed: total_rows, nulls per column and rule counts.

    Rows are (table_name, metric, column_name, value); one aggregation pass.
    """
    columns = df.columns
    rules = rule_columns(table_name)
    stats = df.agg(
        F.count(F.lit(1)).alias("total_rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"_null_{i}") for i, c in enumerate(columns)],
        *[expr.alias(name) for name, expr in rules.items()],
    )
    entries = (
        [F.struct(F.lit("total_rows").alias("metric"), F.lit(None).cast("string").alias("column_name"), F.col("total_rows").alias("value"))]
        + [
            F.struct(F.lit("nulls").alias("metric"), F.lit(c).alias("column_name"), F.col(f"_null_{i}").alias("value"))
            for i, c in enumerate(columns)
        ]
        + [
            F.struct(F.lit(name).alias("metric"), F.lit(None).cast("string").alias("column_name"), F.col(name).alias("value"))
            for name in rules
        ]
    )
    return stats.select(F.lit(table_name).alias("table_name"), F.inline(F.array(*entries)))


def key_groups(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Rows per key value (NULLs group together): (key..., _rows)."""
    return df.groupBy(*key).agg(F.count(F.lit(1)).alias("_rows"))


def duplicate_key_count(df: DataFrame, key: Sequence[str], table_name: str) -> DataFrame:
    """One row (table_name, groups): key values held by two or more rows."""
    return (
        key_groups(df, key)
        .agg(F.count_if(F.col("_rows") > 1).alias("groups"))
        .select(F.lit(table_name).alias("table_name"), "groups")
    )


def row_counts(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """(table_name, total_rows) for every feed."""
    return _union(
        [
            df.agg(F.count(F.lit(1)).alias("total_rows")).select(
                F.lit(name).alias("table_name"), "total_rows"
            )
            for name, df in feeds.items()
        ]
    )


def null_counts(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """(table_name, column_name, nulls) for every column of every feed."""
    return _union(
        [
            table_profile(df, name)
            .where(F.col("metric") == "nulls")
            .select("table_name", "column_name", F.col("value").alias("nulls"))
            for name, df in feeds.items()
        ]
    )


def duplicate_key_groups(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """(table_name, groups): repeated checked-key values per feed."""
    return _union(
        [duplicate_key_count(df, FEED_KEYS[name], name) for name, df in feeds.items()]
    )


def rule_violations(inventory: DataFrame, production: DataFrame) -> DataFrame:
    """(table_name, rule, rows) for non-positive stock, overflow and over-capacity."""
    inv = inventory.agg(
        F.count_if(F.col("stock_level") <= 0).alias("non_positive_stock"),
        F.count_if(F.col("stock_level") > F.col("warehouse_capacity")).alias("overflow"),
    ).select(
        F.lit("inventory").alias("table_name"),
        F.inline(
            F.array(
                F.struct(F.lit("non_positive_stock").alias("rule"), F.col("non_positive_stock").alias("rows")),
                F.struct(F.lit("overflow").alias("rule"), F.col("overflow").alias("rows")),
            )
        ),
    )
    prod = production.agg(
        F.count_if(F.col("produced_quantity") > F.col("production_capacity")).alias("rows")
    ).select(F.lit("production").alias("table_name"), F.lit("over_capacity").alias("rule"), "rows")
    return inv.unionByName(prod)


def quality_report(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """The bronze quality report in long form: (table_name, metric, column_name, value).

    total_rows, nulls per column, duplicate_primary_keys and the rule counts
    (negative_stock_records, overflow_records, over_capacity_records).
    """
    parts = []
    for name, df in feeds.items():
        parts.append(table_profile(df, name))
        parts.append(
            duplicate_key_count(df, FEED_KEYS[name], name).select(
                "table_name",
                F.lit("duplicate_primary_keys").alias("metric"),
                F.lit(None).cast("string").alias("column_name"),
                F.col("groups").alias("value"),
            )
        )
    return _union(parts)


def grid_completeness(inventory: DataFrame, expected_days: int | None = None) -> DataFrame:
    """Stock rows against the full day x region x product grid.

    expected_days defaults to the observed span (first to last date, both
    included). excess = observed - expected is negative when cells are missing.
    """
    complete = (
        F.col("date").isNotNull() & F.col("region").isNotNull() & F.col("product").isNotNull()
    )
    stats = inventory.agg(
        F.countDistinct("date").alias("dates"),
        F.countDistinct("region").alias("regions"),
        F.countDistinct("product").alias("products"),
        F.countDistinct(F.when(complete, F.struct("date", "region", "product"))).alias("combos"),
        F.count(F.lit(1)).alias("observed"),
        (F.datediff(F.max("date"), F.min("date")) + 1).alias("_span"),
    )
    days = F.lit(expected_days) if expected_days is not None else F.coalesce(F.col("_span"), F.lit(0))
    expected = days.cast("long") * F.col("regions") * F.col("products")
    return stats.select(
        "dates",
        "regions",
        "products",
        "combos",
        expected.alias("expected"),
        "observed",
        (F.col("observed") - expected).alias("excess"),
    )


def value_counts(df: DataFrame, columns: Sequence[str] = ("product", "region")) -> DataFrame:
    """(column_name, value, rows) for every value of ``columns``, NULL included."""
    pairs = df.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                    for c in columns
                ]
            )
        )
    )
    return (
        pairs.groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("rows"))
        .orderBy("column_name", F.col("rows").desc(), F.col("value").asc_nulls_last())
    )


def _most_days_first(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.orderBy(F.col("days").desc(), *[F.col(k).asc_nulls_last() for k in keys])


def stockout_anomalies(inventory: DataFrame) -> DataFrame:
    """Raw stock rows at or below zero per region and product: days and lowest level."""
    grouped = (
        inventory.where(F.col("stock_level") <= 0)
        .groupBy("region", "product")
        .agg(F.count(F.lit(1)).alias("days"), F.min("stock_level").alias("min_stock"))
    )
    return _most_days_first(grouped, ["region", "product"])


def overflow_anomalies(inventory: DataFrame) -> DataFrame:
    """Raw stock rows above capacity per region and product: days and largest excess."""
    excess = F.col("stock_level") - F.col("warehouse_capacity")
    grouped = (
        inventory.where(F.col("stock_level") > F.col("warehouse_capacity"))
        .groupBy("region", "product")
        .agg(F.count(F.lit(1)).alias("days"), F.max(excess).alias("max_excess"))
    )
    return _most_days_first(grouped, ["region", "product"])


def overcapacity_anomalies(production: DataFrame) -> DataFrame:
    """Raw output rows above capacity per plant and product: days and mean excess (0 dp)."""
    excess = F.col("produced_quantity") - F.col("production_capacity")
    grouped = (
        production.where(F.col("produced_quantity") > F.col("production_capacity"))
        .groupBy("plant", "product")
        .agg(F.count(F.lit(1)).alias("days"), mean_rounded(excess, 0).alias("avg_excess"))
    )
    return _most_days_first(grouped, ["plant", "product"])


def _conflict_flag(columns: Sequence[str]) -> Column:
    """Aggregate: true when some column holds two distinct non-NULL values in the group."""
    tests = [F.coalesce(F.min(c) != F.max(c), F.lit(False)) for c in columns]
    return reduce(lambda a, b: a | b, tests, F.lit(False))


def _with_keys(df: DataFrame, keys: DataFrame, key: Sequence[str]) -> DataFrame:
    """Rows of ``df`` whose key is in ``keys``.

    ``keys`` comes from a partial aggregation, so a hot key costs one row per
    map task there; the semi-join back is a shuffle join AQE can split on a
    hot key. Keys match NULL-safely, as NULLs group together in the counts.
    """
    renamed = keys.select(*[F.col(k).alias(f"_key_{i}") for i, k in enumerate(key)])
    match = reduce(
        lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_key_{i}")) for i, k in enumerate(key)]
    )
    return df.join(renamed, match, "left_semi")


def _rows_of_keys(df: DataFrame, keys: DataFrame, key: Sequence[str]) -> DataFrame:
    """Rows of ``df`` whose key is in ``keys``, sorted by key, then every other column."""
    order = [*key, *[c for c in df.columns if c not in key]]
    return _with_keys(df, keys, key).orderBy(*[F.col(c).asc_nulls_last() for c in order])


def _repeated_groups(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """(key, _rows, _conflict) for every key held by two or more rows.

    Counting finds the repeated keys first. Only their rows are then compared: the
    minimum of a text can't be hash-aggregated, so it would sort the whole table.
    """
    repeated = key_groups(df, key).where(F.col("_rows") > 1).select(*key)
    others = [c for c in df.columns if c not in key]
    return _with_keys(df, repeated, key).groupBy(*key).agg(
        F.count(F.lit(1)).alias("_rows"), _conflict_flag(others).alias("_conflict")
    )


def duplicate_rows(df: DataFrame, key: Sequence[str] = schemas.ORDERS_KEY) -> DataFrame:
    """Every row whose key is held by two or more rows, sorted by key (orders by order_id)."""
    repeated = key_groups(df, key).where(F.col("_rows") > 1).select(*key)
    return _rows_of_keys(df, repeated, key)


def duplicate_classification(df: DataFrame, key: Sequence[str], table_name: str) -> DataFrame:
    """Repeated keys split into identical and conflicting groups, with conflicting rows.

    A group conflicts when a non-key column holds two distinct non-NULL values,
    so a NULL against a value does not conflict. min != max per column is a
    partial-aggregation-friendly test for that.
    """
    stats = _repeated_groups(df, key).agg(
        F.count(F.lit(1)).alias("groups"),
        F.count_if("_conflict").alias("conflicting"),
        F.coalesce(F.sum(F.when(F.col("_conflict"), F.col("_rows"))), F.lit(0))
        .cast("long")
        .alias("conflicting_rows"),
    )
    return stats.select(
        F.lit(table_name).alias("table_name"),
        "groups",
        (F.col("groups") - F.col("conflicting")).alias("identical"),
        "conflicting",
        "conflicting_rows",
    )


def duplicate_classification_all(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """duplicate_classification for every feed, keyed as in the quality report."""
    return _union(
        [duplicate_classification(df, FEED_KEYS[name], name) for name, df in feeds.items()]
    )


def conflicting_duplicates(df: DataFrame, key: Sequence[str] = schemas.ORDERS_KEY) -> DataFrame:
    """All rows of every key whose copies disagree in some column, sorted by key.

    A key conflicts when some other column holds two distinct non-NULL values
    among its rows; its exact copies are returned too.
    """
    return _rows_of_keys(df, _repeated_groups(df, key).where("_conflict").select(*key), key)


def layer_reconciliation(
    before: Mapping[str, DataFrame], after: Mapping[str, DataFrame]
) -> DataFrame:
    """(table_name, before, after, removed) row counts between two layers."""
    return _union(
        [
            before[name]
            .agg(F.count(F.lit(1)).alias("before"))
            .crossJoin(F.broadcast(after[name].agg(F.count(F.lit(1)).alias("after"))))
            .select(
                F.lit(name).alias("table_name"),
                "before",
                "after",
                (F.col("before") - F.col("after")).alias("removed"),
            )
            for name in before
        ]
    )


# DuckDB SQL stating each profile over the raw tables (order_book,
# plant_output, stock_positions). Repeated-key conflicts are tested with
# count(DISTINCT ...) here, an independent form of the min != max test above.
_FEED_SQL_TABLES = {
    "orders": ("order_book", schemas.ORDERS),
    "production": ("plant_output", schemas.PRODUCTION),
    "inventory": ("stock_positions", schemas.INVENTORY),
}

ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS total_rows FROM {table}"
    for name, (table, _) in _FEED_SQL_TABLES.items()
)

NULL_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, '{c}' AS column_name, "
    f"count(*) FILTER (WHERE {c} IS NULL) AS nulls FROM {table}"
    for name, (table, schema) in _FEED_SQL_TABLES.items()
    for c in schema.fieldNames()
)

DUPLICATE_KEY_GROUPS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) FILTER (WHERE n > 1) AS groups "
    f"FROM (SELECT count(*) AS n FROM {table} GROUP BY {', '.join(FEED_KEYS[name])})"
    for name, (table, _) in _FEED_SQL_TABLES.items()
)

RULE_VIOLATIONS_SQL = """
SELECT 'inventory' AS table_name, 'non_positive_stock' AS rule,
       count(*) FILTER (WHERE stock_level <= 0) AS rows FROM stock_positions
UNION ALL
SELECT 'inventory', 'overflow', count(*) FILTER (WHERE stock_level > warehouse_capacity)
FROM stock_positions
UNION ALL
SELECT 'production', 'over_capacity', count(*) FILTER (WHERE produced_quantity > production_capacity)
FROM plant_output
"""

BRONZE_LOAD_AND_PROFILE_SQL = (
    f"SELECT table_name, 'total_rows' AS metric, CAST(NULL AS VARCHAR) AS column_name, "
    f"total_rows AS value FROM ({ROW_COUNTS_SQL}) "
    f"UNION ALL SELECT table_name, 'nulls', column_name, nulls FROM ({NULL_COUNTS_SQL}) "
    f"UNION ALL SELECT table_name, 'duplicate_primary_keys', NULL, groups FROM ({DUPLICATE_KEY_GROUPS_SQL}) "
    "UNION ALL SELECT 'inventory', 'negative_stock_records', NULL, "
    "count(*) FILTER (WHERE stock_level <= 0) FROM stock_positions "
    "UNION ALL SELECT 'inventory', 'overflow_records', NULL, "
    "count(*) FILTER (WHERE stock_level > warehouse_capacity) FROM stock_positions "
    "UNION ALL SELECT 'production', 'over_capacity_records', NULL, "
    "count(*) FILTER (WHERE produced_quantity > production_capacity) FROM plant_output"
)

GRID_COMPLETENESS_SQL = """
WITH stats AS (
    SELECT count(DISTINCT date) AS dates, count(DISTINCT region) AS regions,
           count(DISTINCT product) AS products, count(*) AS observed,
           coalesce(date_diff('day', min(date), max(date)) + 1, 0) AS span
    FROM stock_positions),
combos AS (
    SELECT count(*) AS combos FROM (
        SELECT DISTINCT date, region, product FROM stock_positions
        WHERE date IS NOT NULL AND region IS NOT NULL AND product IS NOT NULL))
SELECT dates, regions, products, combos,
       CAST(span * regions * products AS BIGINT) AS expected, observed,
       CAST(observed - span * regions * products AS BIGINT) AS excess
FROM stats, combos
"""

VALUE_COUNTS_SQL = """
SELECT 'product' AS column_name, product AS value, count(*) AS rows FROM stock_positions GROUP BY product
UNION ALL
SELECT 'region', region, count(*) FROM stock_positions GROUP BY region
ORDER BY column_name, rows DESC, value
"""

STOCKOUT_ANOMALIES_SQL = """
SELECT region, product, count(*) AS days, min(stock_level) AS min_stock
FROM stock_positions WHERE stock_level <= 0 GROUP BY ALL ORDER BY days DESC, region, product
"""

OVERFLOW_ANOMALIES_SQL = """
SELECT region, product, count(*) AS days, max(stock_level - warehouse_capacity) AS max_excess
FROM stock_positions WHERE stock_level > warehouse_capacity
GROUP BY ALL ORDER BY days DESC, region, product
"""

OVERCAPACITY_ANOMALIES_SQL = f"""
SELECT plant, product, count(*) AS days,
       {sql_round_ratio("sum(produced_quantity - production_capacity)", "count(*)", 0)} AS avg_excess
FROM plant_output WHERE produced_quantity > production_capacity
GROUP BY ALL ORDER BY days DESC, plant, product
"""

_ORDER_COLUMNS = ", ".join(schemas.ORDERS.fieldNames())

DUPLICATE_ROWS_SQL = f"""
SELECT * FROM order_book
WHERE order_id IN (SELECT order_id FROM order_book GROUP BY order_id HAVING count(*) > 1)
ORDER BY {_ORDER_COLUMNS}
"""


def _conflict_sql(table: str, key: Sequence[str], columns: Sequence[str]) -> str:
    others = [c for c in columns if c not in key]
    test = " OR ".join(f"count(DISTINCT {c}) > 1" for c in others)
    return f"SELECT {', '.join(key)}, count(*) AS n, ({test}) AS conflict FROM {table} GROUP BY ALL"


DUPLICATE_CLASSIFICATION_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS table_name,
       count(*) FILTER (WHERE n > 1) AS groups,
       count(*) FILTER (WHERE n > 1 AND NOT conflict) AS identical,
       count(*) FILTER (WHERE n > 1 AND conflict) AS conflicting,
       CAST(coalesce(sum(n) FILTER (WHERE n > 1 AND conflict), 0) AS BIGINT) AS conflicting_rows
FROM ({_conflict_sql(table, FEED_KEYS[name], schema.fieldNames())})"""
    for name, (table, schema) in _FEED_SQL_TABLES.items()
)

CONFLICTING_DUPLICATES_SQL = f"""
WITH groups AS ({_conflict_sql("order_book", FEED_KEYS["orders"], schemas.ORDERS.fieldNames())})
SELECT * FROM order_book
WHERE order_id IN (SELECT order_id FROM groups WHERE n > 1 AND conflict)
ORDER BY {_ORDER_COLUMNS}
"""

SILVER_REFINE_SQL = """
SELECT 'orders' AS table_name, count(*) AS before, count(*) AS after, CAST(0 AS BIGINT) AS removed
FROM order_book
UNION ALL
SELECT 'production', count(*),
       (SELECT count(*) FROM (SELECT DISTINCT date, region, product FROM plant_output)),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT date, region, product FROM plant_output))
FROM plant_output
UNION ALL
SELECT 'inventory', count(*),
       (SELECT count(*) FROM (SELECT DISTINCT date, region, product FROM stock_positions)),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT date, region, product FROM stock_positions))
FROM stock_positions
"""

FULL_REFRESH_RUN_SQL = """
SELECT (SELECT count(*) FROM order_book) AS orders_rows,
       (SELECT count(*) FROM plant_output) AS production_rows,
       (SELECT count(*) FROM stock_positions) AS inventory_rows,
       (SELECT count(*) FROM plant_output)
         - (SELECT count(*) FROM (SELECT DISTINCT date, region, product FROM plant_output))
         AS production_duplicates_removed,
       (SELECT count(*) FROM stock_positions)
         - (SELECT count(*) FROM (SELECT DISTINCT date, region, product FROM stock_positions))
         AS inventory_duplicates_removed
"""
