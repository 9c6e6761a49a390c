"""The daily table kept current over several runs, against one SQL statement over all files."""

from __future__ import annotations

import duckdb
import pytest
from pyspark.sql import functions as F

from stockflow.operators.gold import GOLD_DAILY_TABLE_SQL
from stockflow.plans import incremental
from stockflow.sources import landing, tables
from stockflow.sources.lake import Lake

SOURCES = {"orders": "order_book", "production": "plant_output", "inventory": "stock_positions"}


@pytest.fixture(scope="module")
def lines(spark, data_root):
    return tables.read_landing_lines(spark, str(data_root / "sf0.001"))


def rows_of(df):
    return sorted(map(repr, (tuple(r) for r in df.collect())))


def expected_rows(lines):
    """The daily table by SQL, from the last version of every record."""
    con = duckdb.connect()
    for feed, name in SOURCES.items():
        loaded = landing.load_feed_files(lines, feed).toArrow()
        con.register("loaded", loaded)
        keys = "order_id, CASE WHEN order_id IS NULL THEN file_name || line_no END" if feed == "orders" else "date, region, product"
        con.execute(
            f"CREATE TABLE {name} AS SELECT * EXCLUDE (file_name, line_no) FROM loaded "
            f"QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY file_name DESC, line_no DESC) = 1"
        )
    return sorted(map(repr, con.execute(GOLD_DAILY_TABLE_SQL).fetchall()))


def test_split_and_order_of_runs_do_not_matter(spark, lines, tmp_path):
    expected = expected_rows(lines)
    late = F.pmod(F.xxhash64("file_name"), F.lit(2)) == 0
    lake = Lake(spark, str(tmp_path / "lake"))
    incremental.refresh_daily_table(lake, lines.where(late))
    assert rows_of(incremental.refresh_daily_table(lake, lines)) == expected
    audit = landing.file_audit(lines)
    assert rows_of(incremental.landed_files(lake)) == rows_of(audit)

    stored = lake.versions("gold", "current_daily_table")
    assert rows_of(incremental.refresh_daily_table(lake, lines)) == expected
    assert lake.versions("gold", "current_daily_table") == stored and len(stored) == 2


def test_a_run_that_stopped_is_made_good(spark, lines, tmp_path):
    lake = Lake(spark, str(tmp_path / "lake"))
    some = lines.where("file_name < 'orders'")
    assert incremental.refresh_daily_table(lake, lines.limit(0)).isEmpty()
    # The files were taken in, but the run ended before it wrote the table.
    incremental.take_in(lake, some)
    assert rows_of(incremental.refresh_daily_table(lake, some)) == expected_rows(some)


def test_orders_without_an_id_are_all_kept(spark):
    # Made-up order lines: two versions of order 1, and two orders without an id.
    columns = "file_name string, line_no int, order_id long, region string, product string, order_date date, " \
        "requested_delivery_date date, actual_delivery_date date, quantity int"
    rows = [("a", 2, 1, *[None] * 5, 5), ("b", 2, 1, *[None] * 5, 6), ("a", 9, None, *[None] * 5, 7), ("a", 3, None, *[None] * 5, 7)]
    kept = incremental.newest_records(spark.createDataFrame(rows, columns), "orders")
    assert sorted(r.quantity for r in kept.collect()) == [6, 7, 7]
