"""Keeping the stored daily table current as landing files arrive.

Each run takes in the landing files that no earlier run has seen, as a batch of
typed rows beside the verdict on every file. Batches are only ever added, so a run
writes no more than its new rows and never parses a file twice. The daily table
is then rebuilt from the newest version of every record over all batches.

A batch counts once it is whole, and a daily table is current if its write began
after the last batch was whole. A run that stops midway therefore leaves no partial or
doubled rows: the next one takes the same files again, or only rebuilds the table.
One run at a time may write to a lake.
"""

from __future__ import annotations

from pathlib import PurePosixPath

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow import schemas
from stockflow.plans.pipeline import FEEDS, daily_from_feeds
from stockflow.sources import landing
from stockflow.sources.lake import Lake

BATCHES = ("bronze", "landing_batches")
DAILY = ("gold", "current_daily_table")


def _batches(lake: Lake, table: str) -> DataFrame | None:
    """The rows of ``table`` in all whole batches, or None before the first."""
    paths = [f"{path}/{table}" for path in lake.versions(*BATCHES)]
    return lake.spark.read.parquet(*paths) if paths else None


def landed_files(lake: Lake) -> DataFrame | None:
    """Every file taken in so far: feed, data lines, accepted and the reason if not."""
    return _batches(lake, "files")


def take_in(lake: Lake, lines: DataFrame) -> None:
    """Store the files in ``lines`` that no earlier run has taken in as a new batch."""
    seen = landed_files(lake)
    new = lines if seen is None else lines.join(seen.select("file_name"), "file_name", "left_anti")
    if new.isEmpty():
        return
    rows = {feed: landing.load_feed_files(new, feed) for feed in FEEDS}
    lake.write_together({"files": landing.file_audit(new), **rows}, *BATCHES)


def newest_records(rows: DataFrame, feed: str) -> DataFrame:
    """One row per record: its version in the greatest file name, and there on the last line.

    A record is an order id or a daily cell; NULLs in a cell are equal, but orders
    without an id are all kept. The choice is an aggregation, so each task sends
    at most one version of a record.
    """
    place = [F.col("file_name"), F.col("line_no")]
    if feed == "orders":
        record = [F.col("order_id"), F.when(F.col("order_id").isNull(), F.struct(*place)).alias("_apart")]
    else:
        record = [F.col(c) for c in schemas.CELL]
    names = landing.FEED_SCHEMAS[feed].fieldNames()
    newest = rows.groupBy(*record).agg(F.max(F.struct(*place, F.struct(*names).alias("row"))).alias("_newest"))
    return newest.select("_newest.row.*")


def refresh_daily_table(lake: Lake, lines: DataFrame) -> DataFrame:
    """Take in the new files of ``lines`` and return the daily table, rebuilt if anything was new."""
    take_in(lake, lines)
    batches, tables = lake.versions(*BATCHES), lake.versions(*DAILY)
    if tables and (not batches or PurePosixPath(tables[-1]).name > PurePosixPath(batches[-1]).name):
        return lake.read(*DAILY)
    if batches:
        current = {feed: newest_records(_batches(lake, feed), feed) for feed in FEEDS}
    else:
        current = {feed: lake.spark.createDataFrame([], landing.FEED_SCHEMAS[feed]) for feed in FEEDS}
    return lake.write(daily_from_feeds(current, in_order=True), *DAILY)
