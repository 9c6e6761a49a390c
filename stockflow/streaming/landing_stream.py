"""Incremental loading of landing CSV files with Structured Streaming.

New files dropped into ``<landing>/<feed>/`` are picked up as whole files (one
row per file), so a file is never split across micro-batches and the strict
per-file rules of the batch loader apply unchanged: every micro-batch runs
:func:`stockflow.sources.landing.load_feed_files` for each feed and the file
audit over the files it received.

Each micro-batch writes its rows to ``<root>/bronze/<feed>/batch_id=<n>`` and
its audit to ``<root>/reports/file_audit/batch_id=<n>``, overwriting that
folder. A batch replayed after a failure therefore rewrites the same folder
instead of appending twice, and the stream's checkpoint records which files
were already taken. Reading ``<root>/bronze/<feed>`` gives every loaded row,
with ``batch_id`` as a partition column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from stockflow.sources import landing


def _micro_batch_writer(landing_dir: str, root: str):
    def write_batch(files: DataFrame, batch_id: int) -> None:
        lines = landing.lines_from_whole_files(files, landing_dir).persist()
        try:
            for feed in landing.FEED_SCHEMAS:
                rows = landing.load_feed_files(lines, feed)
                rows.write.mode("overwrite").parquet(f"{root}/bronze/{feed}/batch_id={batch_id}")
            audit = landing.file_audit(lines)
            audit.write.mode("overwrite").parquet(f"{root}/reports/file_audit/batch_id={batch_id}")
        finally:
            lines.unpersist()

    return write_batch


def start_landing_stream(
    spark: SparkSession,
    landing_dir: str,
    root: str,
    checkpoint: str,
    available_now: bool = False,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start loading landing files from ``landing_dir`` into ``root``.

    ``checkpoint`` must be a folder every executor and the driver can reach
    (for example under ``spark.checkpoint.dir``). ``available_now`` processes
    the files present now and stops; otherwise the stream keeps watching.
    """
    reader = spark.readStream.format("text").option("wholetext", True)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files = reader.load(f"{landing_dir.rstrip('/')}/*/*.csv").select("value", "_metadata")
    writer = files.writeStream.foreachBatch(_micro_batch_writer(landing_dir, root)).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def load_available_files(spark: SparkSession, landing_dir: str, root: str, checkpoint: str) -> None:
    """Load every landing file not loaded before, then stop."""
    start_landing_stream(spark, landing_dir, root, checkpoint, available_now=True).awaitTermination()


def read_loaded(spark: SparkSession, root: str, feed: str) -> DataFrame:
    """All rows loaded so far for ``feed`` (with the ``batch_id`` that loaded them)."""
    return spark.read.parquet(f"{root}/bronze/{feed}")
