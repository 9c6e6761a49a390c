"""Layered table storage: bronze, silver and gold Parquet tables under one root.

Every write stores its table whole as a new version, in a folder of its own,
and the caller gets that version read back: the next layer starts from the
written files, not from the lineage that produced them. A version counts once
its write has ended, so readers of an earlier one are never disturbed and a run
that stops midway leaves the last whole table in place.

A ``Lake`` remembers the versions that it wrote. ``remove_replaced`` deletes those
of them that newer ones have replaced, so a process that refreshes its tables again
and again needs no more storage each time. Versions of other runs are left to the
owner of the storage.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, MapType, StringType, StructField, StructType

LAYERS = ("bronze", "silver", "gold", "reports")

# Nested JSON shape of the quality report: one document per feed.
REPORT_JSON_SCHEMA = StructType(
    [
        StructField("table_name", StringType(), True),
        StructField("total_rows", LongType(), True),
        StructField("nulls", MapType(StringType(), LongType()), True),
        StructField("duplicate_primary_keys", LongType(), True),
        StructField("rules", MapType(StringType(), LongType()), True),
    ]
)


class Lake:
    """Tables of one data set, laid out as ``<root>/<layer>/<table>``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._written: dict[tuple[str, str], list[str]] = {}

    def path(self, layer: str, table: str) -> str:
        if layer not in LAYERS:
            raise ValueError(f"layer must be one of {LAYERS}, got {layer!r}")
        return f"{self.root}/{layer}/{table}"

    def write(
        self,
        df: DataFrame,
        layer: str,
        table: str,
        sort_by: Sequence[str] | None = None,
        partition_by: Sequence[str] | None = None,
        view: str | None = None,
    ) -> DataFrame:
        """Store ``df`` as the new version of ``layer/table`` and return it as stored.

        ``sort_by`` writes the rows globally sorted, ``partition_by`` lays the
        files out in folders per value, and ``view`` also registers the stored
        table as a temporary view under that name.
        """
        out = df.orderBy(*sort_by) if sort_by else df
        writer = out.write
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        path = self._new_version(layer, table)
        writer.parquet(path)
        stored = self.spark.read.parquet(path)
        if view:
            stored.createOrReplaceTempView(view)
        return stored

    def read(self, layer: str, table: str) -> DataFrame:
        return self.spark.read.parquet(self.latest(layer, table))

    def write_together(self, tables: Mapping[str, DataFrame], layer: str, name: str) -> dict[str, DataFrame]:
        """Store several tables as one version of ``layer/name`` and return them as stored.

        The version counts only when all of them are whole, so readers never mix two runs.
        """
        path = self._new_version(layer, name)
        for table, df in tables.items():
            df.write.parquet(f"{path}/{table}")
        self._files(path).create(self._path(f"{path}/_SUCCESS")).close()
        return self._parts(path, tables)

    def read_together(self, tables: Sequence[str], layer: str, name: str) -> dict[str, DataFrame]:
        """The tables of the newest whole version that ``write_together`` stored."""
        return self._parts(self.latest(layer, name), tables)

    def _parts(self, path: str, tables: Sequence[str]) -> dict[str, DataFrame]:
        return {table: self.spark.read.parquet(f"{path}/{table}") for table in tables}

    def remove_replaced(self, keep: int = 1) -> None:
        """Delete what this object wrote, except for the last ``keep`` versions of each table.

        Results that still read an older version fail afterwards, so call it when
        they are done, and keep one version more for readers that may be under way.
        """
        if keep < 1:
            raise ValueError("the latest version always stays")
        for versions in self._written.values():
            while len(versions) > keep:
                path = versions.pop(0)
                self._files(path).delete(self._path(path), True)

    def _path(self, path: str):
        return self.spark._jvm.org.apache.hadoop.fs.Path(path)

    def _files(self, path: str):
        return self._path(path).getFileSystem(self.spark._jsc.hadoopConfiguration())

    def _new_version(self, layer: str, table: str) -> str:
        path = f"{self.path(layer, table)}/v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        self._written.setdefault((layer, table), []).append(path)
        return path

    def versions(self, layer: str, table: str) -> list[str]:
        """The folders of all versions whose write has ended, oldest first."""
        folder = self.path(layer, table)
        ended = self._files(folder).globStatus(self._path(f"{folder}/v*/_SUCCESS")) or []
        return sorted(f.getPath().getParent().toString() for f in ended)

    def latest(self, layer: str, table: str) -> str:
        """The folder of the newest version whose write has ended."""
        versions = self.versions(layer, table)
        if not versions:
            raise FileNotFoundError(f"no whole version of {layer}/{table} under {self.root}")
        return versions[-1]

    def write_quality_report(self, report: DataFrame, name: str = "bronze_quality") -> DataFrame:
        """Save a long quality report as nested JSON (one document per feed), read it back.

        Returns the report in long form (table_name, metric, column_name, value)
        as parsed from the stored JSON.
        """
        metric = F.col("metric")
        nested = report.groupBy("table_name").agg(
            F.max(F.when(metric == "total_rows", F.col("value"))).alias("total_rows"),
            F.map_from_entries(
                F.collect_list(F.when(metric == "nulls", F.struct("column_name", "value")))
            ).alias("nulls"),
            F.max(F.when(metric == "duplicate_primary_keys", F.col("value"))).alias(
                "duplicate_primary_keys"
            ),
            F.map_from_entries(
                F.collect_list(
                    F.when(
                        ~metric.isin("total_rows", "nulls", "duplicate_primary_keys"),
                        F.struct("metric", "value"),
                    )
                )
            ).alias("rules"),
        )
        path = self._new_version("reports", name)
        nested.coalesce(1).write.json(path)
        stored = self.spark.read.schema(REPORT_JSON_SCHEMA).json(path)
        return quality_report_from_json(stored)


def quality_report_from_json(stored: DataFrame) -> DataFrame:
    """Flatten nested report documents back to (table_name, metric, column_name, value)."""
    none = F.lit(None).cast("string")
    totals = stored.select(
        "table_name",
        F.lit("total_rows").alias("metric"),
        none.alias("column_name"),
        F.col("total_rows").alias("value"),
    )
    nulls = stored.select(
        "table_name", F.lit("nulls").alias("metric"), F.explode("nulls").alias("column_name", "value")
    )
    keys = stored.select(
        "table_name",
        F.lit("duplicate_primary_keys").alias("metric"),
        none.alias("column_name"),
        F.col("duplicate_primary_keys").alias("value"),
    )
    rules = stored.select("table_name", F.explode("rules").alias("metric", "value")).select(
        "table_name", "metric", none.alias("column_name"), "value"
    )
    return totals.unionByName(nulls).unionByName(keys).unionByName(rules)
