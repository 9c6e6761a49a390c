"""Near-duplicate vectors by comparing all pairs in blocks.

The vectors are dealt into blocks by the hash of their ids, and every two blocks
meet in one task. What leaves it is one row for each vector that links there: how
many it links with and the smallest id it reaches. So no pair becomes a row and none
is missed, however the vectors lie, and a large component stays dealt out. The work
grows with the square of the number of different vectors.

Equal vectors are one vector with a count from the start.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.llm.components import components
from stockflow.llm.storage import stored

BLOCK = 512
# Blocks that a table is dealt into at most while they hold no more than BLOCK_BYTES each.
SPREAD = 12
BLOCK_BYTES = 1 << 24
STEP = 256


def unit_rows(values: list[bytes]) -> np.ndarray:
    """Vectors of one length, in double precision, scaled to length 1."""
    rows = np.frombuffer(b"".join(values), "<f8").reshape(len(values), -1)
    rows = rows / np.abs(rows).max(1, keepdims=True)
    return rows / np.sqrt((rows**2).sum(1, keepdims=True))


def as_bytes(vectors: DataFrame, column: str) -> DataFrame:
    """(id, vector): the components as doubles; null for vectors that link with nothing."""

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in batch.column("v").to_pylist():
                good = row and None not in row and np.isfinite(row).all() and any(row)
                rows.append((np.array(row, "<f8") + 0.0).tobytes() if good else None)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(rows, pa.binary())], names=["id", "vector"])

    narrow = vectors.select(F.col("vec_id").cast("long").alias("id"), F.col(column).cast("array<double>").alias("v"))
    return narrow.mapInArrow(convert, "id long, vector binary")


def met_blocks(distinct: DataFrame) -> DataFrame:
    """The vectors of every two blocks (size, i, j), each with its own ``block``; only equal sizes meet."""
    size = F.octet_length("vector")
    count, total = distinct.agg(F.count("*"), F.coalesce(F.sum(size), F.lit(0))).first()
    blocks = max(min(SPREAD, count // BLOCK + 1), total // BLOCK_BYTES + 1)
    placed = distinct.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"))
    return placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).select(
        size.alias("size"), F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"),
        "block", "id", "vector", "copies",
    )


def find_links(distinct: DataFrame, cosine: float) -> DataFrame:
    """(id, near, n_links) for each vector that links in two blocks: the smallest id it reaches and its links there."""

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        first = np.flatnonzero(group["block"] == group["i"])
        second = np.flatnonzero(group["block"] == group["j"])
        within = group["i"].iloc[0] == group["j"].iloc[0]
        rows, ids, copies = unit_rows(group["vector"].tolist()), group["id"].to_numpy(), group["copies"].to_numpy()
        others, near, found = rows[second].T, ids.copy(), np.zeros(len(ids), np.int64)
        for start in range(0, len(first), STEP):
            at = first[start : start + STEP]
            linked = rows[at] @ others >= cosine
            if within:
                linked[np.arange(len(at)), at] = False
            some = np.flatnonzero(linked.any(1))
            at, linked = at[some], linked[some]
            found[at] += linked @ copies[second]
            if not within:
                found[second] += copies[at] @ linked
            for n, row in zip(at, linked):
                around = np.append(near[second[row]], near[n])
                if (around != around[0]).any():
                    near[np.isin(near, around)] = around.min()
        return pd.DataFrame({"id": ids, "near": near, "n_links": found})[found > 0]

    return met_blocks(distinct).groupBy("size", "i", "j").applyInPandas(compare, "id long, near long, n_links long")


def near_duplicates(vectors: DataFrame, column: str = "embedding", cosine: float = 0.95) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for each row of ``vectors`` (vec_id, ``column``).

    Vectors link at a cosine of ``cosine`` or more, in double precision. Null and
    zero vectors and those with null or non-finite components link with nothing,
    nor do vectors of different lengths. ``component_id`` is the smallest id
    reachable over links. A row without an id is not compared.
    """
    raw = stored(as_bytes(vectors, column), "vectors")
    usable = raw.where("vector is not null and id is not null")
    distinct = stored(usable.groupBy("vector").agg(F.min("id").alias("id"), F.count_distinct("id").alias("copies")), "distinct")
    links = stored(find_links(distinct, cosine), "links")
    merged = components(links.select(F.col("id").alias("a"), F.col("near").alias("b")))
    found = links.groupBy("id").agg(F.sum("n_links").alias("n_links"))
    heads = distinct.join(merged, "id", "left").join(found, "id", "left").select(
        "vector", F.coalesce("component_id", "id").alias("root"),
        (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n"),
    )
    return raw.join(heads, "vector", "left").select(
        F.col("id").alias("vec_id"),
        F.when(F.col("id").isNull(), 0).otherwise(F.coalesce("n", F.lit(0))).cast("long").alias("n_links"),
        F.when(F.col("id").isNotNull(), F.coalesce("root", "id")).alias("component_id"),
    ).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
