"""Connected components of a link table, by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """(id, component_id) for every id in ``links`` (a, b): the smallest id it can reach.

    Each round hooks every vertex's neighbours to the smallest vertex around it,
    first the larger neighbours and then the smaller ones, which at least halves
    long chains and keeps one link per vertex and round. Only two sums per round
    come to the driver. An empty table gives an empty result.
    """

    def hook(pairs: DataFrame, larger: bool) -> DataFrame:
        """Link the neighbours of each vertex ``u`` to the smallest of them and ``u``."""
        around = pairs.groupBy("u").agg(F.min("v").alias("low"))
        low = F.least("u", "low")
        joined = pairs.join(around, "u")
        if larger:
            return joined.where("v > u").select(F.col("v").alias("u"), low.alias("v")).distinct()
        return (
            joined.where(F.col("v") != low).select(F.col("v").alias("u"), low.alias("v"))
            .union(around.where("low < u").select("u", F.col("low").alias("v")))
            .distinct()
        )

    pairs = stored(
        links.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "links"
    )
    seen = None
    while True:
        both = pairs.union(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
        pairs = stored(hook(hook(both, larger=True), larger=False), "links")
        state = pairs.agg(
            F.count("*"), F.sum(F.col("u").cast("decimal(38,0)")), F.sum(F.col("v").cast("decimal(38,0)")),
            F.bit_xor(F.xxhash64("u", "v")),
        ).first()
        if state == seen:
            break
        seen = state
    roots = pairs.select(F.col("v").alias("id")).distinct()
    return pairs.select(F.col("u").alias("id"), F.col("v").alias("component_id")).union(
        roots.select("id", F.col("id").alias("component_id"))
    )
