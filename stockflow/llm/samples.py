"""Bounded training samples and the rows kept out of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(key: Column, parts: int, part: int) -> Column:
    """Whether a row is kept from training: one part in ``parts``, by the key's checksum."""
    return F.coalesce(F.crc32(key.cast("string")) % parts == part, F.lit(False))


def bounded_sample(labelled: DataFrame, rows: int) -> DataFrame:
    """About ``rows`` of the (doc_id, text) rows at most, the same in every run.

    The hash of both columns chooses them, so copies of a text and null texts are
    thinned like all other rows.
    """
    share = min(1.0, rows / max(1, labelled.count()))
    return labelled.where(F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 20)) < int(share * (1 << 20)))
