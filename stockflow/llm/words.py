"""Vectorised word hashing over Arrow text columns.

A word is a run of bytes other than space, tab and the line breaks 0x0A-0x0D.
All functions work on the UTF-8 bytes that Arrow already holds, so no Python
string is made per document or per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20

IS_WORD = np.ones(256, bool)
IS_WORD[[0x20, *range(0x09, 0x0E)]] = False
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection), as a hash needs."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def small_slices(
    batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``max_bytes`` of text, one row at least."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // max_bytes
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), len(sizes)]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                yield batch.slice(a, b - a)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts' bytes in a row, and where each text begins (one more entry at the end)."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[at[0] : at[-1]], at - at[0]


def find_words(
    data: np.ndarray, begins: np.ndarray, is_word: np.ndarray = IS_WORD
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and length of every word, and for each text the index of its first word.

    ``is_word`` tells for each byte value whether words hold it.
    """
    inside = is_word[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    edges = begins[(begins > 0) & (begins < len(data))]
    first[edges] = inside[edges]
    last[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1 - starts, np.searchsorted(starts, begins)


def hash_words(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """A 64-bit hash per word, the same in every process."""
    order = np.argsort(-lengths, kind="stable")
    at, left = starts[order], lengths[order]
    value = np.full(len(starts), 0x9E3779B97F4A7C15, np.uint64)
    active, step = len(at), 0
    longest_first = -left
    while active:
        value[:active] = (value[:active] ^ data[at[:active] + step]) * np.uint64(0x100000001B3)
        value[:active] ^= value[:active] >> np.uint64(29)
        step += 1
        active = int(np.searchsorted(longest_first, -step, side="left"))
    out = np.empty_like(value)
    out[order] = mix(value + left.astype(np.uint64))
    return out
