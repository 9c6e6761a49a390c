"""Packing token pieces into fixed-length sequences by local search.

Pieces are dealt at random into groups of a set size, and each group is packed
on its own: best fit first, then exchanges between underfull sequences. An
exchange moves one piece, swaps one piece for a longer one, or swaps one for
two (or two for one), always so that the fuller sequence gains. That raises the
sum of squared fills, so emptier sequences run dry and vanish. A group leaves
at most a few sequences underfull, whatever the size of the corpus.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.llm.storage import stored
from stockflow.llm.tokens import as_ids, encode_texts

GROUP_PIECES = 20_000


def piece_cutter(
    capacity: int, keep_ids: bool = False
) -> tuple[Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], str]:
    """A step from encoded rows to pieces, and the schema that it returns; see ``cut_pieces``."""
    names = ["id", "piece", "start", "length", "ids_crc32"] + ["ids"] * keep_ids

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for key, raw, wide in zip(*(batch.column(c).to_pylist() for c in ("id", "ids", "wide"))):
                ids = as_ids(raw, wide)
                first = len(ids) % capacity or min(capacity, len(ids))
                edges = [0, *range(first, len(ids) + 1, capacity)]
                for k, (a, b) in enumerate(zip(edges, edges[1:])):
                    piece = ids[a:b].tobytes()
                    out.append((key, k, a, b - a, zlib.crc32(piece), piece)[: len(names)])
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            columns = list(zip(*out)) or [()] * len(names)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types)], names=names
            )

    return cut, "id long, piece int, start long, length long, ids_crc32 long" + ", ids binary" * keep_ids


def cut_pieces(encoded: DataFrame, capacity: int, keep_ids: bool = False) -> DataFrame:
    """Pieces of at most ``capacity`` ids; only the first piece of a longer document is shorter.

    Returns (id, piece, start, length, ids_crc32), and with ``keep_ids`` the
    piece's ids as little-endian unsigned 32-bit integers.
    """
    return encoded.mapInArrow(*piece_cutter(capacity, keep_ids))


class Bins:
    """Sequences under packing, with an index from piece length to the bins holding one."""

    def __init__(self, lengths: list[int], capacity: int):
        self.lengths, self.capacity = lengths, capacity
        self.items: list[list[int]] = []
        self.fill: list[int] = []

    def best_fit(self) -> None:
        """Longest piece first, each into the fullest bin that has room."""
        by_room: dict[int, list[int]] = defaultdict(list)
        rooms = 0  # bit r is set while a bin with room r exists
        for item in sorted(range(len(self.lengths)), key=lambda i: -self.lengths[i]):
            size = self.lengths[item]
            fits = rooms >> size
            if fits:
                room = size + (fits & -fits).bit_length() - 1
                at = by_room[room].pop()
                if not by_room[room]:
                    rooms &= ~(1 << room)
            else:
                at, room = len(self.items), self.capacity
                self.items.append([])
                self.fill.append(0)
            self.items[at].append(item)
            self.fill[at] += size
            by_room[room - size].append(at)
            rooms |= 1 << (room - size)

    def improve(self) -> None:
        """Exchange pieces between underfull bins until none of the exchanges helps."""
        changed = True
        while changed:
            changed = False
            open_bins = [b for b, f in enumerate(self.fill) if 0 < f < self.capacity]
            open_bins.sort(key=lambda b: -self.fill[b])
            rank = {b: r for r, b in enumerate(open_bins)}
            offers: dict[int, list[tuple[int, tuple[int, ...]]]] = defaultdict(list)
            for b in open_bins:
                for group in self._groups(b):
                    offers[self._size(group)].append((b, group))
            sizes = sum(1 << s for s in offers)
            touched: set[int] = set()
            for taker in open_bins:
                if taker in touched:
                    continue
                found = self._best_exchange(taker, offers, sizes, rank, touched)
                if found:
                    giver, taken, given = found
                    self._exchange(taker, giver, taken, given)
                    touched |= {taker, giver}
                    changed = True

    def _groups(self, b: int) -> list[tuple[int, ...]]:
        """Single pieces of a bin and pairs of neighbouring ones."""
        items = self.items[b]
        return [(i,) for i in items] + list(zip(items, items[1:]))

    def _size(self, group: tuple[int, ...]) -> int:
        return sum(self.lengths[i] for i in group)

    def _best_exchange(self, taker, offers, sizes, rank, touched):
        """The exchange that fills ``taker`` most, out of an emptier bin; None if there is none."""
        room, best = self.capacity - self.fill[taker], None
        for given in [(), *self._groups(taker)]:
            low = self._size(given)
            gain = best[0] if best else 0
            window = (sizes & ((1 << (low + room + 1)) - 1)) >> (low + gain + 1)
            while window:
                size = low + gain + window.bit_length()
                offered = offers[size]
                while offered and offered[-1][0] in touched:
                    offered.pop()
                # Bins were listed fullest first, so the last one is the emptiest.
                if offered and rank[offered[-1][0]] > rank[taker] and (len(given), len(offered[-1][1])) != (2, 2):
                    best = (size - low, offered[-1][0], offered[-1][1], given)
                    break
                window &= ~(1 << (window.bit_length() - 1))
            if best and best[0] == room:
                break
        return best and best[1:]

    def _exchange(self, taker: int, giver: int, taken: tuple[int, ...], given: tuple[int, ...]) -> None:
        moved = self._size(taken) - self._size(given)
        self.items[taker] = [i for i in self.items[taker] if i not in given] + list(taken)
        self.items[giver] = [i for i in self.items[giver] if i not in taken] + list(given)
        self.fill[taker] += moved
        self.fill[giver] -= moved


def pack_lengths(lengths: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """For each length its bin, numbered from 0, and its offset there."""
    bins = Bins(lengths, capacity)
    bins.best_fit()
    bins.improve()
    where, offset = [0] * len(lengths), [0] * len(lengths)
    for number, items in enumerate(filter(None, bins.items)):
        at = 0
        for i in items:
            where[i], offset[i] = number, at
            at += lengths[i]
    return where, offset


def pack(pieces: DataFrame, capacity: int, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces``, whose ``length`` is ``capacity`` at most.

    The pieces are stored first, with a number each, so that every later task
    sees the same rows. Full pieces are sequences of their own. Sequence numbers are unique
    and have gaps. An empty table gives an empty result.
    """
    numbered = stored(pieces.withColumn("_row", F.monotonically_increasing_id()), "pieces")
    short = numbered.where(F.col("length") < capacity)
    groups = short.count() // group_pieces + 1
    kind = short.select("_row", F.pmod(F.xxhash64("_row"), F.lit(groups)).alias("_group"), "length")

    def place(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("_row")
        where, offset = pack_lengths(group["length"].tolist(), capacity)
        number = (np.array(where, np.int64) * groups + group["_group"].to_numpy()) * 2 + 1
        return pd.DataFrame({"_row": group["_row"].to_numpy(), "sequence_id": number, "offset": offset})

    placed = kind.groupBy("_group").applyInPandas(place, "_row long, sequence_id long, offset long")
    full = numbered.where(F.col("length") >= capacity).select(
        "*", (F.col("_row") * 2).alias("sequence_id"), F.lit(0).cast("long").alias("offset")
    )
    return full.unionByName(short.join(placed, "_row")).drop("_row")


def pack_documents(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = 1024, keep_ids: bool = False
) -> DataFrame:
    """Encode ``docs`` (doc_id, text), cut long ones and pack all pieces.

    Null texts count as empty and give one piece with the end id; repeated rows
    are packed as often as they occur; other columns are ignored.
    """
    pieces = encode_texts(docs, tokenizer_path, end_id, then=piece_cutter(capacity, keep_ids))
    return pack(pieces, capacity).withColumnRenamed("id", "doc_id")
