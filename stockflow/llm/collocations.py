"""Collocations: phrases whose words occur together far more often than apart.

Counting every phrase of a corpus exactly would move one row per different
phrase, and most phrases are rare. So two passes are made:

1. Each block of text sums up its phrases (one to four words) in one summary
   per hash partition. The summaries of a partition are merged by Misra and
   Gries' rule: with more counters than its mass divided by the threshold, no
   phrase that reaches the threshold can be lost.
2. The phrases that survived are counted exactly, by their text.

Scores, cuts and containment are then joins over the counted phrases. Languages
are kept apart throughout.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockflow.llm.storage import stored
from stockflow.llm.words import IS_WORD, LOWER, find_words, hash_words, mix, small_slices, text_bytes

LONGEST = 4
BLOCK_BYTES = 4 << 20
# Text that one hash partition's phrases come from, and the bits all partitions mark survivors in.
PART_BYTES = 4 << 20
MARK_BITS = 1 << 28
MOST_PARTS = 4096
SLOT = np.uint64(0xFFFFFFFF)

IS_BREAK = np.zeros(256, bool)
IS_BREAK[[*b".,;:!?", *range(0x0A, 0x0E)]] = True


class Phrases:
    """All phrases of up to ``LONGEST`` words in one record batch of (lang, text)."""

    def __init__(self, batch: pa.RecordBatch):
        data, begins = text_bytes(batch.column("text"))
        self.data = LOWER[data]
        inside = IS_WORD & ~IS_BREAK
        self.starts, self.lengths, first = find_words(self.data, begins, inside)
        self.hashes = hash_words(self.data, self.starts, self.lengths)
        doc = np.repeat(np.arange(len(begins) - 1), np.diff(first))
        # Words of one piece have the same text and equally many breaks before them.
        self.piece = np.cumsum(IS_BREAK[self.data], dtype=np.int64)[self.starts] + doc * (len(self.data) + 1)
        langs = batch.column("lang").dictionary_encode()
        self.lang_names = langs.dictionary.to_pylist()
        self.lang = np.asarray(langs.indices)[doc]
        data, begins = text_bytes(pa.array(self.lang_names, pa.string()))
        spelt = [int.from_bytes(data[a:b].tobytes(), "little") % (2**61 - 1) for a, b in zip(begins, begins[1:])]
        self.seeds = mix(np.array(spelt, np.uint64))

    def codes(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(number of words, index of the first word, 64-bit code) of all phrases, by number of words."""
        code = self.seeds[self.lang] if len(self.lang) else np.zeros(0, np.uint64)
        at = np.arange(len(code))
        for k in range(LONGEST):
            whole = at + k < len(self.hashes)
            at, code = at[whole], code[whole]
            same = self.piece[at] == self.piece[at + k]
            at = at[same]
            code = mix(code[same] * np.uint64(0x9E3779B97F4A7C15) + self.hashes[at + k])
            yield k + 1, at, code

    def spelt(self, at: np.ndarray, words: np.ndarray) -> pa.Array:
        """The phrases that begin at words ``at``, their words joined by one space."""
        inside = np.zeros(len(self.data) + 1, bool)
        inside[:-1] = (IS_WORD & ~IS_BREAK)[self.data]
        kept = inside.copy()
        kept[1:] |= inside[:-1]
        text = np.where(inside[:-1], self.data, np.uint8(0x20))[kept[:-1]]
        place = np.cumsum(kept) - kept
        last = at + words - 1
        begin = place[self.starts[at]]
        size = place[self.starts[last]] + self.lengths[last] - begin
        offsets = np.zeros(len(at) + 1, np.int64)
        np.cumsum(size, out=offsets[1:])
        source = np.repeat(begin - offsets[:-1], size) + np.arange(offsets[-1])
        chars = pa.py_buffer(text[source].tobytes())
        return pa.Array.from_buffers(pa.large_string(), len(at), [None, pa.py_buffer(offsets), chars]).cast(pa.string())


def slots(code: np.ndarray, parts: int) -> np.ndarray:
    """Hash partition (high half) and slot within it (low half) of each phrase code."""
    return ((code >> np.uint64(32)) % np.uint64(parts) << np.uint64(32)) | (code & SLOT)


def packed(numbers: np.ndarray) -> bytes:
    """Ascending 32-bit numbers as compressed differences, their bytes grouped by place."""
    steps = np.diff(numbers.astype(np.int64), prepend=0).astype("<u4")
    return pa.compress(steps.view(np.uint8).reshape(-1, 4).T.tobytes(), "zstd", asbytes=True)


def unpacked(raw: bytes, count: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(raw, 4 * count, "zstd", asbytes=True), np.uint8)
    return np.cumsum(planes.reshape(4, -1).T.copy().view("<u4").ravel(), dtype=np.int64)


def merged(slot: np.ndarray, count: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Merge counters by slot and keep at most ``capacity`` of them, by Misra and Gries' rule.

    If there are more, the largest one that must go is taken off every count, so no
    count falls by more than the merged mass divided by ``capacity + 1``. That amount is returned too.
    """
    both = slot.astype(np.uint64) << np.uint64(32) | count.astype(np.uint64)
    both.sort()
    slot = both >> np.uint64(32)
    first = np.flatnonzero(np.append(True, slot[1:] != slot[:-1])[: len(slot)])
    slot, count = slot[first], np.add.reduceat((both & SLOT).astype(np.int64), first) if len(first) else np.zeros(0, np.int64)
    if len(slot) <= capacity:
        return slot, count, 0
    lost = int(np.partition(count, len(count) - capacity - 1)[len(count) - capacity - 1])
    keep = count > lost
    return slot[keep], count[keep] - lost, lost


def summaries(docs: DataFrame, parts: int) -> DataFrame:
    """(part, size, slots, repeats) per block of text and hash partition."""

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_slices(batches, "text", BLOCK_BYTES):
            found = np.concatenate([slots(code, parts) for _, _, code in Phrases(batch).codes()])
            found, count = np.unique(found, return_counts=True)
            cuts = np.searchsorted(found, np.arange(parts + 1, dtype=np.uint64) << np.uint64(32))
            filled = np.flatnonzero(np.diff(cuts))
            rows = []
            for p in filled:
                here = slice(cuts[p], cuts[p + 1])
                # Most phrases occur once in a block, so only the other counts are listed.
                more = np.flatnonzero(count[here] > 1)
                repeats = np.stack([more, count[here][more]]).astype("<u4").tobytes()
                rows.append((int(p), int(cuts[p + 1] - cuts[p]), packed(found[here] & SLOT), repeats))
            columns = zip(*rows) if rows else ([], [], [], [])
            types = (pa.int32(), pa.int64(), pa.binary(), pa.binary())
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(c), t) for c, t in zip(columns, types)], names=["part", "size", "slots", "repeats"]
            )

    return docs.mapInArrow(summarise, "part int, size long, slots binary, repeats binary")


def survivors(found: DataFrame, threshold: int, width: int) -> DataFrame:
    """(part, marks): ``width`` bits per hash partition, set for slots that may reach ``threshold``."""

    def survive(rows: pd.DataFrame) -> pd.DataFrame:
        slot, count = [], []
        for size, raw, repeats in zip(rows["size"], rows["slots"], rows["repeats"]):
            slot.append(unpacked(raw, size).astype(np.uint32))
            count.append(np.ones(size, np.int32))
            index, times = np.frombuffer(repeats, "<u4").reshape(2, -1)
            count[-1][index] = times
        slot, count = np.concatenate(slot), np.concatenate(count)
        slot, count, lost = merged(slot, count, int(count.sum(dtype=np.int64)) // threshold + 1)
        marks = np.zeros(width, np.uint8)
        marks[marked_bit(slot[count + lost >= threshold].astype(np.uint64), width)] = 1
        return pd.DataFrame({"part": rows["part"].iloc[:1], "marks": [np.packbits(marks).tobytes()]})

    return found.groupBy("part").applyInPandas(survive, "part int, marks binary")


def marked_bit(slot: np.ndarray, width: int) -> np.ndarray:
    return (mix(slot) % np.uint64(width)).astype(np.int64)


def counted(docs: DataFrame, threshold: int) -> DataFrame:
    """(lang, words, phrase, n) of all phrases that occur ``threshold`` times or more in a language.

    A row without words per language holds the number of its word occurrences.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = min(MOST_PARTS, max(1, math.ceil(size / PART_BYTES)))
    width = min(1 << 21, MARK_BITS // parts) // 8 * 8
    marks = np.zeros((parts, width // 8), np.uint8)
    for row in survivors(summaries(docs, parts), threshold, width).toLocalIterator():
        marks[row["part"]] = np.frombuffer(row["marks"], np.uint8)
    shared = docs.sparkSession.sparkContext.broadcast(marks.ravel())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_slices(batches, "text", BLOCK_BYTES):
            phrases = Phrases(batch)
            at, words, codes = [], [], []
            for k, first, code in phrases.codes():
                slot = slots(code, parts)
                bit = (slot >> np.uint64(32)).astype(np.int64) * width + marked_bit(slot & SLOT, width)
                alive = (shared.value[bit >> 3] >> (7 - (bit & 7)).astype(np.uint8)) & 1 == 1
                at.append(first[alive])
                words.append(np.full(len(at[-1]), k, np.int32))
                codes.append(code[alive])
            at, words, codes = map(np.concatenate, (at, words, codes))
            _, once, n = np.unique(codes, return_index=True, return_counts=True)
            at, words = at[once], words[once]
            names = pa.array(phrases.lang_names, pa.string())
            total = np.bincount(phrases.lang, minlength=len(names))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.concat_arrays([names.take(pa.array(phrases.lang[at])), names]),
                    pa.array(np.concatenate([words, np.zeros(len(names), np.int32)])),
                    pa.concat_arrays([phrases.spelt(at, words), pa.array([""] * len(names), pa.string())]),
                    pa.array(np.concatenate([n, total])),
                ],
                names=["lang", "words", "phrase", "n"],
            )

    found = docs.mapInArrow(count, "lang string, words int, phrase string, n long")
    sums = found.groupBy("lang", "words", "phrase").agg(F.sum("n").alias("n"))
    return sums.where((F.col("n") >= threshold) | (F.col("words") == 0))


def part_of(phrase: str, first: int | str, count: int | str) -> Column:
    """``count`` words of a phrase from word ``first`` on, counted from 0."""
    return F.expr(f"array_join(slice(split({phrase}, ' '), {first} + 1, {count}), ' ')")


def collocations(
    docs: DataFrame,
    threshold: int = 30,
    best: int = 2000,
    covered_percent: int = 80,
    lang_column: str = "lang",
    text_column: str = "text",
) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the ``best`` phrases of each language.

    Texts are lower-cased (A-Z), cut at punctuation and line breaks, and split at
    spaces and tabs. A phrase of two to four words with ``a >= threshold``
    occurrences is cut after its first k words: ``l`` and ``r`` count the two parts,
    and ``floor(2000000 * a / (l + r))`` of its worst cut is the score. A phrase is
    dropped if a longer one covers ``covered_percent`` of its occurrences.

    A null language counts as ``und`` and a null text as empty; repeated rows count
    each time. Ties go to the more frequent phrase, then to the smaller text.
    """
    source = docs.select(F.coalesce(lang_column, F.lit("und")).alias("lang"), F.col(text_column).alias("text"))
    counts = stored(counted(source, threshold), "phrases")
    phrases = counts.where("words > 0").select("lang", "phrase", "words", "n")
    longer = phrases.where("words > 1").select("lang", "phrase", "words", F.col("n").alias("a"))

    cuts = longer.select("*", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    cuts = cuts.select(
        "*", part_of("phrase", 0, "k").alias("head"), part_of("phrase", "k", "words - k").alias("tail")
    )
    known = phrases.select("lang", "phrase", "n")
    cuts = cuts.join(known.select("lang", F.col("phrase").alias("head"), F.col("n").alias("l")), ["lang", "head"]).join(
        known.select("lang", F.col("phrase").alias("tail"), F.col("n").alias("r")), ["lang", "tail"]
    )
    whole = "decimal(38,0)"
    score = F.expr(f"cast(cast(2000000 as {whole}) * a div (cast(l as {whole}) + r) as long)")
    worst = F.min(F.struct(score.alias("score"), "k", "l", "r"))
    scored = cuts.groupBy("lang", "phrase", "a").agg(worst.alias("cut")).select("lang", "phrase", "a", "cut.*")

    inner = longer.where("words > 2").select(
        "lang", "phrase", "words", F.col("a").alias("over"), F.explode(F.sequence(F.lit(2), F.col("words") - 1)).alias("size")
    )
    inner = inner.select("*", F.explode(F.sequence(F.lit(0), F.col("words") - F.col("size"))).alias("first"))
    covered = inner.groupBy("lang", part_of("phrase", "first", "size").alias("phrase")).agg(F.max("over").alias("over"))
    free = scored.join(covered, ["lang", "phrase"], "left").where(
        F.expr(f"over is null or cast(100 as {whole}) * over < cast({covered_percent} as {whole}) * a")
    )
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = free.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= best)
    totals = counts.where("words = 0").select("lang", F.col("n"))
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
