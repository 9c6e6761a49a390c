"""Token ids on disk in a canonical, length-limited Huffman code.

A folder holds ``codes`` (the bit length of every id that occurs, which fixes
the canonical code) and ``documents``: Parquet rows in ascending id order with
each document's bits. A document's ids are cut into blocks of 64; the bit length
of every block is kept, so each block's first bit is known and blocks decode
independently. The reader steps through all blocks of many documents at once
with one table look-up per id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.llm.storage import stored
from stockflow.llm.tokens import as_ids, encode_texts
from stockflow.llm.words import small_slices

MAX_BITS = 16
BLOCK_IDS = 64
BATCH_IDS = 1 << 20
# Ids coded at once: enough to spread the cost of a step, few enough for the processor's cache.
SLICE_BYTES = 1 << 19


def code_lengths(counts: np.ndarray, max_bits: int = MAX_BITS) -> np.ndarray:
    """Optimal code lengths of at most ``max_bits`` for positive counts (package-merge)."""
    n = len(counts)
    if n > 1 << max_bits:
        raise ValueError(f"{n} different ids do not fit codes of {max_bits} bits")
    if n == 1:
        return np.ones(1, np.int64)
    order = np.argsort(counts, kind="stable")
    leaves = counts[order].astype(np.float64)
    packages, levels = np.zeros(0), []
    for _ in range(max_bits):
        weights = np.concatenate([leaves, packages])
        merged = np.argsort(weights, kind="stable")
        levels.append(merged < n)
        weights = weights[merged]
        pairs = len(weights) // 2 * 2
        packages = weights[:pairs:2] + weights[1:pairs:2]
    lengths, take = np.zeros(n, np.int64), 2 * n - 2
    for is_leaf in reversed(levels):
        picked = int(is_leaf[:take].sum())
        lengths[order[:picked]] += 1
        take = 2 * (take - picked)
    return lengths


class Code:
    """Canonical code: shorter codes first, equal lengths in id order."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray):
        order = np.lexsort((ids, lengths))
        ids, lengths = ids[order].astype(np.int64), lengths[order].astype(np.int64)
        # Each code covers a run of the table of all 16-bit prefixes.
        runs = 1 << (MAX_BITS - lengths)
        first = np.cumsum(runs) - runs
        self.length = np.zeros(int(ids.max(initial=0)) + 1, np.uint32)
        self.value = np.zeros_like(self.length)
        self.length[ids] = lengths
        self.value[ids] = first >> (MAX_BITS - lengths)
        self.table = np.zeros(1 << MAX_BITS, np.uint64)
        self.table[: int(runs.sum())] = np.repeat((ids << 5 | lengths).astype(np.uint64), runs)

    def encode(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The bits, padded to whole 16-bit words, and the bit length of each block."""
        (bits,), (blocks,) = self.encode_all(ids, np.array([len(ids)]))
        return bits, blocks

    def encode_all(self, ids: np.ndarray, counts: np.ndarray) -> tuple[list[bytes], list[np.ndarray]]:
        """The same for several documents, whose ``ids`` stand in a row; ``counts`` tells how many each has."""
        size = self.length[ids]
        ends = np.concatenate([[0], np.cumsum(size, dtype=np.int64)])
        edges = np.concatenate([[0], np.cumsum(counts)])
        # Each document begins with a new word.
        before = ends[edges]
        word_edges = np.concatenate([[0], np.cumsum(np.diff(before) + 15 >> 4)])
        at = ends[:-1] + np.repeat(word_edges[:-1] * 16 - before[:-1], counts)
        shifted = self.value[ids] << (np.uint32(32) - size - (at & 15).astype(np.uint32))
        word, n = at >> 4, int(word_edges[-1])
        # Codes do not overlap, so sums of their parts are exact bit patterns.
        words = np.bincount(word, shifted >> 16, n + 1)
        words += np.bincount(word + 1, shifted & 0xFFFF, n + 1)
        data = words[:n].astype(">u2").tobytes()
        per_doc = -(-counts // BLOCK_IDS)
        block_edges = np.concatenate([[0], np.cumsum(per_doc)])
        first = np.repeat(edges[:-1] - block_edges[:-1] * BLOCK_IDS, per_doc) + np.arange(block_edges[-1]) * BLOCK_IDS
        blocks = np.diff(ends[np.append(first, len(ids))]).astype("<u2")
        return (
            [data[2 * a : 2 * b] for a, b in zip(word_edges, word_edges[1:])],
            [blocks[a:b] for a, b in zip(block_edges, block_edges[1:])],
        )

    def decode(self, bits: list[bytes], blocks: list[np.ndarray], counts: np.ndarray) -> np.ndarray:
        """All ids of several documents in a row."""
        data = np.frombuffer(b"".join(bits) + bytes(2 * BLOCK_IDS + 4), ">u2").astype(np.uint32)
        pairs = data[:-1] << 16 | data[1:]
        sizes = np.concatenate(blocks).astype(np.int64) if blocks else np.zeros(0, np.int64)
        per_doc = np.array([len(b) for b in blocks], np.int64)
        begin = np.cumsum([0, *(len(b) * 8 for b in bits)])[:-1]
        ends = np.cumsum(sizes)
        before = np.concatenate([[0], ends])[np.cumsum(per_doc) - per_doc]
        at = ends - sizes + np.repeat(begin - before, per_doc)
        out = np.empty((len(sizes), BLOCK_IDS), np.uint32)
        for step in range(BLOCK_IDS):
            found = self.table[pairs[at >> 4] >> (16 - (at & 15)).astype(np.uint32) & 0xFFFF]
            out[:, step] = found >> np.uint64(5)
            at = at + (found & np.uint64(31)).astype(np.int64)
            np.minimum(at, len(pairs) * 16 - 16, out=at)
        held = np.full(len(sizes), BLOCK_IDS)
        held[np.cumsum(per_doc) - 1] = counts - (per_doc - 1) * BLOCK_IDS
        return out[np.arange(BLOCK_IDS) < held[:, None]]


def id_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[np.ndarray], pa.RecordBatch]]:
    """Each document's ids in small slices of stored rows, and the slice itself."""
    for batch in small_slices(batches, "ids", SLICE_BYTES):
        yield [as_ids(*x) for x in zip(*(batch.column(c).to_pylist() for c in ("ids", "wide")))], batch


def count_ids(encoded: DataFrame) -> DataFrame:
    """How often each token id occurs: counted per task, then summed."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for ids, _ in id_slices(batches):
            seen = np.bincount(np.concatenate(ids), minlength=len(total))
            seen[: len(total)] += total
            total = seen
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], names=["token", "n"])

    partial = encoded.select("ids", "wide").mapInArrow(count, "token long, n long")
    return partial.groupBy("token").agg(F.sum("n").alias("n"))


def write_token_files(encoded: DataFrame, path: str) -> None:
    """Write stored rows (id, ids, wide) to ``path`` in ascending id order.

    Repeated ids keep all their rows, null ids come first, and an empty table
    gives empty files. The counts sent to the driver are bounded by the
    vocabulary.
    """
    spark = encoded.sparkSession
    counts = count_ids(encoded).toPandas().sort_values("token")
    lengths = code_lengths(counts["n"].to_numpy()) if len(counts) else np.zeros(0, np.int64)
    codes = [(int(t), int(b)) for t, b in zip(counts["token"], lengths)]
    spark.createDataFrame(codes, "token long, bits int").coalesce(1).write.parquet(f"{path}/codes")
    shared = spark.sparkContext.broadcast(Code(counts["token"].to_numpy(np.int64), lengths))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, batch in id_slices(batches):
            sizes = np.array([len(row) for row in ids], np.int64)
            bits, blocks = shared.value.encode_all(np.concatenate(ids), sizes)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id"),
                    pa.array(sizes),
                    pa.array(bits, pa.binary()),
                    pa.array([row.tobytes() for row in blocks], pa.binary()),
                ],
                names=["id", "n_tokens", "bits", "block_bits"],
            )

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before = TaskContext.get().partitionId(), 0
        for batch in batches:
            sizes = np.asarray(batch.column("n_tokens"))
            ends = before + np.cumsum(sizes)
            before = int(ends[-1]) if len(ends) else before
            columns = [*batch.columns, pa.array(np.full(len(sizes), part, np.int32)), pa.array(ends - sizes)]
            yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names, "part", "before"])

    row = "id long, n_tokens long, bits binary, block_bits binary"
    numbered = encoded.withColumn("_row", F.monotonically_increasing_id())
    ordered = numbered.repartitionByRange("id", "_row").sortWithinPartitions("id", "_row").drop("_row")
    # One Python process a task, not one for each step.
    placed = ordered.mapInArrow(lambda batches: place(encode(batches)), f"{row}, part int, before long")
    placed.write.option("compression", "none").parquet(f"{path}/documents")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Decode the files at ``path``: (id, start, n_tokens, ids), ids as 32-bit integers.

    ``start`` is the number of ids in all documents before this one.
    """
    codes = spark.read.parquet(f"{path}/codes").toPandas()
    shared = spark.sparkContext.broadcast(Code(codes["token"].to_numpy(np.int64), codes["bits"].to_numpy()))
    files = spark.read.parquet(f"{path}/documents")
    parts = files.groupBy("part").agg(F.sum("n_tokens").alias("n")).toPandas().sort_values("part")
    starts = dict(zip(parts["part"].tolist(), (parts["n"].cumsum() - parts["n"]).tolist()))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.asarray(batch.column("n_tokens"))
            groups = np.cumsum(sizes) // BATCH_IDS
            cuts = [0, *(np.flatnonzero(np.diff(groups)) + 1), len(sizes)]
            for a, b in zip(cuts, cuts[1:]):
                if b > a:
                    yield decode_rows(batch.slice(a, b - a))

    def decode_rows(batch: pa.RecordBatch) -> pa.RecordBatch:
        sizes = np.asarray(batch.column("n_tokens"))
        blocks = [np.frombuffer(x, "<u2") for x in batch.column("block_bits").to_pylist()]
        ids = shared.value.decode(batch.column("bits").to_pylist(), blocks, sizes)
        edges = np.concatenate([[0], np.cumsum(sizes)])
        rows = [ids[a:b].astype("<u4").tobytes() for a, b in zip(edges, edges[1:])]
        before = np.asarray(batch.column("before")) + [starts[p] for p in batch.column("part").to_pylist()]
        return pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array(before, pa.int64()), batch.column("n_tokens"), pa.array(rows, pa.binary())],
            names=["id", "start", "n_tokens", "ids"],
        )

    return files.mapInArrow(decode, "id long, start long, n_tokens long, ids binary")


def write_documents(docs: DataFrame, tokenizer_path: str, end_id: int, path: str) -> None:
    """Encode the texts of ``docs`` (doc_id, text) once and write them as token files."""
    write_token_files(stored(encode_texts(docs, tokenizer_path, end_id), "ids"), path)
