"""Byte-level BPE from a rank file, with long texts encoded in overlapping chunks.

Every text is cut into chunks that overlap. The chunks are split into pieces in
parallel, without knowing their neighbours. Where two neighbours begin a piece
at the same place inside their overlap, both continue alike from there, so the
text is stitched at that place and every piece is encoded once. Neighbours that
never agree (one word longer than the overlap) are joined and split again.
Decoding puts the bytes of the ids one after another.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.llm.words import small_slices
from stockflow.llm.workers import worker_model

CHUNK_CHARS = 50_000
OVERLAP_CHARS = 1_000
REMEMBERED = 200_000


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a ``.tiktoken`` file."""
    with open(path, "rb") as file:
        return parsed_ranks(file.read())


def parsed_ranks(content: bytes) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}


def shared_file(docs: DataFrame, path: str) -> Broadcast:
    """The rank file's content, which travels to the executors with the tasks."""
    with open(path, "rb") as file:
        return docs.sparkSession.sparkContext.broadcast(file.read())


class PieceEncoder(dict):
    """Maps pieces of the split pattern to their ids, as little-endian unsigned 32-bit integers."""

    def __init__(self, ranks: dict[bytes, int], pattern: str):
        import regex
        import tiktoken

        super().__init__()
        # Rust's \s leaves out the separators 0x1C-0x1F that Python's takes in.
        exact = pattern.replace(r"[^\s", r"[^\p{White_Space}").replace(r"\s", r"\p{White_Space}")
        self.split = regex.compile(exact.replace(r"\S", r"\P{White_Space}")).findall
        self.encoding = tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})

    def __missing__(self, piece: str) -> bytes:
        ids = np.array(self.encoding.encode_ordinary(piece), "<u4").tobytes()
        if len(piece) <= 64:
            if len(self) >= REMEMBERED:
                self.clear()
            self[piece] = ids
        return ids

    def encode(self, pieces: list[str]) -> bytes:
        return b"".join(map(self.__getitem__, pieces))


def new_encoder(content: bytes, pattern: str) -> PieceEncoder:
    return PieceEncoder(parsed_ranks(content), pattern)


def stitch(chunks: list[str], pieces: list[list[str]], split, step: int) -> list[str]:
    """The pieces of a whole text from those of its chunks, which begin ``step`` characters apart."""
    whole, text, begin = pieces[0], chunks[0], 0
    done: list[str] = []
    for k in range(1, len(chunks)):
        edge = k * step
        # Starts of the pieces so far that lie in the overlap; the last piece may be cut short.
        at, tail = begin + len(text), []
        for n in range(len(whole) - 1, -1, -1):
            at -= len(whole[n])
            if at < edge:
                break
            tail.append((at, n))
        starts, position = dict(tail), edge
        for m, piece in enumerate(pieces[k]):
            if position in starts:
                done += whole[: starts[position]]
                whole, text, begin = pieces[k][m:], chunks[k][position - edge :], position
                break
            position += len(piece)
            if position >= begin + len(text):
                break
        if position not in starts:
            text += chunks[k][begin + len(text) - edge :]
            whole = split(text)
    return done + whole


def encode_documents(
    docs: DataFrame, ranks_path: str, pattern: str, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS
) -> DataFrame:
    """(doc_id, ids) for each row of ``docs`` (doc_id, text); ids as 32-bit little-endian integers.

    A null or empty text has no ids. Repeated rows stay apart, null ids are
    kept, other columns are ignored.
    """
    shared = shared_file(docs, ranks_path)

    def encode_short(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_model(new_encoder, shared.value, pattern)
        for batch in small_slices(batches, "text"):
            ids = [encoder.encode(encoder.split(t or "")) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(ids, pa.binary())], names=["doc_id", "ids"])

    def split_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split = worker_model(new_encoder, shared.value, pattern).split
        for batch in small_slices(batches, "text"):
            lengths = [np.array([len(p) for p in split(t)], "<u4").tobytes() for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(lengths, pa.binary())], names=[*batch.schema.names, "lengths"]
            )

    def join_chunks(group: pd.DataFrame) -> pd.DataFrame:
        encoder = worker_model(new_encoder, shared.value, pattern)
        group = group.sort_values("k")
        chunks = group["text"].tolist()
        pieces = []
        for text, lengths in zip(chunks, group["lengths"]):
            ends = np.cumsum(np.frombuffer(lengths, "<u4")).tolist()
            pieces.append([text[a:b] for a, b in zip([0, *ends], ends)])
        ids = encoder.encode(stitch(chunks, pieces, encoder.split, chunk))
        return pd.DataFrame({"doc_id": group["doc_id"].iloc[:1].astype("Int64"), "ids": [ids]})

    texts = docs.select(F.col("doc_id").cast("long"), "text")
    one_chunk = F.coalesce(F.length("text"), F.lit(0)) <= chunk + overlap
    short = texts.where(one_chunk).mapInArrow(encode_short, "doc_id long, ids binary")
    # The texts go to their chunks' tasks and back by row number, so equal ids stay apart.
    numbered = texts.where(~one_chunk).withColumn("row", F.monotonically_increasing_id())
    chunks = numbered.select(
        "doc_id", "row", F.explode(F.expr(f"sequence(0L, (length(text) - 1) div {chunk})")).alias("k"), "text"
    ).select("doc_id", "row", "k", F.expr(f"substring(text, int(k * {chunk} + 1), {chunk + overlap})").alias("text"))
    split = chunks.repartition("row", "k").mapInArrow(
        split_chunks, "doc_id long, row long, k long, text string, lengths binary"
    )
    return short.unionByName(split.groupBy("row").applyInPandas(join_chunks, "doc_id long, ids binary"))


def token_bytes(content: bytes) -> list[bytes]:
    """The bytes of each id, in the order of the ids."""
    ranks = parsed_ranks(content)
    token = [b""] * (max(ranks.values()) + 1)
    for raw, rank in ranks.items():
        token[rank] = raw
    return token


def decode_documents(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Add ``decoded``, the bytes that the ids of (doc_id, ids) stand for."""
    shared = shared_file(encoded, ranks_path)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = token_bytes(shared.value).__getitem__
        for batch in small_slices(batches, "ids"):
            raw = [b"".join(map(token, np.frombuffer(x, "<u4").tolist())) for x in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(raw, pa.binary())], names=["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids binary, decoded binary")


def digest_documents(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256) of (doc_id, ids), decoded in the same step.

    The ids are hashed as decimal numbers joined by spaces, the text as its decoded bytes.
    """
    shared = shared_file(encoded, ranks_path)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = token_bytes(shared.value).__getitem__
        for batch in small_slices(batches, "ids"):
            sizes, spelt, decoded = [], [], []
            for raw in batch.column("ids").to_pylist():
                ids = np.frombuffer(raw, "<u4").tolist()
                sizes.append(len(ids))
                spelt.append(hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest())
                decoded.append(hashlib.sha256(b"".join(map(token, ids))).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(spelt, pa.string()), pa.array(decoded, pa.string())],
                names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    return encoded.select("doc_id", "ids").mapInArrow(
        digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    )
