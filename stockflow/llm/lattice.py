"""Probability of a text under a subword lattice: all ways to spell it out, summed up.

A text is a row of words and an end. Each word is drawn in one of two ways: as a
whole, with a probability from its count in the training texts, or spelt out of
the pieces of an existing tokenizer vocabulary. Spellings form a lattice over
the word's bytes, and a forward recursion in logarithms sums them all up, so no
single segmentation has to be chosen. Words are apart from each other, so a
text's probability is the product over its words.

What is gathered grows with the corpus: every word of the training texts counts.
Counts and probabilities meet the texts by joins on the words, block by block.
Only the scores of the fixed piece vocabulary are sent to all tasks.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockflow.llm.storage import stored
from stockflow.llm.words import LOWER, find_words, hash_words, small_slices, text_bytes

BLOCK_BYTES = 8 << 20
LONGEST_PIECE = 16
# Weight of pieces before the first round of counting, by rank as in Zipf's law.
RANK_OFFSET = 50
ROUNDS = 2
MULTIPLIER = np.uint64(0x100000001B3)
TABLE_BITS = 20


def read_pieces(rank_file: str) -> list[bytes]:
    """The vocabulary's pieces that lower-cased words can hold, most frequent first.

    A leading space marks a word's beginning. The file has one piece a line, in
    base 64, and its rank.
    """
    with open(rank_file, "rb") as file:
        ranked = sorted((int(rank), base64.b64decode(piece)) for piece, rank in map(bytes.split, file))
    pieces = [piece for _, piece in ranked if len(piece) <= LONGEST_PIECE]
    return [p for p in pieces if p == p.translate(LOWER.tobytes()) and not set(p[1:]) & set(b" \t\n\v\f\r")]


def piece_codes(pieces: list[bytes]) -> np.ndarray:
    codes = []
    for piece in pieces:
        code = len(piece)
        for byte in piece:
            code = (code ^ byte) * int(MULTIPLIER) % 2**64
        codes.append(code)
    return np.array(codes, np.uint64)


class Pieces:
    """The vocabulary's pieces with their log probabilities, found by their codes."""

    def __init__(self, codes: np.ndarray, scores: np.ndarray):
        # Number -1 stands for no piece.
        self.scores = np.append(scores, -np.inf)
        self.order = np.argsort(codes)
        self.codes = codes[self.order]
        slots = np.arange(1 << TABLE_BITS, dtype=np.uint64) << np.uint64(64 - TABLE_BITS)
        self.slots = np.searchsorted(self.codes, slots)

    def find(self, codes: np.ndarray) -> np.ndarray:
        """The number of each code's piece, or -1."""
        at = self.slots[(codes >> np.uint64(64 - TABLE_BITS)).astype(np.int64)]
        found = np.full(len(codes), -1, np.int32)
        left = np.arange(len(codes))
        while len(left):
            left = left[at[left] < len(self.codes)]
            here = self.codes[at[left]]
            hit = here == codes[left]
            found[left[hit]] = self.order[at[left[hit]]]
            left = left[here < codes[left]]
            at[left] += 1
        return found


def log_sum(terms: list[np.ndarray]) -> np.ndarray:
    top = np.maximum.reduce(terms)
    return top + np.log(sum(np.exp(t - top) for t in terms))


class Lattice:
    """All spellings of a batch of words. A space before each word marks its beginning."""

    def __init__(self, words: list[bytes], pieces: Pieces):
        # Longest first, so the words that still go on are always the first ones.
        self.order = np.array(sorted(range(len(words)), key=lambda i: -len(words[i])), np.int64)
        self.size = np.array([len(words[i]) + 1 for i in self.order], np.int64)
        self.begin = np.cumsum(self.size) - self.size
        data = np.frombuffer(b"".join(b" " + words[i] for i in self.order), np.uint8)
        rest = np.repeat(self.begin + self.size, self.size) - np.arange(len(data))
        self.scores = pieces.scores
        self.piece = np.full((LONGEST_PIECE + 1, len(data) + 1), -1, np.int32)
        for length in range(1, LONGEST_PIECE + 1):
            at = np.flatnonzero(rest >= length)
            code = np.full(len(at), length, np.uint64)
            for k in range(length):
                code = (code ^ data[at + k]) * MULTIPLIER
            self.piece[length, at] = pieces.find(code)

    def longer_than(self, place: int) -> int:
        """How many words go on behind this many bytes."""
        return int(np.searchsorted(-self.size, -place, side="left"))

    def forward(self) -> np.ndarray:
        """The log probability of each word; keeps that of all spellings up to every byte."""
        self.before = np.zeros(len(self.piece[0]))
        total = np.zeros(len(self.size))
        for end in range(1, int(self.size.max(initial=0)) + 1):
            at = self.begin[: self.longer_than(end - 1)] + end
            value = log_sum(
                [self.before[at - n] + self.scores[self.piece[n, at - n]] for n in range(1, min(end, LONGEST_PIECE) + 1)]
            )
            going = self.longer_than(end)
            self.before[at[:going]] = value[:going]
            total[going : len(at)] = value[going:]
        return total

    def marginals(self) -> np.ndarray:
        """The log probability of each word, in the order in which they were given."""
        out = np.empty(len(self.order))
        out[self.order] = self.forward()
        return out

    def expected(self) -> np.ndarray:
        """How often each piece is expected in these words, over all their spellings."""
        total = self.forward()
        after = np.zeros(len(self.before))
        uses = np.zeros(len(self.scores))
        for start in reversed(range(int(self.size.max(initial=0)))):
            going = self.longer_than(start)
            at, left = self.begin[:going] + start, self.size[:going] - start
            terms = []
            for n in range(1, LONGEST_PIECE + 1):
                behind = np.where(left > n, after[np.minimum(at + n, len(after) - 1)], 0.0)
                terms.append(self.scores[self.piece[n, at]] + behind)
                share = np.exp(self.before[at] + terms[-1] - total[:going])
                uses += np.bincount(self.piece[n, at] % len(uses), share, len(uses))
            after[at] = log_sum(terms)
        return uses[:-1]


def listed_words(batches: Iterator[pa.RecordBatch], pieces: Pieces) -> Iterator[tuple[pa.RecordBatch, Lattice]]:
    """Slices of record batches with a ``word`` column, each with the lattice of its words."""
    for batch in small_slices(batches, "word", 1 << 18):
        yield batch, Lattice(batch.column("word").to_pylist(), pieces)


def blocks_of(docs: DataFrame) -> DataFrame:
    """(block, ids, learnt, lengths, tokens, words, counts) per block of text.

    ``tokens`` are places in the block's ``words``, whose first one is empty and
    stands for the end of a text. ``counts`` are those in training texts.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        for number, batch in enumerate(small_slices(batches, "text", BLOCK_BYTES)):
            data, begins = text_bytes(batch.column("text"))
            data = LOWER[data]
            starts, lengths, first = find_words(data, begins)
            _, once, token = np.unique(hash_words(data, starts, lengths), return_index=True, return_inverse=True)
            learnt = np.asarray(batch.column("learnt"))
            of_text = np.repeat(learnt, np.diff(first))
            counts = np.concatenate([[learnt.sum()], np.bincount(token[of_text], minlength=len(once))])
            text = data.tobytes()
            words = [b"", *(text[s : s + n] for s, n in zip(starts[once], lengths[once]))]
            yield pa.RecordBatch.from_pydict(
                {
                    "block": pa.array([task << 32 | number], pa.int64()),
                    "ids": pa.array([batch.column("id").to_pylist()], pa.list_(pa.int64())),
                    "learnt": pa.array([batch.column("learnt").to_pylist()], pa.list_(pa.bool_())),
                    "lengths": [np.diff(first)],
                    "tokens": [(token + 1).astype("<u4").tobytes()],
                    "words": pa.array([words], pa.list_(pa.binary())),
                    "counts": [counts.astype(np.int64)],
                }
            )

    return docs.mapInArrow(
        cut,
        "block long, ids array<long>, learnt array<boolean>, lengths array<long>, tokens binary,"
        " words array<binary>, counts array<long>",
    )


def piece_scores(words: DataFrame, pieces: list[bytes], rounds: int) -> np.ndarray:
    """Log probability of each piece: how often it is expected in the different training words.

    The vocabulary's ranks give the first weights. Each round counts the pieces over
    all spellings under the last weights; a hundredth of a count is added to each.
    """
    codes = piece_codes(pieces)
    weight = 1 / (np.arange(len(pieces)) + RANK_OFFSET)
    for _ in range(rounds):
        scores = np.log(weight / weight.sum())

        def count(batches: Iterator[pa.RecordBatch], scores: np.ndarray = scores) -> Iterator[pa.RecordBatch]:
            uses = np.zeros(len(scores))
            for _, lattice in listed_words(batches, Pieces(codes, scores)):
                uses += lattice.expected()
            used = np.flatnonzero(uses)
            yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(uses[used])], names=["piece", "uses"])

        sums = words.select("word").mapInArrow(count, "piece long, uses double").groupBy("piece").agg(F.sum("uses").alias("uses"))
        found = sums.toPandas()
        weight = np.full(len(pieces), 0.01)
        weight[found["piece"].to_numpy(np.int64)] += found["uses"].to_numpy()
    return np.log(weight / weight.sum())


def score_texts(
    docs: DataFrame, rank_file: str, learnt: Column, id_column: str = "doc_id", text_column: str = "text", rounds: int = ROUNDS
) -> DataFrame:
    """(id, learnt, n_tokens, n_known, train_tokens, base_score, score) for every text.

    Words are runs of characters other than spaces, tabs and line breaks, A-Z in
    lower case; each text has one end as its last token. Words are counted in the
    texts for which ``learnt`` holds. ``score`` is the text's log10 probability under
    the lattice and ``base_score`` that of single words with one added to each count.

    A null text counts as empty and has the end only. Repeated rows are scored
    alike and counted each time. Without training texts all words are spelt out.
    """
    source = docs.select(
        F.col(id_column).cast("long").alias("id"), F.coalesce(learnt, F.lit(False)).alias("learnt"), F.col(text_column).alias("text")
    )
    blocks = stored(blocks_of(source), "word-blocks")
    listed = blocks.select("block", F.posexplode(F.arrays_zip("words", "counts")).alias("place", "w")).select(
        "block", "place", F.col("w.words").alias("word"), F.col("w.counts").alias("count")
    )
    counts = stored(listed.groupBy("word").agg(F.sum("count").alias("count")), "word-counts")
    seen = F.col("count") > 0
    total, types, once, twice = counts.agg(
        F.coalesce(F.sum("count"), F.lit(0)), F.count_if(seen), F.count_if(F.col("count") == 1), F.count_if(F.col("count") == 2)
    ).first()

    pieces = read_pieces(rank_file)
    codes = piece_codes(pieces)
    scores = piece_scores(counts.where(seen & (F.octet_length("word") > 0)), pieces, rounds)
    # Each known word gives away as much of a count as words seen once and twice suggest.
    given = once / (once + 2 * twice) if once else 0.5
    spelling = np.log(given * types + 0.5)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, lattice in listed_words(batches, Pieces(codes, scores)):
            count, size = np.asarray(batch.column("count")), np.asarray(pc.binary_length(batch.column("word")))
            with np.errstate(divide="ignore"):
                whole = np.log(np.maximum(count - given, 0) + 0.5 * (size == 0))
            spelt = np.where(size > 0, spelling + lattice.marginals(), -np.inf)
            score = (np.logaddexp(whole, spelt) - np.log(total + 1)) / np.log(10)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(score)], names=["word", "count", "score"])

    judged = stored(counts.mapInArrow(judge, "word binary, count long, score double"), "word-scores")

    def add_up(block: pa.Table, words: pa.Table) -> pa.Table:
        row = {name: block.column(name).combine_chunks() for name in block.column_names}
        words = words.sort_by("place")
        count, score = np.asarray(words.column("count")), np.asarray(words.column("score"))
        base = np.log10((count + 1) / (total + types + 1))
        lengths = np.asarray(row["lengths"].flatten())
        token = np.frombuffer(row["tokens"][0].as_py(), "<u4")
        text = np.repeat(np.arange(len(lengths)), lengths)

        def per_text(value: np.ndarray) -> np.ndarray:
            return np.bincount(text, value[token], len(lengths)) + value[0]

        return pa.table(
            {
                "id": row["ids"].flatten(),
                "learnt": row["learnt"].flatten(),
                "n_tokens": lengths + 1,
                "n_known": per_text(count > 0).astype(np.int64),
                "train_tokens": np.full(len(lengths), total),
                "base_score": per_text(base),
                "score": per_text(score),
            }
        )

    met = listed.select(F.col("block").alias("of"), "place", "word").join(judged, "word").drop("word")
    texts = blocks.select("block", "ids", "learnt", "lengths", "tokens")
    return (
        texts.groupBy("block").cogroup(met.groupBy("of"))
        .applyInArrow(
            add_up, "id long, learnt boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
        )
        .withColumnRenamed("id", id_column)
    )
