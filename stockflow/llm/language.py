"""Language identification by cross-parsing entropy.

A suffix automaton of labelled text holds every stretch that occurs in it. A
text is parsed against each language's automaton into phrases, each the longest
stretch that occurs there; text in that language needs the fewest. The parse of
many texts runs in step over numpy arrays: a text is cut into segments of equal
length, which adds the same number of phrases to every language.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockflow.llm.words import small_slices
from stockflow.llm.workers import worker_model

UNDETERMINED = "und"
SEGMENT = 128
ALPHABET = 64
# The parse needs some forty bytes of memory for each of a slice.
SLICE_BYTES = 1 << 20
GAP, OTHER, STAY = 0, 1, ALPHABET - 1


def labelled_passages(labelled: DataFrame, texts: int = 96, chars: int = 300) -> dict[str, list[str]]:
    """Per language, passages of up to ``chars`` characters out of ``texts`` texts.

    This is the whole training sample, so its size is bounded per language. The
    texts are those with the smallest hashes, so the choice does not depend on
    ids or row order; each passage comes from a place in the text that its hash picks.
    """
    room = F.greatest(F.length("text") - F.lit(chars), F.lit(0)) + 1
    ranked = (
        labelled.where("text is not null and lang is not null")
        .select("lang", F.xxhash64("text").alias("h"), "text")
        .withColumn("passage", F.substring("text", (F.pmod("h", room) + 1).cast("int"), F.lit(chars)))
        .drop("text")
    )
    order = Window.partitionBy("lang").orderBy("h", "passage")
    chosen = ranked.withColumn("n", F.row_number().over(order)).where(F.col("n") <= texts).collect()
    found: dict[str, list[str]] = {}
    for row in sorted(chosen, key=lambda r: (r.lang, r.n)):
        found.setdefault(row.lang, []).append(row.passage)
    return found


def suffix_automaton(codes: list[int]) -> list[dict[int, int]]:
    """Transitions per state; state 0 is the empty string."""
    moves: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for code in codes:
        now = len(moves)
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at != -1 and code not in moves[at]:
            moves[at][code] = now
            at = link[at]
        if at != -1:
            old = moves[at][code]
            if length[at] + 1 == length[old]:
                link[now] = old
            else:
                copy = len(moves)
                moves.append(dict(moves[old]))
                length.append(length[at] + 1)
                link.append(link[old])
                link[old] = link[now] = copy
                while at != -1 and moves[at].get(code) == old:
                    moves[at][code] = copy
                    at = link[at]
        last = now
    return moves


class Parser:
    """Counts the phrases of texts against each language's passages."""

    def __init__(self, passages: tuple[tuple[str, tuple[str, ...]], ...]):
        self.languages = [lang for lang, _ in passages]
        letters: dict[str, int] = {}
        for _, texts in passages:
            for sign in "".join(texts).lower():
                if sign.isalpha():
                    letters[sign] = letters.get(sign, 0) + 1
        common = sorted(letters, key=lambda s: (-letters[s], s))[: ALPHABET - 3]
        code = {sign: n + 2 for n, sign in enumerate(common)}
        self.code_of = np.array(
            [code.get(s.lower(), OTHER) if (s := chr(n)).isalpha() else GAP for n in range(0x110000)], np.uint8
        )
        self.tables = [self._table(" ".join(texts)) for _, texts in passages]

    def codes(self, text: str) -> np.ndarray:
        return self.code_of[np.frombuffer(text.encode("utf-32-le", "replace"), "<u4")]

    def _table(self, text: str) -> np.ndarray:
        """Next state and whether a phrase begins, for each state and code.

        An entry is twice the next state's row, plus 1 if the phrase so far
        can't go on and the code begins another.
        """
        codes = self.codes(text)
        codes = codes[(codes != GAP) | (np.roll(codes, 1) != GAP)]
        moves = suffix_automaton([c for c in codes.tolist() if c != OTHER])
        start = np.ones(ALPHABET, np.int32)
        for code, to in moves[0].items():
            start[code] += to * ALPHABET * 2
        table = np.tile(start, (len(moves), 1))
        for state, out in enumerate(moves):
            for code, to in out.items():
                table[state, code] = to * ALPHABET * 2
        # From the empty string every code begins a phrase.
        table[0] = start
        table[:, STAY] = np.arange(len(moves)) * ALPHABET * 2
        return table.ravel()

    def phrases(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Phrases per text and language, and the number of letters per text."""
        codes = self.codes("".join(texts))
        ends = np.cumsum([len(t) for t in texts])
        owner = np.repeat(np.arange(len(texts)), np.diff(ends, prepend=0))
        keep = codes != GAP
        letters = np.bincount(owner[keep], minlength=len(texts))
        # Of a run of other signs one gap stays, none at a text's beginning.
        keep[1:] |= (codes[:-1] != GAP) & (owner[:-1] == owner[1:])
        codes, owner = codes[keep], owner[keep]
        size = np.bincount(owner, minlength=len(texts))
        segments = -(-size // SEGMENT)
        first = np.cumsum(segments) - segments
        lane = np.full((int(segments.sum()), SEGMENT), STAY, np.uint8)
        place = np.arange(len(codes)) - np.repeat(np.cumsum(size) - size, size)
        lane.ravel()[np.repeat(first, size) * SEGMENT + place] = codes
        steps = np.ascontiguousarray(lane.T).astype(np.int32)
        whose = np.repeat(np.arange(len(texts)), segments)
        counts = np.zeros((len(texts), len(self.tables)))
        for n, table in enumerate(self.tables):
            state = np.zeros(len(lane), np.int32)
            begun = np.zeros(len(lane), np.int32)
            for step in steps:
                state = table[(state >> 1) + step]
                begun += state & 1
            counts[:, n] = np.bincount(whose, begun, len(texts))
        return counts, letters


def identify(docs: DataFrame, passages: dict[str, list[str]], text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` to ``docs``, whose columns all stay.

    A text without a letter, or a null one, is ``und`` with score 0. Ties go to
    the first language by name. The score is the winner's share if each further
    phrase makes a language e times less likely.
    """
    if not passages:
        return docs.withColumn("lang_pred", F.lit(UNDETERMINED)).withColumn("score", F.lit(0.0))
    known = tuple((lang, tuple(texts)) for lang, texts in sorted(passages.items()))

    @F.arrow_udf("lang_pred string, score double")
    def judge(column: pa.Array) -> pa.Array:
        parser = worker_model(Parser, known)
        names, scores = [], []
        batch = pa.RecordBatch.from_arrays([column], names=["text"])
        for part in small_slices(iter([batch]), "text", SLICE_BYTES):
            counts, letters = parser.phrases([t or "" for t in part.column("text").to_pylist()])
            best = counts.argmin(1)
            share = 1 / np.exp(counts.min(1, keepdims=True) - counts).sum(1)
            names += np.where(letters > 0, np.array(parser.languages, object)[best], UNDETERMINED).tolist()
            scores += np.where(letters > 0, share, 0.0).tolist()
        return pa.StructArray.from_arrays(
            [pa.array(names, pa.string()), pa.array(scores, pa.float64())], names=["lang_pred", "score"]
        )

    others = [c for c in docs.columns if c not in ("lang_pred", "score")]
    return docs.select(*others, judge(F.col(text)).alias("_judged")).select(*others, "_judged.*")
