"""Text probabilities: lattice sums and word counts against plain Python."""

from __future__ import annotations

import base64
import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from stockflow.llm.lattice import Lattice, Pieces, piece_codes, score_texts

PIECES = [b" ", b"a", b"b", b"ab", b" a", b" ab", b"ba", b"bab", b" b"]


def spellings(word: bytes) -> list[list[bytes]]:
    if not word:
        return [[]]
    return [[p, *rest] for p in PIECES if word.startswith(p) for rest in spellings(word[len(p) :])]


def test_lattice_sums_up_every_spelling():
    share = np.arange(1, len(PIECES) + 1) / sum(range(1, len(PIECES) + 1))
    chance = dict(zip(PIECES, share))
    words = [b"ab", b"", b"babab", b"a", b"abbabab", b"ab"]
    lattice = Lattice(words, Pieces(piece_codes(PIECES), np.log(share)))
    totals = [sum(math.prod(chance[p] for p in way) for way in spellings(b" " + w)) for w in words]
    assert np.allclose(np.exp(lattice.marginals()), totals)
    uses = Counter()
    for word, total in zip(words, totals):
        for way in spellings(b" " + word):
            for piece in way:
                uses[piece] += math.prod(chance[p] for p in way) / total
    assert np.allclose(lattice.expected(), [uses[p] for p in PIECES])


@pytest.fixture()
def rank_file(tmp_path):
    # A made-up vocabulary: all single bytes and a few longer pieces.
    pieces = [bytes([b]) for b in range(256)] + [b" a", b"th", b" the", b"er"]
    path = tmp_path / "pieces.tiktoken"
    path.write_bytes(b"".join(base64.b64encode(p) + b" %d\n" % i for i, p in enumerate(pieces)))
    return str(path)


def test_counts_and_scores(spark, rank_file):
    texts = [None, "", "The other a", "a the\x0bTHE  other", "é " * 30, "b" * 5000, "new words here", "the the"]
    texts = texts * 3 + ["the thing"] * 40
    learnt = [i % 4 != 1 for i in range(len(texts))]
    docs = spark.createDataFrame(
        [(i, t, k, "x", 1) for i, (t, k) in enumerate(zip(texts, learnt))], "doc_id long, text string, k boolean, word string, count int"
    )
    tokens = [[*re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()), None] for t in texts]
    seen = Counter(w for ws, k in zip(tokens, learnt) if k for w in ws)
    total, types = sum(seen.values()), len(seen)
    got = {r.doc_id: r for r in score_texts(docs, rank_file, F.col("k")).collect()}
    assert len(got) == len(texts)
    for i, words in enumerate(tokens):
        row = got[i]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(words), sum(seen[w] > 0 for w in words), total)
        assert row.base_score == pytest.approx(sum(math.log10((seen[w] + 1) / (total + types + 1)) for w in words))
        assert -math.inf < row.score < 0
    assert got[2].score == got[10].score and got[0].score == got[1].score
    untaught = score_texts(docs, rank_file, F.lit(None).cast("boolean")).collect()
    assert all(r.train_tokens == 0 and r.score < 0 for r in untaught)
    assert score_texts(docs.limit(0), rank_file, F.col("k")).count() == 0


def test_all_words_together_have_probability_one(spark, rank_file):
    # Every text of at most one short word over two letters, with all other pieces ruled out by counting.
    docs = spark.createDataFrame([(0, "a b ab", True), (1, "ab", True)], "doc_id long, text string, k boolean")
    words = ["a", "b", "ab", "ba", "aa", "bb", "aaa", "abb", "bab"]
    asked = spark.createDataFrame([(10 + i, w, False) for i, w in enumerate(["", *words])], docs.schema)
    scores = {r.doc_id: 10**r.score for r in score_texts(docs.union(asked), rank_file, F.col("k")).collect()}
    end = scores[10]
    assert 0.5 < end + sum(scores[11 + i] / end for i in range(len(words))) <= 1
