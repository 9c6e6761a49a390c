"""Chunked byte-pair encoding against the tiktoken library on whole texts."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest
import tiktoken

from stockflow.llm.byte_pairs import PieceEncoder, decode_documents, digest_documents, encode_documents, read_ranks, stitch
from stockflow.llm.jobs import SPLIT_PATTERN

# Made-up signs that make odd pieces: runs of spaces, contractions, separators, other scripts.
SIGNS = [" ", " ", "  ", "\n", "\t", "'s", "'", "a", "bc", "É", "9", "²", "!", "?!", "的", "\x1d", "\x85", "　", "🙂"]


@pytest.fixture(scope="module")
def ranks_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def library(ranks_path):
    return tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(ranks_path), special_tokens={})


def made_texts(n: int, longest: int) -> list[str]:
    rng = random.Random(3)
    return ["".join(rng.choices(SIGNS, k=rng.randint(1, longest))) for _ in range(n)]


def test_stitched_chunks_equal_the_whole_text(ranks_path):
    split = PieceEncoder(read_ranks(ranks_path), SPLIT_PATTERN).split
    for text in [*made_texts(1500, 60), "a" * 50, "ab " * 3 + "x" * 30 + " y" * 9, " " * 40]:
        for step, overlap in ((5, 3), (7, 6), (10, 4)):
            chunks = [text[k : k + step + overlap] for k in range(0, len(text), step)]
            assert stitch(chunks, [split(c) for c in chunks], split, step) == split(text), (text, step)


def test_documents_equal_the_library_and_decode_to_their_bytes(spark, ranks_path, library):
    texts = [None, "", *made_texts(200, 300), "long word " + "x" * 400 + " end"]
    rows = [(i, t, 0) for i, t in enumerate(texts)] + [(None, "no id", 0), (5, texts[5], 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids int")
    encoded = encode_documents(docs, ranks_path, SPLIT_PATTERN, chunk=60, overlap=20)
    got = decode_documents(encoded, ranks_path).collect()
    assert len(got) == len(rows)
    for row in got:
        text = ("no id" if row.doc_id is None else texts[row.doc_id]) or ""
        assert np.frombuffer(row.ids, "<u4").tolist() == library.encode_ordinary(text)
        assert bytes(row.decoded) == text.encode()


def test_digests(spark, ranks_path, library):
    texts = ["", "Made up.", "É 的 \x1d"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = digest_documents(encode_documents(docs, ranks_path, SPLIT_PATTERN), ranks_path).collect()
    for row in got:
        ids = library.encode_ordinary(texts[row.doc_id])
        spelt = " ".join(map(str, ids)).encode()
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(spelt).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(texts[row.doc_id].encode()).hexdigest()


def test_empty_table(spark, ranks_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert decode_documents(encode_documents(docs, ranks_path, SPLIT_PATTERN), ranks_path).count() == 0
