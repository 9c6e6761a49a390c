"""Token encoding, token files and packing against the library and exact round trips."""

from __future__ import annotations

import os
import random
import sys
import zlib

import numpy as np
import pytest

from stockflow.llm.jobs import compressed_token_files
from stockflow.llm.packing import cut_pieces, pack_documents, pack_lengths, piece_cutter
from stockflow.llm.storage import new_folder
from stockflow.llm.token_files import Code, code_lengths, read_token_files, write_documents
from stockflow.llm.tokens import Remembered, TextEncoder, encode_texts, read_tokenizer
from stockflow.llm.workers import worker_model

# Made-up texts with odd spacing, scripts, control characters and special strings.
TEXTS = [
    "",
    None,
    " ",
    "plain words, and more. The end.",
    "two  spaces   three \n lines\n\n\n  indent\t\ttab \r\n x ",
    "it's we'll 123abc <|endoftext|> café naïve 数据 обработка ✓✓    x",
    "a\x1c b \x1f c\x00d \x85 e",
    "word " * 3000,
    "x" * 5000,
]


@pytest.fixture(scope="module")
def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "x") for i, t in enumerate(TEXTS)] + [(3, TEXTS[3], "x"), (None, "no id", None)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(3)


@pytest.fixture(scope="module")
def library(tokenizer_path):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def test_encoder_equals_the_library(tokenizer_path, library):
    encoder = TextEncoder(read_tokenizer(tokenizer_path))
    signs = [" ", "  ", "\n", "\t", ".", ",", "'s", "ab", "É", "9", "²", " ", "ǆ", "!", "的", "\x1d"]
    rng = random.Random(5)
    made = ["".join(rng.choices(signs, k=rng.randint(1, 12))) for _ in range(3000)]
    for text in [*TEXTS, *made]:
        assert np.frombuffer(encoder.encode(text or ""), "<u4").tolist() == library(text), repr(text)


def test_token_files_give_back_every_id_in_order(spark, docs, tokenizer_path, library):
    path = new_folder(spark, "token-files")
    write_documents(docs, tokenizer_path, 0, path)
    rows = sorted(read_token_files(spark, path).collect(), key=lambda r: r.start)
    assert [r.id for r in rows] == [None, 0, 1, 2, 3, 3, *range(4, len(TEXTS))]
    at = 0
    for row in rows:
        text = "no id" if row.id is None else TEXTS[row.id]
        assert row.start == at
        assert np.frombuffer(row.ids, "<u4").tolist() == library(text) + [0]
        at += row.n_tokens


def python_steps(df) -> int:
    return df._jdf.queryExecution().executedPlan().toString().count("MapInArrow")


def test_token_file_job_sums_up_in_one_python_step(spark, tmp_path, tokenizer_path, library):
    rows = [(n, text) for n, text in enumerate(TEXTS)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    result = compressed_token_files(spark, str(tmp_path))
    assert python_steps(result) == 1
    found = {r.doc_id: (r.n_tokens, r.ids_crc32) for r in result.collect()}
    ids = {n: np.array(library(text) + [0], "<u4") for n, text in rows}
    assert found == {n: (len(x), zlib.crc32(x.tobytes())) for n, x in ids.items()}


def test_texts_are_encoded_and_cut_in_one_python_step(docs, tokenizer_path):
    apart = cut_pieces(encode_texts(docs, tokenizer_path, 2), 8)
    joint = encode_texts(docs, tokenizer_path, 2, then=piece_cutter(8))
    assert (python_steps(apart), python_steps(joint)) == (2, 1)
    assert sorted(map(str, joint.collect())) == sorted(map(str, apart.collect()))


def test_a_worker_holds_one_model():
    made = []

    def build(name):
        made.append(name)
        return [name]

    first = worker_model(build, "a")
    assert worker_model(build, "a") is first
    gone = sys.getrefcount(first)
    worker_model(build, "b")
    assert sys.getrefcount(first) == gone - 1 and made == ["a", "b"]


def test_token_files_of_an_empty_table(spark, docs, tokenizer_path):
    path = new_folder(spark, "token-files")
    write_documents(docs.limit(0), tokenizer_path, 0, path)
    assert read_token_files(spark, path).count() == 0


def test_code_lengths_are_limited_and_complete():
    counts = np.array([2**i for i in range(30)])
    lengths = code_lengths(counts)
    assert lengths.max() == 16 and sum(2.0**-lengths) == 1
    assert list(code_lengths(np.array([1, 1, 2, 4]))) == [3, 3, 2, 1]
    ids = np.random.default_rng(1).choice(30, 1000, p=counts / counts.sum()).astype(np.uint32)
    code = Code(np.arange(30), lengths)
    bits, blocks = code.encode(ids)
    assert (code.decode([bits], [blocks], np.array([1000])) == ids).all()


def test_documents_coded_together_equal_those_coded_alone():
    rng = np.random.default_rng(3)
    code = Code(np.arange(30), code_lengths(np.array([2**i for i in range(30)])))
    sizes = np.array([0, 1, 64, 65, 0, 700, 128, 0])
    docs = [rng.integers(0, 30, n).astype(np.uint32) for n in sizes]
    bits, blocks = code.encode_all(np.concatenate(docs), sizes)
    assert len(bits) == len(blocks) == len(docs)
    for ids, data, lengths in zip(docs, bits, blocks):
        alone = "".join(f"{code.value[i]:0{code.length[i]}b}" for i in ids)
        assert "".join(f"{b:08b}" for b in data) == alone.ljust(-(-len(alone) // 16) * 16, "0")
        assert lengths.tolist() == [int(code.length[ids[a : a + 64]].sum()) for a in range(0, len(ids), 64)]


def test_a_large_vocabulary_is_encoded_once():
    asked = []
    known = Remembered(lambda text: asked.append(text) or text.encode())
    words = [f" {n}" for n in range(180_000)]
    for _ in range(2):
        assert all(known[word] == word.encode() for word in words)
    assert len(asked) == len(words)


def test_pieces_fill_sequences_without_gaps(spark, docs, tokenizer_path, library):
    capacity = 64
    rows = pack_documents(docs, tokenizer_path, 2, capacity, keep_ids=True).collect()
    fills: dict[int, list] = {}
    for row in rows:
        assert row.ids_crc32 == zlib.crc32(row.ids) and len(row.ids) == 4 * row.length
        fills.setdefault(row.sequence_id, []).append((row.offset, row.length))
    for placed in fills.values():
        placed.sort()
        assert placed[0][0] == 0 and sum(n for _, n in placed) <= capacity
        assert all(a + n == b for (a, n), (b, _) in zip(placed, placed[1:]))
    for key, text in enumerate(TEXTS):
        pieces = sorted((r.piece, r.start, r.ids) for r in rows if r.doc_id == key)
        if key != 3:
            assert np.frombuffer(b"".join(p[2] for p in pieces), "<u4").tolist() == library(text) + [2]
        assert all(len(p[2]) == 4 * capacity for p in pieces[1:] if p[0])
    total = sum(r.length for r in rows)
    assert len(fills) <= -(-total // capacity) + 1


def test_empty_table_packs_to_nothing(spark, docs, tokenizer_path):
    assert pack_documents(docs.limit(0), tokenizer_path, 2).count() == 0
    assert cut_pieces(encode_texts(docs.limit(0), tokenizer_path, 2), 8).count() == 0


def test_exchanges_reach_the_fewest_bins():
    # Best fit alone opens a fourth bin for these; exchanges close it.
    rng = random.Random(2)
    for _ in range(20):
        cuts = [sorted(rng.sample(range(1, 100), 3)) for _ in range(30)]
        lengths = [b - a for c in cuts for a, b in zip([0, *c], [*c, 100])]
        rng.shuffle(lengths)
        where, offset = pack_lengths(lengths, 100)
        assert max(where) + 1 <= 31
        assert all(o + n <= 100 for o, n in zip(offset, lengths))
