"""Language identification: phrase counts against a plain parse, and accuracy on held-out texts."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from stockflow.llm.jobs import document_languages
from stockflow.llm.language import SEGMENT, Parser, identify, labelled_passages

# Made-up passages.
PASSAGES = {"aa": ["the cat sat on the mat", "that hat"], "bb": ["der hund und die katze", "ein hut"]}


def plain_phrases(text: str, known: str) -> int:
    """Greedy longest matches within each segment, found by substring search."""
    signs = "".join(c if c.isalpha() else " " for c in text.lower())
    signs = "".join(c for n, c in enumerate(signs) if c != " " or n and signs[n - 1] != " ")
    count = 0
    for at in range(0, len(signs), SEGMENT):
        part = signs[at : at + SEGMENT]
        while part:
            n = 1
            while n < len(part) and part[: n + 1] in known:
                n += 1
            count, part = count + 1, part[n:]
    return count


def test_phrases_equal_a_plain_parse():
    parser = Parser(tuple((k, tuple(v)) for k, v in PASSAGES.items()))
    rng = random.Random(4)
    texts = ["".join(rng.choices("the catsdrhunk ,.", k=rng.randint(1, 400))) for _ in range(60)]
    counts, letters = parser.phrases(texts)
    for text, row, n in zip(texts, counts, letters):
        assert n == sum(c.isalpha() for c in text)
        assert row.tolist() == [plain_phrases(text, " ".join(v)) for v in PASSAGES.values()]


def test_odd_texts_have_a_defined_language(spark):
    rows = [(1, None), (2, ""), (3, "12 %% \n"), (4, "the cat " * 9000), (5, "数据"), (None, "und die katze")]
    docs = spark.createDataFrame(rows, "id long, text string").withColumn("score", F.lit("taken"))
    got = {r.id: r for r in identify(docs, PASSAGES).collect()}
    assert [got[n].lang_pred for n in (1, 2, 3, 4, None)] == ["und", "und", "und", "aa", "bb"]
    assert got[5].lang_pred == "aa" and got[5].score == 0.5
    assert got[1].score == 0 and got[4].score > 0.99
    assert identify(docs.limit(0), PASSAGES).count() == 0
    assert identify(docs, {}).where("lang_pred = 'und'").count() == 6


def test_sample_is_bounded_per_language(spark):
    docs = spark.createDataFrame([("aa", f"text {n}") for n in range(50)] + [(None, "x"), ("bb", None)], "lang string, text string")
    found = labelled_passages(docs, texts=7, chars=3)
    assert list(found) == ["aa"] and len(found["aa"]) == 7 and all(len(t) == 3 for t in found["aa"])


def test_held_out_accuracy(spark, sample_dir):
    truth = spark.read.parquet(f"{sample_dir}/documents.parquet").select("doc_id", "lang")
    held = document_languages(spark, sample_dir).where("held_out").join(truth, "doc_id")
    right, n = held.select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert n > 200 and right > 0.95
