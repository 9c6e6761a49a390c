"""Rule counts against a plain Python count, and the verdict on labelled documents."""

from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from stockflow.llm.jobs import ruled_documents
from stockflow.llm.text_rules import apply_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_counts(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    symbols = sum(c in "#*$%&|<>" for c in text)
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)


def test_counts_equal_plain_python(spark):
    rng = random.Random(6)
    # Made-up texts out of few words, so that windows and lines repeat.
    signs = ["a ", "b ", "c\n", "é ", "\n", "  ", "#* ", "|", "\t", "\x0b", "\xa0", "🙂 ", "d\r\n", "\x1c"]
    texts = [None, "", " \n ", "a b c", "a b c " * 400, "x\n\nx\n"]
    texts += ["".join(rng.choices(signs, k=rng.randint(1, 60))) for _ in range(300)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, weights int")
    got = apply_rules(docs, docs.limit(0)).collect()
    assert len(got) == len(texts)
    for r in got:
        counts = (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words)
        assert counts == plain_counts(texts[r.doc_id]), repr(texts[r.doc_id])
        assert r.base_failed == (r.n_words < 50 or 2 * r.n_repeat_words > r.n_words)
        assert not (r.base_failed and r.kept)
    assert apply_rules(docs.limit(0), docs).count() == 0


def test_good_documents_stay_and_bad_ones_go(spark, sample_dir):
    labels = spark.read.parquet(f"{sample_dir}/labels.parquet")
    judged = ruled_documents(spark, sample_dir).where("n_words >= 50").join(labels, "doc_id")
    kept = {r.quality: r.share for r in judged.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("share")).collect()}
    assert kept[1] > 0.97 and kept[0] < 0.2
