"""Quality and toxicity: odd rows, exact neighbours, and accuracy on held-out documents."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from stockflow.llm import quality, toxicity
from stockflow.llm.jobs import document_quality, document_toxicity
from stockflow.llm.samples import bounded_sample


def accuracy(spark, folder, scored, label):
    """Shares of held-out documents of either label that are predicted 1."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", label)
    rows = scored.where("held_out").join(labels, "doc_id").groupBy(label).agg(F.avg("predicted")).collect()
    return dict(map(tuple, rows))


def test_quality_on_held_out_documents(spark, data_root):
    folder = str(data_root / "sf0.1")
    found = accuracy(spark, folder, document_quality(spark, folder), "quality")
    assert found[1] > 0.97 and found[0] < 0.15


def test_toxicity_on_held_out_documents(spark, data_root):
    folder = str(data_root / "sf0.1")
    scored = document_toxicity(spark, folder).cache()
    found = accuracy(spark, folder, scored, "toxic")
    assert found[1] > 0.75 and found[0] < 0.02
    # The sample has only one or two dozen toxic examples in each language but English.
    langs = spark.read.parquet(f"{folder}/documents.parquet").where("lang is not null").select("doc_id", "lang")
    for (lang,) in langs.select("lang").distinct().collect():
        caught = accuracy(spark, folder, scored.join(langs.where(F.col("lang") == lang), "doc_id"), "toxic")
        assert caught[1] > 0.5 and caught[0] < 0.02, lang


def odd_documents(spark):
    rows = [(1, None, 1), (2, "", 0), (None, "mean words", 1), (4, "mean words", None), (5, "kind " * 50_000, 0)]
    return spark.createDataFrame(rows, "doc_id long, text string, label int").withColumn("score", F.lit("taken"))


def test_odd_rows_get_a_score(spark):
    docs = odd_documents(spark)
    for scored in (
        quality.score(docs, quality.fit(docs)),
        quality.score(docs, quality.fit(docs.where("label = 1"))),
        toxicity.score(docs, toxicity.build_index(docs, docs)),
        toxicity.score(docs, toxicity.build_index(docs.where("label = 1"), docs)),
    ):
        rows = scored.collect()
        assert len(rows) == 5 and all(0 <= r.score <= 1 for r in rows)
        assert scored.limit(0).count() == 0


def test_sample_thins_copies_and_null_texts(spark):
    text = F.when(F.col("id") % 3 == 0, None).when(F.col("id") % 3 == 1, "copy").otherwise(F.col("id").cast("string"))
    rows = spark.range(30_000).select(F.col("id").alias("doc_id"), text.alias("text"))
    kinds = F.when(F.col("text").isNull(), "null").when(F.col("text") == "copy", "copy").otherwise("own")
    found = dict(map(tuple, bounded_sample(rows, 3_000).groupBy(kinds).count().collect()))
    assert len(found) == 3 and all(800 < n < 1_200 for n in found.values())


def test_neighbours_are_exact():
    rng = np.random.default_rng(2)
    terms = tuple(f"t{n}" for n in range(40))
    examples = tuple(
        (n, int(rng.integers(2)), tuple((int(t), int(rng.integers(1, 5))) for t in sorted(rng.choice(40, 4, False))))
        for n in range(1000)
    )
    searcher = toxicity.Searcher(toxicity.Index(terms, tuple(rng.uniform(1, 5, 40)), examples, 0.5), 10, 0.5)
    dense = np.zeros((1000, 40))
    for n, (_, _, counts) in enumerate(examples):
        at, weights = searcher.vector(counts)
        dense[n, at] = weights
    for query in examples[:50]:
        best = searcher.nearest(query[2])
        cosines = dense @ dense[query[0]]
        assert np.allclose([c for c, _ in best], np.sort(cosines)[::-1][:10])
        assert np.allclose([cosines[n] for _, n in best], [c for c, _ in best])


def test_many_texts_share_a_product():
    # Made-up words: the first ones stand in most examples, the last ones in few.
    rng = np.random.default_rng(4)
    words = [f"{a}{b}" for a in "abcdefgh" for b in "klmno"]
    share = np.linspace(0.9, 0.02, len(words))
    examples = []
    for n in range(500):
        held = np.flatnonzero(rng.random(len(words)) < share)
        examples.append((n, int(rng.integers(2)), tuple((int(t), int(rng.integers(1, 4))) for t in held)))
    searcher = toxicity.Searcher(toxicity.Index(tuple(words), tuple(1 / share), tuple(examples), 0.5), 10, 0.5)
    texts = [" ".join(words[t] for t, n in counts for _ in range(n)) for _, _, counts in examples[:100]] + ["", None]
    products, cosines = [], searcher.cosines
    searcher.cosines = lambda vectors: products.append(len(vectors)) or cosines(vectors)
    found = searcher.judge(texts)
    assert len(products) <= 2 and found == searcher.judge(texts)
    dense = np.zeros((500, len(words)))
    for n, (_, _, counts) in enumerate(examples):
        at, weights = searcher.vector(counts)
        dense[n, at] = weights
    for n, (score, evidence) in enumerate(found[:100]):
        near = np.argsort(-(dense @ dense[n]).round(9), kind="stable")[:10]
        votes = (dense @ dense[n])[near]
        assert evidence == near[:3].tolist()
        assert np.isclose(score, (votes @ searcher.labels[near] + 0.25) / (votes.sum() + 0.5))
    assert found[100:] == [(0.05, [])] * 2
