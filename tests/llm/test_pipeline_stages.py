"""The document pipeline: clean documents stay, others go, odd rows pass through."""

from __future__ import annotations

import corpus_pipeline
from stockflow.llm.storage import table


def test_filters_keep_clean_documents(spark, sample_dir):
    docs = table(spark, sample_dir, "documents")
    labels = {r.doc_id: r.quality for r in table(spark, sample_dir, "labels").collect()}
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:2]:
        kept = stage(spark, kept, sample_dir)
        assert kept.columns == docs.columns
    ids = {r.doc_id for r in kept.select("doc_id").collect()}
    good, bad = ({i for i, q in labels.items() if q == x} for x in (1, 0))
    assert len(good & ids) >= 0.99 * len(good) and len(bad & ids) <= 0.2 * len(bad)


def test_short_texts_of_several_languages_stay(spark, sample_dir):
    # Made-up languages that share a word, and texts without a label.
    texts = [("de cat sat on a mat", "aa"), ("de hund und katze", "bb"), ("de chat est ici", "cc")]
    texts += [("De.", None), ("数据", None), ("12", None), (None, None)]
    schema = table(spark, sample_dir, "documents").schema
    rows = [{"doc_id": n, "text": text, "lang": lang} for n, (text, lang) in enumerate(texts)]
    docs = spark.createDataFrame([tuple(r.get(name) for name in schema.names) for r in rows], schema)
    kept = corpus_pipeline.known_language(spark, docs, sample_dir)
    assert sorted(r.doc_id for r in kept.collect()) == [0, 1, 2, 3]


def test_copies_go_and_the_rest_is_packed(spark, sample_dir):
    text = " ".join(f"word{n}" for n in range(30))
    # Made-up rows with nulls, a copy and a repeated row.
    rows = [(1, text, "en", None, 1), (2, text.upper(), None, "s", 2), (3, None, "en", "s", 0), (1, text, "en", None, 1)]
    docs = spark.createDataFrame(rows, table(spark, sample_dir, "documents").schema)
    left = corpus_pipeline.without_near_duplicates(spark, docs, sample_dir)
    assert sorted(r.doc_id for r in left.collect()) == [1, 1, 3]
    assert corpus_pipeline.packed(spark, left, sample_dir).count() == 3
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), sample_dir).count() == 0
