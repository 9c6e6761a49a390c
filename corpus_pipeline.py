"""From raw documents to packed training sequences, in four stages.

Every stage gets the documents that the stage before it kept and works on all of
them; the filters return the columns of ``documents``. ``run`` stores each
stage's result in the shared folder and hands it to the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.llm import language, near_text, packing, quality
from stockflow.llm.jobs import tokenizer_file
from stockflow.llm.storage import stored, table

# Up to so many letters, several languages may fit a clean text equally well.
SHORT = 24


def text_apart(docs: DataFrame) -> DataFrame:
    """(_row, text): all other columns in one, so that no name clashes and the text is held once."""
    return docs.select(F.struct(F.lit(0).alias("_"), *[c for c in docs.columns if c != "text"]).alias("_row"), "text")


def text_back(judged: DataFrame, columns: list[str]) -> DataFrame:
    return judged.select(*["text" if c == "text" else F.col("_row")[c].alias(c) for c in columns])


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text has no letter and those that fit no language better than another.

    Short texts that several languages fit stay if most of their letters occur in the learnt ones.
    """
    passages = language.labelled_passages(docs)
    judged = language.identify(text_apart(docs), passages)
    known = "".join(sorted({s for texts in passages.values() for s in "".join(texts).lower() if s.isalpha()}))
    letters = F.regexp_replace(F.lower("text"), r"\P{L}+", "")
    strange = F.length(F.translate(letters, known, ""))
    short = (F.length(letters) <= SHORT) & (strange * 2 < F.length(letters))
    known = (F.col("lang_pred") != language.UNDETERMINED) & ((F.col("score") >= 0.5) | short)
    return text_back(judged.where(known), docs.columns)


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are more likely bad than good."""
    labels = table(spark, sf_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    rules = quality.fit(docs.join(labels, "doc_id").select("doc_id", "text", "label"))
    return text_back(quality.score(text_apart(docs), rules).where("score >= 0.5"), docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates, and all without an id."""
    groups = near_text.near_duplicates(docs, words=5, percent=80)
    return docs.join(groups.where("not kept").select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' token pieces into sequences of 1024 ids."""
    return packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), 2, 1024)


STAGES = [
    ("language", known_language),
    ("quality", good_quality),
    ("near duplicates", without_near_duplicates),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; returns the packed pieces."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
