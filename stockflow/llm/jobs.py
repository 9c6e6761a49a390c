"""The training-data jobs: each applies one operator to a whole table of a source folder.

Every job takes (spark, source_dir) and returns one row per document, vector,
conversation or piece, with digests in place of long outputs. The tokenizer
files are looked up in the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.llm import (
    byte_pairs,
    chat,
    collocations,
    language,
    lattice,
    near_text,
    near_vectors,
    packing,
    quality,
    text_rules,
    token_files,
    toxicity,
)
from stockflow.llm.samples import held_out
from stockflow.llm.storage import new_folder, stored, table

# The split pattern that belongs to the rank file.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def compressed_token_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all documents as compressed token files, read them back and sum up each document."""
    path = new_folder(spark, "token-files")
    token_files.write_documents(table(spark, source_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), 0, path)

    return token_files.read_token_files(spark, path).select(
        F.col("id").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def chunked_byte_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Encode all documents chunk by chunk, decode the ids and return digests of both."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    encoded = byte_pairs.encode_documents(table(spark, source_dir, "documents"), ranks, SPLIT_PATTERN)
    return byte_pairs.digest_documents(encoded, ranks)


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pack the token pieces of all documents into sequences of 1024 ids."""
    docs = table(spark, source_dir, "documents")
    return packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), 2, 1024)


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every document, learnt from the labelled ones that aren't held out."""
    docs = table(spark, source_dir, "documents").withColumn("held_out", held_out(F.col("doc_id"), 4, 2))
    passages = language.labelled_passages(docs.where(~F.col("held_out")))
    return language.identify(docs.select("doc_id", "held_out", "text"), passages).drop("text")


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their two-word shingles."""
    return near_text.near_duplicates(table(spark, source_dir, "documents"), words=2, percent=80)


def ruled_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rule counts and the verdict for every document; documents labelled as good are the trusted ones."""
    docs = table(spark, source_dir, "documents")
    good = table(spark, source_dir, "labels").where("quality = 1").select("doc_id").distinct()
    return text_rules.apply_rules(docs, text_rules.chosen_documents(docs, good))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """A quality score for every document from a rule ensemble fitted on labelled ones."""
    docs = table(spark, source_dir, "documents").withColumn("held_out", held_out(F.col("doc_id"), 4, 2))
    labels = table(spark, source_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    rules = quality.fit(docs.where(~F.col("held_out")).join(labels, "doc_id").select("doc_id", "text", "label"))
    scored = quality.score(docs.select("doc_id", "held_out", "text"), rules)
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """A toxicity score for every document from its nearest labelled examples, with their ids as evidence."""
    docs = table(spark, source_dir, "documents").withColumn("held_out", held_out(F.col("doc_id"), 3, 1))
    labels = table(spark, source_dir, "labels").select("doc_id", F.col("toxic").alias("label"))
    labelled = docs.where(~F.col("held_out")).join(labels, "doc_id").select("doc_id", "text", "label")
    index = toxicity.build_index(labelled, docs)
    scored = toxicity.score(docs.select("doc_id", "held_out", "text"), index)
    return scored.select(
        "doc_id", "held_out", "score", (F.col("score") >= 0.7).cast("int").alias("predicted"), "evidence"
    )


def formatted_conversations(rows: DataFrame) -> DataFrame:
    """Format conversations given as rows (conv_id, turn, role, text), store them and sum up what was stored."""
    records = chat.canonical_turns(chat.gather_messages(rows))
    written = stored(chat.format_turns(records).select("conv_id", "formatted", "loss_spans"), "chat")
    turns = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return written.select(
        "conv_id", "formatted", chat.read_turns(F.col("formatted")).alias("turns"),
        chat.loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss"),
    ).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(turns, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def near_duplicate_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of embeddings with a cosine of at least 0.95."""
    return near_vectors.near_duplicates(table(spark, source_dir, "embeddings"))


def text_probabilities(spark: SparkSession, source_dir: str) -> DataFrame:
    """The log10 probability of every document, with words counted in those that aren't held out."""
    docs = table(spark, source_dir, "documents")
    apart = held_out(F.col("doc_id"), 7, 2)
    scored = lattice.score_texts(docs, tokenizer_file("byte_bpe_50k.tiktoken"), ~apart)
    return scored.withColumn("held_out", ~F.col("learnt")).drop("learnt")


def phrase_collocations(spark: SparkSession, source_dir: str) -> DataFrame:
    """The strongest 2000 phrases of each language."""
    return collocations.collocations(table(spark, source_dir, "documents"))
