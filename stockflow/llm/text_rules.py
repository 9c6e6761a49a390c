"""Quality rules as plain column expressions, with an n-gram likelihood ratio as the verdict.

Two multinomials over hashed n-grams are estimated: one from trusted documents,
one from the whole corpus. A document's score is the mean log ratio of the two
over its n-grams, so length does not matter, and every document at or above the
threshold is kept. Weights are whole millionths, so sums do not depend on order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockflow.llm.storage import stored

GAPS = r"[\\x20\\x09-\\x0D]+"
BUCKETS = 10_000
UNIT = 1_000_000


def let(name: str, value: str, body: str) -> str:
    """SQL that computes ``value`` once and uses it as ``name`` in ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"


WORDS = f"array_remove(split(coalesce(text, ''), '{GAPS}'), '')"

# Windows of three words that occur twice or more: sorted by hash, they have an
# equal neighbour. Each such window covers three words; overlaps count once.
REPEATED = let(
    "s",
    "array_sort(transform(h, (x, i) -> struct(x, i)))",
    let(
        "p",
        "array_sort(transform(filter(s, (y, k) -> coalesce(get(s, k - 1).x = y.x, false)"
        " or coalesce(get(s, k + 1).x = y.x, false)), y -> y.i))",
        "aggregate(transform(p, (a, k) -> least(3, coalesce(get(p, k + 1) - a, 3))), 0L, (n, c) -> n + c)",
    ),
)
N_REPEAT_WORDS = let(
    "h",
    "if(size(words) < 3, array(), transform(slice(words, 1, greatest(size(words) - 2, 0)),"
    " (w, i) -> xxhash64(w, get(words, i + 1), get(words, i + 2))))",
    f"if(size(array_distinct(h)) = size(h), 0L, {REPEATED})",
)
LINES = "filter(split(coalesce(text, ''), '\\n'), l -> l rlike '[^\\\\x20\\\\x09-\\\\x0D]')"

BASE_RULES = let(
    "words",
    WORDS,
    "named_struct("
    "'n_words', cast(size(words) as bigint),"
    "'word_chars', cast(length(array_join(words, '')) as bigint),"
    "'n_symbols', cast(length(coalesce(text, '')) - length(translate(coalesce(text, ''), '#*$%&|<>', '')) as bigint),"
    f"'n_dup_lines', {let('l', LINES, 'cast(size(l) - size(array_distinct(l)) as bigint)')},"
    f"'n_repeat_words', {N_REPEAT_WORDS})",
)


def grams(text: str = "text") -> Column:
    """Buckets of a text's terms and pairs of neighbouring terms; signs are terms apart from words."""
    terms = (
        f"array_remove(split(regexp_replace(lower(coalesce({text}, '')), '([^\\\\p{{L}}\\\\p{{N}}\\\\s]+)', ' $1 '),"
        f" '{GAPS}'), '')"
    )
    one = f"transform(t, x -> int(pmod(xxhash64(x), {BUCKETS})))"
    two = f"transform(slice(t, 2, size(t)), (x, i) -> int(pmod(xxhash64(t[i], x), {BUCKETS})))"
    return F.expr(let("t", terms, f"concat({one}, {two})"))


def gram_counts(docs: DataFrame) -> DataFrame:
    """(bucket, n) over all texts; each task sends one row per bucket at most."""
    return docs.select(F.explode(grams()).alias("bucket")).groupBy("bucket").agg(F.count("*").alias("n"))


def gram_weights(trusted: DataFrame, corpus: DataFrame) -> DataFrame:
    """One row with an array of each bucket's log ratio, in millionths."""

    def shares(docs: DataFrame, name: str) -> DataFrame:
        counts = stored(gram_counts(docs), "gram-counts")
        total = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("total"))
        every = docs.sparkSession.range(BUCKETS).withColumnRenamed("id", "bucket")
        share = F.log((F.coalesce("n", F.lit(0)) + 1) / (F.col("total") + BUCKETS))
        return every.join(counts, "bucket", "left").crossJoin(F.broadcast(total)).select("bucket", share.alias(name))

    ratio = F.round((F.col("trusted") - F.col("corpus")) * UNIT).cast("long").alias("weight")
    both = shares(trusted, "trusted").join(shares(corpus, "corpus"), "bucket").select("bucket", ratio)
    ordered = F.array_sort(F.collect_list(F.struct("bucket", "weight")))
    return both.agg(F.transform(ordered, lambda x: x["weight"]).alias("weights"))


def chosen_documents(docs: DataFrame, ids: DataFrame, most: int = 200_000) -> DataFrame:
    """The documents whose ``doc_id`` is in ``ids``, about ``most`` of them at most.

    Only so many ids, chosen by their hash, are sent to all tasks, so no text is
    moved to find them. They train the trusted model; all documents are judged.
    """
    share = min(1.0, most / max(1, ids.count()))
    kept = ids.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)))
    return docs.join(F.broadcast(kept), "doc_id", "left_semi")


def apply_rules(
    docs: DataFrame, trusted: DataFrame, threshold: float = -0.05, min_words: int = 50, max_repeat_percent: int = 50
) -> DataFrame:
    """Add the counts, ``ratio``, ``base_failed`` and ``kept`` to (doc_id, text).

    A null text counts as empty: it has no words and fails. ``ratio`` is null for
    a text without terms. Repeated rows are judged alike; all rows stay.
    """
    weights = gram_weights(trusted.select("text"), docs.select("text"))
    mean = F.transform(
        F.array(grams()),
        lambda g: F.try_divide(F.aggregate(g, F.lit(0).cast("long"), lambda n, b: n + F.get("weights", b)), F.size(g)),
    )[0]
    judged = (
        docs.select("doc_id", "text")
        .crossJoin(F.broadcast(weights))
        .select("doc_id", F.expr(BASE_RULES).alias("rules"), (mean / UNIT).alias("ratio"))
        .select("doc_id", "rules.*", "ratio")
    )
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    return judged.withColumn("base_failed", failed).withColumn(
        "kept", ~failed & F.coalesce(F.col("ratio") >= threshold, F.lit(False))
    )
