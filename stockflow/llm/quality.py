"""A sparse rule ensemble that scores text quality.

Shallow trees over text statistics propose rules: every path from a root is a
conjunction of thresholds. A logistic regression with an L1 penalty then gives
most rules no weight. The rest becomes one Spark column expression over the
statistics.
"""

from __future__ import annotations

import functools
import operator
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockflow.llm.samples import bounded_sample
from stockflow.llm.storage import stored
from stockflow.llm.words import LOWER, find_words, hash_words, mix, small_slices, text_bytes

STATISTICS = [
    "words", "word_length", "upper_share", "digit_share", "sign_share", "symbol_share",
    "line_length", "distinct_share", "repeat_share", "top_share",
]
_BYTES = np.arange(256)
_IS_SIGN = np.isin(_BYTES, list(b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"))
CLASSES = {
    "upper": (_BYTES >= 65) & (_BYTES <= 90),
    "digit": (_BYTES >= 48) & (_BYTES <= 57),
    "sign": _IS_SIGN,
    "symbol": np.isin(_BYTES, list(b"#$%&*+<=>@[\\]^_`{|}~!")),
    "line": _BYTES == 10,
}


@dataclass(frozen=True)
class Rules:
    """Weighted rules; a rule is a tuple of (statistic, is_above, threshold) that must all hold."""

    intercept: float
    weights: tuple[tuple[tuple[tuple[str, bool, float], ...], float], ...] = ()


def text_statistics(column: pa.Array) -> np.ndarray:
    """One row of ``STATISTICS`` per text; all are 0 for a text without words."""
    data, begins = text_bytes(column)
    starts, lengths, first = find_words(data, begins)
    out = np.zeros((len(column), len(STATISTICS)))
    words = np.diff(first)
    within = {k: np.diff(np.concatenate([[0], np.cumsum(c[data])])[begins]) for k, c in CLASSES.items()}
    letters = np.diff(np.concatenate([[0], np.cumsum(lengths)])[first])
    hashes = hash_words(LOWER[data], starts, lengths)
    size, some = np.maximum(letters, 1), np.maximum(words, 1)
    out[:, 0], out[:, 1] = words, letters / some
    for n, name in enumerate(("upper", "digit", "sign", "symbol"), 2):
        out[:, n] = within[name] / size
    out[:, 6] = words / (within["line"] + 1)
    for n in np.flatnonzero(words):
        own = hashes[first[n] : first[n + 1]]
        counts = np.unique(own, return_counts=True)[1]
        out[n, 7], out[n, 9] = len(counts) / len(own), counts.max() / len(own)
        if len(own) > 3:
            pairs = np.unique(mix(own[:-1]) + own[1:])
            out[n, 8] = 1 - len(pairs) / (len(own) - 1)
    out[words == 0] = 0
    return out


def with_statistics(docs: DataFrame) -> DataFrame:
    """``docs`` with a struct ``statistics``; it replaces a column of that name."""
    kept = [f for f in docs.schema.fields if f.name != "statistics"]
    kind = ", ".join(f"{name}: double" for name in STATISTICS)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_slices(batches, "text"):
            values = text_statistics(batch.column("text")).round(6)
            struct = pa.StructArray.from_arrays([pa.array(v) for v in values.T], names=STATISTICS)
            yield pa.RecordBatch.from_arrays([*batch.columns, struct], names=[*batch.schema.names, "statistics"])

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept), f"statistics struct<{kind}>"])
    return docs.select(*(f.name for f in kept)).mapInArrow(measure, schema)


def condition(rule: tuple[tuple[str, bool, float], ...]) -> Column:
    parts = [
        F.col(f"statistics.{name}") > value if above else F.col(f"statistics.{name}") <= value
        for name, above, value in rule
    ]
    return functools.reduce(operator.and_, parts)


def tree_rules(model) -> list[tuple[tuple[str, bool, float], ...]]:
    """All paths from the roots of a forest's trees, without repeats."""
    found: dict[tuple, None] = {}

    def walk(node, path: tuple) -> None:
        if path:
            found[tuple(sorted(path))] = None
        if node.subtreeDepth():
            split = node.split()
            name, value = STATISTICS[split.featureIndex()], round(split.threshold(), 6)
            walk(node.leftChild(), (*path, (name, False, value)))
            walk(node.rightChild(), (*path, (name, True, value)))

    for tree in model.trees:
        walk(tree._java_obj.rootNode(), ())
    return list(found)


def fit(labelled: DataFrame, max_rows: int = 20_000, trees: int = 12, depth: int = 3, penalty: float = 0.002) -> Rules:
    """Rules from (doc_id, text, label) rows with labels 0 and 1; other labels are ignored.

    At most about ``max_rows`` rows are used. With a single class all texts get
    that class's smoothed share, with no labels 0.5.
    """
    usable = labelled.where("label in (0, 1)").select("doc_id", "text", F.col("label").cast("double"))
    sample = bounded_sample(usable, max_rows)
    measured = stored(with_statistics(sample).select("statistics", "label"), "statistics")
    n, good = measured.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    if good in (0, n):
        return Rules(float(np.log((good + 1) / (n - good + 1))))
    vectors = VectorAssembler(inputCols=[f"statistics.{s}" for s in STATISTICS], outputCol="features")
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=7, subsamplingRate=0.7)
    rules = tree_rules(forest.fit(vectors.transform(measured)))
    flags = measured.select("label", *(condition(r).cast("double").alias(f"r{k}") for k, r in enumerate(rules)))
    vectors = VectorAssembler(inputCols=flags.columns[1:], outputCol="features")
    lasso = LogisticRegression(regParam=penalty, elasticNetParam=1.0, maxIter=60)
    model = lasso.fit(vectors.transform(flags).select("label", "features").coalesce(4))
    weights = [(r, float(w)) for r, w in zip(rules, model.coefficients.toArray()) if w]
    return Rules(float(model.intercept), tuple(weights))


def score(docs: DataFrame, rules: Rules) -> DataFrame:
    """Add ``score``, the chance of label 1, to ``docs``. Null texts count as empty ones."""
    logit = F.lit(rules.intercept)
    for rule, weight in rules.weights:
        logit += F.when(condition(rule), weight).otherwise(0.0)
    kept = [c for c in docs.columns if c not in ("score", "statistics")]
    return with_statistics(docs.select(*kept)).select(*kept, (1 / (1 + F.exp(-logit))).alias("score"))
