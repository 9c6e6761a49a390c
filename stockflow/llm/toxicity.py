"""Toxicity from the nearest labelled examples.

Texts are TF-IDF vectors over the words and word beginnings that tell the two
labels apart. The labelled examples lie in an inverted index. The terms that many
examples have are a dense matrix beside it, so that one product adds up their
part of the cosines for many texts at once. The nearest examples are exact. They
vote by their cosine, and the votes are shrunk towards the share of toxic examples.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.llm.samples import bounded_sample
from stockflow.llm.storage import stored
from stockflow.llm.words import small_slices

LETTERS = re.compile(r"[^\W\d_]+")
BEGINNINGS = (4, 5)
# A term is frequent if more than one in so many examples has it.
FREQUENT = 8
TEXTS_AT_ONCE = 64
REMEMBERED = 50_000


def term_counts(text: str | None) -> Counter:
    """Lower-case words, and their beginnings marked with a star."""
    words = Counter(LETTERS.findall((text or "").lower()))
    terms = Counter(words)
    for word, n in words.items():
        for size in BEGINNINGS:
            if len(word) > size:
                terms[word[:size] + "*"] += n
    return terms


class KnownTerms:
    """Counts the terms of a fixed list, which are known by their number there."""

    def __init__(self, terms: Iterable[str]):
        self.words: dict[str, int] = {}
        self.beginnings: dict[int, dict[str, int]] = {size: {} for size in BEGINNINGS}
        for n, term in enumerate(terms):
            if term.endswith("*"):
                self.beginnings[len(term) - 1][term[:-1]] = n
            else:
                self.words[term] = n

    def counts(self, text: str | None) -> dict[int, int]:
        """Counts of the known terms of a text, by their number."""
        words = LETTERS.findall((text or "").lower())
        found = Counter(map(self.words.get, words))
        for size, known in self.beginnings.items():
            found.update(map(known.get, [word[:size] for word in words if len(word) > size]))
        found.pop(None, None)
        return found


@dataclass(frozen=True)
class Index:
    """Terms with their IDF weights, and examples as (id, label, ((term, count), ...))."""

    terms: tuple[str, ...]
    idf: tuple[float, ...]
    examples: tuple[tuple[int | None, int, tuple[tuple[int, int], ...]], ...]
    base: float


def telling_terms(labelled: DataFrame, limit: int, least_z: float) -> list[str]:
    """The terms whose document shares differ most between the labels, in standard errors."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: tuple[Counter, Counter] = (Counter(), Counter())
        for batch in small_slices(batches, "text"):
            for text, label in zip(batch.column("text").to_pylist(), batch.column("label").to_pylist()):
                seen[label].update(term_counts(text).keys())
        terms = list(seen[0] | seen[1])
        yield pa.RecordBatch.from_arrays(
            [pa.array(terms, pa.string()), *(pa.array([c[t] for t in terms], pa.int64()) for c in seen)],
            names=["term", "clean", "toxic"],
        )

    sizes = dict(labelled.groupBy("label").count().collect())
    if len(sizes) < 2:
        return []
    counts = labelled.select("text", "label").mapInArrow(count, "term string, clean long, toxic long")
    both = counts.groupBy("term").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    a, b = F.col("toxic") / sizes[1], F.col("clean") / sizes[0]
    pooled = (F.col("toxic") + F.col("clean")) / (sizes[0] + sizes[1])
    z = (a - b) / F.sqrt(pooled * (1 - pooled + 1e-9) * (1 / sizes[0] + 1 / sizes[1]))
    told = both.where("toxic + clean >= 4").withColumn("z", F.abs(z)).where(F.col("z") >= least_z)
    return sorted(r.term for r in told.orderBy(F.desc("z"), "term").limit(limit).collect())


def build_index(
    labelled: DataFrame, corpus: DataFrame, max_examples: int = 20_000, terms: int = 20_000, least_z: float = 2.0
) -> Index:
    """An index of (doc_id, text, label) examples with IDF weights from all of ``corpus``.

    At most about ``max_examples`` examples and ``terms`` terms are used; labels
    other than 0 and 1 are ignored. A term counts if the labels' document shares
    differ by ``least_z`` standard errors. Higher values miss the terms of
    languages with few toxic examples; without a limit, common words decide. Without both labels the index is empty.
    """
    usable = labelled.where("label in (0, 1)").select("doc_id", "text", F.col("label").cast("int"))
    sample = stored(bounded_sample(usable, max_examples), "examples")
    chosen = telling_terms(sample, terms, least_z)
    n, toxic = sample.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0))).first()
    base = (toxic + 0.5) / (n + 1)
    if not chosen:
        return Index((), (), (), base)

    def frequency(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, total = KnownTerms(chosen), np.zeros(len(chosen) + 1, np.int64)
        for batch in small_slices(batches, "text"):
            for text in batch.column("text").to_pylist():
                total[-1] += 1
                total[list(known.counts(text))] += 1
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], names=["term", "n"])

    counted = corpus.select("text").mapInArrow(frequency, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    documents = {r.term: r.n for r in counted.collect()}
    idf = [float(np.log((documents[len(chosen)] + 1) / (documents[t] + 1)) + 1) for t in range(len(chosen))]

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = KnownTerms(chosen)
        for batch in small_slices(batches, "text"):
            found = [list(known.counts(t).items()) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("label"), pa.array(found, pa.map_(pa.int32(), pa.int32()))],
                names=["doc_id", "label", "counts"],
            )

    key = sample.schema["doc_id"].dataType.simpleString()
    described = sample.mapInArrow(describe, f"doc_id {key}, label int, counts map<int,int>").where("size(counts) > 0")
    examples = sorted(((r.doc_id, r.label, tuple(sorted(r.counts.items()))) for r in described.collect()), key=str)
    return Index(tuple(chosen), tuple(idf), tuple(examples), base)


class Searcher:
    """The index in memory, with remembered answers for equal vectors."""

    def __init__(self, index: Index, neighbours: int, pull: float):
        self.known = KnownTerms(index.terms)
        self.idf, self.neighbours, self.pull, self.base = np.array(index.idf), neighbours, pull, index.base
        self.ids = [e[0] for e in index.examples]
        self.labels = np.array([e[1] for e in index.examples], float)
        vectors = [self.vector(counts) for _, _, counts in index.examples] or [(np.zeros(0, int), np.zeros(0))]
        terms, weights = (np.concatenate(v) for v in zip(*vectors))
        examples = np.repeat(np.arange(len(vectors)), [len(t) for t, _ in vectors])
        size = np.bincount(terms, minlength=len(index.terms))
        # A frequent term's row in the dense matrix, and -1 for the others, which have lists.
        frequent = size * FREQUENT > len(self.ids)
        self.row = np.where(frequent, np.cumsum(frequent) - 1, -1)
        self.dense = np.zeros((int(frequent.sum()), len(self.ids)))
        dense = frequent[terms]
        self.dense[self.row[terms[dense]], examples[dense]] = weights[dense]
        terms, examples, weights = terms[~dense], examples[~dense], weights[~dense]
        order = np.argsort(terms, kind="stable")
        self.examples, self.weights = examples[order], weights[order]
        self.begin = np.concatenate([[0], np.cumsum(np.where(frequent, 0, size))])
        self.answers: dict[bytes, tuple[float, list]] = {}

    def vector(self, counts) -> tuple[np.ndarray, np.ndarray]:
        terms = np.array([t for t, _ in counts], int)
        weights = (1 + np.log([n for _, n in counts])) * self.idf[terms]
        return terms, weights / np.sqrt((weights**2).sum())

    def cosines(self, vectors: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        """The cosine of each vector with every example."""
        often = np.zeros((len(vectors), len(self.dense)))
        for n, (terms, weights) in enumerate(vectors):
            row = self.row[terms]
            often[n, row[row >= 0]] = weights[row >= 0]
        found = often @ self.dense
        for cosines, (terms, weights) in zip(found, vectors):
            begin, end = self.begin[terms], self.begin[terms + 1]
            lists = [slice(a, b) for a, b in zip(begin.tolist(), end.tolist())]
            products = np.concatenate([self.weights[x] for x in lists]) * np.repeat(weights, end - begin)
            cosines += np.bincount(np.concatenate([self.examples[x] for x in lists]), products, len(self.ids))
        return found.round(9)

    def nearest(self, counts: tuple[tuple[int, int], ...]) -> list[tuple[float, int]]:
        """The examples with the highest cosines, as (cosine, number); ties go to the first."""
        return self.nearest_of_each([counts])[0]

    def nearest_of_each(self, texts: list[tuple[tuple[int, int], ...]]) -> list[list[tuple[float, int]]]:
        nearest = []
        for found in self.cosines([self.vector(counts) for counts in texts]):
            least = np.partition(found, -self.neighbours)[-self.neighbours] if len(found) > self.neighbours else 0.0
            near = np.flatnonzero((found > 0) & (found >= least))
            best = near[np.argsort(-found[near], kind="stable")][: self.neighbours]
            nearest.append([(float(found[n]), int(n)) for n in best])
        return nearest

    def vote(self, best: list[tuple[float, int]]) -> tuple[float, list]:
        votes = np.array([c for c, _ in best])
        toxic = float((votes * self.labels[[n for _, n in best]]).sum())
        return (toxic + self.pull * self.base) / (float(votes.sum()) + self.pull), [self.ids[n] for _, n in best[:3]]

    def judge(self, texts: list[str | None]) -> list[tuple[float, list]]:
        """Score and evidence of each text."""
        counts = [tuple(sorted(self.known.counts(text).items())) if self.ids else () for text in texts]
        keys = [np.array(c, np.int32).tobytes() for c in counts]
        # Without a telling term the text is as likely toxic as such examples are: hardly ever.
        found = {b"": (min(self.base, 0.05), [])}
        found |= {key: self.answers[key] for key in keys if key in self.answers}
        new = list({key: c for key, c in zip(keys, counts) if key not in found}.items())
        for n in range(0, len(new), TEXTS_AT_ONCE):
            part = new[n : n + TEXTS_AT_ONCE]
            found |= {key: self.vote(best) for (key, _), best in zip(part, self.nearest_of_each([c for _, c in part]))}
        if len(self.answers) + len(new) > REMEMBERED:
            self.answers.clear()
        self.answers |= {key: found[key] for key, _ in new}
        return [found[key] for key in keys]


def score(docs: DataFrame, index: Index, neighbours: int = 15, pull: float = 0.5) -> DataFrame:
    """Add ``score`` (0 to 1) and ``evidence`` (ids of the three nearest examples) to ``docs``.

    Null and empty texts have no telling term and get a low score without evidence.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Searcher(index, neighbours, pull))
    kept = [f for f in docs.schema.fields if f.name not in ("score", "evidence")]

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searcher = shared.value
        for batch in small_slices(batches, "text"):
            scores, evidence = zip(*searcher.judge(batch.column("text").to_pylist()))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(scores, pa.float64()), pa.array(evidence, pa.list_(pa.int64()))],
                names=[*batch.schema.names, "score", "evidence"],
            )

    kind = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept)
    return docs.select(*(f.name for f in kept)).mapInArrow(judge, f"{kind}, score double, evidence array<bigint>")
