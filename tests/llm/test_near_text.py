"""Near-duplicate texts and components against brute force."""

from __future__ import annotations

import random
import re

import pytest

from stockflow.llm.components import components
from stockflow.llm.near_text import near_duplicates

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def reach(ids, links) -> dict[int, int]:
    """Smallest id reachable, by plain union-find."""
    up = {i: i for i in ids}

    def top(i):
        while up[i] != i:
            i = up[i]
        return i

    for a, b in links:
        a, b = sorted((top(a), top(b)))
        up[b] = a
    return {i: top(i) for i in ids}


def shingles(text: str | None, n: int) -> frozenset:
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = WORD.findall(text)
    return frozenset(zip(*(words[k:] for k in range(n)))) if len(words) >= n else frozenset([tuple(words)] if words else [])


def made_texts() -> list[str | None]:
    """Made-up texts: families of edited copies around the threshold, exact copies and odd rows."""
    rng = random.Random(8)
    vocabulary = [f"w{n}" for n in range(400)]
    texts: list[str | None] = [None, "", " \n ", "one", "ONE", "one two", "é\x1cü one", "same start of text one"]
    for size, edits in ((40, 60), (12, 3), (80, 10), (200, 25)):
        base = rng.choices(vocabulary, k=size)
        for n in range(edits):
            copy = list(base)
            for _ in range(rng.randint(0, size // 8)):
                copy[rng.randrange(size)] = rng.choice(vocabulary)
            texts.append((" " if n % 2 else "\n").join(copy))
    texts += [texts[20]] * 50 + [texts[21].upper()] * 3 + ["very common line of words"] * 40
    texts += [f"very common line of words {rng.choice(vocabulary)} {rng.choice(vocabulary)}" for _ in range(60)]
    return texts


@pytest.mark.parametrize("words", [2, 5])
def test_groups_equal_brute_force(spark, words):
    texts = made_texts()
    ids = list(range(len(texts)))
    random.Random(1).shuffle(ids)
    sets = {i: shingles(t, words) for i, t in zip(ids, texts)}
    links = [
        (a, b) for a in ids for b in ids
        if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])
    ]
    expected = reach(ids, links)
    docs = spark.createDataFrame([(i, t, "x") for i, t in zip(ids, texts)], "doc_id long, text string, sig string")
    got = near_duplicates(docs, words=words).collect()
    assert {r.doc_id: r.n_shingles for r in got} == {i: len(s) for i, s in sets.items()}
    assert {r.doc_id: r.component_id for r in got} == expected
    assert all(r.kept == (r.doc_id == r.component_id) for r in got) and len(got) == len(texts)


def test_null_and_repeated_ids_and_empty_tables(spark):
    rows = [(None, "a b c d e f"), (4, "a b c d e f"), (4, "a b c d e f"), (2, "A b c d e f"), (9, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(map(tuple, near_duplicates(docs).collect()), key=str)
    assert got == [(2, 2, 2, True), (4, 2, 2, False), (4, 2, 2, False), (9, 0, 9, True), (None, 2, None, True)]
    assert near_duplicates(docs.limit(0)).count() == 0


def test_components_of_chains_stars_and_random_links(spark):
    rng = random.Random(3)
    links = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(200, 240)] + [(5, 5)]
    links += [(rng.randrange(300, 400), rng.randrange(300, 400)) for _ in range(60)]
    got = {r.id: r.component_id for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    real = [(a, b) for a, b in links if a != b]
    assert got == reach({i for pair in real for i in pair}, real)
