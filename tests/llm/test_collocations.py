"""Collocations against a count of all phrases in plain Python, and the summaries' guarantee."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np

from stockflow.llm.collocations import collocations, merged, packed, unpacked


def plain_collocations(rows: list[tuple], threshold: int, best: int = 2000) -> list[tuple]:
    counts, words = defaultdict(Counter), Counter()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            found = re.findall(r"[^\x20\x09]+", piece)
            words[lang or "und"] += len(found)
            for k in range(1, 5):
                counts[lang or "und"].update(tuple(found[i : i + k]) for i in range(len(found) - k + 1))
    out = []
    for lang, n in counts.items():
        often = {p: a for p, a in n.items() if len(p) > 1 and a >= threshold}
        covered = {
            p[i : i + k] for p, a in often.items() for k in range(2, len(p)) for i in range(len(p) - k + 1)
            if 100 * a >= 80 * n[p[i : i + k]]
        }
        ranked = []
        for p, a in often.items():
            if p not in covered:
                score, k = min((2_000_000 * a // (n[p[:k]] + n[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), n[p[:k]], n[p[k:]]))
        for rank, (score, a, p, left, right) in enumerate(sorted(ranked)[:best], 1):
            out.append((lang, rank, p.decode(), -a, left, right, words[lang], -score))
    return sorted(out)


def test_equals_a_plain_count(spark):
    rng = random.Random(13)
    # Made-up texts out of few words, so that many phrases repeat and tie.
    signs = ["new ", "York ", "a ", "b\t", "é ", ". ", "\n", "of ", "the\x0b", "\xa0 ", "x,"]
    rows = [(rng.choice(["en", None, "fr"]), "".join(rng.choices(signs, k=rng.randint(0, 80)))) for _ in range(400)]
    rows += [("en", None), ("fr", ""), ("en", "solo"), ("en", "tick tock " * 3000)]
    docs = spark.createDataFrame([(*r, "other") for r in rows], "lang string, text string, phrase string")
    for threshold, best in ((5, 2000), (30, 7)):
        got = sorted(map(tuple, collocations(docs, threshold, best).collect()))
        assert got == plain_collocations(rows, threshold, best) and len(got) > 10
    assert collocations(docs.limit(0)).count() == 0


def test_no_frequent_slot_is_lost_by_merging():
    rng = np.random.default_rng(2)
    slots = np.concatenate([np.repeat(np.arange(40), 60), rng.integers(100, 4000, 9000)])
    rng.shuffle(slots)
    exact, capacity = Counter(slots.tolist()), len(slots) // 50
    kept, count, lost = np.zeros(0, int), np.zeros(0, int), 0
    for part in np.array_split(slots, 30):
        kept, count, less = merged(np.concatenate([kept, part]), np.concatenate([count, np.ones(len(part), int)]), capacity)
        lost += less
    assert 0 < lost < 50 and len(kept) <= capacity
    left = dict(zip(kept.tolist(), count.tolist()))
    assert all(exact[s] - lost <= left.get(s, 0) <= exact[s] for s in exact)
    assert set(range(40)) <= set(left)


def test_packed_numbers_come_back():
    numbers = np.unique(np.random.default_rng(3).integers(0, 1 << 32, 5000))
    assert (unpacked(packed(numbers), len(numbers)) == numbers).all()
