"""The Merkle manifest against a tree built with hashlib."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np

from stockflow.llm import sha256
from stockflow.llm.manifest import audit, leaf_digest


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(nodes: list[str]) -> list[list[str]]:
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([digest(*levels[-1][i : i + 16]) for i in range(0, len(levels[-1]), 16)])
    return levels


def climb(levels: list[list[str]], at: int, node: str) -> tuple[list[str], str]:
    siblings = []
    for level in levels[:-1]:
        run, slot = level[at - at % 16 : at - at % 16 + 16], at % 16
        siblings += run[:slot] + run[slot + 1 :]
        node, at = digest(*run[:slot], node, *run[slot + 1 :]), at // 16
    return siblings, node


def plain_audit(rows: list[tuple]) -> list[tuple]:
    groups = defaultdict(list)
    for ident, group, leaf, found in rows:
        groups[group].append((ident is not None, ident or 0, leaf, found or "", ident))
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    lower = {g: tree([r[2] for r in sorted(groups[g])]) for g in order}
    upper = tree([lower[g][-1][0] for g in order])
    out = []
    for place, group in enumerate(order):
        for at, (_, _, leaf, found, ident) in enumerate(sorted(groups[group])):
            below, node = climb(lower[group], at, found or leaf)
            above, node = climb(upper, place, node)
            root = upper[-1][0]
            out.append((ident, leaf, lower[group][-1][0], root, digest(*below, *above), node, node == root))
    return out


def in_order(rows: list[tuple]) -> list[tuple]:
    return sorted(rows, key=str)


def test_audit_equals_a_plain_tree(spark):
    rng = random.Random(11)
    # One large group, null and lone ones, repeated rows and ids; digests of made-up values.
    rows = [(i % 700, "big", digest(f"{i % 800}"), digest("new") if i % 9 == 0 else None) for i in range(900)]
    rows += [(i, rng.choice([None, "é", "z", ""]), digest(str(i)), None) for i in range(60)]
    rows += [(5000 + i, f"g{i}", digest(f"g{i}"), None) for i in range(40)] + [(None, "big", digest("null"), None)] * 2
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, source string, leaf string, found string, tree int")
    # One level a block makes many blocks, so that paths lead through several of them.
    for levels in (1, 3):
        got = [tuple(r) for r in audit(docs, levels=levels).collect()]
        assert in_order(got) == in_order(plain_audit(rows))
    assert {r[-1] for r in got} == {True, False}


def test_one_document_and_none(spark):
    docs = spark.createDataFrame([(7, None, digest("x"), None)], "doc_id long, source string, leaf string, found string")
    assert [tuple(r) for r in audit(docs).collect()] == [(7, digest("x"), digest("x"), digest("x"), digest(), digest("x"), True)]
    assert audit(docs.limit(0)).count() == 0


def test_leaf_digest_counts_bytes(spark):
    docs = spark.createDataFrame([(1, None, "é"), (None, "", "x" * 300_000)], "a long, b string, c string")
    got = [r[0] for r in docs.select(leaf_digest("a", "b", "c")).collect()]
    assert got == [digest("1:1", "-", "2:é"), digest("-", "0:", "300000:", "x" * 300_000)]


def test_stored_states_go_on_like_hashlib():
    digests = np.random.default_rng(1).integers(0, 256, (5, 18, 32), dtype=np.uint8)
    state = sha256.fresh(5)
    for i in range(18):
        # As if stored and read back before each block.
        state = np.frombuffer(state.tobytes(), np.uint32).reshape(8, 5)
        state = sha256.absorb(state, sha256.as_block(digests[:, i]))
    ended = sha256.finish(state, np.full(5, 18))
    assert [x.tobytes().hex() for x in ended] == [digest(*(d.tobytes().hex() for d in row)) for row in digests]
