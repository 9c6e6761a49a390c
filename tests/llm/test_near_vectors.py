"""Near-duplicate vectors against brute force."""

from __future__ import annotations

import numpy as np

from stockflow.llm.near_vectors import find_links, near_duplicates


def test_links_equal_brute_force(spark):
    rng = np.random.default_rng(4)
    rows = [rng.standard_normal(16) for _ in range(600)]
    for size, spread in ((700, 0.05), (40, 0.07), (2, 0.05), (2, 0.02)):
        base = rng.standard_normal(16)
        rows += [base + spread * rng.standard_normal(16) for _ in range(size)]
    rows += [rows[3]] * 30 + [rows[4] * 2.0, rows[5] * 1e-200]
    ids = rng.permutation(len(rows)).tolist()
    table = [(i, r.tolist(), 1) for i, r in zip(ids, rows)]
    # Vectors that link with nothing.
    odd = [None, [], [0.0] * 16, [1.0, None] * 8, [float("nan")] * 16, [float("inf")] * 16, [1.0]]
    table += [(10_000 + n, v, 1) for n, v in enumerate(odd)] + [(None, rows[3].tolist(), 1)]
    vectors = spark.createDataFrame(table, "vec_id long, embedding array<double>, copies int")
    got = {r.vec_id: r for r in near_duplicates(vectors).collect()}

    unit = np.array([r / np.abs(r).max() for r in rows])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    np.fill_diagonal(linked, False)
    root = np.array(ids)
    while True:
        low = np.minimum(root, np.where(linked, root[None, :], 1 << 40).min(1))
        if (low == root).all():
            break
        root = low
    assert [got[i].n_links for i in ids] == linked.sum(1).tolist()
    assert [got[i].component_id for i in ids] == root.tolist()
    assert all(got[i].kept == (i == r) for i, r in zip(ids, root))
    for n in range(len(odd)):
        assert tuple(got[10_000 + n]) == (10_000 + n, 0, 10_000 + n, True)
    assert got[None].n_links == 0 and len(got) == len(table)
    assert near_duplicates(vectors.limit(0)).count() == 0


def test_pairs_in_a_dense_group_are_all_found(spark):
    """Made-up vectors that all lie close together, with planted pairs that alone reach the cosine."""
    rng = np.random.default_rng(11)
    center = np.eye(1, 64)

    def around(base: np.ndarray, cosine: float, n: int) -> np.ndarray:
        aside = rng.standard_normal((n, 64))
        aside -= (aside * base).sum(1, keepdims=True) * base
        return cosine * base + np.sqrt(1 - cosine**2) * aside / np.linalg.norm(aside, axis=1, keepdims=True)

    group = around(center, 0.9**0.5, 6_000)
    rows = np.concatenate([group, around(group[:300], 0.955, 300)])
    linked = rows @ rows.T >= 0.95
    np.fill_diagonal(linked, False)
    vectors = spark.createDataFrame([(n, r.tolist()) for n, r in enumerate(rows)], "vec_id long, embedding array<double>")
    got = {r.vec_id: r for r in near_duplicates(vectors).collect()}
    lost = [n for n, row in enumerate(linked) if got[n].n_links != row.sum()]
    assert linked[np.arange(300), np.arange(6_000, 6_300)].all() and not lost
    assert all(got[n].component_id == got[6_000 + n].component_id for n in range(300))


def test_large_component_stays_dealt_out(spark):
    """Vectors that all link are compared without a join or group by their component."""
    rows = [(n, np.array([1.0, n / 1e6]).tobytes(), 1) for n in range(2_000)]
    links = find_links(spark.createDataFrame(rows, "id long, vector binary, copies long"), 0.95).toPandas()
    assert (links.groupby("id").n_links.sum() == 1_999).all() and links.id.nunique() == 2_000
    # Each vector meets the others in several blocks, each of which holds a part of the component.
    assert links.groupby("id").size().min() > 1 and links.n_links.max() < 1_000
