"""A Merkle manifest of a data set: one root digest, and a proof for every document.

Documents are leaves, ordered by id within their source. Every ``FAN`` neighbours
have one parent, whose digest is that of their digests in a row, and so on up to
one node per source; the sources' nodes make one more tree in the same way.

Each parent keeps the state of its hash before every child. When a document has
changed, its parent is not hashed anew: the state before the changed child is
resumed with the replacement and the siblings to its right, and so on up to the
root. Only siblings are needed for that, never another document.

Trees are built and folded in blocks of ``FAN ** HEIGHT`` neighbours or fewer, each in one
task, so even a source that holds most documents is dealt over all tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockflow.llm import sha256
from stockflow.llm.storage import stored

FAN = 16
HEIGHT = 3

LEVELS = "array<struct<nodes binary, states binary>>"
# What a node needs from one level above it: its place, the state before it, and the whole run.
STEPS = "array<struct<slot int, state binary, run binary>>"
STEP = pa.struct([("slot", pa.int32()), ("state", pa.binary()), ("run", pa.binary())])
WAYS = pa.schema([("tree", pa.string()), ("at", pa.int64()), ("top", pa.binary()), ("steps", pa.list_(STEP))])


def leaf_digest(*columns: Column | str) -> Column:
    """SHA-256 of the values in a row, as hex text: ``-`` for null, else byte count, colon and value."""
    parts = []
    for column in columns:
        value = (F.col(column) if isinstance(column, str) else column).cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def runs(nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nodes (n, 32) dealt into runs (m, FAN, 32), and each run's length; the last may be shorter."""
    count = -(-len(nodes) // FAN)
    filled = np.zeros((count * FAN, 32), np.uint8)
    filled[: len(nodes)] = nodes
    length = np.full(count, FAN)
    length[-1] = len(nodes) - FAN * (count - 1)
    return filled.reshape(count, FAN, 32), length


def parents(nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The digest of each run of ``nodes``, and the hash state before every node."""
    run, length = runs(nodes)
    state = sha256.fresh(len(run))
    before = np.zeros((len(run), FAN, 8), np.uint32)
    for slot in range(FAN):
        before[:, slot] = state.T
        state = np.where(slot < length, sha256.absorb(state, sha256.as_block(run[:, slot])), state)
    return sha256.finish(state, length), before.reshape(-1, 8)[: len(nodes)]


def resume(state: np.ndarray, slot: np.ndarray, changed: np.ndarray, run: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Parents' digests after one child each has ``changed``, from the ``state`` (n, 8) before that child."""
    state = sha256.absorb(state.T, sha256.as_block(changed))
    for at in range(1, FAN):
        right = np.flatnonzero((slot < at) & (at < length))
        if len(right):
            state[:, right] = sha256.absorb(state[:, right], sha256.as_block(run[right, at]))
    return sha256.finish(state, length)


def height(size: int, most: int) -> int:
    """Levels that one block adds to a tree of ``size`` nodes, ``most`` at most."""
    levels = 0
    while size > 1 and levels < most:
        size, levels = -(-size // FAN), levels + 1
    return levels


def numbered(rows: DataFrame, order: list[Column], name: str) -> DataFrame:
    """``rows`` with their place ``at`` within ``tree`` and the tree's ``size``, by ``order``.

    The rows are sorted by range, so a large tree spans many tasks; only each
    task's count per tree is summed up, not the rows.
    """
    by = [F.col("tree").asc_nulls_first(), *order]
    line = rows.repartitionByRange(*by).sortWithinPartitions(*by)
    line = stored(line.withColumn("line", F.monotonically_increasing_id()), name)
    task = F.shiftrightunsigned("line", 33)
    shares = line.groupBy("tree", task.alias("task")).agg(F.count("*").alias("n"), F.min("line").alias("first"))
    tree = Window.partitionBy("tree")
    earlier = F.sum("n").over(tree.orderBy("task").rowsBetween(Window.unboundedPreceding, -1))
    shares = shares.select(
        F.col("tree").alias("t"), "task", "first", F.coalesce(earlier, F.lit(0)).alias("earlier"),
        F.sum("n").over(tree).alias("size"),
    )
    same = line["tree"].eqNullSafe(shares["t"]) & (task == shares["task"])
    return line.join(shares, same).select(*rows.columns, (F.col("line") - F.col("first") + F.col("earlier")).alias("at"), "size")


def grow(nodes: DataFrame, most: int) -> list[DataFrame]:
    """Stored blocks of ``most`` levels, lowest first, of the trees over ``nodes`` (tree, at, size, digest, ...).

    A block has ``levels``, each with its nodes and the hash states before them,
    the block's top ``digest``, and the ``members`` it was made of. The last
    element holds only blocks that are whole trees.
    """
    extra = [c for c in nodes.columns if c not in ("tree", "at", "size", "digest")]
    grown, block = [], FAN**most

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tops, levels = [], []
            for size, digests in zip(batch.column("size").to_pylist(), batch.column("digests").to_pylist()):
                node = np.frombuffer(b"".join(digests), np.uint8).reshape(-1, 32)
                levels.append([])
                for _ in range(height(size, most)):
                    above, states = parents(node)
                    levels[-1].append({"nodes": node.tobytes(), "states": states.tobytes()})
                    node = above
                tops.append(node.tobytes())
            kind = pa.list_(pa.struct([("nodes", pa.binary()), ("states", pa.binary())]))
            kept = batch.drop_columns(["digests"])
            yield pa.RecordBatch.from_arrays(
                [*kept.columns, pa.array(tops, pa.binary()), pa.array(levels, kind)], names=[*kept.schema.names, "digest", "levels"]
            )

    while True:
        member = F.struct("at", "digest", *extra)
        blocks = nodes.groupBy("tree", "size", F.expr(f"at div {block}").alias("at")).agg(
            F.array_sort(F.collect_list(member)).alias("members")
        )
        blocks = blocks.withColumn("digests", F.col("members.digest"))
        schema = blocks.drop("digests").withColumns({"digest": F.lit(b""), "levels": F.lit(None).cast(LEVELS)}).schema
        grown.append(stored(blocks.mapInArrow(build, schema), "tree-blocks"))
        more = grown[-1].where(F.col("size") > block)
        if more.isEmpty():
            return grown
        extra = []
        nodes = more.select("tree", "at", F.expr(f"(size + {block - 1}) div {block}").alias("size"), "digest")


def path(levels: list[dict], at: int) -> list[dict]:
    """The steps from node ``at`` of a block's lowest level up to its top."""
    steps = []
    for level in levels:
        first = at - at % FAN
        steps.append(
            {
                "slot": at % FAN,
                "state": level["states"][32 * at : 32 * at + 32],
                "run": level["nodes"][32 * first : 32 * (first + FAN)],
            }
        )
        at //= FAN
    return steps


def with_paths(grown: list[DataFrame], tops: DataFrame, block: int) -> DataFrame:
    """The lowest blocks with the ``steps`` from their top to the root, given those of whole trees.

    ``tops`` has (tree, top, steps): a tree's own root and the way on from there.
    """

    def descend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.to_pylist()
            out = [
                {"tree": r["tree"], "at": r["at"] * block + i, "top": r["top"], "steps": path(r["levels"], i) + r["steps"]}
                for r in rows for i in range(r["n"])
            ]
            yield pa.RecordBatch.from_pylist(out, schema=WAYS)

    ways = None
    for blocks in reversed(grown):
        whole = blocks.where(F.col("size") <= block).alias("b").join(tops.alias("t"), F.expr("b.tree <=> t.tree"))
        placed = whole.select("b.*", "t.top", "t.steps")
        if ways is not None:
            partial = blocks.where(F.col("size") > block).alias("b")
            placed = placed.union(
                partial.join(ways.alias("w"), F.expr("b.tree <=> w.tree and b.at = w.at")).select("b.*", "w.top", "w.steps")
            )
        if blocks is not grown[0]:
            ways = placed.select("tree", "at", "levels", "top", "steps", F.size("members").alias("n")).mapInArrow(
                descend, f"tree string, at long, top binary, steps {STEPS}"
            )
    return placed


def folded(levels: list[dict], steps: list[dict], leaves: np.ndarray) -> np.ndarray:
    """The root that follows from each of a block's ``leaves`` (n, 32) with its siblings alone."""
    at, node = np.arange(len(leaves)), leaves
    for level in levels:
        run, length = runs(np.frombuffer(level["nodes"], np.uint8).reshape(-1, 32))
        states = np.frombuffer(level["states"], np.uint32).reshape(-1, 8)
        node = resume(states[at], at % FAN, node, run[at // FAN], length[at // FAN])
        at = at // FAN
    # Above the block the way is the same for all, so equal digests are folded once.
    node, back = np.unique(node, axis=0, return_inverse=True)
    for step in steps:
        run, length = runs(np.frombuffer(step["run"], np.uint8).reshape(-1, 32))
        state = np.frombuffer(step["state"], np.uint32)
        many = len(node)
        node = resume(
            np.repeat(state[None], many, 0), np.full(many, step["slot"]), node, np.repeat(run, many, 0), np.repeat(length, many)
        )
    return node[back.ravel()]


def proofs(levels: list[dict], steps: list[dict], count: int) -> list[str]:
    """Per leaf the digest of all its siblings, from its own run up to the root, left to right."""

    def others(run: bytes, slot: int) -> bytes:
        return run[: 64 * slot] + run[64 * slot + 64 :]

    above = [b"".join(others(s["run"].hex().encode(), s["slot"]) for s in steps)]
    for level in reversed(levels):
        text = level["nodes"].hex().encode()
        size = len(text) // 64
        span = 64 * FAN
        above = [others(text[i // FAN * span : (i // FAN + 1) * span], i % FAN) + above[i // FAN] for i in range(size)]
    return [hashlib.sha256(a).hexdigest() for a in above[:count]]


def audit(docs: DataFrame, id_column: str = "doc_id", group_column: str = "source", levels: int = HEIGHT) -> DataFrame:
    """Build the manifest of ``docs`` and fold every document back to the root.

    ``docs`` has an id, a group, the ``leaf`` digest that the manifest records and
    the digest ``found`` of the document as it is now (null: unchanged); see
    ``leaf_digest``. Returns (id, leaf, subroot, root, proof_sha256, folded_root,
    verified): ``verified`` is false where the document differs from the manifest.

    Null groups form one tree of their own, before all others. ``levels`` are built in one task. Repeated ids and
    null ids are leaves like all others, ordered by their digest. A table without
    rows gives none.
    """
    block = FAN**levels
    rows = docs.select(
        F.col(group_column).cast("string").alias("tree"),
        F.col(id_column).cast("long").alias("id"),
        F.unhex("leaf").alias("digest"),
        F.unhex("found").alias("found"),
    )
    placed = numbered(stored(rows, "leaves"), [F.col("id").asc_nulls_first(), F.col("digest"), F.col("found")], "leaf-order")
    lower = grow(placed, levels)

    # The groups' own roots are the leaves of the upper tree.
    roots = lower[0].where(F.col("size") <= block).select(F.col("tree").alias("group"), "digest")
    for blocks in lower[1:]:
        roots = roots.union(blocks.where(F.col("size") <= block).select("tree", "digest"))
    roots = roots.withColumn("tree", F.lit("all"))
    upper = grow(numbered(roots, [F.col("group").asc_nulls_first()], "group-order"), levels)
    top = upper[-1].where(F.col("size") <= block).select("tree", F.col("digest").alias("top"), F.array().cast(STEPS).alias("steps"))

    def lead(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = [
                {"tree": m["group"], "subroot": m["digest"], "top": r["top"], "steps": path(r["levels"], i) + r["steps"]}
                for r in batch.to_pylist() for i, m in enumerate(r["members"])
            ]
            yield pa.RecordBatch.from_pylist(out, schema=WAYS.remove(1).insert(1, pa.field("subroot", pa.binary())))

    ways = stored(
        with_paths(upper, top, block).select("members", "levels", "top", "steps").mapInArrow(
            lead, f"tree string, subroot binary, top binary, steps {STEPS}"
        ),
        "group-paths",
    )
    # A document's subroot travels with the way from it to the root.
    both = F.concat("subroot", "top").alias("top")

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in (batch.slice(i, 1).to_pylist()[0] for i in range(len(batch))):
                members, below, steps = row["members"], row["levels"], row["steps"]
                now = b"".join(m["found"] or m["digest"] for m in members)
                back = folded(below, steps, np.frombuffer(now, np.uint8).reshape(-1, 32))
                subroot, root = row["top"][:32].hex(), row["top"][32:]
                yield pa.RecordBatch.from_pydict(
                    {
                        id_column: pa.array([m["id"] for m in members], pa.int64()),
                        "leaf": [m["digest"].hex() for m in members],
                        "subroot": [subroot] * len(members),
                        "root": [root.hex()] * len(members),
                        "proof_sha256": proofs(below, steps, len(members)),
                        "folded_root": [r.tobytes().hex() for r in back],
                        "verified": [r.tobytes() == root for r in back],
                    }
                )

    return with_paths(lower, ways.select("tree", both, "steps"), block).select("members", "levels", "top", "steps").mapInArrow(
        fold,
        f"{id_column} long, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean",
    )
