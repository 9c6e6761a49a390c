"""Near-duplicate documents: a join on the coordinates of MinHash signatures.

Documents with equal shingle sets count as one text from the start. Each text
has a signature of ``COORDINATES`` minima, and every (coordinate, value) pair is
an inverted list of the texts that have it. Two texts at the similarity threshold
agree in at least ``needed_matches`` coordinates (all but about one such pair in
``1 / MISSES``), so they also meet in one of each text's rarest
``COORDINATES - matches + 1`` coordinates. Only these are posted, which leaves
the lists of frequent values out.

Pairs that a list holds never become rows. Three steps find the links:

1. Every text is compared with its lists' leaders, and linked texts are merged.
2. Where a list still holds several merged groups, tasks count the matching
   coordinates of texts from different groups and return only links that join
   groups. Groups joined in this way form a family.
3. Each family's texts meet once, in blocks of bounded size. A task
   returns the confirmed links that join groups not yet joined in it.

Links are confirmed on full shingle sets. Only texts whose signatures match are
moved for that, and as text, which packs far better than hashes: tasks make the sets.

Links inside one group are left out, because they can't change the result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockflow.llm.components import components
from stockflow.llm.storage import stored
from stockflow.llm.words import LOWER, find_words, hash_words, mix, small_slices, text_bytes

COORDINATES = 48
MISSES = 1e-5
BLOCK = 1024
FILTER_BITS = 1 << 24
SPREAD = mix(np.arange(1, COORDINATES + 1, dtype=np.uint64) << np.uint64(20)) | np.uint64(1)


def needed_matches(percent: int) -> int:
    """The most coordinates that all but ``MISSES`` of the pairs at ``percent`` similarity agree in."""
    share, missed = percent / 100, 0.0
    for m in range(COORDINATES + 1):
        missed += math.comb(COORDINATES, m) * share**m * (1 - share) ** (COORDINATES - m)
        if missed > MISSES:
            return m
    return COORDINATES


def shingle_sets(column: pa.Array, words: int) -> list[np.ndarray]:
    """Each text's distinct shingles of ``words`` words as sorted 64-bit hashes.

    A text with fewer words has one shingle of all of them; one without words has none.
    """
    data, begins = text_bytes(column)
    data = LOWER[data]
    starts, lengths, first = find_words(data, begins)
    hashes = hash_words(data, starts, lengths)
    rolled = np.zeros(len(hashes), np.uint64)
    for k in range(min(words, len(hashes))):
        rolled[: len(hashes) - k] = mix(rolled[: len(hashes) - k] + hashes[k:] + np.uint64(k + 1))
    found = []
    for a, b in zip(first, first[1:]):
        if b - a >= words:
            found.append(np.unique(rolled[a : b - words + 1]))
        else:
            whole = np.uint64(b - a)
            for h in hashes[a:b]:
                whole = mix(np.array([whole ^ h]))[0]
            found.append(np.array([whole][: b - a], np.uint64))
    return found


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each of ``COORDINATES`` hash functions over a set."""
    low = np.full(COORDINATES, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(shingles), 4096):
        part = shingles[at : at + 4096]
        low = np.minimum(low, (SPREAD[:, None] * part >> np.uint64(32)).astype(np.uint32).min(1))
    return low


def sketches(docs: DataFrame, words: int) -> DataFrame:
    """(id, n_shingles, set_a, set_b, sig): set size, 128-bit fingerprint of the set, signature."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_slices(batches, "text"):
            sets = shingle_sets(batch.column("text"), words)
            prints = [[int(mix(s + np.uint64(k)).sum(dtype=np.uint64).view(np.int64)) for s in sets] for k in (1, 2)]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id"),
                    pa.array([len(s) for s in sets], pa.int64()),
                    *(pa.array(p, pa.int64()) for p in prints),
                    pa.array([signature(s).tobytes() if len(s) else None for s in sets], pa.binary()),
                ],
                names=["id", "n_shingles", "set_a", "set_b", "sig"],
            )

    return docs.mapInArrow(sketch, "id long, n_shingles long, set_a long, set_b long, sig binary")


def posting_keys(sig: list[bytes]) -> np.ndarray:
    """One row per signature, one 64-bit key per (coordinate, value) pair."""
    values = np.frombuffer(b"".join(sig), np.uint32).reshape(-1, COORDINATES).astype(np.uint64)
    return mix(values | np.arange(COORDINATES, dtype=np.uint64) << np.uint64(32))


def postings(texts: DataFrame, matches: int) -> DataFrame:
    """(key, id, weight) for each text's rarest coordinates, without values that only one text has.

    ``weight`` sums how many texts share each of the text's values: in a family of
    copies, the text that the others were made from has the largest.
    """

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = posting_keys(batch.column("sig").to_pylist()).view(np.int64)
            ids = np.repeat(np.asarray(batch.column("id")), COORDINATES)
            yield pa.RecordBatch.from_arrays([pa.array(keys.ravel()), pa.array(ids)], names=["key", "id"])

    every = texts.select("id", "sig").mapInArrow(post, "key long, id long")
    shared = every.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    of_text = Window.partitionBy("id")
    # Values that a text has alone are its rarest, so they use up their share of the places.
    places = F.lit(COORDINATES - matches + 1) - F.lit(COORDINATES) + F.count("*").over(of_text)
    ranked = every.join(shared, "key").select(
        "key",
        "id",
        F.sum("n").over(of_text).alias("weight"),
        F.row_number().over(of_text.orderBy("n", "key")).alias("rank"),
        places.alias("places"),
    )
    return ranked.where("rank <= places").select("key", "id", "weight")


def matching(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` (a, b) that may reach the similarity by the sizes of their sets and by their signatures."""
    matches = needed_matches(percent)

    def alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint32) for c in ("sig_a", "sig_b"))
            same = (a == b).reshape(-1, COORDINATES).sum(1) >= matches
            yield batch.select(["a", "b"]).filter(pa.array(same))

    def side(name: str) -> DataFrame:
        return texts.select(F.col("id").alias(name), F.col("sig").alias(f"sig_{name}"), F.col("n_shingles").alias(f"n_{name}"))

    small, large = F.least("n_a", "n_b"), F.greatest("n_a", "n_b")
    sized = pairs.join(side("a"), "a").join(side("b"), "b").where(100 * small >= percent * large)
    return sized.select("a", "b", "sig_a", "sig_b").mapInArrow(alike, "a long, b long")


def confirmed(pairs: DataFrame, source: DataFrame, words: int, percent: int) -> DataFrame:
    """The ``pairs`` (a, b) whose full shingle sets reach the similarity."""

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in small_slices(iter([whole]), "text_b"):
                keep = []
                for x, y in zip(*(shingle_sets(batch.column(c), words) for c in ("text_a", "text_b"))):
                    both = np.sort(np.concatenate([x, y]))
                    common = int((both[1:] == both[:-1]).sum())
                    keep.append(100 * common >= percent * (len(both) - common))
                yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    ids = pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct()
    chosen = chosen_texts(source, ids)
    first, second = (chosen.select(F.col("id").alias(n), F.col("text").alias(f"text_{n}")) for n in "ab")
    return pairs.join(first, "a").join(second, "b").select("a", "b", "text_a", "text_b").mapInArrow(linked, "a long, b long")


def blocks(rows: DataFrame, group: str) -> DataFrame:
    """Deal ``rows`` (group, id, part, ...) into cells in which all pairs of different parts of a group meet.

    The texts outside a group's largest part visit all its texts. Both sides are cut into blocks of about
    ``BLOCK`` rows, and a cell holds one block of each, so a large group is many cells. Groups of one part are
    left out. Rows come sorted by ``cell``.
    """
    sizes = rows.groupBy(group, "part").agg(F.count("*").alias("n"))
    largest = F.max(F.struct("n", "part"))
    totals = (
        sizes.groupBy(group)
        .agg(largest["part"].alias("main"), F.sum("n").alias("all"), (F.sum("n") - largest["n"]).alias("outside"))
        .where("outside > 0")
        .select(group, "main", F.ceil(F.col("all") / BLOCK).alias("homes"), F.ceil(F.col("outside") / BLOCK).alias("visits"))
    )
    home, visit = F.pmod(F.xxhash64("id"), "homes"), F.pmod(F.xxhash64("id", F.lit(1)), "visits")

    def place(at, by, visiting):
        return F.struct(F.xxhash64(group, at, by).alias("cell"), F.lit(visiting).alias("visiting"))

    at_home = F.transform(F.sequence(F.lit(0).cast("long"), F.col("visits") - 1), lambda v: place(home, v, False))
    away = F.transform(F.sequence(F.lit(0).cast("long"), F.col("homes") - 1), lambda h: place(h, visit, True))
    places = F.when(F.col("part") != F.col("main"), F.concat(at_home, away)).otherwise(at_home)
    kept = [c for c in rows.columns if c != group]
    dealt = rows.join(totals, group).select(F.explode(places).alias("place"), *kept)
    return dealt.select("place.*", *kept).repartition("cell").sortWithinPartitions("cell")


def whole_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of one cell after another, from batches sorted by ``cell``."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        cells = np.asarray(batch.column("cell"))
        begins = [0, *(np.flatnonzero(np.diff(cells)) + 1), len(cells)]
        for a, b in zip(begins, begins[1:]):
            if held and b > a and held[0].column("cell")[0].as_py() != cells[a]:
                yield pa.Table.from_batches(held)
                held = []
            if b > a:
                held.append(batch.slice(a, b - a))
    if held:
        yield pa.Table.from_batches(held)


class CellSets:
    """The shingle sets of a cell's texts, with shingles numbered so that a set can be marked in an array."""

    def __init__(self, column: pa.ChunkedArray, words: int):
        sets = [s for chunk in column.chunks for s in shingle_sets(chunk, words)]
        self.sizes = np.array([len(s) for s in sets])
        self.starts = np.cumsum(self.sizes) - self.sizes
        shingles, self.codes = np.unique(np.concatenate(sets), return_inverse=True)
        self.marked = np.zeros(len(shingles), bool)

    def similar(self, i: int, others: np.ndarray, percent: int) -> np.ndarray:
        """Which of the texts ``others`` reach the similarity with text ``i``."""
        mine = self.codes[self.starts[i] : self.starts[i] + self.sizes[i]]
        sizes = self.sizes[others]
        ends = np.cumsum(sizes)
        at = np.arange(ends[-1]) + np.repeat(self.starts[others] - ends + sizes, sizes)
        self.marked[mine] = True
        common = np.add.reduceat(self.marked[self.codes[at]], ends - sizes, dtype=np.int64)
        self.marked[mine] = False
        return 100 * common >= percent * (sizes + len(mine) - common)


def joining_links(dealt: DataFrame, words: int, percent: int) -> DataFrame:
    """(a, b, part_a, part_b): links that join the parts in each cell of ``dealt``, at most one fewer than parts.

    Texts link if their signatures have the needed matches and, where ``dealt`` has a column ``text``, their
    shingle sets reach the similarity. At most a few thousand texts are in memory at once.
    """
    matches = needed_matches(percent)

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell in whole_cells(batches):
            ids, part = (cell.column(c).to_numpy() for c in ("id", "part"))
            visiting = cell.column("visiting").to_numpy()
            visitors, homes = np.flatnonzero(visiting), np.flatnonzero(~visiting)
            if not len(visitors) or not len(homes):
                continue
            values = np.frombuffer(b"".join(cell.column("sig").to_pylist()), np.uint32).reshape(-1, COORDINATES)
            sets = CellSets(cell.column("text"), words) if "text" in cell.column_names else None
            joined, found = part.copy(), []
            for i in visitors:
                near = homes[joined[homes] != joined[i]]
                near = near[np.count_nonzero(values[near] == values[i], axis=1) >= matches]
                if sets and len(near):
                    near = near[sets.similar(i, near, percent)]
                while len(near):
                    found.append((i, near[0]))
                    joined[joined == joined[near[0]]] = joined[i]
                    near = near[joined[near] != joined[i]]
            if found:
                a, b = np.array(found).T
                yield pa.RecordBatch.from_arrays(
                    [pa.array(v) for v in (ids[a], ids[b], part[a], part[b])], names=["a", "b", "part_a", "part_b"]
                )

    return dealt.mapInArrow(link, "a long, b long, part_a long, part_b long")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, id_column: str = "doc_id") -> DataFrame:
    """(id, n_shingles, component_id, kept) for each row of ``docs`` (id, text).

    Texts link where 100 * intersection >= ``percent`` * union of their sets of
    ``words``-word shingles. ``component_id`` is the smallest id reachable over
    links. A text without words links with nothing. Repeated rows with one id
    get the smallest of their texts' components; null ids are not compared and get none.
    """
    source = docs.select(F.col(id_column).cast("long").alias("id"), "text")
    sketched = stored(sketches(source, words), "sketches")
    filled = sketched.where("n_shingles > 0 and id is not null")
    one = ["n_shingles", "set_a", "set_b"]
    texts = stored(filled.groupBy(*one).agg(F.min("id").alias("id"), F.min("sig").alias("sig")).select("id", "sig", "n_shingles"), "texts")
    # A smaller set reaches the similarity with an equal set only.
    joinable = texts.where((F.col("n_shingles") + 1) * (100 - percent) >= 100)
    lists = stored(postings(joinable, needed_matches(percent)), "postings")
    # The most central text links with the most others, so it leaves the fewest to compare afterwards.
    leader = F.max(F.struct("weight", "id"))["id"]
    shared = stored(lists.groupBy("key").agg(leader.alias("leader"), F.count("*").alias("n")).where("n > 1"), "lists")
    lists = stored(lists.drop("weight").join(shared.select("key", "leader"), "key"), "postings")

    ordered = [F.least("id", "leader").alias("a"), F.greatest("id", "leader").alias("b")]
    close = stored(matching(lists.where("id != leader").select(*ordered).distinct(), texts, percent), "pairs")
    links = stored(confirmed(close, source, words, percent), "links")

    merged = components(links)
    part = F.coalesce("component_id", "id").alias("part")
    parted = stored(lists.select("key", "id").join(merged, "id", "left").select("key", "id", part), "parts")
    mixed = parted.groupBy("key").agg(F.min("part").alias("low"), F.max("part").alias("high")).where("low < high")
    signed = parted.join(mixed.select("key"), "key").join(texts.select("id", "sig"), "id")
    meetings = stored(joining_links(blocks(stored(signed, "parts"), "key"), words, percent), "meetings")
    families = components(meetings.select(F.col("part_a").alias("a"), F.col("part_b").alias("b")))
    families = families.select(F.col("id").alias("part"), F.col("component_id").alias("family"))
    met = lists.select("id").distinct().join(texts, "id").join(merged, "id", "left")
    members = stored(met.select("id", part, "sig").join(families, "part"), "members")
    whole = stored(members.join(chosen_texts(source, members.select("id")), "id"), "families")
    more = stored(joining_links(blocks(whole, "family"), words, percent).select("a", "b"), "links")
    found = components(links.union(more))

    heads = filled.join(
        filled.groupBy(*one).agg(F.min("id").alias("head")), one
    ).select("id", "head").distinct()
    placed = heads.join(found.withColumnRenamed("id", "head"), "head", "left")
    roots = placed.groupBy("id").agg(F.min(F.coalesce("component_id", "head")).alias("component_id"))
    return (
        sketched.join(roots, "id", "left")
        .select(F.col("id").alias(id_column), "n_shingles", F.coalesce("component_id", "id").alias("component_id"))
        .withColumn("kept", F.coalesce(F.col(id_column) == F.col("component_id"), F.lit(True)))
    )


def chosen_texts(source: DataFrame, wanted: DataFrame) -> DataFrame:
    """(id, text) of the rows whose ids are in ``wanted``, without repeated rows.

    A bit table of ``FILTER_BITS`` hashed ids leaves most other texts out before
    anything is shuffled; the join then decides exactly.
    """
    place = F.pmod(F.xxhash64("id"), F.lit(FILTER_BITS))
    bits = wanted.groupBy(F.shiftright(place, 6).alias("word")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, int(pmod(xxhash64(id), {FILTER_BITS}) % 64))")).alias("bits")
    )
    found = bits.toPandas()
    table = np.zeros(FILTER_BITS // 64, np.int64)
    table[found["word"].to_numpy(np.int64)] = found["bits"]
    shared = source.sparkSession.sparkContext.broadcast(table.view(np.uint64))

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = np.asarray(batch.column("place")).astype(np.uint64)
            maybe = shared.value[at >> np.uint64(6)] >> (at & np.uint64(63)) & np.uint64(1)
            yield batch.select(["id", "text"]).filter(pa.array(maybe.astype(bool)))

    maybe = source.where("id is not null").withColumn("place", place).mapInArrow(choose, "id long, text string")
    # Dealt by id alone, the rows need no second shuffle for the joins that follow.
    return maybe.join(wanted, "id", "left_semi").repartition("id").dropDuplicates(["id", "text"])
