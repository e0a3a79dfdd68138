"""Link documents whose sets of word n-grams are nearly equal: a size-aware heavy-light join.

Two sets are linked if they share enough of what they have together (Jaccard likeness), which
for two given sizes is a number of common shingles. Equal sets are treated as one.

*Light* sets are so small that every subset of just that number of shingles can be listed; sets
that list the same subset are linked, and nothing needs comparing. *Heavy* sets are found by
inverted lists. Of each set only so many shingles are listed, rarest first, that linked sets must
meet in a list. Most sets that meet there by chance are told apart by sketches; the rest, with what
it is joined to through others, is then compared exactly, by counting along the lists of all its
shingles. The size that parts light from heavy is chosen by the cost
of both ways for the sizes at hand.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, groupby, repeat
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .components import connected_components
from .staging import checkpointed, saved_table

SHINGLE_WORDS = 4
#: Linked sets share at least so many percent of the shingles that either has.
PERCENT = 85
#: No set with more shingles is light.
LIGHT_MOST = 32
#: Part of all shingles, by hash, that large sets list. Enough of most sets' shingles fall into it,
#: and only those have to be counted; sets for which they are too few list all.
LISTED_SHARE = 0.2
_LISTED_BELOW = int(LISTED_SHARE * (1 << 64))
#: Shingles of sets that one task compares; larger clusters are compared in parts, two at a time.
PART_SHINGLES = 2_000_000
#: Most bits of a set's sketch, and sets of one list that sketches are compared of.
SKETCH_BITS, SKETCHED_SETS = 4096, 4096
#: Rows, of 32 bits each, that tell tasks which texts are compared.
MARKS = 1 << 18
_SEED = 42


def shingle_set(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """Hashes of a UTF-8 text's different shingles, ascending. Only A-Z are lower-cased and only
    ASCII blanks part words; fewer words than a shingle has are one shingle, none are none."""
    words = (text or b"").lower().split()
    if len(words) <= shingle_words:
        shingles = [b" ".join(words)] if words else []
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    return np.unique(np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), np.uint64))


def least_common(a: int, b: int, percent: int) -> int:
    """How many shingles linked sets of ``a`` and ``b`` shingles have in common at least."""
    return -(-percent * (a + b) // (100 + percent))


def _offer(shingles: np.ndarray, percent: int) -> tuple[int, int]:
    """How many shingles, lowest hash first, a set offers for the lists, and how many of them it may
    leave out so that any linked set must still meet it in the list of one of the others."""
    needed = len(shingles) + percent * -len(shingles) // 100 + 1
    some = int(np.searchsorted(shingles, np.uint64(_LISTED_BELOW)))
    offered = some if some >= needed else len(shingles)
    return offered, offered - needed


def sketch(shingles: np.ndarray) -> bytes:
    """For each of some bins whether an odd number of the shingles fall into it. There are 64 bins, or the
    most that are a power of two and not more than the shingles."""
    bins = min(SKETCH_BITS, max(64, 1 << len(shingles).bit_length() - 1 if len(shingles) else 0))
    odd = np.bincount((shingles & np.uint64(bins - 1)).astype(np.int64), minlength=bins) & 1
    return np.packbits(odd.astype(bool), bitorder="little").tobytes()


def _may_link(a: tuple[int, bytes], b: tuple[int, bytes], percent: int) -> bool:
    """Whether two sets, by size and sketch, may be linked. Each bin in which they differ holds a shingle
    that only one of them has, so no linked sets are ever told apart."""
    (m, x), (n, y) = (a, b) if len(a[1]) <= len(b[1]) else (b, a)
    apart = m + n - 2 * least_common(m, n, percent)
    if apart < abs(m - n):
        return False
    wide = int.from_bytes(y, "little")
    for bits in (4 * len(y) >> i for i in range((len(y) // len(x)).bit_length() - 1)):
        wide = (wide ^ wide >> bits) & (1 << bits) - 1
    return (int.from_bytes(x, "little") ^ wide).bit_count() <= apart


def shingle_sets(docs: DataFrame, id: str, text: str, shingle_words: int, percent: int) -> DataFrame:
    """``(id, n, node, offered, spare, sketch, shingles)`` of each row: the size of its set, a hash that names
    the set, what ``_offer`` says of it, its sketch, and its first shingles (all, if the set may be light)."""
    schema = f"id {docs.schema[id].dataType.simpleString()}, n bigint, node bigint, offered int, spare int, sketch binary, shingles array<bigint>"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                part = batch.slice(at, 1024)
                sets = [shingle_set(t.as_py(), shingle_words) for t in part.column(1).cast(pa.binary())]
                offers = np.array([_offer(s, percent) for s in sets], np.int32)
                kept = [s if len(s) <= LIGHT_MOST else s[:n] for s, n in zip(sets, offers[:, 0])]
                offsets = np.cumsum([0, *map(len, kept)])
                names = np.array([xxhash.xxh3_64_intdigest(s.tobytes()) for s in sets], np.uint64)
                yield pa.RecordBatch.from_arrays([
                    part.column(0), pa.array([len(s) for s in sets], pa.int64()), pa.array(names.view(np.int64)),
                    pa.array(offers[:, 0].copy()), pa.array(offers[:, 1].copy()), pa.array(map(sketch, sets), pa.binary()),
                    pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate(kept).view(np.int64))),
                ], names=["id", "n", "node", "offered", "spare", "sketch", "shingles"])

    return docs.select(id, text).mapInArrow(run, schema)


def _partners(size: int, most: int, percent: int) -> Iterator[tuple[int, int, int]]:
    """``(smaller, larger, common)`` for every size up to ``most`` that a different linked set can have."""
    for other in range(1, most + 1):
        pair = min(size, other), max(size, other)
        common = least_common(*pair, percent)
        if common <= pair[0] and not common == pair[1]:
            yield *pair, common


def light_limit(counts: dict[int, int], percent: int = PERCENT) -> int:
    """The largest size, up to ``LIGHT_MOST``, of sets that are better linked by their subsets, given
    how many sets have each size. A set costs its subsets, or else its listed shingles and
    reading it once more to compare it."""

    def cost(limit: int) -> int:
        light = sum(n * comb(size, common) for size, n in counts.items() if size <= limit for *_, common in _partners(size, limit, percent))
        # Sets near the limit are listed too, for their larger partners.
        return light + sum(n * (size + size * (100 - percent) // 100 + 1) for size, n in counts.items() if 100 * size > percent * limit)

    return min(range(LIGHT_MOST + 1), key=cost)


def light_links(sets: DataFrame, limit: int, percent: int) -> DataFrame:
    """``(a, b)``: links that connect all linked sets of at most ``limit`` shingles."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                rows = []
                for node, shingles in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                    for smaller, larger, common in _partners(len(shingles), limit, percent):
                        own = len(shingles) == smaller
                        seed = smaller * (LIGHT_MOST + 1) + larger
                        rows += [(xxhash.xxh3_64_intdigest(np.array(c).tobytes(), seed) - (1 << 63), node, own) for c in combinations(shingles, common)]
                yield pa.RecordBatch.from_pylist([dict(zip(("subset", "node", "own"), r)) for r in rows], schema=pa.schema(
                    [("subset", pa.int64()), ("node", pa.int64()), ("own", pa.bool_())]))

    listed = sets.where(F.col("n") <= limit).select("node", "shingles").mapInArrow(run, "subset bigint, node bigint, own boolean")
    # Every two sets of a list share enough if one of them has the smaller size.
    first = F.min(F.when(F.col("own"), F.col("node"))).over(Window.partitionBy("subset"))
    return listed.select("node", first.alias("first")).where("first != node").select(F.col("node").alias("a"), F.col("first").alias("b")).distinct()


def _connections(members: list[tuple[int, int, bytes]], percent: int) -> Iterator[tuple[int, int]]:
    """Pairs that connect whatever sets ``(node, size, sketch)`` of one list may be linked."""
    if len(members) > SKETCHED_SETS:
        yield from ((members[0][0], m[0]) for m in members[1:])
        return
    left, reached = members, []
    while left:
        here = reached.pop() if reached else left.pop()
        near = [m for m in left if _may_link(here[1:], m[1:], percent)]
        if near:
            yield from ((here[0], m[0]) for m in near)
            close = {m[0] for m in near}
            left = [m for m in left if m[0] not in close]
            reached += near


def _meetings(sets: DataFrame, percent: int) -> DataFrame:
    """``(a, b)``: pairs that connect all sets which meet in an inverted list and may be linked."""
    offered = sets.select(F.explode(F.slice("shingles", 1, F.col("offered"))).alias("shingle"), "node", "spare", (F.col("offered") == F.col("n")).alias("all"))
    counted = offered.withColumn("count", F.count("*").over(Window.partitionBy("shingle"))).where("count > 1")
    # Any order of shingles does as long as it is the same for all sets. The part that large sets
    # offer comes first, then the others, which only sets that offer all of theirs can leave out.
    common_part = F.col("shingle").between(0, _LISTED_BELOW - 1)
    last_first = Window.partitionBy("node").orderBy(common_part, F.desc("count"), F.desc("shingle"))
    listed = counted.withColumn("place", F.row_number().over(last_first)).where((F.col("place") > F.col("spare")) | F.col("all") & common_part)
    met = listed.select("shingle", "node").join(sets.select("node", "n", "sketch"), "node").select("shingle", "node", "n", "sketch")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for b in batches for row in zip(*(c.to_pylist() for c in b.columns)))
        found: set[tuple[int, int]] = set()

        def pairs() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], names=["a", "b"])

        for _, group in groupby(rows, lambda r: r[0]):
            members = [r[1:] for r in group]
            if len(members) > 1:
                found.update(_connections(members, percent))
            if len(found) > 1 << 16:
                yield pairs()
                found.clear()
        if found:
            yield pairs()

    return met.repartition("shingle").sortWithinPartitions("shingle").mapInArrow(run, "a bigint, b bigint").distinct()


def _compare(sets: list[np.ndarray], percent: int) -> Iterator[tuple[int, int]]:
    """Links, by position in ``sets``, that connect whatever all linked pairs connect. Counts for
    one set at a time, along the lists of its shingles, what others have in common with it."""
    size = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), size)
    _, shingle = np.unique(np.concatenate(sets), return_inverse=True)
    own = np.split(shingle, np.cumsum(size)[:-1])
    left = np.ones(len(sets), bool)

    def lists() -> tuple[np.ndarray, np.ndarray]:
        """Sets not reached yet by shingle, and where each shingle's list starts."""
        open_ = left[owner]
        order = np.argsort(shingle[open_], kind="stable")
        return owner[open_][order], np.concatenate([[0], np.cumsum(np.bincount(shingle[open_], minlength=shingle.max() + 1))])

    listed, start = lists()
    held = len(sets)
    for root in range(len(sets)):
        reached = [root] if left[root] else []
        left[root] = False
        while reached and left.any():
            if 2 * left.sum() < held:
                listed, start = lists()
                held = left.sum()
            here = reached.pop()
            begin, length = start[own[here]], start[own[here] + 1] - start[own[here]]
            at = np.repeat(begin - np.concatenate([[0], np.cumsum(length)[:-1]]), length) + np.arange(length.sum())
            common = np.bincount(listed[at], minlength=len(sets))
            near = np.flatnonzero(left & (common > 0) & ((100 + percent) * common >= percent * (size + size[here])))
            yield from ((here, int(there)) for there in near)
            left[near] = False
            reached.extend(near)


def _likely(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``docs`` without most rows whose ``id`` is no ``member`` of ``wanted``, so that their texts are not
    moved. The bits of a hash of each member are sent to all tasks, in ``MARKS`` rows at most."""
    place = lambda id: F.pmod(F.xxhash64(id), F.lit(32 * MARKS))
    bit = lambda id: F.pow(F.lit(2), place(id) % 32).cast("bigint")
    word = lambda id: F.floor(place(id) / 32)
    marks = wanted.groupBy(word("member").alias("word")).agg(F.bit_or(bit("member")).alias("bits"))
    return docs.join(F.broadcast(marks), word("id") == marks.word).where(F.col("bits").bitwiseAND(bit("id")) != 0).select(*docs.columns)


def heavy_links(docs: DataFrame, sets: DataFrame, names: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """``(a, b)``: links that connect all linked ``sets``. ``names`` has the ``id`` of a row of
    ``docs`` (``id``, ``text``) for every set."""
    clusters = connected_components(_meetings(sets, percent), "a", "b").withColumnRenamed("component", "cluster")
    members = checkpointed(clusters.join(names, "node"))
    parts = members.groupBy("cluster").agg(F.ceil(F.sum("n") / PART_SHINGLES).cast("int").alias("parts"))
    dealt = saved_table(
        members.join(parts, "cluster")
        .withColumn("mine", F.pmod(F.xxhash64("node"), F.col("parts")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select(F.col("id").alias("member"), "cluster", F.least("mine", "other").alias("lo"), F.greatest("mine", "other").alias("hi")),
        "clusters")
    texts = _likely(docs, dealt).join(dealt, F.col("id").eqNullSafe(F.col("member"))).select("cluster", "lo", "hi", "text")

    def links(group: list[bytes]) -> Iterator[tuple[int, int]]:
        sets = {s.tobytes(): s for s in (shingle_set(t, shingle_words) for t in group)}
        if len(sets) > 1:
            nodes = [xxhash.xxh3_64_intdigest(s) for s in sets]
            yield from ((nodes[i], nodes[j]) for i, j in _compare(list(sets.values()), percent))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for b in batches for row in zip(*(b.column(i).to_pylist() for i in range(3)), b.column(3).cast(pa.binary())))
        for _, group in groupby(rows, lambda r: r[:3]):
            found = np.array(list(links([r[3].as_py() for r in group])), np.uint64).reshape(-1, 2).view(np.int64)
            if len(found):
                yield pa.RecordBatch.from_arrays([pa.array(found[:, 0].copy()), pa.array(found[:, 1].copy())], names=["a", "b"])

    return texts.repartition("cluster", "lo", "hi").sortWithinPartitions("cluster", "lo", "hi").mapInArrow(run, "a bigint, b bigint")


def similar_sets(docs: DataFrame, id: str, text: str, shingle_words: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """``(id, n_shingles, component_id)`` of each row: the size of its shingle set and the smallest
    ``id`` that a chain of links reaches.

    Null, empty and blank texts have no shingles and are linked with nothing. Repeated rows
    stay. Rows with a null ``id`` are linked like others but never name a component unless they
    are alone in it (then null).
    """
    docs = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    rows = saved_table(shingle_sets(docs, "id", "text", shingle_words, percent), "shingle-sets")
    some = rows.where("n > 0")
    names = checkpointed(some.groupBy("node").agg(F.min("id").alias("id"), F.first("n").alias("n")))
    sizes = names.where(F.col("n") <= LIGHT_MOST).groupBy("n").count().collect()  # a row per size
    limit = light_limit({r[0]: r[1] for r in sizes}, percent)
    sets = some.drop("id").dropDuplicates(["node"])
    heavy = heavy_links(docs, sets.where(100 * F.col("n") > percent * limit), names, shingle_words, percent)
    links = heavy.union(light_links(sets, limit, percent))

    linked = connected_components(links, "a", "b").join(names, "node")
    least = linked.groupBy("component").agg(F.min("id").alias("least"))
    moved = linked.join(least, "component").select("node", "least")
    classes = names.select("node", F.col("id").alias("first")).join(moved, "node", "left").select(
        "node", F.coalesce("least", "first").alias("component_id"))
    found = some.select("id", "n", "node").join(classes, "node").select("id", "n", "component_id")
    alone = rows.where("n = 0").select("id", "n", F.col("id").alias("component_id"))
    return found.union(alone).select(F.col("id").alias(id), F.col("n").alias("n_shingles"), "component_id")
