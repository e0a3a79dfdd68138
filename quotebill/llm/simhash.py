"""Near-duplicate documents by SimHash fingerprints a few bits apart.

Two 64-bit fingerprints that differ in at most ``d`` bits agree on at least ``b - d`` of
``b`` blocks (pigeonhole). Each fingerprint is therefore filed under every choice of
``b - d`` blocks, pairs are sought only among fingerprints filed under the same key, and
their full distance is then checked, so no close pair is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, groupby, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .components import connected_components
from .staging import checkpointed, free_name, release_worker_memory

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
#: Blocks of a fingerprint; seven blocks at four bits give 35 keys of about 27 bits.
BLOCKS = 7
#: Fingerprints of one key that are compared in one go; larger groups are split.
GROUP_ROWS = 2048
_HASH_SEED = 42
_CHUNK = 1 << 16


def simhash(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The fingerprint of a UTF-8 text as a signed 64-bit number: a bit is set if more than
    half of the text's shingles have it set in their hash. Only A-Z are lower-cased and only
    ASCII blanks part words. A text without words has fingerprint 0."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    count = max(1, len(words) - shingle_words + 1)
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))) if count > 1 else [b" ".join(words)]
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED))
    ones = np.zeros(64, np.int64)
    for at in range(0, count, _CHUNK):
        part = np.fromiter(hashes, np.uint64, min(_CHUNK, count - at))
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, text: str, shingle_words: int = SHINGLE_WORDS, name: str = "fingerprint") -> DataFrame:
    """``docs`` with column ``text`` replaced by the bigint fingerprint ``name``."""
    keys = [c for c in docs.columns if c != text]
    schema = T.StructType([*(docs.schema[k] for k in keys), T.StructField(name, T.LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_worker_memory()
        for batch in batches:
            texts = batch.column(len(keys)).cast(pa.binary())
            found = pa.array([simhash(t.as_py(), shingle_words) for t in texts], pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(keys)], found], names=[*keys, name])

    return docs.select(*keys, text).mapInArrow(run, schema)


def _masks(blocks: int, equal: int) -> list[int]:
    """For each choice of ``equal`` blocks, the bits of those blocks as a signed number."""
    edges = [round(64 * i / blocks) for i in range(blocks + 1)]
    bits = [(1 << edges[i + 1]) - (1 << edges[i]) for i in range(blocks)]
    masks = [sum(chosen) for chosen in combinations(bits, equal)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _spanning_links(group: np.ndarray, max_distance: int) -> Iterator[tuple[int, int]]:
    """Links that connect all fingerprints of ``group`` which close pairs connect: at most
    one per fingerprint."""
    rest, frontier = group, []
    while len(rest) or frontier:
        if not frontier:
            frontier, rest = [rest[0]], rest[1:]
        here = frontier.pop()
        near = np.bitwise_count(rest ^ here) <= max_distance
        for there in rest[near]:
            yield int(here), int(there)
            frontier.append(there)
        rest = rest[~near]


def close_links(prints: DataFrame, name: str, max_distance: int = MAX_DISTANCE, blocks: int = BLOCKS) -> DataFrame:
    """``(a, b)``: pairs of different fingerprints at most ``max_distance`` bits apart that
    connect whatever all such pairs connect.

    ``prints`` holds each fingerprint once. The members of a key met by more than
    ``GROUP_ROWS`` fingerprints are dealt into parts, and every two parts are compared in a
    task of their own, so no group is ever held whole.
    """
    if max_distance >= blocks:
        raise ValueError("blocks must exceed max_distance, or close pairs need not share one")
    own = F.col(name)
    keys = F.array(*[F.xxhash64(F.lit(i), own.bitwiseAND(F.lit(m))) for i, m in enumerate(_masks(blocks, blocks - max_distance))])
    filed = prints.select(own.alias("f"), F.explode(keys).alias("key"))
    shared = filed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    parts = F.ceil(F.col("n") / GROUP_ROWS).cast("int")
    dealt = (
        filed.join(shared, "key")
        .withColumn("parts", parts)
        .withColumn("mine", F.pmod(F.xxhash64("f"), F.col("parts")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select("key", F.least("mine", "other").alias("lo"), F.greatest("mine", "other").alias("hi"), "f")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for b in batches for row in zip(*(b.column(i).to_pylist() for i in range(4))))
        found: list[tuple[int, int]] = []
        for _, group in groupby(rows, lambda r: r[:3]):
            members = [r[3] for r in group]
            if len(members) == 2:
                if ((members[0] ^ members[1]) & (1 << 64) - 1).bit_count() <= max_distance:
                    found.append((members[0], members[1]))
            elif len(members) > 2:
                found.extend(_spanning_links(np.array(members, np.int64).view(np.uint64), max_distance))
            if len(found) >= _CHUNK:
                yield _links(found)
                found = []
        yield _links(found)

    return (
        dealt.repartition("key", "lo", "hi").sortWithinPartitions("key", "lo", "hi")
        .mapInArrow(run, "a bigint, b bigint").distinct()
    )


def _links(found: list[tuple[int, int]]) -> pa.RecordBatch:
    pairs = np.array([(a & (1 << 64) - 1, b & (1 << 64) - 1) for a, b in found], np.uint64).reshape(-1, 2).view(np.int64)
    return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0].copy()), pa.array(pairs[:, 1].copy())], names=["a", "b"])


def near_duplicate_groups(
    docs: DataFrame, id: str, text: str, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """``(id, fingerprint, component_id)`` of each row: its bigint fingerprint and the
    smallest ``id`` that a chain of close fingerprints reaches.

    Null and empty texts have fingerprint 0 and are linked like any others. Rows with a null
    ``id`` belong to groups but never name one unless they are alone (then null).
    """
    prints = checkpointed(fingerprints(docs.select(F.col(id).alias("id"), F.col(text).alias("text")), "text", shingle_words))
    groups = _component_of_fingerprint(prints, F.min("id"), max_distance)
    return prints.join(groups, "fingerprint").select(F.col("id").alias(id), "fingerprint", F.col("first").alias("component_id"))


def _component_of_fingerprint(prints: DataFrame, first, max_distance: int) -> DataFrame:
    """``(fingerprint, first)``: for each fingerprint the aggregate ``first`` (a minimum)
    over all rows of its component."""
    per_print = checkpointed(prints.groupBy("fingerprint").agg(first.alias("first")))
    linked = connected_components(close_links(per_print, "fingerprint", max_distance), "a", "b")
    members = linked.join(per_print, linked.node == per_print.fingerprint).select("fingerprint", "component", "first")
    least = members.groupBy("component").agg(F.min("first").alias("least"))
    moved = members.join(least, "component").select(F.col("fingerprint").alias("linked"), "least")
    return per_print.join(moved, F.col("fingerprint") == F.col("linked"), "left").select(
        "fingerprint", F.coalesce("least", "first").alias("first"))


def drop_near_duplicates(
    docs: DataFrame, id: str = "doc_id", text: str = "text", shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: the one with the smallest ``id``
    (nulls last); of rows repeated under that id, one. All columns stay."""
    key = free_name(docs, "text_key")
    keyed = docs.select(F.col(id).alias("id"), F.xxhash64(text).alias("h"), F.col(text).alias("text"))
    prints = checkpointed(fingerprints(keyed, "text", shingle_words))
    first = F.min(F.struct(F.col("id").isNull().alias("last"), "id", "h"))
    kept = _component_of_fingerprint(prints, first, max_distance).select("first.id", "first.h").distinct()
    return (
        docs.withColumn(key, F.xxhash64(text))
        .join(kept, F.col(id).eqNullSafe(kept["id"]) & (F.col(key) == kept["h"]), "left_semi")
        .dropDuplicates([id, key])
        .drop(key)
    )
