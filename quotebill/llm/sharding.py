"""Cut a table into shards of near-equal size by sampled splitters.

Rows are put in a fixed order in which the rows of one group lie together. A sample in
which heavy rows count more gives splitters near the quantiles of size; they deal the rows
into many small ranges that tasks handle alone. Exact range sizes then place every row on
one running total, which is cut into shards of equal size. Groups too large for that to keep
them whole get a shard beforehand, and the running total fills up what they leave.
"""

from __future__ import annotations

import json
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .staging import checkpointed, count_at_or_below

#: Rows that a range holds on average, and sampled rows drawn for each range.
RANGE_ROWS = 500_000
SAMPLES_PER_RANGE = 32
#: Groups of more than this share of a shard get their shard beforehand.
LARGE_GROUP_SHARE = 0.05
_KEY = "struct<g:bigint,t:bigint,r:bigint>"


def _splitters(rows: DataFrame, ranges: int, total: int) -> list[tuple[int, int, int]]:
    """At most ``ranges - 1`` keys that part ``rows`` into ranges of similar size. A sample is
    drawn with chances in proportion to size; its expected length is
    ``SAMPLES_PER_RANGE * ranges``, so what reaches the driver is bounded."""
    draws = F.col("_size") * (ranges * SAMPLES_PER_RANGE / total)
    chance = F.pmod(F.xxhash64("_key.r", "_key.g"), F.lit(1 << 40)) / float(1 << 40)
    sample = rows.select("_key", F.floor(draws + chance).alias("n")).where("n > 0").collect()
    sample = sorted((tuple(r[0]), r[1]) for r in sample)
    drawn, seen, cuts = sum(n for _, n in sample), 0, []
    for key, n in sample:
        if (seen + n) * ranges // drawn > seen * ranges // drawn:
            # A cut goes before the whole group unless the group has been cut there already.
            first = (key[0], -(1 << 63), -(1 << 63))
            cuts.append(first if not cuts or cuts[-1][0] != key[0] else key)
        seen += n
    return sorted(set(cuts))


def _range_of(key: str, cuts: list[tuple[int, int, int]]) -> Column:
    """The range that ``key`` falls in: how many cuts are at or below it."""
    if not cuts:
        return F.lit(0)
    keys = F.from_json(F.lit(json.dumps([dict(zip("gtr", c)) for c in cuts])), f"array<{_KEY}>")
    return count_at_or_below(keys, F.lit(len(cuts)), F.col(key))


def assign_shards(rows: DataFrame, shards: int, size: Column, group: Column, tie: Column) -> DataFrame:
    """``rows`` with ``shard`` (0 to ``shards - 1``) and ``slot`` (0 and on in each shard).

    ``size`` (a number, null counts 0) is what shards share out equally: they differ by about
    the largest row, or by ``LARGE_GROUP_SHARE`` of a shard if that is more, unless groups of near
    a shard's size leave no other way. Rows with equal ``group`` stay in one shard, but for groups that are larger
    than a shard; ``tie`` orders them. Repeated rows are placed one by one. All columns stay; ``shard`` and
    ``slot`` are replaced if they exist. If every size is 0, all rows count alike.
    """
    kept = [c for c in rows.columns if c.lower() not in ("shard", "slot")]
    key = F.struct(F.xxhash64(group).alias("g"), F.xxhash64(tie).alias("t"), F.monotonically_increasing_id().alias("r"))
    keyed = checkpointed(rows.select(*kept, F.coalesce(size.cast("bigint"), F.lit(0)).alias("_size"), key.alias("_key")))
    count, total, largest = keyed.agg(F.count("*"), F.sum("_size"), F.max("_size")).first()
    if not total:
        keyed, total, largest = keyed.withColumn("_size", F.lit(1).cast("bigint")), max(1, count), 1
    homes, room = _large_groups(keyed, shards, total)
    spark = rows.sparkSession
    # At most 1 / LARGE_GROUP_SHARE groups a shard.
    keyed = keyed.join(F.broadcast(spark.createDataFrame(homes, "_home_of bigint, _home int")), F.col("_key.g") == F.col("_home_of"), "left").drop("_home_of")
    loose = F.when(F.col("_home").isNull(), F.col("_size")).otherwise(0)
    ranges = max(4 * shards, math.ceil(count / RANGE_ROWS))
    cuts = _splitters(keyed, ranges, total)

    def sizes(cuts: list[tuple[int, int, int]]) -> dict[int, tuple[int, int, int]]:
        per_range = keyed.groupBy(_range_of("_key", cuts).alias("range")).agg(F.sum("_size"), F.count("*"), F.sum(loose))
        return {r[0]: tuple(r[1:]) for r in per_range.collect()}

    # Ranges that chance made far too large are subdivided by splitters of their own.
    found = sizes(cuts)
    while over := [k for k, (_, n, _) in found.items() if n > 4 * max(RANGE_ROWS, count / ranges)]:
        more = list(cuts)
        for k in over:
            part = keyed.where(_range_of("_key", cuts) == k)
            more += _splitters(part, 8, max(1, found[k][0]))
        if len(set(more)) == len(cuts):
            break
        cuts = sorted(set(more))
        found = sizes(cuts)

    starts, at = {}, 0
    for k in sorted(found):
        starts[k] = at
        at += found[k][2]
    begins = spark.createDataFrame(sorted(starts.items()), "_range int, _start bigint")
    ordered = Window.partitionBy("_range").orderBy("_key")
    before = ordered.rowsBetween(Window.unboundedPreceding, -1)
    in_group = Window.partitionBy("_range", "_key.g")
    whole = F.col("_group_size") <= F.lit(max(largest, LARGE_GROUP_SHARE * total / shards))
    middle = F.when(whole, F.col("_group_at") + F.col("_group_size") / 2).otherwise(F.col("_at") + F.col("_size") / 2)
    # Each shard takes as much of the running total as it has room.
    ends, filled = [], 0.0
    for free in room[:-1]:
        filled += free * at / max(sum(room), 1e-9)
        ends.append(filled)
    free_shard = count_at_or_below(F.array(*map(F.lit, ends)), F.lit(len(ends)), middle) if ends else F.lit(0)
    placed = checkpointed(
        keyed.withColumn("_range", _range_of("_key", cuts).cast("int"))
        .join(F.broadcast(begins), "_range")  # one row per range
        .withColumn("_at", F.col("_start") + F.coalesce(F.sum(loose).over(before), F.lit(0)))
        .withColumn("_group_at", F.min("_at").over(in_group))
        .withColumn("_group_size", F.sum("_size").over(in_group))
        .withColumn("shard", F.coalesce("_home", free_shard).cast("int"))
        .withColumn("_nth", F.row_number().over(Window.partitionBy("_range", "shard").orderBy("_key")))
        .select(*kept, "_range", "_nth", "shard")
    )
    spans = placed.groupBy("shard", "_range").agg(F.count("*").alias("_n"))
    earlier = Window.partitionBy("shard").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.select("shard", "_range", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    # A row for each range and shard that share rows.
    return placed.join(F.broadcast(spans), ["shard", "_range"]).select(
        *kept, "shard", (F.col("_before") + F.col("_nth") - 1).cast("bigint").alias("slot"))


def _large_groups(keyed: DataFrame, shards: int, total: int) -> tuple[list[tuple[int, int]], list[float]]:
    """``(group key, shard)`` of the groups that fit in a shard but take more than ``LARGE_GROUP_SHARE``
    of it, and the room that they leave in each shard. The largest go first, each to the shard with
    most room."""
    target = total / shards
    groups = keyed.groupBy(F.col("_key.g").alias("g")).agg(F.sum("_size").alias("size"))
    large = groups.where(F.col("size").between(LARGE_GROUP_SHARE * target, target)).collect()
    room = [target] * shards
    homes = []
    for g, size in sorted(large, key=lambda r: (-r[1], r[0])):
        home = max(range(shards), key=room.__getitem__)
        homes.append((g, home))
        room[home] -= size
    return homes, [max(0.0, r) for r in room]
