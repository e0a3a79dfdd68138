"""Consecutive row positions in a global order without funnelling rows into one task.

A window with an ``orderBy`` but no ``partitionBy`` moves every row into a single
partition. Instead the rows are range-partitioned and sorted within partitions; each
row's rank inside its partition comes from ``monotonically_increasing_id`` (which
encodes the partition index in its upper bits) and a per-partition offset is added
from the partition sizes, a table with one row per partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

_LOW_BITS = (1 << 33) - 1


def number_rows(df: DataFrame, order: Sequence[Column], partitions: int, name: str = "position") -> DataFrame:
    """Add ``name`` = 1, 2, ... following ``order`` (ascending, which must be a total order).

    The sorted, numbered-within-partition rows are checkpointed to the shared checkpoint
    folder so that counting and numbering see the same partitioning.
    """
    sorted_rows = (
        df.repartitionByRange(partitions, *order)
        .sortWithinPartitions(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_rank", F.monotonically_increasing_id().bitwiseAND(F.lit(_LOW_BITS)))
        .checkpoint(eager=True)
    )
    sizes = sorted_rows.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a single-partition window here is bounded by the
    # partition count, not by the data.
    offsets = sizes.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    )
    return (
        sorted_rows.join(F.broadcast(offsets), "_pid")
        .withColumn(name, (F.coalesce(F.col("_off"), F.lit(0)) + F.col("_rank") + 1).cast("bigint"))
        .drop("_pid", "_rank", "_off")
    )


def number_rows_within(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], partitions: int, name: str = "position"
) -> DataFrame:
    """Add ``name`` = 1, 2, ... within each group of ``keys`` following ``order``.

    Like ``number_rows``, but per group: a window partitioned by the group would put a
    very large group in one task, so rows are range-partitioned on (keys, order) and a
    large group simply spans several partitions. Offsets come from a table with one row
    per (partition, group) present in it.
    """
    key_cols = [F.col(k) for k in keys]
    sorted_rows = (
        df.repartitionByRange(partitions, *key_cols, *order)
        .sortWithinPartitions(*key_cols, *order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_rank", F.monotonically_increasing_id().bitwiseAND(F.lit(_LOW_BITS)))
        .checkpoint(eager=True)
    )
    spans = sorted_rows.groupBy(*keys, "_pid").agg(F.min("_rank").alias("_first"), F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(*keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = spans.select(*keys, "_pid", "_first", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_off"))
    # Null keys are a group of their own.
    same = [F.col(k).eqNullSafe(F.col(f"_of_{k}")) for k in [*keys, "_pid"]]
    return (
        sorted_rows.join(offsets.withColumnsRenamed({k: f"_of_{k}" for k in [*keys, "_pid"]}), same)
        .withColumn(name, (F.col("_off") + F.col("_rank") - F.col("_first") + 1).cast("bigint"))
        .drop("_pid", "_rank", "_first", "_off", *[f"_of_{k}" for k in [*keys, "_pid"]])
    )
