"""Shared-folder checkpoints and column names for the corpus operators."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.workdir import shared_root


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and saved to the cluster's shared checkpoint folder, so that
    losing an executor never recomputes (or changes) what later steps build on."""
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def saved_table(df: DataFrame, label: str, compression: str | None = None) -> DataFrame:
    """``df`` written as Parquet to the shared folder and read back. Unlike a checkpoint
    the result has a measured size, from which the planner decides whether a join may
    broadcast it."""
    path = os.path.join(shared_root(df.sparkSession), f"{label}-{uuid.uuid4().hex}")
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


#: Bytes of long texts that a Python worker gets at a time.
PYTHON_BATCH = "4m"


@contextmanager
def arrow_batches(spark: SparkSession, size: str) -> Iterator[None]:
    """Jobs run within this hand rows to Python in batches of about ``size`` bytes. Spark holds a batch several
    times over outside its heap and Python once more, so wide rows need smaller ones than is usual."""
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(key, None)
    spark.conf.set(key, size)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


_WORKER_MEMORY: dict[tuple, object] = {}


def kept_in_worker(make: Callable, *args):
    """``make(*args)``, shared by all tasks of a Python worker until it is asked for something else.
    Workers outlive a stage; what one operator learned is not to take memory from the next."""
    if (make, *args) not in _WORKER_MEMORY:
        release_worker_memory()
        _WORKER_MEMORY[(make, *args)] = make(*args)
    return _WORKER_MEMORY[(make, *args)]


def release_worker_memory() -> None:
    """Drop what ``kept_in_worker`` holds in this Python worker."""
    _WORKER_MEMORY.clear()


def free_name(df: DataFrame, base: str) -> str:
    """``base``, lengthened until no column of ``df`` has that name in any spelling."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base = f"_{base}"
    return base


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` worked out once per row, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def count_at_or_below(cuts: Column, length: Column, value: Column) -> Column:
    """How many of the ``length`` ascending ``cuts`` (an array) are at or below ``value``, by
    binary search."""
    steps = F.sequence(F.lit(0), F.ceil(F.log2(length + 1)).cast("int"))

    def halve(span: Column, _: Column) -> Column:
        middle = F.shiftright(span.low + span.high, 1)
        below = F.get(cuts, middle) <= value
        return F.when(span.low >= span.high, span).when(
            below, F.struct((middle + 1).alias("low"), span.high.alias("high"))
        ).otherwise(F.struct(span.low.alias("low"), middle.alias("high")))

    whole = F.struct(F.lit(0).alias("low"), length.cast("int").alias("high"))
    return F.aggregate(steps, whole, halve, lambda span: span.low)
