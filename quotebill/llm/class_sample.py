"""A bounded training sample that keeps rare classes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_HASHES = 1 << 40


def draw_per_class(rows: DataFrame, id: str, kind: Column, most: int) -> DataFrame:
    """About ``most`` of ``rows``, drawn by ``id``: equally many of each class, and all rows of a
    class that has fewer. ``kind`` (text, never null) names a row's class."""
    counts = {r["kind"]: r["count"] for r in rows.groupBy(kind.alias("kind")).count().collect()}  # one row per class
    if sum(counts.values()) <= most:
        return rows
    left = most
    for i, n in enumerate(sorted(counts.values())):
        each = left / (len(counts) - i)
        if n > each:
            break
        left -= n
    bounds = [F.lit(x) for name, n in counts.items() for x in (name, int(min(1.0, each / n) * _HASHES))]
    return rows.where(F.pmod(F.xxhash64(F.col(id).cast("string")), F.lit(_HASHES)) < F.create_map(*bounds)[kind])
