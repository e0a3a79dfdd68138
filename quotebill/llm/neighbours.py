"""Give each row columns of the row that follows it in a global order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .staging import count_at_or_below

#: Rows of a stretch on average, and the most stretches (their bounds pass through the driver).
STRETCH_ROWS = 2000
MAX_STRETCHES = 10_000


def with_next(rows: DataFrame, order: str, columns: Sequence[str], prefix: str = "next_") -> DataFrame:
    """``rows`` with ``<prefix><column>`` for each of ``columns``: its value in the row with the next
    higher ``order`` (bigint); after the last comes the first. Null counts as the lowest; rows
    that are equal in ``order`` follow each other in the order of their hash.

    The order is cut into stretches at quantiles. The first row of each is also sent to the
    stretch before it, so windows of bounded length see every neighbour with one shuffle.
    """
    place = F.coalesce(F.col(order), F.lit(-(1 << 63)))
    count, least = rows.agg(F.count("*"), F.min(place)).first()
    stretches = min(MAX_STRETCHES, count // STRETCH_ROWS)
    shares = [i / stretches for i in range(1, stretches)]
    cuts = rows.agg(F.percentile_approx(place, shares, 20 * MAX_STRETCHES)).first()[0] if shares else []
    # The quantiles are values of rows, so each stretch starts with a row at its cut.
    cuts = [c for c in sorted(set(cuts)) if c != least]
    bounds = F.split(F.lit(",".join(map(str, cuts))), ",").cast("array<bigint>")
    stretch = count_at_or_below(bounds, F.lit(len(cuts)), place) if cuts else F.lit(0)
    mine = F.struct(F.col("_stretch").alias("at"), F.lit(0).alias("lent"))
    lent = F.when(place == F.lit(least), F.struct(F.lit(len(cuts)).alias("at"), F.lit(2).alias("lent")))
    if cuts:
        opens = place == F.get(bounds, F.col("_stretch") - 1)
        lent = lent.when(opens, F.struct((F.col("_stretch") - 1).alias("at"), F.lit(1).alias("lent")))
    dealt = (
        rows.withColumn("_stretch", stretch)
        .withColumn("_to", F.explode(F.array_compact(F.array(mine, lent))))
        .withColumn("_tie", F.xxhash64(*columns))
        .select(*rows.columns, "_to.at", "_to.lent", "_tie")
    )
    following = Window.partitionBy("at").orderBy("lent", place, "_tie")
    return dealt.select(*rows.columns, "lent", *[F.lead(c).over(following).alias(f"{prefix}{c}") for c in columns]).where(
        "lent = 0").drop("lent")
