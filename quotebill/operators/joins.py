"""Join helpers: broadcast only behind a size check, and an as-of lookup that stays
spread out when one key is very hot."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# Most rows a side may have to be broadcast by these helpers.
BROADCAST_MAX_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Broadcast ``df`` when it has at most ``max_rows`` rows, else leave the join to
    the planner (sort-merge or adaptive). Meant for reference tables such as the rate
    card; counting them is a cheap action."""
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def last_at_or_before(
    probes: DataFrame,
    facts: DataFrame,
    probe_id: str,
    keys: Sequence[str],
    probe_time: str,
    fact_time: str,
    fact_tiebreak: Sequence[str],
    fact_value: str,
    bucket,
    out: str,
) -> DataFrame:
    """As-of join: for each probe row (unique ``probe_id``), the latest fact of the same
    ``keys`` whose time is at or before the probe's time.

    Facts are ranked by (time, ``fact_tiebreak``); a fact at the same time as the probe
    counts. ``bucket`` maps a time column to a coarser, non-decreasing bucket (e.g. its
    day). The scan runs inside (keys, bucket) windows; each bucket takes the latest fact
    of earlier buckets from a per-bucket table, so one very busy key is split across
    buckets instead of landing in a single window.
    """
    ties = [f"_t{i}" for i in range(len(fact_tiebreak))]
    f = facts.select(
        *keys, F.col(fact_time).alias("_time"), F.lit(0).alias("_is_probe"),
        *[F.col(c).alias(t) for c, t in zip(fact_tiebreak, ties)],
        F.col(fact_value).alias("_fact"), F.lit(None).cast(probes.schema[probe_id].dataType).alias("_probe"),
    )
    p = probes.select(
        *keys, F.col(probe_time).alias("_time"), F.lit(1).alias("_is_probe"),
        *[F.lit(None).cast(f.schema[t].dataType).alias(t) for t in ties],
        F.lit(None).cast(f.schema["_fact"].dataType).alias("_fact"), F.col(probe_id).alias("_probe"),
    )
    events = f.unionByName(p).withColumn("_bucket", bucket(F.col("_time")))
    w_in = Window.partitionBy(*keys, "_bucket").orderBy("_time", "_is_probe", *ties).rowsBetween(
        Window.unboundedPreceding, 0)
    scanned = events.withColumn("_in", F.last("_fact", ignorenulls=True).over(w_in)).where(F.col("_is_probe") == 1)
    # Every bucket that holds a fact or a probe, with its latest fact (null if none).
    per_bucket = events.groupBy(*keys, "_bucket").agg(
        F.max(F.when(F.col("_is_probe") == 0, F.struct("_time", *ties, "_fact"))).alias("_b")
    )
    w_prev = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.select(*keys, "_bucket", F.last(F.col("_b._fact"), ignorenulls=True).over(w_prev).alias("_carry"))
    answered = scanned.join(carry, [*keys, "_bucket"], "left").select(
        F.col("_probe").alias(probe_id), F.coalesce(F.col("_in"), F.col("_carry")).alias(out)
    )
    return probes.join(answered, probe_id, "left")
