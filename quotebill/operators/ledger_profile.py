"""Analytics over the whole ledger: defects, repeats, quote histories and charges."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions.dates import cycle_close_date, yyyymm, yyyymmdd
from .. import constants as C
from ..functions.keys import counter_pk, counter_sk, cycle_label, type_label
from ..functions.numbers import money
from ..operators.billing import is_policy
from ..schemas import LEDGER_COLUMNS


def row_copies(ledger: DataFrame) -> DataFrame:
    """Distinct ledger rows with ``_copies``, how often each landed (nulls equal nulls)."""
    return ledger.groupBy(*LEDGER_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))


def ledger_duplicate_rows(ledger: DataFrame) -> DataFrame:
    """Rows landed more than once: identical in all 23 columns."""
    return row_copies(ledger).where(F.col("_copies") > 1).select(
        "quoteID", "correlationId", "reportType", "ingestion_yyyymmdd", F.col("_copies").alias("copies")
    )


def ledger_quality_profile(ledger: DataFrame) -> DataFrame:
    """Per report type and ingestion month, rows with each kind of defect.

    Two aggregations: rows are first collapsed to distinct rows with a copy count (so
    repeats are exact, nulls equal to nulls), then every defect is a weighted count.
    """
    rows = row_copies(ledger)
    n = F.col("_copies")

    def weighted(cond: Column) -> Column:
        return F.sum(F.when(cond, n).otherwise(F.lit(0)))

    late = F.col("ingestion_yyyymmdd") > yyyymmdd(cycle_close_date(F.col("firstOrderDate")))
    out = rows.groupBy(
        F.upper(F.col("reportType")).alias("report_type"),
        F.floor(F.col("ingestion_yyyymmdd") / 100).cast("int").alias("ingestion_yyyymm"),
    ).agg(
        F.sum(n).alias("rows"),
        weighted(F.col("quoteID").isNull()).alias("null_quote"),
        weighted(F.col("producerCode").isNull() | (F.col("producerCode") == "")).alias("null_producer"),
        weighted(F.col("firstOrderDate").isNull()).alias("null_first_order"),
        weighted(F.col("currenttimestamp").isNull()).alias("null_timestamp"),
        weighted(F.col("totalOrderedDrivers").isNull()).alias("null_drivers"),
        weighted(F.col("costPerReport").isNull()).alias("null_cost"),
        weighted(F.col("reportType") != F.upper(F.col("reportType"))).alias("lower_case_type"),
        F.sum(n - 1).alias("repeated"),
        weighted(F.coalesce(late, F.lit(False))).alias("late"),
    )
    counts = [c for c in out.columns if c not in ("report_type", "ingestion_yyyymm")]
    return out.select("report_type", "ingestion_yyyymm", *[F.col(c).cast("bigint").alias(c) for c in counts])


def quote_lifecycle(ledger: DataFrame) -> DataFrame:
    """Per quote and type: distinct updates, first order, first and last update, binding.

    Equal rows become one first, so that what is left to count apart is the agency alone.
    """
    ts = F.col("currenttimestamp")
    out = (
        row_copies(ledger.where(F.col("quoteID").isNotNull()))
        .groupBy("quoteID", F.upper(F.col("reportType")).alias("report_type"))
        .agg(
            F.count(F.lit(1)).alias("updates"),
            F.min("firstOrderDate").alias("first_order_date"),
            F.min(ts).alias("first_seen"),
            F.max(ts).alias("last_seen"),
            F.min(F.when(is_policy(F.col("policyNumber")), ts)).alias("bound_at"),
            F.count_distinct("producerCode").alias("producers"),
        )
    )
    return out.select(
        "quoteID", "report_type", F.col("updates").cast("bigint"), "first_order_date", "first_seen",
        "last_seen", "bound_at",
        F.datediff(F.to_date(F.col("bound_at")), F.col("first_order_date")).cast("int").alias("days_to_bind"),
        F.col("producers").cast("bigint"),
    )


def quote_producer_moves(ledger: DataFrame) -> DataFrame:
    """Adjacent updates of a quote (per upper-case type) whose agency differs.

    The window is per quote, a handful of rows each.
    """
    rows = ledger.where(
        F.col("quoteID").isNotNull() & F.col("currenttimestamp").isNotNull()
        & F.col("producerCode").isNotNull() & (F.col("producerCode") != "")
    ).select("quoteID", F.upper(F.col("reportType")).alias("reportType"), "currenttimestamp",
             "correlationId", "producerCode")
    w = Window.partitionBy("quoteID", "reportType").orderBy(
        F.col("currenttimestamp").asc(), F.col("correlationId").asc_nulls_first(), F.col("producerCode").asc()
    )
    prev = F.lag("producerCode").over(w)
    return (
        rows.withColumn("from_producer", prev)
        .where(F.col("from_producer").isNotNull() & (F.col("from_producer") != F.col("producerCode")))
        .select("quoteID", "reportType", F.col("currenttimestamp").alias("moved_at"), "from_producer",
                F.col("producerCode").alias("to_producer"))
    )


_ACCRUAL_TIEBREAK = [c for c in LEDGER_COLUMNS if c not in ("currenttimestamp", "correlationId", "ingestion_yyyymmdd", "quoteID")]


def _accrual_order(with_quote: bool) -> list[Column]:
    order = [F.col("currenttimestamp").asc_nulls_first(), F.col("correlationId").asc_nulls_first(),
             F.col("ingestion_yyyymmdd").asc_nulls_first()]
    if with_quote:
        order.append(F.col("quoteID").asc_nulls_first())
    return order + [F.col(c).asc_nulls_first() for c in _ACCRUAL_TIEBREAK]


def running_sum_bucketed(df: DataFrame, keys: list[str], bucket: Column, order: list[Column],
                         value: str, out: str) -> DataFrame:
    """Running sum of ``value`` per ``keys`` in ``order``, safe for very large groups.

    ``bucket`` must be non-decreasing in ``order`` (e.g. the hour of the leading
    timestamp). Rows are summed within (keys, bucket) windows; each bucket then gets
    the total of the earlier buckets of its group from a small per-bucket table. No
    window ever holds more than one bucket of one group.
    """
    with_bucket = df.withColumn("_bucket", bucket)
    w_in = Window.partitionBy(*keys, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    inner = with_bucket.withColumn("_inner", F.sum(value).over(w_in))
    totals = with_bucket.groupBy(*keys, "_bucket").agg(F.sum(value).alias("_bt"))
    w_off = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, "_bucket", F.coalesce(F.sum("_bt").over(w_off), F.lit(0)).alias("_off"))
    return inner.join(offsets, [*keys, "_bucket"]).withColumn(out, F.col("_inner") + F.col("_off")).drop(
        "_bucket", "_inner", "_off"
    )


def charge_accrual(ledger: DataFrame) -> DataFrame:
    """Request, running per-quote and running per-agency-month charges along the history.

    Exact repeats count once. Both running sums are bucketed (per quote by day, per
    agency-month by hour), so a very large quote or agency is spread over many tasks
    instead of one window per group.
    """
    rows = (
        ledger.where(F.col("quoteID").isNotNull() & F.col("currenttimestamp").isNotNull())
        .dropDuplicates()
        .withColumn(
            "_charge",
            F.coalesce(F.col("orderedDriversForCurrReq"), F.lit(0)).cast("bigint")
            * F.coalesce(money(F.col("costPerReport")), F.lit(0).cast("decimal(18,4)")),
        )
        .withColumn("_agency", F.coalesce(F.col("producerCode"), F.lit("")))
        .withColumn("_month", yyyymm(F.col("currenttimestamp")))
    )
    rows = running_sum_bucketed(
        rows, ["quoteID"], F.date_trunc("day", F.col("currenttimestamp")),
        _accrual_order(False), "_charge", "_quote_total",
    )
    rows = running_sum_bucketed(
        rows, ["_agency", "_month"], F.date_trunc("hour", F.col("currenttimestamp")),
        _accrual_order(True), "_charge", "_agency_total",
    )
    return rows.select(
        "quoteID", "producerCode", "currenttimestamp", "correlationId", "ingestion_yyyymmdd",
        F.col("_charge").cast("double").alias("request_charge"),
        F.col("_quote_total").cast("double").alias("quote_total"),
        F.col("_agency_total").cast("double").alias("agency_month_total"),
    )


def composite_keys(ledger: DataFrame) -> DataFrame:
    """Store keys and partition labels for each ledger row that has the parts."""
    first = F.col("firstOrderDate")
    rtype = F.col("reportType")
    return ledger.where(first.isNotNull() & rtype.isNotNull() & F.col("producerCode").isNotNull()).select(
        "quoteID", "correlationId",
        counter_pk(rtype).alias("counter_pk"),
        counter_sk(F.month(first), F.year(first), F.col("producerCode")).alias("counter_sk"),
        F.concat(rtype, F.lit(C.FAILURE_PK_SUFFIX)).alias("failure_pk"),
        type_label(rtype).alias("type_label"),
        cycle_label(first).alias("cycle_label"),
    )


def approx_quotes_per_producer_month(ledger: DataFrame) -> DataFrame:
    """Distinct quotes per agency, type and order month.

    The estimate is an exact two-phase distinct count: quotes are first de-duplicated
    per group with map-side partial aggregation, then counted. At this grain (an agency
    and a month) a HyperLogLog sketch per group costs about 12 KB of aggregation buffer
    at a 1% error, which across millions of agency-months outweighs shuffling the
    distinct (group, quote) pairs, and sketches miscount small groups by hash collisions.
    """
    keyed = ledger.where(F.col("quoteID").isNotNull() & F.col("firstOrderDate").isNotNull()).select(
        F.coalesce(F.col("producerCode"), F.lit("")).alias("producerCode"),
        F.upper(F.col("reportType")).alias("report_type"),
        yyyymm(F.col("firstOrderDate")).alias("order_yyyymm"),
        "quoteID",
    )
    return (
        keyed.distinct()
        .groupBy("producerCode", "report_type", "order_yyyymm")
        .agg(F.count(F.lit(1)).cast("bigint").alias("quotes_est"))
    )


def approx_driver_quantiles(ledger: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles and 95th percentile of per-quote drivers and charges.

    Per quote: most drivers ordered and the latest row's price; then per type and order
    month, ``percentile_approx`` (mergeable sketches, rank error 1/accuracy).
    """
    ts = F.col("currenttimestamp")
    per_quote = (
        ledger.where(F.col("quoteID").isNotNull())
        .groupBy("quoteID", F.upper(F.col("reportType")).alias("report_type"))
        .agg(
            F.max("totalOrderedDrivers").alias("drivers"),
            F.max(F.struct(ts.isNull(), ts, F.col("correlationId"), F.col("costPerReport"))).alias("_l"),
            F.min("firstOrderDate").alias("_first"),
        )
        .where(F.col("drivers").isNotNull() & F.col("_first").isNotNull())
        .select("report_type", yyyymm(F.col("_first")).alias("order_yyyymm"), "drivers",
                (money(F.col("_l.costPerReport")) * F.col("drivers")).cast("double").alias("charge"))
    )
    d = F.percentile_approx("drivers", [0.25, 0.5, 0.75, 0.95], accuracy)
    c = F.percentile_approx("charge", [0.5, 0.95], accuracy)
    return per_quote.groupBy("report_type", "order_yyyymm").agg(
        F.count(F.lit(1)).alias("quotes"), d.alias("_d"), c.alias("_c")
    ).select(
        "report_type", "order_yyyymm", F.col("quotes").cast("bigint"),
        *[F.col("_d")[i].cast("int").alias(f"drivers_p{p}") for i, p in enumerate((25, 50, 75, 95))],
        F.col("_c")[0].alias("charge_p50"), F.col("_c")[1].alias("charge_p95"),
    )


def approx_heavy_producers(ledger: DataFrame, share: float = 0.01) -> DataFrame:
    """Agencies holding more than ``share`` of an ingestion month's rows.

    Counted exactly per (month, agency) with map-side partial counts, which meets the
    heavy-hitter bounds with no error; the month totals come from the small per-agency
    table.
    """
    per = ledger.groupBy(
        F.floor(F.col("ingestion_yyyymmdd") / 100).cast("int").alias("ingestion_yyyymm"),
        F.coalesce(F.col("producerCode"), F.lit("")).alias("producerCode"),
    ).agg(F.count(F.lit(1)).alias("rows_est"))
    month_total = F.sum("rows_est").over(Window.partitionBy("ingestion_yyyymm"))
    return (
        per.withColumn("_total", month_total)
        .where(F.col("rows_est") > F.col("_total") * F.lit(share))
        .select("ingestion_yyyymm", "producerCode", F.col("rows_est").cast("bigint"))
    )
