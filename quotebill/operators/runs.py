"""Billing runs: one report type and one order month, billed at the cycle close.

The order month is the month of ``start_date``; the cycle closes two months later
(January -> March 31, December -> end of February). The ingestion window
``[start_date, end_date]`` decides which ledger rows count; by default it ends on the
close date, so updates that land after the close are not billed.
"""

from __future__ import annotations

import calendar
import datetime as dt
import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import constants as C
from ..functions.dates import cycle_close_date, parse_yyyymmdd, yyyymm


def _parse_day(text: str, what: str) -> dt.date:
    if text is None or not re.fullmatch(r"[0-9]{8}", str(text)):
        raise ValueError(f"{what} must be yyyyMMdd, got {text!r}")
    try:
        return dt.datetime.strptime(str(text), "%Y%m%d").date()
    except ValueError as err:
        raise ValueError(f"{what} is not a calendar date: {text!r}") from err


def _add_months(day: dt.date, months: int) -> dt.date:
    idx = day.year * 12 + day.month - 1 + months
    return dt.date(idx // 12, idx % 12 + 1, 1)


@dataclass(frozen=True)
class Run:
    """A validated billing run."""

    report_type: str
    start_date: str
    end_date: str
    threshold: float = C.DEFAULT_THRESHOLD

    @property
    def start(self) -> dt.date:
        return _parse_day(self.start_date, "start_date")

    @property
    def order_first(self) -> dt.date:
        return self.start.replace(day=1)

    @property
    def order_last(self) -> dt.date:
        d = self.order_first
        return d.replace(day=calendar.monthrange(d.year, d.month)[1])

    @property
    def close_date(self) -> dt.date:
        first = _add_months(self.order_first, 2)
        return first.replace(day=calendar.monthrange(first.year, first.month)[1])

    @property
    def order_yyyymm(self) -> int:
        return self.order_first.year * 100 + self.order_first.month

    @property
    def close_yyyymm(self) -> int:
        return self.close_date.year * 100 + self.close_date.month

    @property
    def ingestion_from(self) -> int:
        return int(self.start_date)

    @property
    def ingestion_to(self) -> int:
        return int(self.end_date)


def make_run(report_type: str, start_date: str, end_date: str | None = None,
             threshold: float = C.DEFAULT_THRESHOLD) -> Run:
    """Validate run parameters; an invalid type or date raises ``ValueError``."""
    norm = (report_type or "").strip().upper()
    if norm not in C.REPORT_TYPES:
        raise ValueError(f"report type must be one of {C.REPORT_TYPES}, got {report_type!r}")
    _parse_day(start_date, "start_date")
    probe = Run(norm, str(start_date), str(start_date), threshold)
    if end_date is None:
        end_date = probe.close_date.strftime("%Y%m%d")
    _parse_day(end_date, "end_date")
    if int(end_date) < int(start_date):
        raise ValueError("end_date precedes start_date")
    return Run(norm, str(start_date), str(end_date), threshold)


def billing_cycle(runs: DataFrame) -> DataFrame:
    """Resolve requested runs into order month, close month and ingestion bounds.

    A run is valid when its type (trimmed, any case) is MVR or CLUE and both bounds are
    real 8-digit dates; the derived columns of an invalid run are null.
    """
    start = parse_yyyymmdd(F.col("start_date"))
    end = parse_yyyymmdd(F.col("end_date"))
    norm = F.upper(F.trim(F.col("report_type")))
    norm = F.when(norm.isin(*C.REPORT_TYPES), norm)
    valid = start.isNotNull() & end.isNotNull() & norm.isNotNull()
    close = cycle_close_date(start)

    def only_valid(c: Column) -> Column:
        return F.when(valid, c)

    return runs.select(
        "run_id",
        norm.alias("report_type_norm"),
        valid.alias("valid"),
        only_valid(F.year(start)).alias("order_year"),
        only_valid(F.month(start)).alias("order_month"),
        only_valid(close).alias("close_date"),
        only_valid(F.year(close)).alias("close_year"),
        only_valid(F.month(close)).alias("close_month"),
        only_valid(F.col("start_date").cast("int")).alias("ingestion_from"),
        only_valid(F.col("end_date").cast("int")).alias("ingestion_to"),
    )


def month_bounds(runs: DataFrame) -> DataFrame:
    """First and last day of each run's order month; runs with a bad start are left out."""
    start = parse_yyyymmdd(F.col("start_date"))
    return runs.where(start.isNotNull()).select(
        "run_id", F.trunc(start, "MM").alias("month_first"), F.last_day(start).alias("month_last")
    )


def valid_runs(runs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split requested runs into distinct valid runs and quarantined ones with a reason.

    Valid runs carry ``report_type``, ``start_date``, ``end_date``, ``order_yyyymm``,
    ``cycle_close_yyyymm`` and the integer ingestion bounds. Runs equal in
    (type, start, end) are one run.
    """
    start = parse_yyyymmdd(F.col("start_date"))
    end = parse_yyyymmdd(F.col("end_date"))
    norm = F.upper(F.trim(F.col("report_type")))
    reason = (
        F.when(~norm.isin(*C.REPORT_TYPES) | norm.isNull(), F.lit("bad_report_type"))
        .when(start.isNull(), F.lit("bad_start_date"))
        .when(end.isNull(), F.lit("bad_end_date"))
    )
    tagged = runs.withColumn("reason", reason)
    rejected = tagged.where(F.col("reason").isNotNull()).select(
        "run_id", "report_type", "start_date", "end_date", "reason"
    )
    good = (
        tagged.where(F.col("reason").isNull())
        .select(
            norm.alias("report_type"),
            F.col("start_date"),
            F.col("end_date"),
            yyyymm(start).alias("order_yyyymm"),
            yyyymm(cycle_close_date(start)).alias("cycle_close_yyyymm"),
            F.col("start_date").cast("int").alias("ingestion_from"),
            F.col("end_date").cast("int").alias("ingestion_to"),
        )
        .dropDuplicates(["report_type", "start_date", "end_date"])
    )
    return good, rejected
