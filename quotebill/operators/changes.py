"""The item change feed: decode tagged images, keep publishable changes, enrich them
into charge events keyed by agency, and set aside dead letters with audit rows.

A change record is published, dead-lettered or ignored, never two of these. Records
redelivered by the feed (same ``record_id``) count once, at their first arrival.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import constants as C
from ..functions import tagged as TG
from ..functions.dates import combine_date_time, cycle_close_date, parse_mdy, yyyymmdd
from ..functions.keys import audit_timestamp, counter_pk, counter_sk
from ..functions.numbers import bind_ratio, lenient_int
from ..schemas import LEDGER_SCHEMA
from .billing import is_policy

_IMG, _PAYLOAD, _QUOTE = "_img", "_payload", "_quote"


def with_image(changes: DataFrame) -> DataFrame:
    """Read ``new_image`` and the two objects inside it, the payload and its quote, once each.

    Each is produced by a generator (``inline`` of a one-element array): the optimizer
    inlines a plain projection into every filter and expression that reads
    it, which would parse each image once per reference; it does not move expressions
    through a generator.
    """
    inner = {_IMG: F.col("new_image"), _PAYLOAD: _img("payload", "M"), _QUOTE: F.col(_PAYLOAD)[C.PAYLOAD_KEY]["M"]}
    for name, text in inner.items():
        changes = changes.select("*", F.inline(F.array(F.struct(TG.read_members(text).alias(name)))))
    return changes


def _img(*path: str) -> Column:
    c = F.col(_IMG)
    for p in path:
        c = c[p]
    return c


def _quote() -> Column:
    return F.col(_QUOTE)


def decode_images(changes: DataFrame) -> DataFrame:
    """Typed columns from each image (copies included), drivers and violations as lists."""
    rows = with_image(changes.where(F.col("new_image").isNotNull()))
    q = _quote()
    return rows.select(
        "record_id", "seq", "event_name",
        *[TG.text_of(_img(k)).alias(k) for k in ("PK", "SK", "ReportType", "CorrelationID")],
        (_img("chargeUpdatedFlag", "BOOL") == "true").alias("chargeUpdatedFlag"),
        *[TG.decimal_of(_img(k)).alias(k) for k in ("Charge", "currentRequestCharge", "totalCharge", "costPerReport")],
        _img("payload", "M").isNotNull().alias("payload_is_map"),
        *[TG.text_of(q[k]).alias(k) for k in ("quoteID", "producerCode")],
        # Column names don't differ by case alone, or the result could not be saved.
        TG.text_of(q["reportType"]).alias("payloadReportType"),
        *[TG.text_of(q[k]).alias(k) for k in ("firstOrderDate", "policyNumber")],
        lenient_int(q["totalOrderedDrivers"]["N"]).alias("totalOrderedDrivers"),
        TG.drivers_of(q).alias("driver"),
    )


def first_arrivals(changes: DataFrame) -> DataFrame:
    """One row per ``record_id``: its first arrival (partial aggregation before the shuffle)."""
    cols = [c for c in changes.columns if c not in ("record_id", "arrived_at")]
    return changes.groupBy("record_id").agg(
        F.min(F.struct("arrived_at", *cols)).alias("_f")
    ).select("record_id", "_f.*")


def _is_counter_item() -> Column:
    return _img("PK", "S") == F.concat(F.lit(C.COUNTER_PK_PREFIX), TG.text_of(_quote()["reportType"]))


def kept_changes(changes: DataFrame, dedupe: bool = True) -> DataFrame:
    """First arrivals worth publishing: not REMOVE, with a payload, not a counter item.

    A payload that is not a map is kept; it becomes a dead letter. With ``dedupe`` off
    every row is judged on its own (for consumers that de-duplicate elsewhere).
    """
    rows = with_image(first_arrivals(changes) if dedupe else changes)
    ignored = (
        (F.col("event_name") == C.EVENT_REMOVE)
        | F.col("new_image").isNull()
        | _img("payload").isNull()
        | F.coalesce(_is_counter_item(), F.lit(False))
    )
    return rows.where(~ignored)


def change_filter(changes: DataFrame) -> DataFrame:
    return kept_changes(changes).select("record_id", "seq", "event_name", "arrived_at")


# Attributes every publishable item needs, checked in this order.
_REQUIRED_ITEM = [("PK", "S"), ("SK", "S"), ("ReportType", "S"), ("chargeUpdatedFlag", "BOOL"), ("CorrelationID", "S")]
_REQUIRED_QUOTE = ["quoteID", "producerCode"]


def dead_letter_reason() -> Column:
    """First failing check of a kept change, or null when it can be published."""
    q = _quote()
    fod = q["firstOrderDate"]
    bad_date = fod.isNotNull() & ~F.coalesce(fod["S"] == "", F.lit(False)) & parse_mdy(fod["S"]).isNull()
    reason = F.when(_img("payload", "M").isNull(), F.lit("payload_not_map"))
    for name, tag in _REQUIRED_ITEM:
        reason = reason.when(_img(name, tag).isNull(), F.lit(f"missing_{name}"))
    for name in _REQUIRED_QUOTE:
        reason = reason.when(q.isNull() | q[name].isNull(), F.lit(f"missing_{name}"))
    return reason.when(bad_date, F.lit("bad_firstOrderDate"))


def classified(changes: DataFrame, dedupe: bool = True) -> DataFrame:
    """Kept changes with ``reason`` (null for publishable ones)."""
    return kept_changes(changes, dedupe).withColumn("reason", dead_letter_reason())


def dead_letters(cls: DataFrame) -> DataFrame:
    """Failure audit rows of changes that cannot be published."""
    rtype = _img("ReportType", "S")
    return cls.where(F.col("reason").isNotNull()).select(
        "record_id", "reason",
        F.when(rtype.isNull(), F.lit(C.UNKNOWN_FAILURE_PK)).otherwise(F.concat(rtype, F.lit(C.FAILURE_PK_SUFFIX))).alias("PK"),
        audit_timestamp(F.col("created_at")).alias("SK"),
        F.lit(C.STATUS_FAILURE).alias("Status"),
        F.lit(C.EVENT_CHANGE_FEED).alias("Event"),
        _img("CorrelationID", "S").alias("CorrelationID"),
        TG.text_of(_quote()["quoteID"]).alias("QuoteId"),
        F.col("new_image").alias("Input"),
        F.col("created_at").alias("sk_utc"),
        F.when(_img("payload", "M").isNotNull(), TG.plain_object(F.col(_PAYLOAD), {})).alias("Payload"),
    )


DEAD_LETTER_COLUMNS = ["record_id", "reason", "PK", "SK", "Status", "Event", "CorrelationID", "QuoteId", "Input"]


def event_json() -> Column:
    """The published event: the decoded payload, whole, with item keys, flag, charges and
    correlation id added, and the payload's report type replaced by the item's."""
    charge = lambda attr: F.coalesce(TG.number_text(_img(attr, "N")), F.lit("0"))
    text = lambda attr: TG.json_string(_img(attr, "S"))
    quote = TG.plain_object(_quote(), {
        "reportType": text("ReportType"),
        "currentRequestCharge": charge("currentRequestCharge"),
        "charge": charge("Charge"),
        "totalCharge": charge("totalCharge"),
        "costPerReport": charge("costPerReport"),
        "correlationID": text("CorrelationID"),
    })
    return TG.plain_object(F.col(_PAYLOAD), {
        C.PAYLOAD_KEY: quote, "PK": text("PK"), "SK": text("SK"),
        "chargeUpdatedFlag": _img("chargeUpdatedFlag", "BOOL"),
    })


def agency_key() -> Column:
    """The message key: the payload's agency code as text (a number without fraction)."""
    p = _quote()["producerCode"]
    return F.coalesce(p["S"], TG.number_text(p["N"]))


def published(cls: DataFrame) -> DataFrame:
    """Publishable changes as keyed events, with what the audit and counters need."""
    q = _quote()
    return cls.where(F.col("reason").isNull()).select(
        "record_id", "seq", agency_key().alias("key"),
        TG.text_of(q["quoteID"]).alias("quoteID"),
        _img("ReportType", "S").alias("reportType"),
        event_json().alias("value"),
        "event_name", "created_at", "arrived_at",
        _img("PK", "S").alias("PK"),
        _img("CorrelationID", "S").alias("CorrelationID"),
        TG.text_of(q["policyNumber"]).alias("policyNumber"),
        parse_mdy(TG.text_of(q["firstOrderDate"])).alias("firstOrderDate"),
    )


PUBLISHED_COLUMNS = ["record_id", "seq", "key", "quoteID", "reportType", "value"]


def success_audit(events: DataFrame) -> DataFrame:
    """A success row per published INSERT whose item key is the quote id itself."""
    return events.where((F.col("event_name") == C.EVENT_INSERT) & (F.col("PK") == F.col("quoteID"))).select(
        "record_id",
        F.col("quoteID").alias("PK"),
        audit_timestamp(F.col("created_at")).alias("SK"),
        F.col("created_at").alias("sk_utc"),
        F.lit(C.STATUS_SUCCESS).alias("Status"),
        F.lit(C.EVENT_CHANGE_FEED).alias("Event"),
        "CorrelationID",
    )


def record_age_filter(changes: DataFrame, max_age_seconds: int = 24 * 3600) -> DataFrame:
    """Records whose arrival came at most ``max_age_seconds`` after creation (inclusive).

    The age is measured between two zone-free values, so it does not depend on the
    session time zone; this is the age when consumed, not an event-time watermark.
    """
    age = F.col("arrived_at").cast("timestamp_ntz") - F.col("created_at").cast("timestamp_ntz")
    part = lambda unit: F.extract(F.lit(unit), age)
    seconds = part("DAY") * 86400 + part("HOUR") * 3600 + part("MINUTE") * 60 + part("SECOND")
    return changes.where(seconds <= max_age_seconds).select(
        "record_id", "seq", "created_at", "arrived_at", "event_name",
        F.floor(seconds).cast("bigint").alias("age_seconds"),
    )


def ledger_landing(events: DataFrame) -> DataFrame:
    """Published events flattened to ledger rows landed on their arrival day.

    The update time is the change's creation time and the landing day its first
    arrival.
    """
    return events.select(
        "record_id", "quoteID", "reportType", F.col("key").alias("producerCode"), "policyNumber",
        F.col("created_at").alias("currenttimestamp"),
        yyyymmdd(F.to_date("arrived_at")).alias("ingestion_yyyymmdd"),
    )


def full_ledger_rows(cls: DataFrame) -> DataFrame:
    """Publishable changes as rows of the billing ledger, with every column that the change can fill.

    The quote's fields come from the payload, report type, price and correlation id from the item. Dates
    and times that can't be read are null, a missing price is 0. The row's time is that of the
    change and its landing day that of the record's first arrival.
    """
    q = _quote()
    text = lambda name: TG.text_of(q[name])
    number = lambda name: lenient_int(F.coalesce(q[name]["N"], q[name]["S"]))
    said = lambda name: F.lower(F.coalesce(q[name]["BOOL"], q[name]["S"]))
    flag = lambda name: F.when(said(name).isin("true", "false"), said(name) == "true")
    amount = lambda name: TG.decimal_of(_img(name)).cast("double")
    moment = lambda name: combine_date_time(parse_mdy(text(f"{name}Date")), text(f"{name}Time"))
    first = parse_mdy(text("firstOrderDate"))
    values = {
        "producerCode": agency_key(), **{name: text(name) for name in ("lob", "baseState", "quoteID", "policyNumber")},
        "totalDrivers": F.coalesce(number("totalDrivers"), number("totalDriver")),
        **{name: number(name) for name in ("totalOrderedDrivers", "orderedDriversForCurrReq")},
        "costPerReport": F.coalesce(amount("costPerReport"), F.lit(0.0)), "totalCharge": amount("totalCharge"),
        "firstOrderDate": first, "closedate": cycle_close_date(first), "startDate": parse_mdy(text("startDate")),
        "orderDate": moment("order"), "quoteDate": moment("quote"), "policyIssueDate": moment("policyIssue"),
        "policyIssued": flag("policyIssued"), "shallOrderFlag": F.coalesce(flag("shallOrderFlag"), flag("shallOrderflag")),
        "reportType": _img("ReportType", "S"), "correlationId": _img("CorrelationID", "S"),
        "currenttimestamp": F.col("created_at"), "ingestion_yyyymmdd": yyyymmdd(F.to_date("arrived_at")),
    }
    return cls.where(F.col("reason").isNull()).select(
        *[values.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in LEDGER_SCHEMA.fields], "record_id")


def current_quote_state(events: DataFrame) -> DataFrame:
    """Latest published event (greatest seq) per (quoteID, reportType)."""
    return events.groupBy("quoteID", "reportType").agg(
        F.max(F.struct("seq", "record_id", "key", "policyNumber", "firstOrderDate")).alias("_s")
    ).select(
        "quoteID", "reportType", F.col("_s.seq").alias("seq"), F.col("_s.key").alias("producerCode"),
        F.col("_s.policyNumber").alias("policyNumber"), F.col("_s.firstOrderDate").alias("firstOrderDate"),
    )


def counters_from_state(state: DataFrame) -> DataFrame:
    """Order and bind counters per type, order month and agency over current quotes."""
    g = state.where(F.col("firstOrderDate").isNotNull()).groupBy(
        "reportType", F.year("firstOrderDate").alias("order_year"), F.month("firstOrderDate").alias("order_month"),
        "producerCode",
    ).agg(F.count(F.lit(1)).alias("OrderCounter"), F.count_if(is_policy(F.col("policyNumber"))).alias("BindCounter"))
    return g.select(
        counter_pk(F.col("reportType")).alias("PK"),
        counter_sk(F.col("order_month"), F.col("order_year"), F.col("producerCode")).alias("SK"),
        "reportType", "order_year", "order_month", "producerCode",
        F.col("OrderCounter").cast("bigint"), F.col("BindCounter").cast("bigint"),
        bind_ratio(F.col("BindCounter"), F.col("OrderCounter")).alias("BindRatio"),
    )


def running_bind_counters(events: DataFrame) -> DataFrame:
    return counters_from_state(current_quote_state(events))
