"""Quote API calls: envelopes, validation, routing, flattened saves, prices and items.

Each raw call carries a route (``resource``), headers and a JSON body. A get names the
quote at the top level of the body; a save wraps the quote fields in one object. All
parsing is done with Spark's JSON functions, key names being case-sensitive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import constants as C
from ..functions.dates import combine_date_time, parse_mdy
from ..functions.keys import audit_timestamp, failure_pk
from ..functions.numbers import lenient_int
from .joins import broadcast_if_small, last_at_or_before
from .ordering import number_rows_within

# Text fields of a save payload, promoted as sent.
SAVE_TEXT_FIELDS = [
    "quoteID", "producerCode", "lob", "baseState", "startDate", "reportType", "orderDate", "orderTime",
    "quoteDate", "quoteTime", "policyIssueDate", "policyIssueTime", "policyNumber",
]
# Every payload key read, as text; numbers and booleans arrive as their JSON text.
_PAYLOAD_TEXT_SCHEMA = ", ".join(
    f"{k} string" for k in SAVE_TEXT_FIELDS + [
        "firstOrderDate", "tracker", "totalDrivers", "totalDriver", "totalOrderedDrivers",
        "policyIssued", "shallOrderFlag",
    ]
)
# Field access on a struct ignores case, so the flag's misspelling is parsed on its own.
_MISSPELT_SCHEMA = "shallOrderflag string"
_DRIVER_SCHEMA = (
    "driver array<struct<firstName: string, lastName: string, DOB: string, licenseNumber: string, "
    "licenseType: string, violation: array<struct<occurrenceDate: string, convictionDate: string, "
    "incidentCategory: string>>>>"
)


def _once(df: DataFrame, **cols: Column) -> DataFrame:
    """Add columns computed exactly once per row.

    They are produced by a generator (``inline`` of a one-element array): the optimizer
    copies a plain projection into every filter and expression that reads it, which
    would parse each body again per reference, but it does not move expressions
    through a generator.
    """
    return df.select("*", F.inline(F.array(F.struct(*[c.alias(n) for n, c in cols.items()]))))


def _payload_object(body: Column) -> Column:
    """JSON text of the payload object of a save body; null if it is anything else, such as an
    object's text. Repeated keys don't matter here."""
    members = F.from_json(body, f"{C.PAYLOAD_KEY} map<string, string>")[C.PAYLOAD_KEY]
    return F.when(members.isNotNull(), F.get_json_object(body, f"$.{C.PAYLOAD_KEY}"))


def request_envelope(requests: DataFrame) -> DataFrame:
    """Route, body, correlation id and the two quote keys of each call.

    The correlation id is the ``x-correlation-id`` header (exact key), else the request
    id. The keys are read from the top level of a get body and from the payload object
    of any other call; a body that is not a JSON object gives null keys.
    """
    is_get = F.col("resource") == F.lit(C.GET_ROUTE)
    body = F.col("body")
    step1 = _once(requests, _top_keys=F.json_object_keys(body), _payload_text=_payload_object(body))
    target = F.when(is_get, body).otherwise(F.col("_payload_text"))
    step2 = _once(
        step1,
        _payload_keys=F.json_object_keys(F.col("_payload_text")),
        _keys=F.from_json(target, "quoteID string, reportType string"),
    )
    target_keys = F.when(is_get, F.col("_top_keys")).otherwise(F.col("_payload_keys"))
    ok = F.col("_top_keys").isNotNull() & target_keys.isNotNull()
    return step2.select(
        "request_id", "resource", F.lit(C.REQUEST_SOURCE).alias("source"), "body",
        F.coalesce(F.try_element_at(F.col("headers"), F.lit(C.CORRELATION_HEADER)), F.col("request_id")).alias(
            "correlation_id"),
        F.when(ok, F.col("_keys.quoteID")).alias("quoteID"),
        F.when(ok, F.col("_keys.reportType")).alias("reportType"),
        "received_at", "headers", "_top_keys", "_payload_text", "_payload_keys",
    )


def _reason(env: DataFrame) -> Column:
    is_save = F.col("resource") == F.lit(C.SAVE_ROUTE)
    is_get = F.col("resource") == F.lit(C.GET_ROUTE)
    target_keys = F.when(is_get, F.col("_top_keys")).otherwise(F.col("_payload_keys"))
    return (
        F.when(~(is_save | is_get) | F.col("resource").isNull(), F.lit("unknown_route"))
        .when(F.col("_top_keys").isNull(), F.lit("malformed_body"))
        .when(is_save & F.col("_payload_keys").isNull(), F.lit("malformed_body"))
        .when(~F.array_contains(target_keys, "quoteID"), F.lit("missing_quoteID"))
        .when(~F.array_contains(target_keys, "reportType"), F.lit("missing_reportType"))
    )


def validated(requests: DataFrame) -> DataFrame:
    """Envelopes with ``valid`` and the first failing check as ``reason``.

    Accepts raw calls or calls already validated (which are returned as they are), so a
    job can parse the bodies once, persist the result and feed it to several operators.
    """
    if "valid" in requests.columns:
        return requests
    env = request_envelope(requests)
    return env.withColumn("reason", _reason(env)).withColumn("valid", F.col("reason").isNull())


def request_validate(requests: DataFrame) -> DataFrame:
    return validated(requests).select("request_id", "resource", "valid", "reason")


def request_route(requests: DataFrame) -> DataFrame:
    """Valid calls as get requests or save requests (saves keep their raw body)."""
    v = validated(requests).where(F.col("valid"))
    is_save = F.col("resource") == F.lit(C.SAVE_ROUTE)
    return v.select(
        "request_id", F.when(is_save, F.lit("save")).otherwise(F.lit("get")).alias("kind"),
        "quoteID", "reportType", "correlation_id", F.when(is_save, F.col("body")).alias("body"),
        "received_at", "_payload_text", "_payload_keys",
    )


def _bool_text(text: Column) -> Column:
    low = F.lower(text)
    return F.when(low == "true", F.lit(True)).when(low == "false", F.lit(False))


def save_flatten(requests: DataFrame) -> DataFrame:
    """The quote attributes of each valid save as columns, with the whole payload.

    The misspellings ``totalDriver`` and ``shallOrderflag`` are read when the proper
    key is absent; booleans are JSON booleans or 'true'/'false' in any case.
    """
    saves = _once(
        validated(requests).where(F.col("valid") & (F.col("resource") == F.lit(C.SAVE_ROUTE))),
        _p=F.from_json(F.col("_payload_text"), _PAYLOAD_TEXT_SCHEMA),
        _misspelt=F.from_json(F.col("_payload_text"), _MISSPELT_SCHEMA),
    )
    p = F.col("_p")
    keys = F.col("_payload_keys")
    drivers = F.when(F.array_contains(keys, "totalDrivers"), p["totalDrivers"]).otherwise(p["totalDriver"])
    flag = F.when(F.array_contains(keys, "shallOrderFlag"), p["shallOrderFlag"]).otherwise(
        F.col("_misspelt").getField("shallOrderflag"))
    return saves.select(
        "request_id",
        *[p[k].alias(k) for k in SAVE_TEXT_FIELDS[:10]],
        _bool_text(p["policyIssued"]).alias("policyIssued"),
        p["policyIssueDate"].alias("policyIssueDate"),
        p["policyIssueTime"].alias("policyIssueTime"),
        p["policyNumber"].alias("policyNumber"),
        _bool_text(flag).alias("shallOrderFlag"),
        lenient_int(p["tracker"]).alias("tracker"),
        lenient_int(drivers).alias("totalDrivers"),
        F.col("_payload_text").alias("payload"),
        "resource", "correlation_id", "received_at",
        p["firstOrderDate"].alias("_firstOrderDate"),
        lenient_int(p["totalOrderedDrivers"]).alias("_totalOrderedDrivers"),
    )


SAVE_FLATTEN_COLUMNS = [
    "request_id", "quoteID", "producerCode", "lob", "baseState", "startDate", "reportType", "orderDate",
    "orderTime", "quoteDate", "quoteTime", "policyIssued", "policyIssueDate", "policyIssueTime", "policyNumber",
    "shallOrderFlag", "tracker", "totalDrivers", "payload", "resource", "correlation_id",
]


def rate_card_keys(rates: DataFrame) -> DataFrame:
    """One price per (state, report type); repeated rows of the card are copies."""
    return rates.groupBy("BaseState", "ReportType").agg(F.max("costPerReport").alias("_rate"))


def rate_lookup(flat: DataFrame, rates: DataFrame) -> DataFrame:
    """Price each save by exact state and report type; no price gives 0 and a flag."""
    # Renamed first: column names ignore case, so the card's BaseState would clash.
    card = broadcast_if_small(
        rate_card_keys(rates).select(F.col("BaseState").alias("_card_state"), F.col("ReportType").alias("_card_type"), "_rate")
    )
    joined = flat.join(
        card, (flat["baseState"] == card["_card_state"]) & (flat["reportType"] == card["_card_type"]), "left"
    )
    return joined.drop("_card_state", "_card_type").withColumn(
        "rate_found", F.col("_rate").isNotNull()
    ).withColumn("costPerReport", F.coalesce(F.col("_rate"), F.lit(0)).cast("decimal(18,4)")).drop("_rate")


def quote_upsert(flat: DataFrame) -> DataFrame:
    """Apply saves as upserts per (quoteID, reportType): last write wins.

    Order is (received_at, request_id); null keys form their own key. The result is
    the same for any split of the saves into batches, and for repeated saves.
    """
    # Saves are counted by request id: a retried call has its own id and counts, while
    # the same call applied twice counts once.
    return flat.groupBy("quoteID", "reportType").agg(
        F.max(F.struct("received_at", "request_id")).alias("_last"),
        F.count_distinct("request_id").alias("saves"),
    ).select(
        "quoteID", "reportType", F.col("_last.request_id").alias("request_id"),
        F.col("_last.received_at").alias("received_at"), F.col("saves").cast("bigint"),
        F.when(F.col("saves") == 1, F.lit(C.EVENT_INSERT)).otherwise(F.lit(C.EVENT_MODIFY)).alias("last_write"),
    )


def lookup_calls(routed: DataFrame) -> DataFrame:
    """What lookups need of routed calls: their kind, keys and time, and the agency and policy of saves."""
    payload = F.from_json(F.col("_payload_text"), "producerCode string, policyNumber string")
    return routed.select("kind", "request_id", "quoteID", "reportType", "received_at", payload.alias("payload")).select(
        "kind", "request_id", "quoteID", "reportType", "received_at", "payload.*")


def quote_lookup(calls: DataFrame) -> DataFrame:
    """Answer each get with the last save of its quote and type at or before it, given ``lookup_calls``.

    An as-of join (Spark has none built in), bucketed by hour so that a very busy key
    does not end up in one window. It reads ``calls`` several times, so they should be stored.
    """
    saves = calls.where(F.col("kind") == "save")
    facts = saves.where(F.col("quoteID").isNotNull() & F.col("reportType").isNotNull()).select(
        "quoteID", "reportType", "received_at", "request_id",
        F.struct("producerCode", "policyNumber", F.col("request_id").alias("saved_request_id"),
                 F.col("received_at").alias("saved_at")).alias("_save"),
    )
    gets = calls.where(F.col("kind") == "get").select("request_id", "quoteID", "reportType", "received_at")
    answered = last_at_or_before(
        gets, facts, "request_id", ["quoteID", "reportType"], "received_at", "received_at", ["request_id"],
        "_save", lambda c: F.date_trunc("hour", c), "_answer",
    )
    return answered.select(
        "request_id", "quoteID", "reportType", F.col("_answer").isNotNull().alias("found"),
        F.col("_answer.producerCode").alias("producerCode"), F.col("_answer.policyNumber").alias("policyNumber"),
        F.col("_answer.saved_request_id").alias("saved_request_id"), F.col("_answer.saved_at").alias("saved_at"),
    )


def lookup_answers(requests: DataFrame, rates: DataFrame, partitions: int) -> DataFrame:
    """Each valid get with the priced item that its quote and type had when it was received.

    Every save carries how many of its key there were up to it, so the last save at or before a get
    is the whole answer. Saves of that very moment count.
    """
    gets = request_route(requests).where("kind = 'get'").select("request_id", "correlation_id", "quoteID", "reportType", "received_at")
    priced = rate_lookup(save_flatten(requests), rates).where(F.col("quoteID").isNotNull() & F.col("reportType").isNotNull())
    item = {name: F.col(name) for name in ("producerCode", "baseState", "lob", "totalDrivers")} | {
        "totalOrderedDrivers": F.col("_totalOrderedDrivers"), "policyNumber": F.col("policyNumber"),
        "firstOrderDate": parse_mdy(F.col("_firstOrderDate")), "costPerReport": F.col("costPerReport")}
    facts = priced.select("quoteID", "reportType", "received_at", "request_id", F.struct(*[c.alias(n) for n, c in item.items()]).alias("item"))
    facts = number_rows_within(facts, ["quoteID", "reportType"], [F.col("received_at"), F.col("request_id")], partitions, "saves")
    facts = facts.select("quoteID", "reportType", "received_at", "request_id", F.struct("item", "saves", "request_id").alias("save"))
    answered = last_at_or_before(
        gets, facts, "request_id", ["quoteID", "reportType"], "received_at", "received_at", ["request_id"],
        "save", lambda c: F.date_trunc("hour", c), "answer")
    return answered.select(
        "request_id", "correlation_id", "quoteID", "reportType", F.col("answer").isNotNull().alias("found"),
        *[F.col(f"answer.item.{n}").alias(n) for n in item], F.col("answer.saves").alias("saves"),
        F.col("answer.request_id").alias("saved_request_id"))


def request_failure_audit(requests: DataFrame) -> DataFrame:
    """A failure audit row for every save call that could not be accepted."""
    bad = validated(requests).where(~F.col("valid") & (F.col("resource") == F.lit(C.SAVE_ROUTE)))
    return bad.select(
        "request_id",
        failure_pk(F.col("reportType")).alias("PK"),
        audit_timestamp(F.col("received_at")).alias("SK"),
        F.col("received_at").alias("sk_utc"),
        F.lit(C.STATUS_FAILURE).alias("Status"),
        F.lit(C.EVENT_REQUEST_FAILURE).alias("Event"),
        F.col("correlation_id").alias("CorrelationID"),
        F.col("quoteID").alias("QuoteId"),
        F.when(F.col("_payload_keys").isNotNull(), F.col("_payload_text")).alias("Payload"),
        F.col("body").alias("Input"),
    )


def _header(col: str = "headers") -> Column:
    return F.try_element_at(F.col(col), F.lit(C.CORRELATION_HEADER))


def request_retry_groups(requests: DataFrame) -> DataFrame:
    """Client retries: calls equal in route, correlation header and body (nulls equal)."""
    return (
        requests.groupBy("resource", _header().alias("correlation_id"), "body")
        .agg(
            F.count(F.lit(1)).alias("calls"),
            F.min(F.struct("received_at", "request_id")).alias("_first"),
            F.min("received_at").alias("first_at"),
            F.max("received_at").alias("last_at"),
        )
        .where(F.col("calls") > 1)
        .select(F.col("_first.request_id").alias("first_request_id"), "resource", "correlation_id",
                F.col("calls").cast("bigint"), "first_at", "last_at")
    )


def request_volume_daily(requests: DataFrame) -> DataFrame:
    """Calls per day and route, with valid calls, retries and distinct quotes."""
    v = validated(requests)
    return v.groupBy(F.to_date("received_at").alias("day"), "resource").agg(
        F.count(F.lit(1)).alias("calls"),
        F.count_if(F.col("valid")).alias("valid"),
        F.count_distinct(F.struct(F.col("resource"), _header(), F.col("body"))).alias("_distinct_calls"),
        F.count_distinct("quoteID").alias("quotes"),
    ).select(
        "day", "resource", F.col("calls").cast("bigint"), F.col("valid").cast("bigint"),
        (F.col("calls") - F.col("_distinct_calls")).cast("bigint").alias("retries"),
        F.col("quotes").cast("bigint"),
    )


def payload_date_parse(flat: DataFrame) -> DataFrame:
    """Payload dates and times of each save as dates and zone-free timestamps.

    Each date is parsed once; combining it with its time reads the parsed value.
    """
    dates = _once(
        flat,
        _order_day=parse_mdy(F.col("orderDate")),
        _quote_day=parse_mdy(F.col("quoteDate")),
        _issue_day=parse_mdy(F.col("policyIssueDate")),
    )
    return dates.select(
        "request_id",
        parse_mdy(F.col("_firstOrderDate")).alias("first_order_date"),
        parse_mdy(F.col("startDate")).alias("start_date"),
        combine_date_time(F.col("_order_day"), F.col("orderTime")).alias("order_ts"),
        combine_date_time(F.col("_quote_day"), F.col("quoteTime")).alias("quote_ts"),
        combine_date_time(F.col("_issue_day"), F.col("policyIssueTime")).alias("policy_issue_ts"),
    )


def quote_driver_roster(routed: DataFrame) -> DataFrame:
    """One row per driver and violation of each valid save (a driver with none: one row)."""
    saves = routed.where(F.col("kind") == "save").select(
        "request_id", "quoteID", F.from_json(F.col("_payload_text"), _DRIVER_SCHEMA)["driver"].alias("_drivers")
    )
    per_driver = saves.select("request_id", "quoteID", F.posexplode("_drivers").alias("_dp", "_d"))
    per_violation = per_driver.select(
        "request_id", "quoteID", "_dp", "_d", F.posexplode_outer("_d.violation").alias("_vp", "_v")
    )
    return per_violation.select(
        "request_id", "quoteID", (F.col("_dp") + 1).cast("int").alias("driver_pos"),
        F.col("_d.firstName").alias("firstName"), F.col("_d.lastName").alias("lastName"),
        parse_mdy(F.col("_d.DOB")).alias("dob"), F.col("_d.licenseNumber").alias("licenseNumber"),
        F.col("_d.licenseType").alias("licenseType"), (F.col("_vp") + 1).cast("int").alias("violation_pos"),
        parse_mdy(F.col("_v.occurrenceDate")).alias("occurrence_date"),
        parse_mdy(F.col("_v.convictionDate")).alias("conviction_date"),
        F.col("_v.incidentCategory").alias("incidentCategory"),
    )


def unpriced_saves(priced: DataFrame) -> DataFrame:
    """Per (state, type) as sent: saves, saves with no price, and their distinct quotes."""
    return (
        priced.groupBy("baseState", "reportType")
        .agg(
            F.count(F.lit(1)).alias("saves"),
            F.count_if(~F.col("rate_found")).alias("unpriced"),
            F.count_distinct(F.when(~F.col("rate_found"), F.col("quoteID"))).alias("quotes"),
        )
        .where(F.col("unpriced") > 0)
        .select("baseState", "reportType", F.col("saves").cast("bigint"), F.col("unpriced").cast("bigint"),
                F.col("quotes").cast("bigint"))
    )


def current_items(priced: DataFrame) -> DataFrame:
    """The current item per (quoteID, reportType): the latest valid save, priced."""
    cur = F.max(
        F.struct(
            "received_at", "request_id", "producerCode", "baseState", "lob", "totalDrivers",
            F.col("_totalOrderedDrivers").alias("totalOrderedDrivers"), "policyNumber",
            parse_mdy(F.col("_firstOrderDate")).alias("firstOrderDate"), "costPerReport", "rate_found",
            "correlation_id",
        )
    )
    g = priced.groupBy("quoteID", "reportType").agg(
        cur.alias("_c"), F.count_distinct("request_id").alias("saves"), F.min("received_at").alias("first_received_at")
    )
    return g.select(
        "quoteID", "reportType",
        *[F.col(f"_c.{c}").alias(c) for c in ("producerCode", "baseState", "lob", "totalDrivers",
                                              "totalOrderedDrivers", "policyNumber", "firstOrderDate",
                                              "costPerReport", "rate_found")],
        F.col("saves").cast("bigint"), "first_received_at",
        F.col("_c.request_id").alias("request_id"), F.col("_c.correlation_id").alias("correlation_id"),
    )
