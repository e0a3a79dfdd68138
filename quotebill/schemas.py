"""Fixed schemas of the tables the jobs read and of the reports they write.

Identifiers are text with leading zeros, so no reader ever infers a schema.
"""

from pyspark.sql import types as T

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("producerCode", T.StringType()),
        T.StructField("lob", T.StringType()),
        T.StructField("baseState", T.StringType()),
        T.StructField("quoteID", T.StringType()),
        T.StructField("chargebackamount", T.DoubleType()),
        T.StructField("totalDrivers", T.IntegerType()),
        T.StructField("totalOrderedDrivers", T.IntegerType()),
        T.StructField("orderedDriversForCurrReq", T.IntegerType()),
        T.StructField("costPerReport", T.DoubleType()),
        T.StructField("firstOrderDate", T.DateType()),
        T.StructField("closedate", T.DateType()),
        T.StructField("currenttimestamp", T.TimestampNTZType()),
        T.StructField("startDate", T.DateType()),
        T.StructField("reportType", T.StringType()),
        T.StructField("orderDate", T.TimestampNTZType()),
        T.StructField("quoteDate", T.TimestampNTZType()),
        T.StructField("policyIssued", T.BooleanType()),
        T.StructField("policyIssueDate", T.TimestampNTZType()),
        T.StructField("policyNumber", T.StringType()),
        T.StructField("correlationId", T.StringType()),
        T.StructField("shallOrderFlag", T.BooleanType()),
        T.StructField("totalCharge", T.DoubleType()),
        T.StructField("ingestion_yyyymmdd", T.IntegerType()),
    ]
)
LEDGER_COLUMNS = [f.name for f in LEDGER_SCHEMA.fields]

REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("resource", T.StringType()),
        T.StructField("headers", T.MapType(T.StringType(), T.StringType())),
        T.StructField("body", T.StringType()),
    ]
)

CHANGES_SCHEMA = T.StructType(
    [
        T.StructField("record_id", T.LongType()),
        T.StructField("seq", T.LongType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("arrived_at", T.TimestampNTZType()),
        T.StructField("event_name", T.StringType()),
        T.StructField("keys", T.StringType()),
        T.StructField("new_image", T.StringType()),
    ]
)

COUNTERS_SCHEMA = T.StructType(
    [
        T.StructField("PK", T.StringType()),
        T.StructField("SK", T.StringType()),
        T.StructField("OrderCounter", T.DecimalType(38, 0)),
        T.StructField("BindCounter", T.DecimalType(38, 0)),
        T.StructField("BindRatio", T.IntegerType()),
        T.StructField("payload", T.StringType()),
        T.StructField("updatedAt", T.TimestampNTZType()),
    ]
)

LOOKUPS_SCHEMA = T.StructType(
    [
        T.StructField("lookup_id", T.LongType()),
        T.StructField("reporttype", T.StringType()),
        T.StructField("ordermonth", T.StringType()),
        T.StructField("orderyear", T.StringType()),
        T.StructField("producercode", T.StringType()),
    ]
)

RATE_CARD_SCHEMA = T.StructType(
    [
        T.StructField("BaseState", T.StringType()),
        T.StructField("ReportType", T.StringType()),
        T.StructField("costPerReport", T.DecimalType(18, 4)),
        T.StructField("updatedAt", T.TimestampNTZType()),
    ]
)

PRICE_HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("BaseState", T.StringType()),
        T.StructField("ReportType", T.StringType()),
        T.StructField("validFrom", T.DateType()),
        T.StructField("costPerReport", T.DecimalType(18, 4)),
        T.StructField("recordedAt", T.TimestampNTZType()),
    ]
)

RUNS_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("report_type", T.StringType()),
        T.StructField("start_date", T.StringType()),
        T.StructField("end_date", T.StringType()),
        T.StructField("requested_at", T.TimestampNTZType()),
    ]
)

TABLE_SCHEMAS = {
    "quote_ledger": LEDGER_SCHEMA,
    "quote_requests": REQUESTS_SCHEMA,
    "item_changes": CHANGES_SCHEMA,
    "producer_counters": COUNTERS_SCHEMA,
    "bind_lookups": LOOKUPS_SCHEMA,
    "rate_card": RATE_CARD_SCHEMA,
    "price_history": PRICE_HISTORY_SCHEMA,
    "report_runs": RUNS_SCHEMA,
}

TRANSACTION_REPORT_SCHEMA = T.StructType(
    [
        T.StructField("baseState", T.StringType()),
        T.StructField("producerCode", T.StringType()),
        T.StructField("reportType", T.StringType()),
        T.StructField("quoteId", T.StringType()),
        T.StructField("costPerReport", T.DoubleType()),
        T.StructField("quoteDate", T.TimestampNTZType()),
        T.StructField("policyNumber", T.StringType()),
        T.StructField("policyIssueDate", T.TimestampNTZType()),
        T.StructField("waived", T.StringType()),
        T.StructField("orderedDriversForCurrReq", T.LongType()),
    ]
)

AGGREGATE_REPORT_SCHEMA = T.StructType(
    [
        T.StructField("producerCode", T.StringType()),
        T.StructField("bindRatio", T.StringType()),
        T.StructField("totalAmount", T.DoubleType()),
    ]
)
