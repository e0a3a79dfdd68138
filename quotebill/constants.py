"""Fixed values of the billing domain that callers and stored data rely on."""

# The two report types that are billed, in their canonical spelling.
REPORT_TYPES = ("MVR", "CLUE")

# Default bind-ratio threshold (percent): agencies at or above it owe nothing.
DEFAULT_THRESHOLD = 50

# Routes of the quote API, the source tag given to every request envelope and the
# header that carries the caller's correlation id (keys are case-sensitive).
SAVE_ROUTE = "/saveChargeback"
GET_ROUTE = "/getChargeback"
REQUEST_SOURCE = "APIGateway"
CORRELATION_HEADER = "x-correlation-id"

# Name of the object that wraps the quote fields in a save body and in item payloads.
PAYLOAD_KEY = "chargeback"

# Key prefixes of agency counter items and audit rows.
COUNTER_PK_PREFIX = "v0ProducerCode#"
FAILURE_PK_SUFFIX = "#Failure"
UNKNOWN_FAILURE_PK = "UNKNOWN#Failure"

# Audit row values.
STATUS_SUCCESS = "Success"
STATUS_FAILURE = "Failure"
EVENT_REQUEST_FAILURE = "SaveChargeback/DynamoDB"
EVENT_CHANGE_FEED = "SaveChargeback/Kinesis"

# Audit keys are wall-clock text in this zone, with microseconds.
AUDIT_ZONE = "America/New_York"

# Change feed event names.
EVENT_INSERT = "INSERT"
EVENT_MODIFY = "MODIFY"
EVENT_REMOVE = "REMOVE"
