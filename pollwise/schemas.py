"""State vocabularies of the session service, and the record schemas the jobs expect."""

from pyspark.sql import types as T

# Session states the service reports, in life-cycle order.
SESSION_STATES = (
    "not_started", "starting", "recovering", "idle", "running", "busy",
    "shutting_down", "error", "dead", "killed", "success",
)
# Statement states the service reports.
STATEMENT_STATES = ("waiting", "running", "available", "error", "cancelling", "cancelled", "dead")

# A session start has failed when a poll shows one of these (compared lower-cased).
START_FAILED_STATES = ("dead", "error", "killed", "shutting_down")
# A session has ended when a poll shows one of these (compared cleaned).
TERMINAL_SESSION_STATES = ("dead", "error", "killed", "success")
# A poll counts as a failure poll in the hourly rates when it shows one of these.
FAILURE_POLL_STATES = ("dead", "error", "killed")
# A statement has been given up when a poll shows one of these (compared exactly).
STATEMENT_ABORT_STATES = ("error", "dead", "cancelling", "cancelled")

# Outcome labels of a session start and of a statement.
READY, FAILED, TIMEOUT, PENDING = "ready", "failed", "timeout", "pending"
OK, CODE_ERROR, ABORTED = "ok", "code_error", "aborted"

# Seconds a session may take to become idle before its start counts as timed out.
DEFAULT_START_TIMEOUT_S = 900
# Lines of a session log shown by the debug dump.
DEFAULT_LOG_LINES = 2000

STATEMENT_OUTPUT = T.StructType([
    T.StructField("status", T.StringType()),
    T.StructField("execution_count", T.LongType()),
    T.StructField("data", T.MapType(T.StringType(), T.StringType())),
    T.StructField("ename", T.StringType()),
    T.StructField("evalue", T.StringType()),
    T.StructField("traceback", T.ArrayType(T.StringType())),
])

SESSION_POLLS = T.StructType([
    T.StructField("poll_id", T.LongType()),
    T.StructField("cluster", T.StringType()),
    T.StructField("session_id", T.LongType()),
    T.StructField("seq", T.LongType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("state", T.StringType()),
    T.StructField("ingested_at", T.TimestampType()),
])

STATEMENT_POLLS = T.StructType([
    T.StructField("poll_id", T.LongType()),
    T.StructField("session_id", T.LongType()),
    T.StructField("statement_id", T.LongType()),
    T.StructField("seq", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("state", T.StringType()),
    T.StructField("progress", T.DoubleType()),
    T.StructField("code", T.StringType()),
    T.StructField("output", STATEMENT_OUTPUT),
])

PROGRESS_POLLS = T.StructType([f for f in STATEMENT_POLLS.fields if f.name not in ("code", "output")])

LOG_PAGES = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("session_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("from_line", T.LongType()),
    T.StructField("total", T.LongType()),
    T.StructField("log", T.ArrayType(T.StringType())),
])

LISTING_PAGES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("cluster", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("from_offset", T.LongType()),
    T.StructField("body", T.StringType()),
])

ID_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("user_name", T.StringType()),
    T.StructField("explicit_id", T.LongType()),
    T.StructField("forced_id", T.LongType()),
    T.StructField("saved_id", T.StringType()),
    T.StructField("saved_id_alt", T.StringType()),
])

TABLE_SCHEMAS = {
    "session_polls": SESSION_POLLS,
    "statement_polls": STATEMENT_POLLS,
    "progress_polls": PROGRESS_POLLS,
    "log_pages": LOG_PAGES,
    "listing_pages": LISTING_PAGES,
    "id_requests": ID_REQUESTS,
}
