"""Jobs over session logs, and the debugging reports that attach log excerpts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pollwise.operators import listing as L
from pollwise.operators import logs as G
from pollwise.operators import readiness as Rd
from pollwise.operators import resolve as R
from pollwise.operators import session_history as H
from pollwise.operators import statements as S
from pollwise.plans import inputs
from pollwise.plans.streams import work_dir
from pollwise.sources.tables import table_path
from pollwise.schemas import ABORTED, CODE_ERROR, DEFAULT_LOG_LINES, DEFAULT_START_TIMEOUT_S, FAILED, PENDING, TIMEOUT
from pollwise.sources import log_lines as _log_lines

def log_lines(spark: SparkSession, base: str) -> DataFrame:
    """Every log fetch as numbered lines; re-delivered fetches count once."""
    fetches = inputs.log_fetches(spark, base).dropDuplicates(["fetch_id"])
    return _log_lines(fetches).select("fetch_id", "session_id", "line_no", "line")


def session_log_store(spark: SparkSession, base: str) -> DataFrame:
    """Merge all log fetches into a stored log per session, newer fetches winning each line number."""
    path = work_dir(spark, "session_log", table_path(base, "log_pages"))
    return G.merge_log_store(path, _log_lines(inputs.log_fetches(spark, base)))


def log_excerpt_head(spark: SparkSession, base: str) -> DataFrame:
    """The first 2000 stored lines of each session, as the debug dump requests them."""
    return G.log_excerpt(inputs.log_fetches(spark, base), DEFAULT_LOG_LINES, "head")


def log_excerpt_tail(spark: SparkSession, base: str) -> DataFrame:
    """The last 2000 stored lines of each session, where a failure usually shows."""
    return G.log_excerpt(inputs.log_fetches(spark, base), DEFAULT_LOG_LINES, "tail")


def log_level_counts(spark: SparkSession, base: str) -> DataFrame:
    """Stored lines per session and severity level."""
    return G.log_level_counts(inputs.log_store(spark, base))


def log_error_lines(spark: SparkSession, base: str) -> DataFrame:
    """Stored lines at level ERROR or FATAL, or mentioning an exception or an error."""
    return G.log_error_lines(inputs.log_store(spark, base))


def application_ids_from_logs(spark: SparkSession, base: str) -> DataFrame:
    """Cluster application ids each session's stored log mentions, with the first line and how many
    lines mention each."""
    return G.application_ids_from_logs(inputs.log_store(spark, base))


def log_fetch_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Per session: fetches, empty fetches, and how much of the announced log was retrieved or is
    missing."""
    return G.log_fetch_coverage(inputs.log_fetches(spark, base))


def _fetches_for(spark: SparkSession, base: str, rows: DataFrame) -> DataFrame:
    """Log fetches of the sessions in ``rows``."""
    wanted = rows.select("session_id").where("session_id is not null").distinct()
    return inputs.log_fetches(spark, base).join(wanted, "session_id", "left_semi")


def _excerpt_for(spark: SparkSession, base: str, rows: DataFrame) -> DataFrame:
    return G.log_excerpt(_fetches_for(spark, base, rows), DEFAULT_LOG_LINES, "head")


def failure_report(spark: SparkSession, base: str) -> DataFrame:
    """Every start or statement failure with session details and the head of its log."""
    readiness = Rd.session_readiness(inputs.polls(spark, base), DEFAULT_START_TIMEOUT_S)
    start_failures = readiness.where(F.col("outcome").isin(FAILED, TIMEOUT)).select(
        "session_id",
        F.when(F.col("outcome") == FAILED, F.lit("start_failed")).otherwise(F.lit("start_timeout")).alias("reason"))
    stmt_failures = (
        S.statement_outcomes(inputs.statement_polls(spark, base), fields=())
        .where(F.col("outcome").isin(CODE_ERROR, ABORTED))
        .select("session_id").distinct().withColumn("reason", F.lit("statement_failed")))
    failures = start_failures.unionByName(stmt_failures)
    return G.failure_report(failures, inputs.registry(spark, base), _excerpt_for(spark, base, failures))


def session_debug_dump(spark: SparkSession, base: str) -> DataFrame:
    """Each request resolved to a session, with its details and the head of its log."""
    entries = inputs.entries(spark, base)
    resolved = R.resolve_session_ids(inputs.requests(spark, base), L.latest_session_per_user(entries)).drop("user_name")
    detailed = G.with_details(resolved, L.session_registry(entries))
    dump = G.attach_excerpt(detailed, _excerpt_for(spark, base, resolved))
    return dump.select("request_id", "session_id", "source", "state", "app_id", "user_name", "line_no", "line")


def rejected_reuse_report(spark: SparkSession, base: str) -> DataFrame:
    """Each request whose saved session could not be reused: why, that session's details and the
    head of its log."""
    registry = inputs.registry(spark, base)
    rejected = R.rejected_reuses(inputs.requests(spark, base), registry)
    report = G.attach_excerpt(G.with_details(rejected, registry), _excerpt_for(spark, base, rejected))
    return report.select("request_id", "requested_by", "session_id", "reason", "state", "app_id", "user_name", "line_no", "line")


def session_failure_causes(spark: SparkSession, base: str) -> DataFrame:
    """Failed session starts by the first error in their logs: which causes hit most sessions and users."""
    readiness = Rd.session_readiness(inputs.polls(spark, base), DEFAULT_START_TIMEOUT_S)
    failed = readiness.where(F.col("outcome").isin(FAILED, TIMEOUT))
    return G.session_failure_causes(failed, inputs.registry(spark, base), inputs.log_store(spark, base))


def session_timeline(spark: SparkSession, base: str) -> DataFrame:
    """Everything recorded about a session in one timeline: its states, its statements and the errors in its log."""
    return H.session_timeline(inputs.polls(spark, base), inputs.statement_polls(spark, base), inputs.log_fetches(spark, base))


def failure_log_signatures(spark: SparkSession, base: str) -> DataFrame:
    """Log lines that set failed session starts apart from successful ones, to get from many failures to likely causes."""
    readiness = Rd.session_readiness(inputs.polls(spark, base), DEFAULT_START_TIMEOUT_S).where(F.col("outcome") != PENDING)
    return G.failure_log_signatures(readiness, inputs.log_store(spark, base))
