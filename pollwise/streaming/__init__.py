"""Structured Streaming jobs over the record tables, restartable from their checkpoints."""

from pollwise.streaming.upsert import CombinedTable, KeyedChangeTable
from pollwise.streaming.jobs import (
    ingest_polls, hourly_poll_rates, session_readiness_updates, session_outcome_updates,
    first_decisions, poll_decisions,
    run_poll_ingest, run_poll_rate_stream, run_session_readiness_stream, run_failure_alert_stream,
    run_statement_outcome_stream, run_log_line_stream, run_log_tail_stream, run_nightly_session_load,
)

__all__ = [
    "ingest_polls", "hourly_poll_rates", "session_readiness_updates", "session_outcome_updates",
    "first_decisions", "poll_decisions",
    "CombinedTable", "KeyedChangeTable", "run_poll_ingest", "run_poll_rate_stream", "run_session_readiness_stream",
    "run_failure_alert_stream", "run_statement_outcome_stream", "run_log_line_stream",
    "run_log_tail_stream", "run_nightly_session_load",
]
