"""Streaming jobs over a folder of record tables. Each job keeps its checkpoint and output
in the lasting shared folder, under a name derived from the source table, so running a job
again over the same table resumes, also in a new application. A table that was written anew
under its old path is another source and starts afresh."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from pollwise.operators.catalog import lasting_folder
from pollwise.sources.tables import table_identity, table_path
from pollwise.streaming import jobs


def work_dir(spark: SparkSession, job: str, *sources: str) -> str:
    """Where ``job`` keeps its state and output for the tables at ``sources``."""
    tag = hashlib.sha1("".join(table_identity(spark, source) for source in sources).encode()).hexdigest()[:12]
    return f"{lasting_folder(spark)}/streams/{job}-{tag}"


def _source(base: str, table: str) -> str:
    return table_path(base, table)


def poll_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Polls loaded as a stream: repeats dropped, rows without a state quarantined."""
    src = _source(base, "session_polls")
    return jobs.run_poll_ingest(spark, src, work_dir(spark, "poll_ingest", src))


def poll_rate_stream(spark: SparkSession, base: str) -> DataFrame:
    """Hourly poll and failure-poll counts per cluster from the poll stream."""
    src = _source(base, "session_polls")
    return jobs.run_poll_rate_stream(spark, src, work_dir(spark, "poll_rate_stream", src))


def session_readiness_stream(spark: SparkSession, base: str) -> DataFrame:
    """Final session readiness rows as the watermark passes each session start."""
    src = _source(base, "session_polls")
    return jobs.run_session_readiness_stream(spark, src, work_dir(spark, "session_readiness_stream", src))


def failure_alert_stream(spark: SparkSession, base: str) -> DataFrame:
    """Alerts for failed or timed-out session starts, upserted per session."""
    src = _source(base, "session_polls")
    return jobs.run_failure_alert_stream(spark, src, work_dir(spark, "failure_alert_stream", src))


def statement_outcome_stream(spark: SparkSession, base: str) -> DataFrame:
    """Statement outcomes upserted per statement from the statement poll stream."""
    src = _source(base, "statement_polls")
    return jobs.run_statement_outcome_stream(spark, src, work_dir(spark, "statement_outcome_stream", src))


def log_line_stream(spark: SparkSession, base: str) -> DataFrame:
    """Stored session logs upserted per line from the log fetch stream."""
    src = _source(base, "log_pages")
    return jobs.run_log_line_stream(spark, src, work_dir(spark, "log_line_stream", src))


def session_log_tail_stream(spark: SparkSession, base: str) -> DataFrame:
    """The last 2000 lines of every session's log from the log fetch stream."""
    src = _source(base, "log_pages")
    return jobs.run_log_tail_stream(spark, src, work_dir(spark, "session_log_tail_stream", src))


def nightly_session_load(spark: SparkSession, base: str) -> DataFrame:
    """The table of session results by day, brought up to date with the records that are new."""
    sources = {name: _source(base, name) for name in ("session_polls", "statement_polls", "log_pages", "listing_pages")}
    return jobs.run_nightly_session_load(spark, sources, work_dir(spark, "nightly_session_load", *sources.values()))
