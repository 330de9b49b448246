"""Views of a session that join all its records: a timeline of events, and one row of results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pollwise.functions import clean_state, log_level, utc_date
from pollwise.operators.logs import STORE_KEY
from pollwise.operators.polls import latest_session_state
from pollwise.operators.readiness import session_readiness, session_start_latency
from pollwise.operators.sequence import sequence_scan
from pollwise.operators.statements import KEY, statement_outcomes
from pollwise.schemas import ABORTED, CODE_ERROR, DEFAULT_START_TIMEOUT_S, PENDING, STATEMENT_ABORT_STATES
from pollwise.sources import log_lines

_ERRORS = ("ERROR", "FATAL")


def line_time(line: Column) -> Column:
    """When a stamped log line (yy/MM/dd HH:mm:ss, in UTC) was written; null if there is no such time."""
    year, month, day, hour, minute, second = (F.substring(line, at, 2).try_cast("int") for at in (1, 4, 7, 10, 13, 16))
    # Second 60 would be read as the next minute.
    return F.when(second < 60, F.try_make_timestamp(2000 + year, month, day, hour, minute, second.cast("decimal(16,6)"), F.lit("UTC")))


def _error_lines(fetches: DataFrame, value: Column) -> DataFrame:
    """(session_id, line_no, value) of the stored lines at level ERROR or FATAL. Other lines
    take part, as newer text can replace an error, but without their text."""
    found = F.when(log_level(F.col("line")).isin(*_ERRORS), value)
    newest = log_lines(fetches).groupBy(*STORE_KEY).agg(
        F.max_by(F.struct(found.alias("value")), F.struct("fetched_at", "fetch_id")).alias("w"))
    return newest.select(*STORE_KEY, "w.value").where("value is not null")


def session_timeline(polls: DataFrame, statement_polls: DataFrame, fetches: DataFrame) -> DataFrame:
    """Events of every session: changes of its known state, statements submitted and decided,
    and errors in its log. Repeated records add nothing.

    Returns (session_id, at, kind, number, detail); ``number`` is the poll's seq, the statement
    or the line number, and ``detail`` the state, the source text, the outcome or the line."""
    state = clean_state(F.col("state"))
    known = polls.select("poll_id", "session_id", "seq", "ts", state.alias("state")).where("state is not null")
    scanned = sequence_scan(known, "session_id", "seq", lag=["state"], distinct_on="poll_id")
    changes = scanned.where(~F.col("state").eqNullSafe(F.col("prev_state"))).select(
        "session_id", F.col("ts").alias("at"), F.lit("state").alias("kind"), F.col("seq").alias("number"), F.col("state").alias("detail"))
    first = statement_polls.groupBy(*KEY).agg(F.min_by(F.struct("ts", "code"), "seq").alias("p"))
    submitted = first.select("session_id", "p.ts", F.lit("submitted"), "statement_id", "p.code")
    decided = statement_outcomes(statement_polls, True, ()).where(F.col("outcome") != PENDING).select(
        "session_id", "decided_ts", F.lit("decided"), "statement_id", "outcome")
    errors = _error_lines(fetches, F.col("line")).select("session_id", line_time(F.col("value")), F.lit("log_error"), "line_no", "value")
    return changes.union(submitted).union(decided).union(errors)


def session_results(polls: DataFrame, statement_polls: DataFrame, fetches: DataFrame, registry: DataFrame,
                    timeout_s: int = DEFAULT_START_TIMEOUT_S) -> DataFrame:
    """One row per polled session: its day, cluster, user and kind, how its start and its
    statements went, and the errors in its log. Counts are 0 where there is nothing; user and
    kind are null for sessions that were never listed."""
    readiness = session_readiness(polls, timeout_s)
    latency = session_start_latency(readiness).select("session_id", F.col("seconds").alias("start_seconds"))
    last = latest_session_state(polls).select("session_id", "last_state")
    users = registry.select(F.col("id").alias("session_id"), "user_name", "kind")
    ran = statement_outcomes(statement_polls, fields=()).groupBy("session_id").agg(
        F.count(F.lit(1)).alias("statements"), F.count_if(F.col("outcome").isin(CODE_ERROR, ABORTED)).alias("failed_statements"))
    errors = _error_lines(fetches, F.lit(True)).groupBy("session_id").agg(F.count(F.lit(1)).alias("error_lines"))
    joined = readiness
    for side in (latency, last, users, ran, errors):
        joined = joined.join(side, "session_id", "left")
    counts = (F.coalesce(c, F.lit(0)).alias(c) for c in ("statements", "failed_statements", "error_lines"))
    return joined.select(utc_date(F.col("started_at")).alias("day"), "session_id", "cluster", "user_name", "kind", "outcome",
                         "start_seconds", "last_state", *counts)


def session_cleanup_plan(listed: DataFrame, registry: DataFrame, polls: DataFrame, statement_polls: DataFrame, progress_polls: DataFrame,
                         decisions: DataFrame) -> DataFrame:
    """What deleting each ``listed`` session would interrupt: its unfinished statements, when it was
    last active, and the requests that would attach to it (``decisions`` with their user_name).

    A session is active while it is busy or a statement of it is polled."""
    finished = F.coalesce(F.col("state").isin("available", *STATEMENT_ABORT_STATES), F.lit(False))
    stated = (p.select(*KEY, "ts", finished.alias("done")) for p in (statement_polls, progress_polls))
    per_statement = next(stated).union(next(stated)).groupBy(*KEY).agg(F.bool_or("done").alias("done"), F.max("ts").alias("ts"))
    ran = per_statement.groupBy("session_id").agg(F.count_if(~F.col("done")).alias("unfinished_statements"), F.max("ts").alias("_ran"))
    busy = polls.where(clean_state(F.col("state")) == "busy").groupBy("session_id").agg(F.max("ts").alias("_busy"))
    attached = decisions.where(F.col("action") == "attach").groupBy("session_id").agg(
        F.count(F.lit(1)).alias("attach_requests"), F.countDistinct(F.when(F.col("user_name") != "", F.col("user_name"))).alias("attach_users"))
    ids = listed.select(F.col("id").alias("session_id")).where("session_id is not null").distinct()
    joined = ids.join(registry.select(F.col("id").alias("session_id"), "cluster", "state", "user_name"), "session_id")
    for side in (ran, busy, attached):
        joined = joined.join(side, "session_id", "left")
    unfinished, requests, users = (F.coalesce(c, F.lit(0)).alias(c) for c in ("unfinished_statements", "attach_requests", "attach_users"))
    return joined.select("session_id", "cluster", "state", "user_name", unfinished, F.greatest("_ran", "_busy").alias("last_active"), requests, users)
