"""Statement outcomes and the analyses built on them.

A statement poll decides when its state is exactly ``available`` (``code_error`` when the
output carries a non-empty ename or evalue, else ``ok``) or one of error, dead, cancelling,
cancelled (``aborted``). The lowest-seq deciding poll wins; without one the statement is
pending. States are compared case-sensitively.

Deciding polls are a small share of all polls, so the value-carrying aggregate runs only
over them; every statement key comes from a key-only hash aggregate, and the two meet in
one equi-join on the statement key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pollwise.functions import clean_state, count_occurrences, error_template, seconds_between, utc_date
from pollwise.operators.sequence import sequence_scan
from pollwise.schemas import ABORTED, CODE_ERROR, OK, PENDING, STATEMENT_ABORT_STATES

KEY = ["session_id", "statement_id"]
OUTPUT_FIELDS = ("text", "ename", "evalue")


def _nonempty(c):
    return c.isNotNull() & (c != "")


def decision_columns():
    """Per statement poll: (decides, outcome, text, ename, evalue), the last four with ''
    defaults. ``decides`` is true for polls whose state is final."""
    out = F.col("output")
    ename, evalue = out.getField("ename"), out.getField("evalue")
    decides = (F.col("state") == "available") | F.col("state").isin(*STATEMENT_ABORT_STATES)
    outcome = (
        F.when((F.col("state") == "available") & (_nonempty(ename) | _nonempty(evalue)), F.lit(CODE_ERROR))
        .when(F.col("state") == "available", F.lit(OK))
        .when(F.col("state").isin(*STATEMENT_ABORT_STATES), F.lit(ABORTED))
    )
    text = out.getField("data").getItem("text/plain")
    return (decides, outcome, F.coalesce(text, F.lit("")), F.coalesce(ename, F.lit("")),
            F.coalesce(evalue, F.lit("")))


def statement_decisions(polls: DataFrame, fields: Sequence[str] = OUTPUT_FIELDS) -> DataFrame:
    """Deciding polls only: key, seq, ts, outcome and the output ``fields`` ('' defaults)."""
    decides, outcome, *values = decision_columns()
    named = dict(zip(OUTPUT_FIELDS, values, strict=True))
    return polls.where(decides).select(*KEY, "seq", "ts", outcome.alias("outcome"), *(named[f].alias(f) for f in fields))


def statement_outcomes(polls: DataFrame, with_times: bool = False, fields: Sequence[str] = OUTPUT_FIELDS) -> DataFrame:
    """One row per (session_id, statement_id): outcome, decided_seq and the output ``fields``.

    Name only the fields that are needed: output text is by far the largest part of a poll,
    and it is neither read nor shuffled when left out. With ``with_times`` the row also
    carries ``submitted`` (first poll time) and ``decided_ts``.
    """
    keys_aggs = [F.min("ts").alias("submitted")] if with_times else []
    keys = polls.groupBy(*KEY).agg(*keys_aggs) if keys_aggs else polls.select(*KEY).distinct()
    decided = statement_decisions(polls, fields).groupBy(*KEY).agg(
        F.min_by(F.struct("seq", "ts", "outcome", *fields), "seq").alias("_d"))
    joined = keys.join(decided, on=KEY, how="left")
    cols = [
        *KEY,
        F.coalesce(F.col("_d.outcome"), F.lit(PENDING)).alias("outcome"),
        F.col("_d.seq").alias("decided_seq"),
        *(F.coalesce(F.col(f"_d.{f}"), F.lit("")).alias(f) for f in fields),
    ]
    if with_times:
        cols += ["submitted", F.col("_d.ts").alias("decided_ts")]
    return joined.select(*cols)


def statement_latency(outcomes_with_times: DataFrame) -> DataFrame:
    """Seconds from a statement's first poll to its deciding poll, decided statements only."""
    return outcomes_with_times.where(F.col("outcome") != PENDING).select(
        *KEY, "outcome", "submitted",
        seconds_between(F.col("submitted"), F.col("decided_ts")).alias("seconds"))


def statement_latency_quantiles(latency: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50 and p95 of statement latency per UTC day of submission and outcome."""
    q = F.percentile_approx("seconds", [0.5, 0.95], accuracy)
    return (
        latency.groupBy(utc_date(F.col("submitted")).alias("day"), "outcome")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select("day", "outcome", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"))
    )


def error_name_counts(outcomes: DataFrame) -> DataFrame:
    """Per error name of code_error statements: statements and distinct sessions."""
    return outcomes.where(F.col("outcome") == CODE_ERROR).groupBy("ename").agg(
        F.count(F.lit(1)).alias("statements"), F.countDistinct("session_id").alias("sessions"))


def error_message_templates(outcomes: DataFrame) -> DataFrame:
    """Error messages of code_error statements grouped by template, with the least example."""
    errors = outcomes.where(F.col("outcome") == CODE_ERROR).select("evalue")
    return errors.groupBy(error_template(F.col("evalue")).alias("template")).agg(
        F.count(F.lit(1)).alias("n"), F.min("evalue").alias("example"))


def statement_output_search(outcomes: DataFrame, term: str) -> DataFrame:
    """Statements whose output text contains ``term`` ignoring case, with match counts."""
    hits = outcomes.where(F.col("text") != "").select(*KEY, count_occurrences(F.col("text"), term).alias("occurrences"))
    return hits.where(F.col("occurrences") > 0)


def repeated_code_submissions(polls: DataFrame) -> DataFrame:
    """Source texts submitted as two or more statements, compared byte for byte."""
    per_statement = polls.groupBy("code", *KEY).agg(F.min("ts").alias("_first"))
    return (
        per_statement.groupBy("code").agg(
            F.count(F.lit(1)).alias("statements"),
            F.countDistinct("session_id").alias("sessions"),
            F.min("_first").alias("first_submitted"))
        .where(F.col("statements") >= 2)
    )


def largest_outputs_top_k(outcomes: DataFrame, k: int = 10) -> DataFrame:
    """The k statements with the longest output text, ties by session then statement id.

    ``orderBy(...).limit(k)`` runs as a distributed top-k (each task keeps k rows); the
    ranking window then numbers only those k rows.
    """
    sized = outcomes.select(*KEY, F.length("text").cast("bigint").alias("chars"))
    top = sized.orderBy(F.desc("chars"), "session_id", "statement_id").limit(k)
    w = Window.orderBy(F.desc("chars"), "session_id", "statement_id")
    return top.select(F.row_number().over(w).alias("rank"), *KEY, "chars")


def job_run_report(readiness: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Per polled session: start outcome, first statement and its outcome, overall status."""
    first_stmt = outcomes.groupBy("session_id").agg(
        F.min_by(F.struct("statement_id", "outcome"), "statement_id").alias("_s"))
    joined = readiness.select("session_id", F.col("outcome").alias("readiness")).join(
        first_stmt, on="session_id", how="left")
    ready = F.col("readiness") == "ready"
    stmt_id = F.when(ready, F.col("_s.statement_id"))
    stmt_outcome = F.when(ready, F.col("_s.outcome"))
    status = (
        F.when(F.col("readiness") == "failed", F.lit("session_failed"))
        .when(F.col("readiness") == "timeout", F.lit("session_timeout"))
        .when(F.col("readiness") == "pending", F.lit("session_pending"))
        .when(stmt_outcome.isNull(), F.lit("no_statement"))
        .when(stmt_outcome == OK, F.lit("ok"))
        .when(stmt_outcome == CODE_ERROR, F.lit("statement_error"))
        .when(stmt_outcome == ABORTED, F.lit("statement_aborted"))
        .otherwise(F.lit("statement_pending"))
    )
    return joined.select("session_id", "readiness", stmt_id.alias("statement_id"),
                         stmt_outcome.alias("statement_outcome"), status.alias("status"))


def statement_queue_wait(polls: DataFrame) -> DataFrame:
    """Seconds each statement waited before it started: from its first poll to its first
    poll (by seq) whose cleaned state is known and not 'waiting'; null if it never started."""
    st = clean_state(F.col("state"))
    marked = polls.select(*KEY, "seq", "ts", F.when(st.isNotNull() & (st != "waiting"), F.col("seq")).alias("_s"))
    agg = marked.groupBy(*KEY).agg(F.min("ts").alias("submitted"), F.min_by("ts", "_s").alias("started"))
    return agg.select(*KEY, "submitted", "started", seconds_between(F.col("submitted"), F.col("started")).alias("wait_s"))



def session_statement_mix(outcomes: DataFrame) -> DataFrame:
    """Per session: statements submitted and how many ended ok, with a code error, aborted,
    or are still pending."""
    def n(label):
        return F.count(F.when(F.col("outcome") == label, F.lit(1))).alias(label)

    return outcomes.groupBy("session_id").agg(
        F.count(F.lit(1)).alias("statements"), n(OK), n(CODE_ERROR), n(ABORTED), n(PENDING))


def user_statement_summary(outcomes: DataFrame, registry: DataFrame) -> DataFrame:
    """Per listed user (null for sessions never listed): sessions with statements,
    statements, and how many ended with a code error or were aborted."""
    users = registry.select(F.col("id").alias("session_id"), "user_name")
    per_session = outcomes.groupBy("session_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count(F.when(F.col("outcome") == CODE_ERROR, F.lit(1))).alias("_e"),
        F.count(F.when(F.col("outcome") == ABORTED, F.lit(1))).alias("_a"))
    joined = per_session.join(users, on="session_id", how="left")
    return joined.groupBy("user_name").agg(
        F.count(F.lit(1)).alias("sessions"), F.sum("_n").alias("statements"),
        F.sum("_e").alias("code_errors"), F.sum("_a").alias("aborted"))


def failed_code_recovery(polls: DataFrame) -> DataFrame:
    """For every failed or aborted statement, the next submitted statement, in any session, that
    ran the same code successfully; null where there is none.

    Failures and successes of one code form a line in time that is read backwards, carrying
    the nearest later success along, so no failure is paired with every success. Codes are
    compared by their SHA-256 digest."""
    codes = polls.groupBy(*KEY).agg(F.min(F.sha2(F.encode("code", "utf-8"), 256)).alias("_code"))
    ended = statement_outcomes(polls, True, ()).where(F.col("outcome") != PENDING).join(codes, KEY)
    ok = F.col("outcome") == OK
    at = F.unix_micros(F.when(ok, F.col("submitted")).otherwise(F.col("decided_ts")))
    # At one instant the failure is read before the success, which therefore isn't later.
    events = ended.withColumn("_o", -2 * at - F.when(ok, 0).otherwise(1))
    success = F.when(ok, F.struct((-at).alias("t"), (-F.col("session_id")).alias("session"), (-F.col("statement_id")).alias("statement")))
    found = sequence_scan(events, "_code", "_o", running_max={"_next": success}).where(~ok)
    recovered = F.timestamp_micros(-F.col("_next.t"))
    return found.select(
        *KEY, "outcome", F.col("decided_ts").alias("failed_at"), (-F.col("_next.session")).alias("recovered_session_id"),
        (-F.col("_next.statement")).alias("recovered_statement_id"), recovered.alias("recovered_at"),
        seconds_between(F.col("decided_ts"), recovered).alias("seconds"))


def statement_progress_stalls(polls: DataFrame, stall_s: int = 900) -> DataFrame:
    """Runs of consecutive 'running' polls of a statement, longer than ``stall_s`` seconds, in
    which the progress never rises. Polls without a known state or progress are left out."""
    known = polls.select(*KEY, "poll_id", "seq", "ts", clean_state(F.col("state")).alias("state"), "progress").where(
        "state is not null and progress is not null")
    distinct = known.repartition(*KEY).dropDuplicates([*KEY, "seq", "poll_id"])
    order = Window.partitionBy(*KEY).orderBy("seq")
    goes_on = (F.lag("state").over(order) == "running") & (F.col("progress") <= F.lag("progress").over(order))
    marked = distinct.select("*", F.lead("state").over(order).alias("_next"),
                             F.when(~F.coalesce(goes_on, F.lit(False)), F.col("seq")).alias("_opens"))
    runs = marked.withColumn("_run", F.max("_opens").over(order)).where(F.col("state") == "running")
    stalls = runs.groupBy(*KEY, "_run").agg(
        F.min("ts").alias("stalled_at"), seconds_between(F.min("ts"), F.max("ts")).alias("seconds"),
        F.count(F.lit(1)).alias("polls"), F.max_by("progress", "seq").alias("progress"), F.max_by("_next", "seq").alias("next_state"))
    return stalls.where(F.col("seconds") > stall_s).drop("_run")
