"""Analyses of session polls: last states, durations, transitions, lifetimes, lateness,
busy episodes, concurrency and a raw-state audit.

Scans that need a poll's neighbour within its session use :func:`sequence_scan`, which
splits long sessions into balanced buckets instead of one task per session.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pollwise.functions import clean_state, seconds_between, strip_space, utc_date
from pollwise.operators.sequence import sequence_scan
from pollwise.schemas import SESSION_STATES, STATEMENT_STATES, TERMINAL_SESSION_STATES
from pollwise.sources import once_per


def latest_session_state(polls: DataFrame) -> DataFrame:
    """Per session: cluster, last known clean state, time of the last poll, distinct polls."""
    st = clean_state(F.col("state"))
    marked = polls.select("session_id", "cluster", "seq", "ts", "poll_id", st.alias("_st"))
    return marked.groupBy("session_id").agg(
        F.min("cluster").alias("cluster"),
        F.max_by("_st", F.when(F.col("_st").isNotNull(), F.col("seq"))).alias("last_state"),
        F.max_by("ts", "seq").alias("last_ts"),
        F.countDistinct("poll_id").alias("n_polls"),
    )


def session_state_durations(polls: DataFrame) -> DataFrame:
    """Seconds and polls per session and clean state ('unknown' for none), each poll lasting
    until the next poll of its session."""
    rows = polls.select(
        "poll_id", "session_id", "seq", "ts",
        F.coalesce(clean_state(F.col("state")), F.lit("unknown")).alias("state"))
    scanned = sequence_scan(rows, "session_id", "seq", lead=["ts"], distinct_on="poll_id")
    # Summed as whole microseconds, so the total is exact whatever the summation order.
    dur_us = F.coalesce(F.unix_micros("next_ts") - F.unix_micros("ts"), F.lit(0))
    return scanned.groupBy("session_id", "state").agg(
        (F.sum(dur_us) / F.lit(1_000_000.0)).alias("seconds"), F.count(F.lit(1)).alias("polls"))


def daily_usage_by_user(polls: DataFrame, registry: DataFrame, cores: int = 4) -> DataFrame:
    """Per UTC day and user (null for sessions never listed): sessions that held executors, for
    how many seconds, how many of them idle, and the core hours of ``cores`` cores each.

    A poll's state lasts until the session's next poll; only ended sessions hold nothing. Time
    across midnight is split between the days, in whole microseconds, so the days of a session
    add up to its usage exactly."""
    day_us = 86_400_000_000
    state = F.coalesce(clean_state(F.col("state")), F.lit(""))
    scanned = sequence_scan(polls.select("poll_id", "session_id", "seq", "ts", state.alias("state")), "session_id", "seq",
                            lead=["ts"], distinct_on="poll_id")
    held = scanned.where(~F.col("state").isin(*TERMINAL_SESSION_STATES)).select(
        "session_id", F.col("state") == "idle", F.unix_micros("ts"), F.unix_micros("next_ts")).toDF("session_id", "idle", "from", "to").where("`to` > `from`")
    first, last = (F.floor(c / day_us) for c in (F.col("from"), F.col("to") - 1))
    split = held.select("*", F.explode(F.sequence(first, last)).alias("n"))
    spent = F.least(F.col("to"), (F.col("n") + 1) * day_us) - F.greatest(F.col("from"), F.col("n") * day_us)
    per_session = split.groupBy("session_id", "n").agg(F.sum(spent).alias("held"), F.sum(F.when(F.col("idle"), spent).otherwise(0)).alias("idle"))
    users = registry.select(F.col("id").alias("session_id"), "user_name")
    held_s = F.sum("held") / 1_000_000.0
    return per_session.join(users, "session_id", "left").groupBy(F.date_from_unix_date(F.col("n").cast("int")).alias("day"), "user_name").agg(
        F.count(F.lit(1)).alias("sessions"), held_s.alias("held_seconds"), (F.sum("idle") / 1_000_000.0).alias("idle_seconds"),
        (held_s * cores / 3600).alias("core_hours"))


def state_transition_counts(polls: DataFrame) -> DataFrame:
    """Changes of clean state between consecutive known-state polls, per cluster."""
    known = polls.select(
        "poll_id", "session_id", "cluster", "seq", clean_state(F.col("state")).alias("state")
    ).where(F.col("state").isNotNull())
    scanned = sequence_scan(known, "session_id", "seq", lag=["state"], distinct_on="poll_id")
    moves = scanned.where(F.col("prev_state").isNotNull() & (F.col("prev_state") != F.col("state")))
    return moves.groupBy("cluster", F.col("prev_state").alias("from_state"), F.col("state").alias("to_state")).agg(
        F.count(F.lit(1)).alias("n"))


def session_lifetimes(polls: DataFrame) -> DataFrame:
    """For sessions seen in a terminal state: that state, when, and seconds since the start."""
    st = clean_state(F.col("state"))
    terminal = polls.select("session_id", "seq", "ts", "started_at", st.alias("_st")).where(
        F.col("_st").isin(*TERMINAL_SESSION_STATES))
    ends = terminal.groupBy("session_id").agg(
        F.min_by(F.struct("_st", "ts", "started_at"), "seq").alias("_e"))
    return ends.select(
        "session_id", F.col("_e._st").alias("final_state"), F.col("_e.ts").alias("ended_at"),
        seconds_between(F.col("_e.started_at"), F.col("_e.ts")).alias("seconds"))


def late_poll_report(polls: DataFrame, late_after_s: int = 3600) -> DataFrame:
    """Per cluster and UTC day of observation: polls, polls later than the limit, max lag."""
    lag = seconds_between(F.col("ts"), F.col("ingested_at"))
    distinct = once_per(polls, "poll_id").select("cluster", "ts", lag.alias("_lag"))
    return distinct.groupBy("cluster", utc_date(F.col("ts")).alias("day")).agg(
        F.count(F.lit(1)).alias("polls"),
        F.count(F.when(F.col("_lag") > late_after_s, F.lit(1))).alias("late"),
        F.max("_lag").alias("max_lag"))


def busy_episodes(polls: DataFrame) -> DataFrame:
    """Maximal runs of consecutive busy polls per session: first and last time, length."""
    rows = polls.select(
        "poll_id", "session_id", "seq", "ts",
        (F.coalesce(clean_state(F.col("state")), F.lit("")) == "busy").alias("busy"))
    # All polls of one run share the seq of the last non-busy poll before them (null for a
    # run that opens the session), carried forward by a running maximum.
    carried = sequence_scan(rows, "session_id", "seq", distinct_on="poll_id",
                            running_max={"_run": F.when(~F.col("busy"), F.col("seq"))})
    runs = carried.where(F.col("busy"))
    return runs.groupBy("session_id", "_run").agg(
        F.min("ts").alias("started"), F.max("ts").alias("ended"), F.count(F.lit(1)).alias("polls")
    ).drop("_run")


def concurrent_sessions_peak(polls: DataFrame) -> DataFrame:
    """Peak number of live sessions per cluster and UTC hour.

    A session is live from its start to its last poll, both included. The sweep runs over
    +1 (start), probe (each hour start) and -1 (end) events per cluster, ordered by time and
    then by that kind, so a running sum gives the live count at every event. The peak of an
    hour is the largest count at its probe or just after one of its starts.
    """
    life = polls.groupBy("session_id").agg(
        F.min("cluster").alias("cluster"), F.min("started_at").alias("_from"), F.max("ts").alias("_to"))
    hour_us = 3_600_000_000
    starts = life.select("cluster", F.unix_micros("_from").alias("_t"), F.lit(0).alias("_kind"), F.lit(1).alias("_d"))
    ends = life.select("cluster", F.unix_micros("_to").alias("_t"), F.lit(2).alias("_kind"), F.lit(-1).alias("_d"))
    span = life.groupBy("cluster").agg(F.min(F.unix_micros("_from")).alias("_lo"), F.max(F.unix_micros("_to")).alias("_hi"))
    probes = span.select(
        "cluster",
        F.explode(F.sequence(F.col("_lo") - F.pmod("_lo", F.lit(hour_us)),
                             F.col("_hi") - F.pmod("_hi", F.lit(hour_us)), F.lit(hour_us))).alias("_t"),
        F.lit(1).alias("_kind"), F.lit(0).alias("_d"))
    events = starts.unionByName(ends).unionByName(probes).withColumn("_o", F.col("_t") * 4 + F.col("_kind"))
    swept = sequence_scan(events, "cluster", "_o", running_sum={"_live": F.col("_d")})
    candidates = swept.where(F.col("_kind") <= 1)
    hour = F.timestamp_micros(F.col("_t") - F.pmod("_t", F.lit(hour_us)))
    peaks = candidates.groupBy("cluster", hour.alias("hour")).agg(F.max("_live").cast("bigint").alias("peak"))
    return peaks.where(F.col("peak") > 0)


def state_value_audit(session_polls: DataFrame, statement_polls: DataFrame) -> DataFrame:
    """Per table and raw state: polls, whether the clean state is known, whether raw is clean."""

    def audit(df: DataFrame, table: str, known_states) -> DataFrame:
        counts = once_per(df.select("poll_id", "state"), "poll_id").groupBy("state").agg(F.count(F.lit(1)).alias("n"))
        clean = clean_state(F.col("state"))
        return counts.select(
            F.lit(table).alias("table_name"), "state", "n",
            F.coalesce(clean.isin(*known_states), F.lit(False)).alias("known"),
            F.coalesce(F.col("state") == F.lower(strip_space(F.col("state"))), F.lit(False)).alias("exact"))

    return audit(session_polls, "session_polls", SESSION_STATES).unionByName(
        audit(statement_polls, "statement_polls", STATEMENT_STATES))


def orphan_poll_sessions(polls: DataFrame, entries: DataFrame) -> DataFrame:
    """Polled sessions whose id no listing entry carries: cluster and distinct polls.

    Polls are reduced to one row per session (with a map-side partial step) before the
    anti-join, so a session with a large share of the polls does not land in one task.
    """
    listed = entries.where(F.col("id").isNotNull()).select(F.col("id").alias("session_id")).distinct()
    per_session = polls.groupBy("session_id").agg(
        F.min("cluster").alias("cluster"), F.countDistinct("poll_id").alias("polls"))
    return per_session.join(listed, on="session_id", how="left_anti")


def listing_poll_reconciliation(polls: DataFrame, entries: DataFrame) -> DataFrame:
    """Compare each listing entry's state with the session's latest poll with a state at or
    before the listing time; one row per entry whose cleaned states disagree or that has no poll yet.

    Entries and polls are merged into one time-ordered event stream per session; a running
    maximum carries the latest poll (time, state) forward to each entry, which is an exact
    as-of join without pairing every entry with every poll.
    """
    poll_events = polls.select(
        F.col("session_id"), F.col("cluster"), F.unix_micros("ts").alias("_t"), F.lit(0).alias("_kind"),
        F.struct(F.lit(0).cast("bigint").alias("a"), F.col("poll_id").alias("b"), F.lit(0).alias("c")).alias("_uid"),
        F.when(clean_state(F.col("state")).isNotNull(),
               F.struct(F.unix_micros("ts").alias("t"), F.col("seq").alias("seq"),
                        clean_state(F.col("state")).alias("state"))).alias("_poll"),
        F.lit(None).cast("bigint").alias("page_id"), F.lit(None).cast("int").alias("pos"),
        F.lit(None).cast("timestamp").alias("fetched_at"), F.lit(None).cast("string").alias("listed_state"))
    entry_events = entries.where(F.col("id").isNotNull()).select(
        F.col("id").alias("session_id"), F.col("cluster"), F.unix_micros("fetched_at").alias("_t"),
        F.lit(1).alias("_kind"),
        F.struct(F.lit(1).cast("bigint").alias("a"), F.col("page_id").alias("b"), F.col("pos").alias("c")).alias("_uid"),
        F.lit(None).cast(poll_events.schema["_poll"].dataType).alias("_poll"),
        "page_id", "pos", "fetched_at", F.col("state").alias("listed_state"))
    # Re-delivered polls share their poll_id; entries are unique per (page_id, pos). The
    # copies are dropped inside the scan's own shuffle.
    events = poll_events.unionByName(entry_events).withColumn("_o", F.col("_t") * 2 + F.col("_kind"))
    scanned = sequence_scan(events, "session_id", "_o", running_max={"_last": F.col("_poll")}, distinct_on="_uid")
    listed = scanned.where(F.col("_kind") == 1)
    listed_clean = F.coalesce(clean_state(F.col("listed_state")), F.lit("unknown"))
    polled_clean = F.coalesce(F.col("_last.state"), F.lit("unknown"))
    finding = (
        F.when(F.col("_last").isNull(), F.lit("no_poll_yet"))
        .when(listed_clean == polled_clean, F.lit("agree"))
        .otherwise(F.lit("disagree"))
    )
    report = listed.select(
        "session_id", "cluster", "page_id", "pos", "fetched_at",
        F.col("listed_state"), F.col("_last.state").alias("polled_state"),
        F.timestamp_micros(F.col("_last.t")).alias("polled_at"),
        ((F.col("_t") - F.col("_last.t")) / F.lit(1_000_000.0)).alias("poll_age_s"),
        finding.alias("finding"))
    return report.where(F.col("finding") != "agree")


__all__ = [
    "latest_session_state", "session_state_durations", "daily_usage_by_user", "state_transition_counts", "session_lifetimes",
    "late_poll_report", "busy_episodes", "concurrent_sessions_peak", "state_value_audit",
    "orphan_poll_sessions", "listing_poll_reconciliation", "hourly_session_states",
]


def hourly_session_states(polls: DataFrame) -> DataFrame:
    """Live sessions per cluster, UTC hour start and state as of that instant.

    A session is live from its start to its last poll, both included. At each hour start
    it is live for, its state is the cleaned state of its latest known-state poll observed
    at or before that instant ('unknown' when there is none yet). Hour probes and polls are
    merged into one time-ordered scan per session, and a running maximum carries the
    latest poll forward: an exact as-of lookup without pairing probes with polls.
    """
    hour_us = 3_600_000_000
    life = polls.groupBy("session_id").agg(
        F.min("cluster").alias("cluster"), F.min(F.unix_micros("started_at")).alias("_from"),
        F.max(F.unix_micros("ts")).alias("_to"))
    first_hour = F.col("_from") - F.pmod("_from", F.lit(hour_us)) + F.when(
        F.pmod("_from", F.lit(hour_us)) == 0, F.lit(0)).otherwise(F.lit(hour_us))
    last_hour = F.col("_to") - F.pmod("_to", F.lit(hour_us))
    probes = life.where(first_hour <= last_hour).select(
        "session_id", "cluster", F.explode(F.sequence(first_hour, last_hour, F.lit(hour_us))).alias("_t"),
        F.lit(1).alias("_kind"), F.lit(None).cast("bigint").alias("_id"),
        F.lit(None).cast("struct<t:bigint,seq:bigint,state:string>").alias("_poll"))
    st = clean_state(F.col("state"))
    known = polls.where(st.isNotNull()).select(
        "session_id", "cluster", F.unix_micros("ts").alias("_t"), F.lit(0).alias("_kind"),
        F.col("poll_id").alias("_id"),
        F.struct(F.unix_micros("ts").alias("t"), F.col("seq").alias("seq"), st.alias("state")).alias("_poll"))
    events = known.unionByName(probes).withColumn("_o", F.col("_t") * 2 + F.col("_kind")).withColumn(
        "_uid", F.struct(F.col("_kind"), F.coalesce(F.col("_id"), F.col("_t"))))
    scanned = sequence_scan(events, "session_id", "_o", running_max={"_last": F.col("_poll")}, distinct_on="_uid")
    at_hour = scanned.where(F.col("_kind") == 1).select(
        "cluster", F.timestamp_micros("_t").alias("hour"),
        F.coalesce(F.col("_last.state"), F.lit("unknown")).alias("state"))
    return at_hour.groupBy("cluster", "hour", "state").agg(F.count(F.lit(1)).alias("sessions"))
