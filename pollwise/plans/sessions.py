"""Jobs over session polls: start outcomes, states, lifetimes, lateness, concurrency."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pollwise.operators import polls as P
from pollwise.operators import readiness as Rd
from pollwise.operators import reuse
from pollwise.plans import inputs
from pollwise.schemas import DEFAULT_START_TIMEOUT_S

READINESS_COLUMNS = ["session_id", "started_at", "outcome", "decided_seq", "decided_ts"]


def _readiness(spark: SparkSession, base: str) -> DataFrame:
    return Rd.session_readiness(inputs.polls(spark, base), DEFAULT_START_TIMEOUT_S)


def session_readiness(spark: SparkSession, base: str) -> DataFrame:
    """First deciding poll of every session start (900 s timeout): ready, failed, timeout or
    pending, with its seq and time."""
    return _readiness(spark, base).select(*READINESS_COLUMNS)


def session_start_latency(spark: SparkSession, base: str) -> DataFrame:
    """Seconds from start to the first idle poll, for sessions that became ready."""
    return Rd.session_start_latency(_readiness(spark, base))


def start_latency_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate start-latency quantiles per cluster and day."""
    return Rd.start_latency_quantiles(Rd.session_start_latency(_readiness(spark, base)))


def readiness_daily_summary(spark: SparkSession, base: str) -> DataFrame:
    """Sessions per UTC day of start, cluster and start outcome."""
    return Rd.readiness_daily_summary(_readiness(spark, base))


def failure_rate_by_user(spark: SparkSession, base: str) -> DataFrame:
    """Per user: sessions started and the share that failed or timed out."""
    return Rd.failure_rate_by_user(_readiness(spark, base), inputs.registry(spark, base))


def top_failing_users(spark: SparkSession, base: str) -> DataFrame:
    """Users with the most failed or timed-out starts (top five, ties kept)."""
    return Rd.top_failing_users(failure_rate_by_user(spark, base))


def latest_session_state(spark: SparkSession, base: str) -> DataFrame:
    """Per polled session: last known cleaned state, time of the last poll and number of distinct
    polls."""
    return P.latest_session_state(inputs.polls(spark, base))


def session_state_durations(spark: SparkSession, base: str) -> DataFrame:
    """Seconds and polls per session and cleaned state, each poll lasting until the next one."""
    return P.session_state_durations(inputs.polls(spark, base))


def daily_usage_by_user(spark: SparkSession, base: str) -> DataFrame:
    """Seconds and core hours for which each user's sessions held executors on each day, and how
    much of that they were idle."""
    return P.daily_usage_by_user(inputs.polls(spark, base), inputs.registry(spark, base))


def state_transition_counts(spark: SparkSession, base: str) -> DataFrame:
    """Changes of cleaned state between consecutive known-state polls, counted per cluster: how
    sessions move through their life cycle."""
    return P.state_transition_counts(inputs.polls(spark, base))


def session_lifetimes(spark: SparkSession, base: str) -> DataFrame:
    """For sessions seen ending: the first terminal state, when it was seen and seconds since the
    start."""
    return P.session_lifetimes(inputs.polls(spark, base))


def late_poll_report(spark: SparkSession, base: str) -> DataFrame:
    """Per cluster and UTC day: polls, polls more than an hour late, and the largest lag, to size
    stream watermarks."""
    return P.late_poll_report(inputs.polls(spark, base))


def busy_episodes(spark: SparkSession, base: str) -> DataFrame:
    """Maximal runs of consecutive busy polls per session, with first and last time and length."""
    return P.busy_episodes(inputs.polls(spark, base))


def concurrent_sessions_peak(spark: SparkSession, base: str) -> DataFrame:
    """Peak number of simultaneously live sessions per cluster and UTC hour, for capacity planning."""
    return P.concurrent_sessions_peak(inputs.polls(spark, base))


def state_value_audit(spark: SparkSession, base: str) -> DataFrame:
    """Raw state values of both poll tables with counts, whether they are known states and whether
    they are already clean."""
    return P.state_value_audit(inputs.polls(spark, base), inputs.statement_polls(spark, base))


def hourly_session_states(spark: SparkSession, base: str) -> DataFrame:
    """Live sessions per cluster, hour and state as of the hour start."""
    return P.hourly_session_states(inputs.polls(spark, base))


def cluster_outages(spark: SparkSession, base: str) -> DataFrame:
    """Stretches in which every session start on a cluster failed, to tell a broken cluster from a broken job."""
    return Rd.cluster_outages(_readiness(spark, base), inputs.registry(spark, base))


def missed_session_reuse(spark: SparkSession, base: str) -> DataFrame:
    """Session starts that an idle session of the same user could have spared, and how long each took."""
    return reuse.missed_session_reuse(inputs.polls(spark, base), inputs.registry(spark, base))
