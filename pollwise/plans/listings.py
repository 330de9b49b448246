"""Jobs over the session listing and the session-id requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pollwise.operators import listing as L
from pollwise.operators import resolve as R
from pollwise.operators import session_history as H
from pollwise.operators.polls import listing_poll_reconciliation as _reconcile
from pollwise.operators.polls import orphan_poll_sessions as _orphans
from pollwise.plans import inputs
from pollwise.plans.streams import work_dir
from pollwise.sources.tables import read_table, table_path


def session_listing(spark: SparkSession, base: str) -> DataFrame:
    """Sessions of each cluster's latest listing snapshot (its newest 3-hour UTC slot of valid
    replies), with id, state, kind, application and user as the listing command prints them."""
    return L.session_listing(inputs.listing_pages(spark, base), inputs.entries(spark, base))


def session_registry_merge(spark: SparkSession, base: str) -> DataFrame:
    """Merge the listings into a stored table of sessions keyed by id: the newest entry wins, with
    first and last sighting and how many replies listed it. Any split or repetition of the
    replies gives the same table."""
    path = work_dir(spark, "session_registry", table_path(base, "listing_pages"))
    return L.merge_registry(path, inputs.entries(spark, base))


def sessions_owned_by(spark: SparkSession, base: str, user_name: str = "svc_reports") -> DataFrame:
    """Listing entries whose effective owner (owner, else proxyUser, else proxyUserName) is exactly
    ``user_name``; case, accents and spaces matter."""
    return L.sessions_owned_by(inputs.entries(spark, base), user_name)


def latest_session_per_user(spark: SparkSession, base: str) -> DataFrame:
    """Highest listed session id of every effective owner, in any state: the session the log
    command falls back to for a user."""
    return L.latest_session_per_user(inputs.entries(spark, base))


def session_kind_mix(spark: SparkSession, base: str) -> DataFrame:
    """Known sessions per cluster and kind (pyspark, spark, sql, ...), from the current-state
    table."""
    return L.session_kind_mix(inputs.registry(spark, base))


def daily_active_users(spark: SparkSession, base: str) -> DataFrame:
    """Distinct effective owners per cluster and UTC day of the listings."""
    return L.daily_active_users(inputs.entries(spark, base))


def distinct_users_approx(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct owners per cluster over the whole listing history (HyperLogLog++, within
    a few percent), with the exact number of owned entries."""
    return L.distinct_users_approx(inputs.entries(spark, base))


def listing_page_completeness(spark: SparkSession, base: str) -> DataFrame:
    """Per listing snapshot: replies, malformed replies, the announced session total and the
    positions received, to spot snapshots with missing pages."""
    return L.listing_page_completeness(inputs.listing_pages(spark, base), inputs.entries(spark, base))


def snapshot_state_counts(spark: SparkSession, base: str) -> DataFrame:
    """Distinct sessions per lower-cased state in every listing snapshot: a time series of cluster
    load as the service reports it."""
    return L.snapshot_state_counts(inputs.entries(spark, base))


def resolve_session_ids(spark: SparkSession, base: str) -> DataFrame:
    """A session for every request from ranked sources: command-line id, forced id, the two saved-
    id files, then the user's latest listed session; unresolved when none applies."""
    latest = L.latest_session_per_user(inputs.entries(spark, base))
    return R.resolve_session_ids(inputs.requests(spark, base), latest)


def resolution_source_counts(spark: SparkSession, base: str) -> DataFrame:
    """Requests and distinct users per resolution source, to see how often users rely on saved ids
    or the latest-session fallback."""
    return R.resolution_source_counts(resolve_session_ids(spark, base))


def invalid_saved_ids(spark: SparkSession, base: str) -> DataFrame:
    """Saved session-id texts the resolver must skip, and why: blank, or not an integer."""
    return R.invalid_saved_ids(inputs.requests(spark, base))


def attach_or_create_decision(spark: SparkSession, base: str) -> DataFrame:
    """Whether each run reuses its saved session or creates a new one, and why: no saved id, never
    listed, terminal, not idle, or idle."""
    return R.attach_or_create_decision(inputs.requests(spark, base), inputs.registry(spark, base))


def orphan_poll_sessions(spark: SparkSession, base: str) -> DataFrame:
    """Polled sessions that no listing ever shows, with their poll counts: a consistency check
    between the two sources."""
    return _orphans(inputs.polls(spark, base), inputs.entries(spark, base))


def listing_poll_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    """Listing entries whose state disagrees with the latest poll at that moment."""
    return _reconcile(inputs.polls(spark, base), inputs.entries(spark, base))


def session_cleanup_plan(spark: SparkSession, base: str) -> DataFrame:
    """What deleting every listed session would interrupt, and who still relies on each of them."""
    entries, requests = inputs.entries(spark, base), inputs.requests(spark, base)
    registry = L.session_registry(entries)
    decisions = R.attach_or_create_decision(requests, registry).join(requests.select("request_id", "user_name"), "request_id")
    return H.session_cleanup_plan(L.session_listing(inputs.listing_pages(spark, base), entries), registry, inputs.polls(spark, base),
                                  inputs.statement_polls(spark, base), read_table(spark, base, "progress_polls"), decisions)
