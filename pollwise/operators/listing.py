"""Analyses of the session listing: snapshots, the session registry, owners and users.

A snapshot is one cluster's replies within a 3-hour UTC slot of ``fetched_at`` (slots start
at 00:00, 03:00, ...). Entries come from :func:`pollwise.sources.listing_entries`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pollwise.functions import utc_date, utc_floor
from pollwise.operators.upsert import merge_into
from pollwise.sources.listing import effective_owner, shown_app_id, shown_user

SNAPSHOT_SECONDS = 3 * 3600


def snapshot_slot(col: str = "fetched_at"):
    return utc_floor(F.col(col), SNAPSHOT_SECONDS)


def session_summary(entries: DataFrame, *keep: str | Column) -> DataFrame:
    """The listing command's projection of every entry: the ``keep`` columns, then id,
    state, kind, application and user, with '' for missing strings (appId, else
    appInfo.applicationId; owner, else proxyUser)."""
    return entries.select(
        *keep,
        "id",
        F.coalesce("state", F.lit("")).alias("state"),
        F.coalesce("kind", F.lit("")).alias("kind"),
        shown_app_id(entries).alias("app_id"),
        shown_user(entries).alias("user_name"),
    )


def session_listing(pages: DataFrame, entries: DataFrame) -> DataFrame:
    """Sessions of each cluster's latest snapshot, as the listing command shows them.

    ``pages`` are parsed replies (one per page_id); only valid ones define the latest slot.
    """
    latest = pages.where(F.col("valid")).groupBy("cluster").agg(F.max(snapshot_slot()).alias("_slot"))
    shown = entries.withColumn("_slot", snapshot_slot()).join(latest, on=["cluster", "_slot"], how="inner")
    return session_summary(shown, "cluster")


def session_registry(entries: DataFrame) -> DataFrame:
    """Current state of every listed session id: the newest entry wins (greatest fetched_at,
    then page_id), plus first and last sighting and the number of replies listing it.

    The result depends only on the set of distinct entries, so loading replies in any split,
    order or more than once gives the same table (see :func:`merge_registry`).
    """
    with_id = entries.where(F.col("id").isNotNull())
    newest = F.max_by(
        F.struct(
            F.col("cluster"),
            F.coalesce("state", F.lit("")).alias("state"),
            F.coalesce("kind", F.lit("")).alias("kind"),
            shown_app_id(with_id).alias("app_id"),
            shown_user(with_id).alias("user_name"),
        ),
        F.struct("fetched_at", "page_id", "pos"),
    )
    reg = with_id.groupBy("id").agg(
        newest.alias("_n"),
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
        F.countDistinct("page_id").alias("times_seen"),
    )
    return reg.select("id", "_n.cluster", "_n.state", "_n.kind", "_n.app_id", "_n.user_name",
                      "first_seen", "last_seen", "times_seen")


def registry_rows(entries: DataFrame) -> DataFrame:
    """Entries in the form in which a stored registry keeps its rows: the shown columns and the
    version (last_seen, page_id, pos) they come from."""
    with_id = entries.where(F.col("id").isNotNull())
    return session_summary(with_id, "cluster", F.col("fetched_at").alias("first_seen"), F.col("fetched_at").alias("last_seen"), "page_id", "pos")


def newest_rows(rows: DataFrame) -> DataFrame:
    """One row per session id from any number of stored rows and new entries. Maxima and minima
    don't depend on order or repetition, so neither does a registry merged this way."""
    shown = ["cluster", "state", "kind", "app_id", "user_name", "page_id", "pos"]
    merged = rows.groupBy("id").agg(
        F.max_by(F.struct(*shown), F.struct("last_seen", "page_id", "pos")).alias("_n"),
        F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"))
    return merged.select("id", *(F.col(f"_n.{c}").alias(c) for c in shown), "first_seen", "last_seen").select(rows.columns)


def merge_registry(path: str, entries: DataFrame) -> DataFrame:
    """Merge listing entries into the registry stored under ``path``; returns it as
    :func:`session_registry` does.

    Which reply listed which session is a table of its own, with a short row for each such
    sighting. So replies are counted once however often they are merged, and the row of a
    session doesn't grow with the number of times it was listed."""
    table = merge_into(f"{path}/sessions", registry_rows(entries), ["id"], newest_rows)
    sightings = entries.where(F.col("id").isNotNull()).select("id", "page_id")
    seen = merge_into(f"{path}/sightings", sightings, ["id", "page_id"], DataFrame.distinct)
    times = seen.groupBy("id").agg(F.count(F.lit(1)).alias("times_seen"))
    return table.join(times, "id").select("id", "cluster", "state", "kind", "app_id", "user_name", "first_seen", "last_seen", "times_seen")


def sessions_owned_by(entries: DataFrame, user_name: str | None) -> DataFrame:
    """Entries whose effective owner equals ``user_name`` exactly; null or '' matches nothing."""
    cols = ["page_id", "pos", "id", "state", "kind", "owner", "proxy_user", "proxy_user_name"]
    if not user_name:
        return entries.select(*cols).where(F.lit(False))
    return entries.where(effective_owner(entries) == F.lit(user_name)).select(*cols)


def latest_session_per_user(entries: DataFrame) -> DataFrame:
    """Greatest listed session id of every effective owner."""
    owned = entries.select(effective_owner(entries).alias("user_name"), "id").where(
        F.col("user_name").isNotNull() & F.col("id").isNotNull())
    return owned.groupBy("user_name").agg(F.max("id").alias("session_id"))


def session_kind_mix(registry: DataFrame) -> DataFrame:
    """Known sessions per cluster and kind."""
    return registry.groupBy("cluster", "kind").agg(F.count(F.lit(1)).alias("sessions"))


def daily_active_users(entries: DataFrame) -> DataFrame:
    """Distinct effective owners per cluster and UTC day of the listing."""
    owned = entries.select("cluster", utc_date(F.col("fetched_at")).alias("day"),
                           effective_owner(entries).alias("_owner")).where(F.col("_owner").isNotNull())
    return owned.groupBy("cluster", "day").agg(F.countDistinct("_owner").alias("users"))


def distinct_users_approx(entries: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct effective owners per cluster (HyperLogLog++), and exact entries."""
    owned = entries.select("cluster", effective_owner(entries).alias("_owner")).where(F.col("_owner").isNotNull())
    return owned.groupBy("cluster").agg(
        F.approx_count_distinct("_owner", rsd).cast("bigint").alias("users"),
        F.count(F.lit(1)).alias("entries"))


def listing_page_completeness(pages: DataFrame, entries: DataFrame) -> DataFrame:
    """Per snapshot: replies, malformed replies, announced total, positions received, and
    whether all announced positions arrived."""
    page_stats = pages.groupBy("cluster", snapshot_slot().alias("slot")).agg(
        F.count(F.lit(1)).alias("pages"),
        F.count(F.when(~F.col("valid"), F.lit(1))).alias("malformed"),
        F.max(F.when(F.col("valid"), F.col("total"))).alias("announced"),
    )
    received = entries.groupBy("cluster", snapshot_slot().alias("slot")).agg(
        F.countDistinct(F.coalesce(F.col("reply_from"), F.col("from_offset")) + F.col("pos")).alias("received"))
    out = page_stats.join(received, on=["cluster", "slot"], how="left")
    received_n = F.coalesce(F.col("received"), F.lit(0)).cast("bigint")
    return out.select(
        "cluster", "slot", "pages", "malformed", "announced", received_n.alias("received"),
        (F.col("announced").isNotNull() & (received_n >= F.col("announced"))).alias("complete"))


def snapshot_state_counts(entries: DataFrame) -> DataFrame:
    """Distinct session ids per snapshot and lower-cased state ('' when missing)."""
    with_id = entries.where(F.col("id").isNotNull())
    return with_id.groupBy(
        "cluster", snapshot_slot().alias("slot"), F.coalesce(F.lower("state"), F.lit("")).alias("state")
    ).agg(F.countDistinct("id").alias("sessions"))
