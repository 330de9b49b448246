"""Stored session logs and the analyses over them.

Fetches of one session overlap; the stored log keeps, for every (session_id, line_no), the
text of the covering fetch with the greatest fetched_at, then fetch_id. That rule is a
maximum, so merging fetches in any split, order or more than once gives the same store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pollwise.functions import log_level, log_message
from pollwise.operators.joins import skew_join
from pollwise.operators.sequence import hot_key_rows, sequence_scan
from pollwise.operators.upsert import merge_into
from pollwise.schemas import DEFAULT_LOG_LINES, PENDING, READY, TIMEOUT
from pollwise.sources.logs import log_lines

STORE_KEY = ["session_id", "line_no"]
_HOT_ROWS = 1_000
_APP_ID = r"application_[0-9]+_[0-9]+"


def log_store_versions(lines: DataFrame) -> DataFrame:
    """Stored form of the log: one row per key with the winning line and its version
    (fetched_at, fetch_id), which later merges compare against."""
    return lines.groupBy(*STORE_KEY).agg(
        F.max_by(F.struct("line", "fetched_at", "fetch_id"), F.struct("fetched_at", "fetch_id")).alias("_w")
    ).select(*STORE_KEY, "_w.line", "_w.fetched_at", "_w.fetch_id")


def merge_log_store(path: str, lines: DataFrame) -> DataFrame:
    """Merge fetched lines into the log stored at ``path``, newer fetches over older ones;
    returns it as :func:`session_log_store` does. A stretch of 1,000 lines shares a bucket."""
    changes = lines.select(*STORE_KEY, "line", "fetched_at", "fetch_id")
    return merge_into(path, changes, ["session_id", F.floor(F.col("line_no") / 1000)], log_store_versions).select(*STORE_KEY, "line")


def session_log_store(lines: DataFrame) -> DataFrame:
    """One row per (session_id, line_no) covered by a fetch, with the newest fetch's text."""
    return log_store_versions(lines).select(*STORE_KEY, "line")


def _fetch_starts(fetches: DataFrame) -> DataFrame:
    """Fetches by session and first line, with the end of the longest; most share a few starts."""
    lines = F.coalesce(F.array_size("log"), F.lit(0))
    return fetches.groupBy("session_id", "from_line").agg(
        F.countDistinct("fetch_id").alias("fetches"),
        F.countDistinct(F.when(lines == 0, F.col("fetch_id"))).alias("empty_fetches"),
        F.max("total").alias("max_total"), F.max(F.col("from_line") + lines).alias("end"))


def _covered_ranges(starts: DataFrame) -> DataFrame:
    """Disjoint ranges (session_id, start, end) of the line numbers that fetches returned.

    From one start to the next, lines are covered up to the farthest end seen so far."""
    scanned = sequence_scan(starts.select("session_id", "from_line", "end"), "session_id", "from_line",
                            lead=["from_line"], running_max={"_far": F.col("end")})
    return scanned.select("session_id", F.col("from_line").alias("start"),
                          F.least("_far", "next_from_line").alias("end")).where("end > start")


def log_excerpt(fetches: DataFrame, n: int = DEFAULT_LOG_LINES, side: str = "head") -> DataFrame:
    """Each session's ``n`` lowest (head) or highest (tail) stored line numbers with their text."""
    return excerpt_versions(fetches, n, side).select(*STORE_KEY, "line")


def newest_tail(versions: DataFrame, n: int = DEFAULT_LOG_LINES) -> DataFrame:
    """The ``n`` highest lines of each session from any number of line versions, newest text first.

    A line among the highest of all is among the highest of every part that holds it. Tails
    of parts, as :func:`excerpt_versions` gives them, therefore combine to the tail of the whole."""
    place = F.row_number().over(Window.partitionBy("session_id").orderBy(F.desc("line_no")))
    return log_store_versions(versions).withColumn("_place", place).where(F.col("_place") <= n).drop("_place")


def excerpt_versions(fetches: DataFrame, n: int, side: str) -> DataFrame:
    """The lines of :func:`log_excerpt` with the fetch that each text comes from.

    Where the excerpt ends follows from the fetches' line ranges; the fetched arrays are cut
    there before their lines are spread out, so no other text is sorted or moved.
    """
    if side not in ("head", "tail"):
        raise ValueError("side must be 'head' or 'tail'")
    head = side == "head"
    ranges = _covered_ranges(_fetch_starts(fetches)).withColumn("_o", F.col("start") if head else -F.col("start"))
    counted = sequence_scan(ranges, "session_id", "_o", running_sum={"_lines": F.col("end") - F.col("start")})
    over = F.col("_lines") - n
    bound = F.min(F.col("end") - over) if head else F.max(F.col("start") + over)
    bounds = counted.where(over > 0).groupBy("session_id").agg(bound.alias("_bound"))

    before = F.least(F.greatest(F.col("_bound") - F.col("from_line"), F.lit(0)), F.array_size("log")).cast("int")
    skipped = F.lit(0) if head else before
    kept = before if head else F.array_size("log") - before
    cut = F.col("_bound").isNotNull() & F.col("log").isNotNull()
    shortened = fetches.join(bounds, "session_id", "left").select(
        "fetch_id", "session_id", "fetched_at",
        F.when(cut, F.col("from_line") + skipped).otherwise(F.col("from_line")).alias("from_line"),
        F.when(cut, F.slice("log", skipped + 1, kept)).otherwise(F.col("log")).alias("log"))
    return log_store_versions(log_lines(shortened))


def log_level_counts(store: DataFrame) -> DataFrame:
    """Stored lines per session and severity level ('NONE' for unleveled lines)."""
    return store.groupBy("session_id", log_level(F.col("line")).alias("level")).agg(F.count(F.lit(1)).alias("n"))


def log_error_lines(store: DataFrame) -> DataFrame:
    """Stored lines at level ERROR or FATAL, or mentioning 'Exception' or 'Error:'."""
    leveled = store.select(*STORE_KEY, "line", log_level(F.col("line")).alias("level"))
    hit = (F.col("level").isin("ERROR", "FATAL") | F.col("line").contains("Exception")
           | F.col("line").contains("Error:"))
    return leveled.where(hit)


def application_ids_from_logs(store: DataFrame) -> DataFrame:
    """Application ids each session's stored log mentions, first line and lines mentioning."""
    found = store.select(
        "session_id", "line_no",
        F.explode(F.array_distinct(F.regexp_extract_all(F.col("line"), F.lit(_APP_ID), 0))).alias("app_id"))
    return found.groupBy("session_id", "app_id").agg(
        F.min("line_no").alias("first_line_no"), F.count(F.lit(1)).alias("n_lines"))


def log_fetch_coverage(fetches: DataFrame) -> DataFrame:
    """Per session: fetches, empty fetches, the greatest announced total, and how many line
    numbers below it were retrieved, are missing, or lie beyond it."""
    starts = _fetch_starts(fetches)
    stats = starts.groupBy("session_id").agg(
        F.sum("fetches").alias("fetches"), F.sum("empty_fetches").alias("empty_fetches"),
        F.max("max_total").alias("max_total"))
    inside = F.least("end", "max_total") - F.greatest(F.col("start"), F.lit(0))
    beyond = F.col("end") - F.greatest("start", "max_total")
    counted = _covered_ranges(starts).join(stats.select("session_id", "max_total"), "session_id").groupBy("session_id").agg(
        F.sum(F.greatest(inside, F.lit(0))).alias("covered"), F.sum(F.greatest(beyond, F.lit(0))).alias("beyond"))
    covered, beyond = (F.coalesce(F.col(c), F.lit(0)) for c in ("covered", "beyond"))
    return stats.join(counted, "session_id", "left").select(
        "session_id", "fetches", "empty_fetches", "max_total", covered.alias("covered"),
        (F.col("max_total") - covered).alias("missing"), beyond.alias("beyond"))


def with_details(rows: DataFrame, registry: DataFrame) -> DataFrame:
    """Add state, app_id and user_name of each row's session; null if it was never listed."""
    details = registry.select(F.col("id").alias("session_id"), "state", "app_id", "user_name")
    return rows.join(details, "session_id", "left")


def attach_excerpt(rows: DataFrame, excerpt: DataFrame) -> DataFrame:
    """Every row of ``rows`` once per excerpt line of its session (session_id), or once with
    null line_no and line when the session has no stored lines.

    A row fans out to up to 2,000 lines, so rows that share one session are spread over
    several tasks from a thousand on."""
    hot = min(_HOT_ROWS, hot_key_rows(rows, _HOT_ROWS))
    return skew_join(rows, excerpt.select(*STORE_KEY, "line"), "session_id", how="left", hot_rows=hot)


def failure_report(failures: DataFrame, registry: DataFrame, excerpt: DataFrame) -> DataFrame:
    """Attach session details and the excerpt of the stored log to each failure.

    ``failures`` holds (session_id, reason), a few rows per session at most. One row per
    failure and excerpt line; a failure without stored lines keeps one row with null line_no
    and line.
    """
    report = with_details(failures.select("session_id", "reason"), registry).join(excerpt, "session_id", "left")
    return report.select("session_id", "reason", "state", "app_id", "user_name", "line_no", "line")


def session_failure_causes(failed: DataFrame, registry: DataFrame, store: DataFrame) -> DataFrame:
    """Failed session starts (readiness rows) grouped by the first ERROR or FATAL line of their
    log, digits masked; the cause is null where the log has no such line."""
    errors = store.where(log_level(F.col("line")).isin("ERROR", "FATAL"))
    first = errors.groupBy("session_id").agg(F.min_by("line", "line_no").alias("_line"))
    users = registry.select(F.col("id").alias("session_id"), F.when(F.col("user_name") != "", F.col("user_name")).alias("user_name"))
    cause = F.regexp_replace(log_message(F.col("_line")), "[0-9]+", "#")
    return failed.join(first, "session_id", "left").join(users, "session_id", "left").groupBy(cause.alias("cause")).agg(
        F.count(F.lit(1)).alias("sessions"), F.count_if(F.col("outcome") == TIMEOUT).alias("timeouts"),
        F.countDistinct("cluster").alias("clusters"), F.countDistinct("user_name").alias("users"),
        F.min("started_at").alias("first_started"), F.max("started_at").alias("last_started"),
        F.min("session_id").alias("example_session_id"))


def failure_log_signatures(readiness: DataFrame, store: DataFrame) -> DataFrame:
    """Log lines, with numbers masked, by the share of failed and of ready session starts whose
    stored log has them; lines that no failed session has are left out.

    A session counts once for a line however often it is logged."""
    decided = readiness.where(F.col("outcome") != PENDING).select("session_id", (F.col("outcome") != READY).alias("failed"))
    masked = F.regexp_replace("line", "[0-9]+", "#").alias("template")
    found = store.where(F.col("line").isNotNull()).select("session_id", masked).distinct().join(decided, "session_id")
    failed = F.col("failed")
    logged = found.select("session_id", "failed").distinct().agg(
        F.struct(F.count_if(failed).alias("failed"), F.count_if(~failed).alias("ready"))).scalar()
    counts = found.groupBy("template").agg(
        F.count_if(failed).alias("failed_sessions"), F.count_if(~failed).alias("ready_sessions"),
        F.min(F.when(failed, F.col("session_id"))).alias("example_session_id"))
    return counts.where(F.col("failed_sessions") > 0).select(
        "template", "failed_sessions", "ready_sessions", (F.col("failed_sessions") / logged["failed"]).alias("failed_share"),
        (F.col("ready_sessions") / F.nullif(logged["ready"], F.lit(0))).alias("ready_share"), "example_session_id")
