"""Session starts that an idle session of the same user made needless."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pollwise.functions import clean_state, seconds_between
from pollwise.operators.readiness import session_readiness
from pollwise.operators.sequence import sequence_scan
from pollwise.schemas import DEFAULT_START_TIMEOUT_S

#: Spells shorter than 2 to this many microseconds (71 years) can be looked up.
_LEVELS = 51


def idle_spells(polls: DataFrame) -> DataFrame:
    """Spans of time [from, to) in microseconds in which a session's newest known state was idle.

    The newest state at an instant is that of the highest seq polled until then. The last spell
    of a session ends just after its last poll."""
    state = clean_state(F.col("state"))
    seen = polls.select("poll_id", "session_id", F.unix_micros("ts").alias("from"),
                        F.when(state.isNotNull(), F.struct("seq", state.alias("state"))).alias("known"))
    scanned = sequence_scan(seen, "session_id", "from", lead=["from"], running_max={"newest": F.col("known")}, distinct_on="poll_id")
    spans = scanned.select("session_id", "from", F.coalesce("next_from", F.col("from") + 1).alias("to"),
                           F.coalesce(F.col("newest.state") == "idle", F.lit(False)).alias("idle")).where("`to` > `from`")
    runs = sequence_scan(spans, "session_id", "from", running_max={"run": F.when(~F.col("idle"), F.col("from"))})
    return runs.where("idle").groupBy("session_id", "run").agg(F.min("from").alias("from"), F.max("to").alias("to")).drop("run")


def _covering(points: DataFrame, spans: DataFrame, group: list[str]) -> DataFrame:
    """For each of ``points`` (id, at), how many ``spans`` (id, from, to) of its ``group`` cover it,
    and the highest id among them.

    Every span is cut into blocks whose length is a power of two and which start at a multiple of
    it, a few per power. A point lies in one block of each length, so it finds its spans by their
    blocks, which are counted beforehand: no point meets every span of a busy group."""
    levels = F.explode(F.sequence(F.lit(0), F.lit(_LEVELS - 1))).alias("level")
    cut = spans.select(*group, "id", "from", "to", levels).select(
        *group, "id", "level", F.expr("-shiftright(-`from`, level)").alias("low"), F.expr("shiftright(`to`, level)").alias("high")).where("low < high")
    ends = F.array(F.when(F.col("low") % 2 != 0, F.col("low")), F.when(F.col("high") % 2 != 0, F.col("high") - 1))
    blocks = cut.select(*group, "id", "level", F.explode(ends).alias("block")).where("block is not null").groupBy(*group, "level", "block").agg(
        F.count(F.lit(1)).alias("n"), F.max("id").alias("top"))
    held = points.select("id", *group, "at", levels).select("id", *group, "level", F.expr("shiftright(at, level)").alias("block"))
    return held.join(blocks, [*group, "level", "block"]).groupBy("id").agg(F.sum("n").alias("n"), F.max("top").alias("top"))


def missed_session_reuse(polls: DataFrame, registry: DataFrame, timeout_s: int = DEFAULT_START_TIMEOUT_S) -> DataFrame:
    """Sessions started while other sessions of their user on the same cluster were idle: how
    many, the highest id among them, and how long the needless start took.

    Sessions that no listing names a user for are left out. An idle session counts until its last
    poll. ``waited_seconds`` is null while the start is undecided."""
    users = registry.where("user_name != ''").select(F.col("id").alias("session_id"), "user_name")
    starts = session_readiness(polls, timeout_s).join(users, "session_id").withColumn("at", F.unix_micros("started_at"))
    group = ["cluster", "user_name"]
    spells = idle_spells(polls).join(starts.select("session_id", *group, "at"), "session_id").withColumnRenamed("session_id", "id")

    # No session can replace itself, so its spells leave out the instant of its own start;
    # sessions started at that very instant are looked up among each other.
    covers = (F.col("from") <= F.col("at")) & (F.col("at") < F.col("to"))
    pieces = F.when(covers, F.array(F.struct(F.col("from"), F.col("at").alias("to")), F.struct((F.col("at") + 1).alias("from"), F.col("to")))).otherwise(
        F.array(F.struct("from", "to")))
    others = spells.select("id", *group, F.inline(pieces)).where("`from` < `to`")
    found = _covering(starts.select(F.col("session_id").alias("id"), *group, "at"), others, group)
    at_once = spells.where(covers).select(F.col("id").alias("session_id"), F.col("id").alias("self"))
    peers = Window.partitionBy(*group, "at").orderBy("session_id")
    before, after = peers.rowsBetween(Window.unboundedPreceding, -1), peers.rowsBetween(1, Window.unboundedFollowing)
    joined = starts.join(at_once, "session_id", "left").select(
        "*", (F.count("self").over(before) + F.count("self").over(after)).alias("peers"),
        F.greatest(F.max("self").over(before), F.max("self").over(after)).alias("peer")).join(found.withColumnRenamed("id", "session_id"), "session_id", "left")
    return joined.select(
        "session_id", *group, "started_at", (F.coalesce("n", F.lit(0)) + F.col("peers")).alias("idle_sessions"),
        F.greatest("top", "peer").alias("reuse_session_id"), "outcome",
        seconds_between(F.col("started_at"), F.col("decided_ts")).alias("waited_seconds")).where("idle_sessions > 0")
