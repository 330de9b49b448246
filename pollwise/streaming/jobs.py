"""Streaming jobs. Each reads a record table as a stream of its files, keeps its checkpoint
under ``work_dir``, runs until the files present are processed (``availableNow``), and
returns its output table. Running a job again resumes from its checkpoint.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, LongType, StringType, StructField, StructType, TimestampType

from pollwise.functions import clean_state, utc_date
from pollwise.operators.listing import session_registry
from pollwise.operators.logs import STORE_KEY, excerpt_versions, log_store_versions, newest_tail
from pollwise.operators.readiness import start_decision_code, start_outcome_label
from pollwise.operators.session_history import session_results
from pollwise.operators.statements import KEY as STATEMENT_KEY
from pollwise.operators.statements import decision_columns
from pollwise.schemas import (
    DEFAULT_LOG_LINES, DEFAULT_START_TIMEOUT_S, FAILED, FAILURE_POLL_STATES, LISTING_PAGES, PENDING, SESSION_POLLS, TIMEOUT,
)
from pollwise.sources import listing_entries, log_lines, parse_listing_pages, stream_table
from pollwise.streaming.upsert import CombinedTable, KeyedChangeTable

_log = logging.getLogger(__name__)


def _run(writer, name: str) -> int:
    """Run over the files present; returns how many rows came too late for the watermark."""
    query = writer.trigger(availableNow=True).queryName(name).start()
    late = {}
    while True:  # only the latest reports are kept, so they are read while the query runs
        ended = query.awaitTermination(1)
        late |= {p["batchId"]: sum(s["numRowsDroppedByWatermark"] for s in p["stateOperators"]) for p in query.recentProgress}
        if ended:
            break
    if query.exception() is not None:
        raise query.exception()
    return sum(late.values())


def _empty_or_read(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return spark.createDataFrame([], schema)


def ingest_polls(polls: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split polls into (kept, quarantined): kept rows carry the cleaned state (lower-cased,
    trimmed); quarantined rows, whose state is null or blank, keep the raw state. Copies
    are not removed here; the keyed tables the ingest job writes keep one row per poll_id."""
    cols = SESSION_POLLS.fieldNames()
    kept = polls.withColumn("state", clean_state(F.col("state"))).where(F.col("state").isNotNull())
    held = polls.where(clean_state(F.col("state")).isNull())
    return kept.select(*cols), held.select(*cols)


def run_poll_ingest(spark: SparkSession, source: str, work_dir: str,
                    max_files_per_trigger: int | None = 1000,
                    compact_every: int | None = 200) -> DataFrame:
    """Load polls into a table: one row per poll_id with its state cleaned (lower-cased,
    trimmed); polls without a usable state go to a quarantine table, once per poll_id.

    Re-delivered copies may arrive in any order and any batch, so they are not dropped by a
    watermark (which would also drop rows stored out of order). Each micro-batch removes
    the copies it holds and appends to two tables keyed by poll_id
    (:class:`KeyedChangeTable`), whose reads keep one row per poll_id. The result does not
    depend on batch sizes, order or restarts, and no state grows with the stream.
    """
    table = KeyedChangeTable(f"{work_dir}/polls", ["poll_id"], SESSION_POLLS, compact_every)
    quarantine = KeyedChangeTable(f"{work_dir}/quarantine", ["poll_id"], SESSION_POLLS, compact_every)

    def write(batch: DataFrame, batch_id: int) -> None:
        distinct = batch.dropDuplicates(["poll_id"]).persist()
        kept, held = ingest_polls(distinct)
        table.write_batch(kept, batch_id)
        quarantine.write_batch(held, batch_id)
        distinct.unpersist()

    polls = stream_table(spark, source, "session_polls", max_files_per_trigger)
    _run(polls.writeStream.foreachBatch(write).option("checkpointLocation", f"{work_dir}/checkpoint"),
         "poll_ingest")
    return table.read(spark).select(*SESSION_POLLS.fieldNames())


def hourly_poll_rates(polls: DataFrame, delay: str = "2 days") -> DataFrame:
    """Polls and failure polls per cluster and UTC hour, each poll_id once; with a
    watermark on poll time, an hour is final once the watermark passes its end."""
    distinct = polls.withWatermark("ts", delay).dropDuplicates(["poll_id", "ts"])
    failed = clean_state(F.col("state")).isin(*FAILURE_POLL_STATES)
    rates = distinct.groupBy("cluster", F.window("ts", "1 hour")).agg(
        F.count(F.lit(1)).alias("polls"), F.count(F.when(failed, F.lit(1))).alias("failed_polls"))
    return rates.select("cluster", F.col("window.start").alias("window_start"), "polls", "failed_polls")


def run_poll_rate_stream(spark: SparkSession, source: str, work_dir: str, delay: str = "2 days",
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Hourly polls and failure polls per cluster, one final row per window once the
    watermark on poll time passes the window's end.

    All files present are one batch by default: the watermark moves between batches, and files
    may be taken in another order than their rows' times. Polls that still come later than
    ``delay`` would be missing from the counts, so they raise an error, then and in every later
    run over the same work folder."""
    out = hourly_poll_rates(stream_table(spark, source, "session_polls", max_files_per_trigger), delay)
    out_dir = f"{work_dir}/rates"
    late = _run(out.writeStream.outputMode("append").format("parquet").option("path", out_dir)
                .option("checkpointLocation", f"{work_dir}/checkpoint"), "poll_rate_stream")
    counted = StructType([StructField("late", LongType())])
    if late:
        spark.createDataFrame([(late,)], counted).write.mode("append").parquet(f"{work_dir}/late")
    late = _empty_or_read(spark, f"{work_dir}/late", counted).agg(F.sum("late")).first()[0]
    if late:
        raise RuntimeError(f"{late} polls came more than {delay} late and are missing from {out_dir}; "
                           "count the source anew in another work folder or with a longer delay")
    schema = StructType([StructField("cluster", StringType()), StructField("window_start", TimestampType()),
                         StructField("polls", LongType()), StructField("failed_polls", LongType())])
    return _empty_or_read(spark, out_dir, schema)


def _readiness_aggregates(timeout_s: int):
    return [
        F.min("_dseq").alias("decided_seq"),
        F.min_by("_code", "_dseq").alias("_code"),
        F.min_by("ts", "_dseq").alias("decided_ts"),
    ]


def _with_decision(polls: DataFrame, timeout_s: int) -> DataFrame:
    return polls.withColumn("_code", start_decision_code(timeout_s)).withColumn(
        "_dseq", F.when(F.col("_code").isNotNull(), F.col("seq")))


def session_readiness_updates(polls: DataFrame, timeout_s: int = DEFAULT_START_TIMEOUT_S,
                              delay: str = "2 days") -> DataFrame:
    """Session readiness with a watermark on session start: in append mode a session's row
    is emitted once, when the watermark passes its start."""
    decided = _with_decision(polls, timeout_s)
    agg = decided.withWatermark("started_at", delay).groupBy("session_id", "started_at").agg(
        *_readiness_aggregates(timeout_s))
    return agg.select("session_id", "started_at", start_outcome_label(F.col("_code")).alias("outcome"),
                      "decided_seq", "decided_ts")


def run_session_readiness_stream(spark: SparkSession, source: str, work_dir: str,
                                 timeout_s: int = DEFAULT_START_TIMEOUT_S, delay: str = "2 days",
                                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Session readiness on polls as they arrive; a session's row is final and written once
    the watermark on session start passes it. Polls of an already written session are late
    and ignored; their number is logged. All files present are one batch by default, so that
    no session is passed before its polls were read."""
    out = session_readiness_updates(stream_table(spark, source, "session_polls", max_files_per_trigger),
                                    timeout_s, delay)
    out_dir = f"{work_dir}/readiness"
    late = _run(out.writeStream.outputMode("append").format("parquet").option("path", out_dir)
                .option("checkpointLocation", f"{work_dir}/checkpoint"), "session_readiness_stream")
    if late:
        _log.warning("%d polls of sessions that were already final were ignored", late)
    schema = StructType([StructField("session_id", LongType()), StructField("started_at", TimestampType()),
                         StructField("outcome", StringType()), StructField("decided_seq", LongType()),
                         StructField("decided_ts", TimestampType())])
    return _empty_or_read(spark, out_dir, schema)


ALERT_SCHEMA = StructType([
    StructField("session_id", LongType()), StructField("cluster", StringType()),
    StructField("outcome", StringType()), StructField("decided_seq", LongType()),
    StructField("decided_ts", TimestampType()),
])


def session_outcome_updates(polls: DataFrame, timeout_s: int = DEFAULT_START_TIMEOUT_S) -> DataFrame:
    """Current start outcome per session (session_id, cluster, outcome, decided_seq,
    decided_ts); in update mode each micro-batch emits the sessions it changed."""
    agg = _with_decision(polls, timeout_s).groupBy("session_id").agg(
        F.min("cluster").alias("cluster"), *_readiness_aggregates(timeout_s))
    return agg.select("session_id", "cluster", start_outcome_label(F.col("_code")).alias("outcome"),
                      "decided_seq", "decided_ts")


def run_failure_alert_stream(spark: SparkSession, source: str, work_dir: str,
                             timeout_s: int = DEFAULT_START_TIMEOUT_S,
                             max_files_per_trigger: int | None = 1000,
                             compact_every: int | None = 200) -> DataFrame:
    """One alert per session whose start failed or timed out, kept current as polls arrive.

    The per-session aggregate lives in the state store; every micro-batch upserts the
    sessions it changed. A late poll that decides earlier replaces the session's row, and
    an alert whose session turns out ready is withdrawn.
    """
    changes = session_outcome_updates(stream_table(spark, source, "session_polls", max_files_per_trigger), timeout_s)
    table = KeyedChangeTable(f"{work_dir}/alerts", ["session_id"], ALERT_SCHEMA, compact_every)
    _run(changes.writeStream.outputMode("update").foreachBatch(table.write_batch)
         .option("checkpointLocation", f"{work_dir}/checkpoint"), "failure_alert_stream")
    return table.read(spark).where(F.col("outcome").isin(FAILED, TIMEOUT))


STATEMENT_OUTCOME_SCHEMA = StructType([
    StructField("session_id", LongType()), StructField("statement_id", LongType()),
    StructField("outcome", StringType()), StructField("decided_seq", LongType()),
    StructField("text", StringType()), StructField("ename", StringType()), StructField("evalue", StringType()),
])


def first_decisions(outcomes: DataFrame) -> DataFrame:
    """One row per statement from any number of its rows: the decision with the lowest seq, or
    pending where there is none."""
    values = ["outcome", "text", "ename", "evalue"]
    first = outcomes.groupBy(*STATEMENT_KEY).agg(F.min("decided_seq").alias("decided_seq"), F.min_by(F.struct(*values), "decided_seq").alias("_d"))
    return first.select(*STATEMENT_KEY, "decided_seq", *(
        F.coalesce(F.col(f"_d.{c}"), F.lit(PENDING if c == "outcome" else "")).alias(c) for c in values))


def poll_decisions(polls: DataFrame) -> DataFrame:
    """What each poll says about its statement, in the form of outcomes; without a seq unless it decides."""
    decides, outcome, *output = decision_columns()
    return polls.select(*STATEMENT_KEY, F.when(decides, F.col("seq")).alias("decided_seq"), outcome.alias("outcome"),
                        *(F.when(decides, x).alias(c) for x, c in zip(output, ("text", "ename", "evalue"), strict=True)))


def run_statement_outcome_stream(spark: SparkSession, source: str, work_dir: str,
                                 max_files_per_trigger: int | None = 1000,
                                 compact_every: int | None = 200) -> DataFrame:
    """Statement outcomes kept current as statement polls arrive.

    A pending statement turns decided when a deciding poll arrives; a decided one keeps the
    lowest-seq deciding poll, also when that poll arrives after another deciding poll. Each
    batch stores its own decisions and the reader picks the first, so no output text is held
    in the stream's state.
    """
    table = CombinedTable(f"{work_dir}/outcomes", STATEMENT_KEY, STATEMENT_OUTCOME_SCHEMA, first_decisions, compact_every)
    polls = stream_table(spark, source, "statement_polls", max_files_per_trigger)
    _run(poll_decisions(polls).writeStream.foreachBatch(table.write_batch)
         .option("checkpointLocation", f"{work_dir}/checkpoint"), "statement_outcome_stream")
    return table.read(spark)


LOG_VERSIONS_SCHEMA = StructType([
    StructField("session_id", LongType()), StructField("line_no", LongType()), StructField("line", StringType()),
    StructField("fetched_at", TimestampType()), StructField("fetch_id", LongType()),
])


def run_log_line_stream(spark: SparkSession, source: str, work_dir: str,
                        max_files_per_trigger: int | None = 1000,
                        compact_every: int | None = 200) -> DataFrame:
    """Stored session logs kept current from log fetches as they arrive: per line number the
    text of the newest covering fetch (fetched_at, then fetch_id) wins, whatever the order
    in which fetches arrive. Each batch stores its newest texts and the reader picks among
    them, so no text is held in the stream's state."""
    table = CombinedTable(f"{work_dir}/lines", STORE_KEY, LOG_VERSIONS_SCHEMA, log_store_versions, compact_every)
    lines = log_lines(stream_table(spark, source, "log_pages", max_files_per_trigger))
    _run(lines.writeStream.foreachBatch(table.write_batch)
         .option("checkpointLocation", f"{work_dir}/checkpoint"), "log_line_stream")
    return table.read(spark).select(*STORE_KEY, "line")


def run_log_tail_stream(spark: SparkSession, source: str, work_dir: str, n: int = DEFAULT_LOG_LINES,
                        max_files_per_trigger: int | None = 1000,
                        compact_every: int | None = 50) -> DataFrame:
    """The last ``n`` lines of every session's log, kept current as log fetches arrive.

    The table is keyed by session and line number. Each batch adds its own last lines, cut out
    of the fetched arrays before they are spread out; lines that higher ones push out are no
    longer returned, and the next compaction leaves them behind. A session therefore never
    holds more than ``n`` lines per batch since then, however long its log is."""
    table = CombinedTable(f"{work_dir}/tails", ["session_id"], LOG_VERSIONS_SCHEMA, lambda rows: newest_tail(rows, n), compact_every)

    def write(batch: DataFrame, batch_id: int) -> None:
        table.write_batch(excerpt_versions(batch, n, "tail"), batch_id)

    fetches = stream_table(spark, source, "log_pages", max_files_per_trigger)
    _run(fetches.writeStream.foreachBatch(write).option("checkpointLocation", f"{work_dir}/checkpoint"), "session_log_tail_stream")
    return table.read(spark).select(*STORE_KEY, "line")


def _listed_ids(pages: DataFrame) -> DataFrame:
    return listing_entries(parse_listing_pages(pages)).select(F.col("id").alias("session_id"))


def run_nightly_session_load(spark: SparkSession, sources: Mapping[str, str], work_dir: str) -> DataFrame:
    """Bring the table of session results, one partition per UTC day of session start, up to date.

    ``sources`` has the paths of session_polls, statement_polls, log_pages and listing_pages. A
    load finds the sessions in records that no load has seen yet, and the days on which these
    sessions started; it works out those days anew from all records and replaces their
    partitions. Other days keep their files. So a late record corrects its session's row, and
    loads in any number, order or repetition lead to the same table."""
    path = f"{work_dir}/days"

    def load(batch: DataFrame, batch_id: int) -> None:
        tables = {name: spark.read.parquet(source) for name, source in sources.items()}
        polls = tables["session_polls"]
        named = batch.select("session_id").union(_listed_ids(batch.where("page is not null").select("page.*")))
        day = utc_date(F.col("started_at"))
        starts = polls.select("session_id", day.alias("day")).join(named.distinct(), "session_id", "left_semi")
        days = [r.day for r in starts.select("day").distinct().collect()]  # as many as the table has partitions at most
        if not days:
            return
        polls = polls.where(day.isin(days))
        wanted = polls.select("session_id").distinct()
        listed = listing_entries(parse_listing_pages(tables["listing_pages"])).join(
            wanted.withColumnRenamed("session_id", "id"), "id", "left_semi")
        statements, fetches = (tables[t].join(wanted, "session_id", "left_semi") for t in ("statement_polls", "log_pages"))
        rows = session_results(polls, statements, fetches, session_registry(listed))
        (rows.hint("rebalance", "day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("day").parquet(path))

    page = F.struct(*LISTING_PAGES.fieldNames())
    streams = []
    for name, source in sources.items():
        records = stream_table(spark, source, name)
        listing = name == "listing_pages"
        streams.append(records.select((F.lit(None).cast("long") if listing else F.col("session_id")).alias("session_id"),
                                      (page if listing else F.lit(None).cast(LISTING_PAGES)).alias("page")))
    _run(reduce(DataFrame.union, streams).writeStream.foreachBatch(load)
         .option("checkpointLocation", f"{work_dir}/checkpoint"), "nightly_session_load")
    return _empty_or_read(spark, path, SESSION_RESULTS).select(*SESSION_RESULTS.fieldNames())


SESSION_RESULTS = StructType([
    StructField("day", DateType()), StructField("session_id", LongType()), StructField("cluster", StringType()),
    StructField("user_name", StringType()), StructField("kind", StringType()), StructField("outcome", StringType()),
    StructField("start_seconds", DoubleType()), StructField("last_state", StringType()), StructField("statements", LongType()),
    StructField("failed_statements", LongType()), StructField("error_lines", LongType()),
])
