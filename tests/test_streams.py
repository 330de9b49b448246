"""Streaming jobs: stopped and restarted from their checkpoints, fed in several files, they
end with the same table as the batch rule over the whole input."""

import os
import time
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import support
from pollwise.streaming import jobs

SCALE = "sf0.01"


def write_parts(src_file, folder, parts, reverse=False):
    """Store a table as ``parts`` files in its stored order (or reversed), oldest first."""
    table = pq.read_table(src_file)
    n = table.num_rows
    bounds = [round(i * n / parts) for i in range(parts + 1)]
    pieces = [table.slice(bounds[i], bounds[i + 1] - bounds[i]) for i in range(parts)]
    if reverse:
        pieces = pieces[::-1]
    paths = []
    base = time.time() - 1000
    for i, piece in enumerate(pieces):
        path = os.path.join(folder, f"part-{i:05d}.parquet")
        paths.append((path, piece, base + i))
    return paths


def feed(paths, upto):
    for path, piece, mtime in paths[:upto]:
        if not os.path.exists(path):
            pq.write_table(piece, path)
            os.utime(path, (mtime, mtime))


def run_in_two_parts(tmp_path, table, runner, parts=4, reverse=False, scale=SCALE):
    src = tmp_path / "source"
    src.mkdir()
    work = str(tmp_path / "work")
    paths = write_parts(os.path.join(support.data_dir(scale), f"{table}.parquet"), str(src), parts, reverse)
    feed(paths, parts // 2)
    runner(str(src), work)
    feed(paths, parts)
    second = runner(str(src), work)
    third = runner(str(src), work)
    return second, third


def check(spark, df, name, where=None, scale=SCALE):
    sql = support.expected_sql(name)
    if where:
        sql = f"SELECT * FROM ({sql}) WHERE {where}"
        df = df.where(where)
    problem = support.diff(df, support.duck(support.data_dir(scale)), sql)
    assert problem is None, problem


def same(a, b):
    assert support.canon_rows(support.spark_rows(a)) == support.canon_rows(support.spark_rows(b))


@pytest.mark.parametrize("scale", [SCALE, "odd"])
def test_poll_ingest_restart(spark, tmp_path, scale):
    second, third = run_in_two_parts(
        tmp_path, "session_polls", lambda s, w: jobs.run_poll_ingest(spark, s, w, max_files_per_trigger=1),
        scale=scale)
    check(spark, second, "poll_ingest", scale=scale)
    same(second, third)
    from pollwise.schemas import SESSION_POLLS
    from pollwise.streaming import KeyedChangeTable

    quarantine = KeyedChangeTable(str(tmp_path / "work" / "quarantine"), ["poll_id"], SESSION_POLLS).read(spark)
    con = support.duck(support.data_dir(scale))
    want = con.sql("SELECT count(DISTINCT poll_id) FROM session_polls "
                   "WHERE nullif(lower(regexp_replace(state, '^\\s+|\\s+$', '', 'g')), '') IS NULL").fetchall()[0][0]
    assert quarantine.count() == want == quarantine.select("poll_id").distinct().count()


def test_poll_rate_stream_restart(spark, tmp_path):
    second, third = run_in_two_parts(
        tmp_path, "session_polls", lambda s, w: jobs.run_poll_rate_stream(spark, s, w, max_files_per_trigger=1))
    check(spark, second, "poll_rate_stream")
    same(second, third)


@pytest.mark.parametrize("scale", [SCALE, "odd"])
def test_failure_alert_stream_restart(spark, tmp_path, scale):
    second, third = run_in_two_parts(
        tmp_path, "session_polls",
        lambda s, w: jobs.run_failure_alert_stream(spark, s, w, max_files_per_trigger=1, compact_every=3), parts=8,
        scale=scale)
    assert (tmp_path / "work" / "alerts_snapshots").exists()
    check(spark, second, "failure_alert_stream", scale=scale)
    same(second, third)


def test_polls_beyond_the_watermark_raise_an_error_in_every_run(spark, tmp_path):
    """Polls made up for the test: the second file is weeks older than the first."""
    (tmp_path / "source").mkdir()

    def add(day, i):
        rows = spark.range(5).selectExpr(f"id + {10 * i} poll_id", "'c' cluster", "id session_id", "id seq", f"timestamp'2026-03-{day} 10:00:00' started_at",
                                         f"timestamp'2026-03-{day} 10:00:00' ts", "'idle' state", f"timestamp'2026-03-{day} 10:00:00' ingested_at")
        path = tmp_path / "source" / f"{i}.parquet"
        pq.write_table(rows.toArrow(), path)
        os.utime(path, (time.time() - 100 + i, time.time() - 100 + i))

    def run():
        return jobs.run_poll_rate_stream(spark, str(tmp_path / "source"), str(tmp_path / "work"), max_files_per_trigger=1)

    add(20, 1)
    run()
    add("01", 2)
    for _ in range(3):
        with pytest.raises(RuntimeError, match="5 polls came more than 2 days late"):
            run()


TABLES = ("session_polls", "statement_polls", "log_pages", "listing_pages")


def test_nightly_loads_replace_only_the_days_they_touch(spark, tmp_path):
    """Many loads, with records of all tables in reverse order, end with the table of one load."""
    folder = support.data_dir("odd")
    parts = {}
    for name in TABLES:
        (tmp_path / name).mkdir()
        parts[name] = write_parts(f"{folder}/{name}.parquet", str(tmp_path / name), 3, reverse=True)
    sources = {name: str(tmp_path / name) for name in TABLES}

    def load(upto):
        for name in TABLES:
            feed(parts[name], upto)
        return jobs.run_nightly_session_load(spark, sources, str(tmp_path / "work"))

    def files():
        return {(str(p), p.stat().st_mtime_ns) for p in (tmp_path / "work" / "days").rglob("*.parquet")}

    load(1)
    load(3)
    before = files()
    table = load(3)
    assert files() == before
    problem = support.diff(table, support.duck(folder), support.expected_sql("nightly_session_load"))
    assert problem is None, problem

    # A late poll made up for the test: it ends a session, and nothing else changes.
    late = pq.read_table(f"{folder}/session_polls.parquet").slice(0, 1).to_pydict()
    late = {**late, "poll_id": [-1], "seq": [10 ** 18], "state": ["Killed"]}
    pq.write_table(pa.Table.from_pydict(late, pq.read_schema(f"{folder}/session_polls.parquet")), tmp_path / "session_polls" / "late.parquet")
    rows = {r.session_id: r for r in table.collect()}
    changed = {r.session_id: r for r in load(3).collect()}
    session = late["session_id"][0]
    assert {k for k in rows if rows[k] != changed[k]} == {session} and changed[session].last_state == "killed"
    touched = {Path(path).parent.name for path, _ in files() ^ before}
    assert touched == {f"day={rows[session].day}"}
