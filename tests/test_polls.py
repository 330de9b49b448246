"""Poll audits, reconciliation, late files and listing bodies on small rows made up here."""

import datetime as dt
import os

import pytest

from pollwise.operators import polls as P
from pollwise.plans.streams import work_dir
from pollwise.sources import listing_entries, parse_listing_pages
from pollwise.streaming import jobs

POLLS = ("poll_id long, cluster string, session_id long, seq long, started_at timestamp, ts timestamp, "
         "state string, ingested_at timestamp")


def at(hour, minute=0):
    return dt.datetime(2026, 3, 1) + dt.timedelta(hours=hour, minutes=minute)


def polls(spark, *rows):
    """Rows of (session, time, state); the first is repeated, as a re-delivered copy."""
    found = [(i, "edge", s, i, at(0), t, state, t) for i, (s, t, state) in enumerate(rows)]
    return spark.createDataFrame(found + found[:1], POLLS)


def listing(spark, *bodies):
    pages = [(i, "edge", at(5), 0, x) for i, x in enumerate(bodies)]
    return parse_listing_pages(spark.createDataFrame(pages, "page_id long, cluster string, fetched_at timestamp, from_offset long, body string"))


def test_state_audit(spark):
    table = polls(spark, (1, at(1), "idle"), (1, at(2), "IDLE"), (1, at(3), ""), (1, at(4), None), (1, at(5), "odd"))
    found = {(r.table_name, r.state): (r.n, r.known, r.exact) for r in P.state_value_audit(table, table.where("false")).collect()}
    assert found == {("session_polls", k): v for k, v in {
        "idle": (1, True, True), "IDLE": (1, True, False), "": (1, False, True), None: (1, False, False), "odd": (1, False, True)}.items()}


def test_reconciliation_uses_the_last_known_state(spark):
    table = polls(spark, (1, at(1), "idle"), (1, at(2), None), (2, at(1), "busy"), (3, at(6), "idle"), (4, at(1), " Dead "))
    entries = listing_entries(listing(spark, '{"sessions":[{"id":1,"state":"idle"},{"id":2,"state":"idle"},{"id":3,"state":"idle"},{"id":4,"state":"dead"}]}'))
    found = {r.session_id: (r.finding, r.polled_state) for r in P.listing_poll_reconciliation(table, entries).collect()}
    assert found == {2: ("disagree", "busy"), 3: ("no_poll_yet", None)}


@pytest.mark.parametrize("body,valid,ids", [
    ('{"sessions":[{"id":1}]}{"b":2}', False, []), ('{"sessions":[{"id":1}]},{"b":2}', False, []), ('{"sessions":[{"id":1}]} x', False, []),
    ('{"sessions":[null,5,{"id":1}]}', True, [1]), (' {"sessions":[]} ', True, []), ("null", True, []), ("{}", True, []), ("", False, []), ("<html>", False, [])])
def test_listing_bodies(spark, body, valid, ids):
    parsed = listing(spark, body)
    assert parsed.first().valid == valid
    assert [r.id for r in listing_entries(parsed).collect()] == ids


def written(spark, folder, parts, order):
    """Store polls over several days as one file per part, with times of writing in ``order``."""
    os.makedirs(folder)
    for i in range(parts):
        row = polls(spark, *[(s, at(24 * i, s), "idle") for s in range(5)]).withColumn("poll_id", P.F.col("poll_id") + 100 * i)
        row.coalesce(1).write.parquet(f"{folder}-{i}")
        (name,) = [x for x in os.listdir(f"{folder}-{i}") if x.endswith(".parquet")]
        os.link(f"{folder}-{i}/{name}", f"{folder}/{i}.parquet")
        os.utime(f"{folder}/{i}.parquet", (1e9 + order[i], 1e9 + order[i]))


def test_files_in_any_order_give_whole_counts_or_an_error(spark, tmp_path):
    written(spark, f"{tmp_path}/polls", 8, [7, 0, 6, 1, 5, 2, 4, 3])
    whole = jobs.run_poll_rate_stream(spark, f"{tmp_path}/polls", f"{tmp_path}/one")
    assert {r.polls for r in whole.collect()} == {5} and whole.count() >= 5
    with pytest.raises(RuntimeError, match="late"):
        jobs.run_poll_rate_stream(spark, f"{tmp_path}/polls", f"{tmp_path}/each", max_files_per_trigger=1)


def test_work_folder_follows_the_table(spark, tmp_path):
    written(spark, f"{tmp_path}/polls", 3, [1, 2, 3])
    first = work_dir(spark, "job", f"{tmp_path}/polls")
    os.link(f"{tmp_path}/polls/2.parquet", f"{tmp_path}/polls/3.parquet")
    assert work_dir(spark, "job", f"{tmp_path}/polls") == first
    os.utime(f"{tmp_path}/polls/0.parquet", (5, 5))
    assert work_dir(spark, "job", f"{tmp_path}/polls") != first
