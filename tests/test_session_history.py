"""Tables named in source text, usage split by day, times of log lines, and whole listing bodies."""

import datetime as dt
import json
import re

import pytest
from pyspark.sql import functions as F

import support
from pollwise.operators.code import table_mentions
from pollwise.operators.polls import daily_usage_by_user, session_state_durations
from pollwise.operators.session_history import line_time
from pollwise.plans import inputs, statements
from pollwise.sources import parse_listing_pages

# Source texts made up for the test, with the tables that they read and write.
CODE = {
    "SELECT * FROM Sales.Orders o JOIN sales.items": (["sales.orders", "sales.items"], []),
    "from pyspark.sql import functions": ([], []),
    "from a.b importer": (["a.b"], []),
    "select 1 from\n\t a.b.c, x.y": ([], []),
    "select 1 from a.b. x": ([], []),
    "spark.table('a.b'); df.write.saveAsTable(\"c.d\"); df.write.insertInto('e.f', True)": (["a.b"], ["c.d", "e.f"]),
    "spark.Table('a.b'); savetable('a.b'); read_table('a.b'); table(a.b)": ([], []),
    "INSERT INTO a.b SELECT 1; insert overwrite table c.d; DROP TABLE IF EXISTS e.f; create table if  not exists g.h": ([], ["a.b", "c.d", "e.f", "g.h"]),
    "xfrom a.b fromx c.d from_ e.f _join g.h": ([], []),
    "merge into a.b using (select * from a.b)": (["a.b"], ["a.b"]),
    "from a.é_b": ([], []),
    "": ([], []),
}


def test_tables_named_in_code(spark):
    rows = spark.createDataFrame([(c,) for c in CODE], "code string").select("code", table_mentions(F.col("code")).alias("m")).collect()
    for row in rows:
        assert sorted((m.access, m.table_name) for m in row.m) == sorted(
            (access, name) for access, names in zip(("read", "write"), CODE[row.code], strict=True) for name in names), row.code


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_table_usage_equals_a_plain_count(spark, scale):
    folder = support.data_dir(scale)
    users = {r.id: r.user_name for r in inputs.registry(spark, folder).collect()}
    name = r"([A-Za-z0-9_]+\.[A-Za-z0-9_]+)(?![A-Za-z0-9_.])(?!\s+import\b)"
    patterns = {"read": r"(?:\b(?i:from|join)\s+|\btable\(['\"])" + name,
                "write": r"(?:\b(?i:into|overwrite|table|table\s+if\s+exists|table\s+if\s+not\s+exists)\s+|\b(?:saveAsTable|insertInto)\(['\"])" + name}
    submitted, found = {}, {}
    for session, statement, ts, code in support.duck(folder).sql("SELECT session_id, statement_id, ts, code FROM statement_polls").fetchall():
        key = session, statement
        submitted[key] = min(ts, submitted.get(key, ts))
        for access, pattern in patterns.items():
            for table in re.findall(pattern, code, re.ASCII):
                found.setdefault((table.lower(), access), set()).add(key)
    expected = [(*k, len(v), len({users.get(s) for s, _ in v} - {None, ""}), max(submitted[x] for x in v)) for k, v in found.items()]
    assert expected
    assert support.canon_rows(support.spark_rows(statements.table_usage_from_code(spark, folder))) == support.canon_rows(expected)


def test_days_add_up_to_the_whole_usage(spark):
    folder = support.data_dir("sf0.01")
    polls = inputs.polls(spark, folder)
    days = daily_usage_by_user(polls, inputs.registry(spark, folder)).agg(F.sum("held_seconds"), F.sum("idle_seconds")).first()
    states = session_state_durations(polls).where(~F.col("state").isin("dead", "error", "killed", "success"))
    whole = states.agg(F.sum("seconds"), F.sum(F.when(F.col("state") == "idle", F.col("seconds")))).first()
    assert tuple(days) == pytest.approx(tuple(whole))


def test_times_of_log_lines(spark):
    lines = {"26/03/01 23:59:59 ERROR x": dt.datetime(2026, 3, 1, 23, 59, 59), "24/02/29 00:00:00 FATAL y": dt.datetime(2024, 2, 29),
             "26/02/29 10:00:00 ERROR": None, "26/13/01 10:00:00 ERROR": None, "26/03/01 24:00:00 ERROR": None, "26/03/01 10:00:60 ERROR": None}
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        rows = spark.createDataFrame([(x,) for x in lines], "line string").select("line", F.unix_micros(line_time(F.col("line"))).alias("t")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert {r.line: r.t for r in rows} == {k: v and int(v.replace(tzinfo=dt.timezone.utc).timestamp()) * 10 ** 6 for k, v in lines.items()}


def test_only_whole_json_bodies_are_valid(spark):
    good = ['{"sessions":[{"id":1}]}', "null", "{}", " [] ", '{"total":1}\n', "7", '"text, with ] and \\" quote"']
    bad = ['{"sessions":[{"id":1}]}]', '{"sessions":[{"id":1}]}] <html>', "", " ", "1,2", "{} {}", '{"a":1', "<html>", '{}, "x"', '[1]]']
    for body in good:
        json.loads(body)
    rows = [(i, "c", dt.datetime(2026, 3, 1), 0, body) for i, body in enumerate(good + bad)]
    pages = spark.createDataFrame(rows, "page_id long, cluster string, fetched_at timestamp, from_offset long, body string")
    found = {r.body: r.valid for r in parse_listing_pages(pages).collect()}
    assert found == dict.fromkeys(good, True) | dict.fromkeys(bad, False)
