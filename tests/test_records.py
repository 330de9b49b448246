"""Edge cases of the record rules, on small rows the tests build."""

import datetime as dt
import json

import pytest

from pollwise.operators import listing as L
from pollwise.operators import logs as G
from pollwise.operators import statements as S
from pollwise.schemas import LISTING_PAGES, SESSION_POLLS, STATEMENT_POLLS
from pollwise.sources import listing_entries, log_lines, parse_listing_pages

T0 = dt.datetime(2026, 3, 1, 0, 0, 0)


def pages(spark, bodies):
    rows = [(i, "c1", T0, 0, b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, LISTING_PAGES)


def test_listing_bodies_without_sessions_give_no_rows(spark):
    parsed = parse_listing_pages(pages(spark, ["{}", "null", '{"sessions": []}', "[]", "5", '{"sessions": 3}']))
    assert listing_entries(parsed).count() == 0
    assert [r.valid for r in parsed.orderBy("page_id").collect()] == [True] * 6


def test_malformed_bodies_are_flagged(spark):
    # Broken replies made up for the test: empty, cut-off and an HTML error page.
    parsed = parse_listing_pages(pages(spark, ["", "{bad", "<html><body>502</body></html>", '{"sessions": [{"id": 1}']))
    assert [r.valid for r in parsed.orderBy("page_id").collect()] == [False] * 4


def test_listing_fields_and_fallbacks(spark):
    # Session objects and user names made up for the test.
    sessions = [
        {"id": 1, "appId": "", "appInfo": {"applicationId": "a1"}, "proxyUserName": "ann", "state": "IDLE", "x": 1},
        {"id": "2", "appId": "app2", "owner": "", "proxyUser": "bob", "kind": "pyspark"},
        {"id": 3.5, "owner": "Ann", "appInfo": None},
        {"state": "dead", "owner": "ann"},
    ]
    entries = listing_entries(parse_listing_pages(pages(spark, [json.dumps({"from": 0, "total": 4, "sessions": sessions})])))
    rows = {r.pos: r for r in entries.collect()}
    assert [rows[i].id for i in range(4)] == [1, None, None, None]
    assert rows[0].application_id == "a1" and rows[0].app_id == ""
    shown = {r.pos: r for r in entries.select("pos", L.shown_app_id(entries).alias("a"),
                                              L.shown_user(entries).alias("u")).collect()}
    assert (shown[0].a, shown[0].u) == ("a1", "")
    assert (shown[1].a, shown[1].u) == ("app2", "bob")
    owned = L.sessions_owned_by(entries, "ann").collect()
    assert sorted(r.pos for r in owned) == [0, 3]
    assert L.sessions_owned_by(entries, "").count() == 0
    assert L.sessions_owned_by(entries, None).count() == 0
    latest = {r.user_name: r.session_id for r in L.latest_session_per_user(entries).collect()}
    assert latest == {"ann": 1}


def test_latest_session_ignores_state(spark):
    body = json.dumps({"sessions": [{"id": 9, "state": "idle", "owner": "u"}, {"id": 10, "state": "dead", "owner": "u"}]})
    entries = listing_entries(parse_listing_pages(pages(spark, [body, body])))
    assert [(r.user_name, r.session_id) for r in L.latest_session_per_user(entries).collect()] == [("u", 10)]


def polls(spark, rows):
    """rows: (session_id, seq, seconds after start, state)"""
    data = [(i, "c1", s, q, T0, T0 + dt.timedelta(seconds=sec), st, T0 + dt.timedelta(seconds=sec))
            for i, (s, q, sec, st) in enumerate(rows)]
    return spark.createDataFrame(data, SESSION_POLLS)


def outcomes_of(df):
    return {r.session_id: (r.outcome, r.decided_seq) for r in df.collect()}


def stmt_polls(spark, rows):
    """rows: (statement_id, seq, state, ename, evalue, text)"""
    data = []
    for i, (st_id, seq, state, ename, evalue, text) in enumerate(rows):
        out = None
        if ename is not None or evalue is not None or text is not None:
            out = ("ok", 1, {"text/plain": text} if text is not None else None, ename, evalue, None)
        data.append((i, 1, st_id, seq, T0, state, None, "print(1)", out))
    return spark.createDataFrame(data, STATEMENT_POLLS)


def test_statement_rules(spark):
    # Statement polls and error texts made up for the test.
    rows = [
        (1, 1, "available", "", None, None),
        (2, 1, "available", None, "boom", None),
        (3, 1, "cancelling", None, None, None), (3, 2, "available", None, None, "x"),
        (4, 1, "AVAILABLE", None, None, "x"),
        (5, 2, "available", None, None, "late"), (5, 1, "available", "E", None, "first"),
    ]
    got = {r.statement_id: (r.outcome, r.decided_seq, r.text, r.ename, r.evalue)
           for r in S.statement_outcomes(stmt_polls(spark, rows)).collect()}
    assert got == {1: ("ok", 1, "", "", ""), 2: ("code_error", 1, "", "", "boom"), 3: ("aborted", 1, "", "", ""),
                   4: ("pending", None, "", "", ""), 5: ("code_error", 1, "first", "E", "")}


def test_log_lines_and_excerpts(spark, hot_keys):
    # Log fetches made up for the test.
    fetches = spark.createDataFrame(
        [(1, 7, T0, 0, 2, ["a", ""]), (2, 8, T0, 0, 0, None), (3, 9, T0, 5, 9, ["x", "y", "x", "z"]),
         (4, 9, T0 + dt.timedelta(seconds=1), 6, 9, ["Y"])],
        "fetch_id bigint, session_id bigint, fetched_at timestamp, from_line bigint, total bigint, log array<string>")
    lines = log_lines(fetches)
    assert lines.count() == 7
    store = G.session_log_store(lines)
    got = sorted((r.session_id, r.line_no, r.line) for r in store.collect())
    assert got == [(7, 0, "a"), (7, 1, ""), (9, 5, "x"), (9, 6, "Y"), (9, 7, "x"), (9, 8, "z")]
    head = sorted((r.session_id, r.line_no) for r in G.log_excerpt(fetches, 3, "head").collect())
    tail = sorted((r.session_id, r.line_no) for r in G.log_excerpt(fetches, 3, "tail").collect())
    assert head == [(7, 0), (7, 1), (9, 5), (9, 6), (9, 7)]
    assert tail == [(7, 0), (7, 1), (9, 6), (9, 7), (9, 8)]
    with pytest.raises(ValueError):
        G.log_excerpt(fetches, 3, "middle")


def test_failure_without_details_or_log_gives_one_row(spark):
    rows = spark.createDataFrame([(42, "start_failed")], "session_id bigint, reason string")
    excerpt = spark.createDataFrame([], "session_id bigint, line_no bigint, line string")
    got = G.attach_excerpt(rows, excerpt).collect()
    assert len(got) == 1 and got[0].line_no is None and got[0].line is None
