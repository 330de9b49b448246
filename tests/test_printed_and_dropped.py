"""Tables printed by statements, tables dropped by other users, and runs of failed starts."""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

import support
from pollwise.operators.code import table_drop_losses, written_mentions
from pollwise.operators.printed_tables import misfit_lines, printed_cells, printed_lines, table_lines
from pollwise.plans import inputs, statements

AT = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)

# Output texts made up for the test.
TWO = "+-+--+\n|a| b|\n+-+--+\n|1|  |\n|x|y|z|\n|2| q|\n+-+--+\nonly showing top 2 rows\n\n+--+\n|é |\n+--+\n+--+\n+-+\n|c|\n+-+\n||\n|3|\n+-+"


def test_tables_are_found_from_the_top():
    found = list(table_lines(TWO))
    assert [(t, r, n, c, p) for t, r, n, c, _, p in found] == [
        (1, 1, ["a", "b"], ["1", ""], True), (1, 2, ["a", "b"], None, True), (1, 3, ["a", "b"], ["2", "q"], True),
        (3, 1, ["c"], [""], False), (3, 2, ["c"], ["3"], False)]


@pytest.mark.parametrize("text", [
    "", "+-+", "+-+\n|a|\n+-+", "+-+\n|a|\n+-+\n|1|", "+-+\n|a|b|\n+-+\n|1|\n+-+", "++\n||\n++\n||\n++",
    " +-+\n|a|\n+-+\n|1|\n+-+", "+-+\n|a|\n+--+\n|1|\n+-+"])
def test_other_text_gives_no_rows(text):
    assert list(table_lines(text)) == []


def test_a_long_text_is_read_in_linear_time():
    unclosed = "\n".join(f"+{'-' * (1 + n % 50)}+" for n in range(200_000))
    assert list(table_lines(unclosed)) == []
    assert sum(1 for _ in table_lines("+-+\n|a|\n+-+\n" + "|1|\n" * 100_000 + "+-+")) == 100_000


def test_cells_and_quarantine(spark):
    texts = spark.createDataFrame([(0, 1, TWO), (0, 2, "no table"), (1, 1, "")], "session_id bigint, statement_id bigint, text string")
    lines = printed_lines(texts)
    assert sorted(support.spark_rows(printed_cells(lines))) == [
        (0, 1, 1, 1, 1, "a", "1", True), (0, 1, 1, 1, 2, "b", "", True), (0, 1, 1, 3, 1, "a", "2", True), (0, 1, 1, 3, 2, "b", "q", True),
        (0, 1, 3, 1, 1, "c", "", False), (0, 1, 3, 2, 1, "c", "3", False)]
    assert support.spark_rows(misfit_lines(lines)) == [(0, 1, 1, 2, "|x|y|z|")]
    assert printed_cells(printed_lines(texts.limit(0))).collect() == []


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_every_printed_line_is_loaded(spark, scale):
    folder = support.data_dir(scale)
    outputs = statements.statement_outcomes(spark, folder).select("text").collect()
    cells = sum(line.count("|") - 1 for r in outputs for t in re.findall(r"(?m)^(\+[-+]+\+)\n\|.*\|\n\1\n((?:\|.*\|\n)*)\1$", r.text)
                for line in t[1].splitlines() if line.count("|") == t[0].count("+"))
    loaded = statements.result_table_load(spark, folder)
    assert loaded.count() == cells > 0
    assert loaded.select("session_id", "statement_id", "table_no", "row_no", "col_no").distinct().count() == cells


def test_mentions_that_drop(spark):
    code = "DROP TABLE a.b; drop\ttable if exists A.C; drop table if not exists d.e; create table a.b; xdrop table f.g; drop view h.i; df.write.saveAsTable('j.k')"
    found = spark.range(1).select(F.explode(written_mentions(F.lit(code)))).select("col.*")
    assert support.spark_rows(found) == [("a.b", True), ("a.c", True), ("d.e", False), ("a.b", False), ("f.g", False), ("j.k", False)]


def _losses(statement_rows, users):
    """The same by walking through the statements of each table: (session, statement, submitted, code)."""
    written, out = {}, []
    for session, statement, at, code in sorted(statement_rows, key=lambda r: (r[2], r[0], r[1])):
        tables = {}
        for drop, name in re.findall(r"(?:(drop)\s+)?(?:into|overwrite|table(?: if exists)?)\s+(\w+\.\w+)(?![\w.])|$^", code, re.I | re.A):
            tables.setdefault(name.lower(), []).append(bool(drop))
        for name in re.findall(r"\b(?:saveAsTable|insertInto)\(\s*['\"](\w+\.\w+)(?![\w.])", code, re.A):
            tables.setdefault(name.lower(), []).append(False)
        for name, drops in tables.items():
            if any(drops):
                me = users.get(session)
                lost = [w for w in written.pop(name, []) if me and w[3] and w[3] != me]
                if lost:
                    out.append((session, statement, name, me, at, len(lost), len({w[3] for w in lost}), lost[-1][3], lost[-1][0]))
            if not drops[-1]:
                written.setdefault(name, []).append((at, session, statement, users.get(session)))
    return out


# Made up for the test: two sessions of ann, one each of bob and cy, one without a user, one never listed.
USERS = {1: "ann", 2: "bob", 3: "cy", 4: "", 5: "ann"}
STEPS = [
    (1, 1, 0, "insert into a.b select 1"), (2, 1, 0, "insert into a.b select 2"), (5, 1, 1, "drop table a.b"),
    (2, 2, 1, "drop table a.b"), (3, 1, 2, "drop table if exists a.b; create table a.b"), (1, 2, 3, "drop table a.b"),
    (4, 1, 4, "insert into a.b"), (6, 1, 4, "insert into a.b"), (1, 3, 5, "drop table A.B"), (1, 4, 6, "create table a.b; drop table a.b"),
    (2, 3, 7, "drop table a.b"), (2, 4, 8, "insert into c.d"), (3, 2, 8, "insert into c.d"), (4, 2, 9, "drop table c.d"), (1, 5, 9, "drop table c.d")]


@pytest.mark.parametrize("hot", [False, True])
def test_lost_writes(spark, request, hot):
    if hot:
        request.getfixturevalue("hot_keys")
    rows = [(s, n, AT + dt.timedelta(hours=h), code) for s, n, h, code in STEPS]
    polls = spark.createDataFrame([(*r, 0, "available", None) for r in rows * 2], "session_id bigint, statement_id bigint, ts timestamp, code string, "
                                  "seq bigint, state string, output struct<data:map<string,string>,ename:string,evalue:string>")
    registry = spark.createDataFrame(list(USERS.items()), "id bigint, user_name string")
    expected = _losses(rows, USERS)
    assert len(expected) == 3
    assert support.canon_rows(support.spark_rows(table_drop_losses(polls, registry))) == support.canon_rows(
        [tuple(v.replace(tzinfo=None) if isinstance(v, dt.datetime) else v for v in r) for r in expected])


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_lost_writes_of_the_tables(spark, scale):
    folder = support.data_dir(scale)
    users = {r.id: r.user_name for r in inputs.registry(spark, folder).collect()}
    ok = statements._outcomes(spark, folder, with_times=True).where("outcome = 'ok'").select("session_id", "statement_id", "submitted")
    codes = inputs.statement_polls(spark, folder).groupBy("session_id", "statement_id").agg(F.min_by("code", "seq").alias("code"))
    rows = [tuple(r) for r in ok.join(codes, ["session_id", "statement_id"]).collect()]
    assert support.canon_rows(support.spark_rows(statements.table_drop_losses(spark, folder))) == support.canon_rows(_losses(rows, users))
