"""Column rules checked against plain Python on rows the tests build."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pollwise.functions import (
    clean_state, count_occurrences, error_template, first_set, integer_text_problem, log_level,
    read_integer_text, utc_date, utc_floor,
)


def python_int(text):
    try:
        v = int(text)
    except ValueError:
        return None
    return v if -(2 ** 63) <= v < 2 ** 63 else None


def python_template(text):
    masked = re.sub(r"(')[^']*'|(`)[^`]*`", lambda m: (m.group(1) or m.group(2)) + "?" + (m.group(1) or m.group(2)), text)
    return re.sub(r"[0-9]+", "#", masked)


# Saved-id file contents made up for the test, including damaged ones.
SAVED_TEXTS = [
    "12", " 26 ", "166\n", "-1", "+7", "0", "1.5", "39.5", "abc", "", "   ", "\t\n", "1_000", "1__0", "_1", "1_",
    "١٢", "٣_٤", "१२३", "𝟙𝟚", "12a", "- 1", "٠", "99999999999999999999", " 12 ", "​1",
    "1 2", "--1", "0x10", "1e3", "ⅷ", "²",
]


def test_read_integer_text_matches_python_int(spark):
    df = spark.createDataFrame([(t,) for t in SAVED_TEXTS] + [(None,)], "t string")
    got = {r.t: r.v for r in df.select("t", read_integer_text(F.col("t")).alias("v")).collect()}
    for t in SAVED_TEXTS:
        assert got[t] == python_int(t), t
    assert got[None] is None


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(alphabet=st.sampled_from(list("0123456789_+- .\t\n١٢३𝟙a")), max_size=8), min_size=1, max_size=20))
def test_read_integer_text_property(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    rows = df.select("i", read_integer_text(F.col("t")).alias("v"), integer_text_problem(F.col("t")).alias("p")).collect()
    for r in rows:
        t = texts[r.i]
        assert r.v == python_int(t), t
        if t.strip() == "":
            assert r.p == "blank"
        elif python_int(t) is None and r.p is not None:
            assert r.p == "not_integer"


def test_problem_labels(spark):
    df = spark.createDataFrame([("",), ("  ",), ("1.5",), ("abc",), ("12",), (None,)], "t string")
    got = [r.p for r in df.select(integer_text_problem(F.col("t")).alias("p")).collect()]
    assert got == ["blank", "blank", "not_integer", "not_integer", None, None]


# Error messages made up for the test.
ERRORS = [
    "name 'x' is not defined", "Table `db`.`t` not found at line 42", "it's 3 o'clock 'a'", "no quotes 123abc45",
    "unpaired ` backtick 7", "''", "`a'b` then 'c`d'", "über 'ß' 12", "", "a'b\nc'd 9",
]


def test_error_template_matches_python(spark):
    df = spark.createDataFrame([(e,) for e in ERRORS], "e string")
    got = [r.t for r in df.select(error_template(F.col("e")).alias("t")).collect()]
    assert got == [python_template(e) for e in ERRORS]


def test_clean_state_and_first_set(spark):
    df = spark.createDataFrame([(" IDLE ", None, "b"), ("Busy\t", "", "c"), ("", "x", None), (None, None, None)],
                               "s string, a string, b string")
    rows = df.select(clean_state(F.col("s")).alias("c"), first_set(F.col("a"), F.col("b")).alias("f")).collect()
    assert [r.c for r in rows] == ["idle", "busy", None, None]
    assert [r.f for r in rows] == ["b", "c", "x", None]


def test_log_level(spark):
    # Log lines made up for the test.
    lines = ["26/03/01 10:00:00 INFO Executor: ok", "26/03/01 10:00:00 ERROR x", "26/03/01 10:00:00 WARNING x",
             "26/03/01 10:00:00 INFO", "x 26/03/01 10:00:00 INFO y", "", "26/3/01 10:00:00 INFO y",
             "٢٦/03/01 10:00:00 INFO y", "26/03/01 10:00:00 FATAL boom"]
    df = spark.createDataFrame([(x,) for x in lines], "l string")
    got = [r.v for r in df.select(log_level(F.col("l")).alias("v")).collect()]
    assert got == ["INFO", "ERROR", "NONE", "NONE", "NONE", "NONE", "NONE", "NONE", "FATAL"]


def test_count_occurrences(spark):
    texts = ["only showing top 20 rows\nONLY SHOWING", "Only Showingonly showing", "nothing", "İonly showing"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.n for r in df.select(count_occurrences(F.col("t"), "Only Showing").alias("n")).collect()]
    assert got == [t.lower().count("only showing") for t in texts]


def test_utc_buckets_ignore_session_time_zone(spark):
    df = spark.sql("SELECT TIMESTAMP'2026-03-01 23:30:00 UTC' AS ts")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        row = df.select(utc_date(F.col("ts")).alias("d"), F.unix_micros(utc_floor(F.col("ts"), 10800)).alias("s")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert str(row.d) == "2026-03-01"
    import datetime as dt
    slot = dt.datetime(2026, 3, 1, 21, 0, tzinfo=dt.timezone.utc)
    assert row.s == int(slot.timestamp()) * 1_000_000
