"""The bucketed ordered scan and the hot-key join against brute-force versions."""

import random

import pandas as pd
from pyspark.sql import functions as F

from pollwise.operators.joins import skew_join
from pollwise.operators.sequence import DEFAULT_ROWS_PER_BUCKET, _assign_buckets, hot_key_rows, sequence_scan


def brute(rows):
    df = pd.DataFrame(rows, columns=["k", "o", "v"]).sort_values(["k", "o"])
    g = df.groupby("k")
    df["prev_v"] = g["v"].shift(1)
    df["next_v"] = g["v"].shift(-1)
    df["s"] = g["v"].cumsum()
    df["m"] = g["v"].cummax()
    return {(r.k, r.o): (r.prev_v, r.next_v, r.s, r.m) for r in df.itertuples()}


def test_sequence_scan_matches_brute_force(spark):
    rnd = random.Random(7)
    rows = []
    for k in range(6):
        n = [1, 2, 40, 300, 7, 1000][k]
        orders = rnd.sample(range(0, 10 * n + 50), n)
        # one key takes most of the rows, with a gap in its order values
        rows += [(k, o if o < 5 * n or k != 5 else o + 10_000_000, rnd.randint(-5, 9)) for o in orders]
    expect = brute(rows)
    df = spark.createDataFrame(rows, "k bigint, o bigint, v bigint")
    for per_bucket in (3, 17, 10_000):
        out = sequence_scan(df, "k", "o", lag=["v"], lead=["v"], running_sum={"s": F.col("v")},
                            running_max={"m": F.col("v")}, rows_per_bucket=per_bucket)
        got = {(r.k, r.o): (r.prev_v, r.next_v, r.s, r.m) for r in out.collect()}
        assert set(got) == set(expect)
        for key, (p, n, s, m) in expect.items():
            gp, gn, gs, gm = got[key]
            assert (gp if gp is not None else None) == (None if pd.isna(p) else int(p)), key
            assert (gn if gn is not None else None) == (None if pd.isna(n) else int(n)), key
            assert (gs, gm) == (int(s), int(m)), key


def test_sequence_scan_uses_many_buckets_for_a_hot_key(spark):
    df = spark.range(0, 1000).select(F.lit(1).alias("k"), F.col("id").alias("o"))
    out = sequence_scan(df, "k", "o", running_sum={"rank": F.lit(1)}, rows_per_bucket=100)
    assert sorted(r.rank for r in out.collect()) == list(range(1, 1001))


def test_skew_join_matches_plain_join(spark):
    big = spark.createDataFrame([(1 if i % 3 else i, i) for i in range(300)] + [(None, -1)], "k bigint, b bigint")
    small = spark.createDataFrame([(1, "a"), (1, "b"), (3, "c"), (999, "z")], "k bigint, s string")
    for how in ("inner", "left"):
        want = sorted(map(tuple, big.join(small, "k", how).select("k", "b", "s").collect()), key=repr)
        got = sorted(map(tuple, skew_join(big, small, "k", how, hot_rows=10).select("k", "b", "s").collect()), key=repr)
        assert got == want


def test_long_key_is_split_by_default(spark):
    """Two chained scans of a key with a million rows would take a task half a gigabyte."""
    rows = spark.range(1_000_000).selectExpr("0L AS k", "id AS o")
    sizes = _assign_buckets(rows, "k", "o", hot_key_rows(rows, DEFAULT_ROWS_PER_BUCKET)).groupBy("__sq_bucket").count().collect()
    assert sum(r["count"] for r in sizes) == 1_000_000
    assert max(r["count"] for r in sizes) <= 250_000
