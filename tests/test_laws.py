"""Merge laws of the keyed tables, and bounds of the approximate jobs."""

import pytest
from pyspark.sql import functions as F

import support
from pollwise.operators import listing as L
from pollwise.operators import logs as G
from pollwise.operators.upsert import merge_into
from pollwise.plans import listings, sessions, statements, tables
from pollwise.sources import listing_entries, log_lines, parse_listing_pages


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=repr)


def merged_in_parts(merge, rows, part, tmp_path):
    """The stored tables after loading two parts in either order, the first one twice."""
    for name, order in (("forward", (0, 1, 0)), ("backward", (1, 0, 1))):
        for i in order:
            table = merge(str(tmp_path / name), rows.where(F.col(part) % 3 == 0) if i else rows.where(F.col(part) % 3 != 0))
        yield rows_of(table)


def test_log_store_merge_is_order_and_repeat_free(spark, tmp_path):
    fetches = spark.read.parquet(f"{support.data_dir('odd')}/log_pages.parquet")
    lines = log_lines(fetches)
    once = rows_of(G.session_log_store(lines))
    assert all(x == once for x in merged_in_parts(G.merge_log_store, lines, "fetch_id", tmp_path))


def test_tasks_that_write_a_stored_log_stay_small_as_it_grows(spark, tmp_path):
    """One bucket of a made-up log, ten times larger and read in as many more parts: more tasks
    write the bucket, and none writes more rows."""
    sizes = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k", "spark.sql.files.maxPartitionBytes": "64k", "spark.sql.files.openCostInBytes": "64k",
             "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    for name, value in sizes.items():
        spark.conf.set(name, value)
    try:
        largest, files = [], []
        for n in (20_000, 200_000):
            spark.conf.set("spark.sql.shuffle.partitions", n // 2500)
            path = f"{tmp_path}/{n}"
            rows = spark.range(n).select((F.col("id") % 7).alias("session_id"), F.col("id").alias("line_no"), F.sha2(F.col("id").cast("string"), 256).alias("line"))
            rows = rows.repartition(n // 2500)  # else the order of the made-up ids would spare the shuffle
            assert merge_into(path, rows, ["session_id"], lambda x: x.dropDuplicates(["session_id", "line_no"]), buckets=1).count() == n
            written = spark.read.parquet(path).groupBy(F.input_file_name()).count().collect()
            largest.append(max(r["count"] for r in written))
            files.append(len(written))
    finally:
        for name in sizes:
            spark.conf.unset(name)
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert files[1] > 4 * files[0] and largest[1] < 2 * largest[0]


def test_registry_merge_is_order_and_repeat_free(spark, tmp_path):
    raw = spark.read.parquet(f"{support.data_dir('odd')}/listing_pages.parquet")
    entries = listing_entries(parse_listing_pages(raw))
    once = rows_of(L.session_registry(entries))
    assert all(x == once for x in merged_in_parts(L.merge_registry, entries, "page_id", tmp_path))
    stored = spark.read.parquet(f"{tmp_path}/forward/sessions")
    assert not [f.name for f in stored.schema if f.dataType.typeName() == "array"]  # rows don't grow with their history


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_distinct_users_estimate_is_close(spark, scale):
    folder = support.data_dir(scale)
    got = {r.cluster: (r.users, r.entries) for r in listings.distinct_users_approx(spark, folder).collect()}
    entries = listing_entries(parse_listing_pages(spark.read.parquet(f"{folder}/listing_pages.parquet")))
    owner = L.effective_owner(entries)
    exact = {r.cluster: (r.u, r.n) for r in entries.where(owner.isNotNull()).groupBy("cluster").agg(
        F.countDistinct(owner).alias("u"), F.count(F.lit(1)).alias("n")).collect()}
    assert set(got) == set(exact)
    for c, (u, n) in exact.items():
        est, entries_n = got[c]
        assert entries_n == n
        assert abs(est - u) <= (1 if u < 20 else 0.05 * u), (c, est, u)


def _rank_ok(values, v, q):
    values = sorted(values)
    n = len(values)
    lo = sum(1 for x in values if x < v)
    hi = sum(1 for x in values if x <= v)
    return lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_start_latency_quantiles_rank_error(spark):
    folder = support.data_dir("sf0.01")
    lat = sessions.session_start_latency(spark, folder).toPandas()
    lat["day"] = lat["started_at"].dt.date
    q = sessions.start_latency_quantiles(spark, folder).toPandas()
    assert len(q) == lat.groupby(["cluster", "day"]).ngroups
    for r in q.itertuples():
        vals = lat[(lat.cluster == r.cluster) & (lat.day == r.day)]["seconds"].tolist()
        assert r.n == len(vals)
        for qq, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_ok(vals, v, qq), (r.cluster, r.day, qq)


def test_statement_latency_quantiles_rank_error(spark):
    folder = support.data_dir("sf0.01")
    lat = statements.statement_latency(spark, folder).toPandas()
    lat["day"] = lat["submitted"].dt.date
    q = statements.statement_latency_quantiles(spark, folder).toPandas()
    assert len(q) == lat.groupby(["day", "outcome"]).ngroups
    for r in q.itertuples():
        vals = lat[(lat.outcome == r.outcome) & (lat.day == r.day)]["seconds"].tolist()
        assert r.n == len(vals)
        assert _rank_ok(vals, r.p50, 0.5) and _rank_ok(vals, r.p95, 0.95)


def test_reconciliation_against_as_of_join(spark):
    folder = support.data_dir("sf0.01")
    got = listings.listing_poll_reconciliation(spark, folder)
    con = support.duck(folder)
    entries = tables.listing_ingest(spark, folder).where(F.col("id").isNotNull()).toPandas()
    con.register("ent", entries)
    want = con.sql("""
        WITH p AS (SELECT DISTINCT poll_id, session_id, ts,
                          nullif(lower(trim(state)), '') AS st FROM session_polls WHERE nullif(lower(trim(state)), '') IS NOT NULL),
             j AS (SELECT e.page_id, e.pos, e.state AS listed, arg_max(p.st, p.ts) AS polled, count(p.ts) AS n
                   FROM ent e LEFT JOIN p ON p.session_id = e.id AND p.ts <= CAST(e.fetched_at AS TIMESTAMPTZ) GROUP BY ALL)
        SELECT page_id, pos FROM j
        WHERE n = 0 OR coalesce(nullif(lower(trim(listed)), ''), 'unknown') <> coalesce(polled, 'unknown')
    """).fetchall()
    assert sorted((r.page_id, r.pos) for r in got.collect()) == sorted(want)
