"""Results that must not depend on row order, partitioning or repeated rows, and stream
transformations that must equal their batch rules when applied to a whole table."""

from pyspark.sql import functions as F

import support
from pollwise.operators import listing as L
from pollwise.operators import logs as G
from pollwise.operators import statements as S
from pollwise.sources import listing_entries, parse_listing_pages
from pollwise.streaming import first_decisions, poll_decisions

FOLDER = "odd"


def table(spark, name):
    return spark.read.parquet(f"{support.data_dir(FOLDER)}/{name}.parquet")


def shaken(df):
    """The same rows repeated, shuffled and spread over a different number of partitions."""
    return df.unionByName(df.sample(fraction=0.3, seed=3)).orderBy(F.rand(seed=11)).repartition(13)


def same(a, b):
    assert support.canon_rows(support.spark_rows(a)) == support.canon_rows(support.spark_rows(b))


def test_statement_outcomes_ignore_order_partitioning_and_repeats(spark):
    polls = table(spark, "statement_polls")
    same(S.statement_outcomes(polls), S.statement_outcomes(shaken(polls)))


def test_latest_session_per_user_ignores_repeats(spark):
    pages = table(spark, "listing_pages")
    same(L.latest_session_per_user(listing_entries(parse_listing_pages(pages))),
         L.latest_session_per_user(listing_entries(parse_listing_pages(shaken(pages)))))


def test_parts_combine_to_the_whole(spark):
    stmts, fetches = table(spark, "statement_polls"), table(spark, "log_pages")
    halves = [poll_decisions(stmts.where(f"poll_id % 2 = {i}")) for i in range(2)]
    same(first_decisions(first_decisions(halves[0]).unionByName(first_decisions(halves[1]))), first_decisions(poll_decisions(stmts)))
    for n in (1, 7, 2000):
        tails = [G.excerpt_versions(fetches.where(f"fetch_id % 3 = {i}"), n, "tail") for i in range(3)]
        same(G.newest_tail(tails[0].union(tails[1]).union(tails[2]), n).select(*G.STORE_KEY, "line"), G.log_excerpt(fetches, n, "tail"))
