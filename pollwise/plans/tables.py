"""Table lifecycle jobs: copy, fill, scan, count, preview and drop managed Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pollwise.operators import catalog as C
from pollwise.plans import inputs
from pollwise.sources import listing_entries, once_per, parse_listing_pages, read_table


def _name(spark: SparkSession, table: str) -> str:
    return f"{C.use_database(spark)}.{table}"


def orders_table_count(spark: SparkSession, base: str) -> DataFrame:
    """Copy orders into a fresh managed Parquet table, scan it back, name the scan as a view
    and count its rows with SQL. Rerunning replaces the table, so the count is stable."""
    orders = read_table(spark, base, "orders")
    table = _name(spark, "orders_copy")
    C.create_table(spark, table, orders.schema, replace=True)
    C.insert_into(orders, table)
    C.register_view(C.scan_table(spark, table), "orders_copy_view")
    return C.run_sql(spark, "SELECT COUNT(*) AS c FROM orders_copy_view")


def hive_table_roundtrip(spark: SparkSession, base: str) -> DataFrame:
    """Drop, create, fill and scan a managed Parquet table of polls, then drop it; the scan
    is first written to the checkpoint folder so the result outlives the table."""
    table = _name(spark, "poll_roundtrip")
    C.drop_table(spark, table, if_exists=True)
    C.create_table(spark, table, "poll_id BIGINT, session_id BIGINT, state STRING")
    C.insert_into(inputs.polls(spark, base).select("poll_id", "session_id", "state"), table)
    result = C.materialize(C.scan_table(spark, table))
    C.drop_table(spark, table)
    return result


def temp_view_count(spark: SparkSession, base: str) -> DataFrame:
    """Name the polls as a temporary view, count them with SQL, then drop the view."""
    C.register_view(inputs.polls(spark, base), "session_polls_view")
    counted = C.run_sql(spark, "SELECT COUNT(*) AS c FROM session_polls_view")
    C.drop_view(spark, "session_polls_view")
    return counted


def append_twice(spark: SparkSession, base: str) -> DataFrame:
    """Append (request_id, user_name) of every request twice to a fresh table, by position."""
    table = _name(spark, "request_pairs")
    C.create_table(spark, table, "id BIGINT, txt STRING", replace=True)
    pairs = inputs.requests(spark, base).select("request_id", "user_name")
    C.insert_into(pairs, table)
    C.insert_into(pairs, table)
    return C.scan_table(spark, table)


def preview_rows(spark: SparkSession, base: str) -> DataFrame:
    """The first twenty polls in poll_id order."""
    return C.preview(inputs.polls(spark, base), 20, order_by=["poll_id"])


def sql_poll_counts(spark: SparkSession, base: str, cluster: str = "edge-a") -> DataFrame:
    """Rows per raw state for one cluster, by one SQL statement with a bound parameter."""
    C.register_view(inputs.polls(spark, base), "session_polls_view")
    return C.run_sql(
        spark,
        "SELECT state, COUNT(*) AS n FROM session_polls_view WHERE cluster = :cluster GROUP BY state",
        {"cluster": cluster})


def listing_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Validate listing replies: malformed ones go to a quarantine table (page_id, body),
    and every session object of a valid reply becomes a row of the snapshot table."""
    parsed = parse_listing_pages(read_table(spark, base, "listing_pages"))
    quarantine = once_per(parsed.where(~F.col("valid")).select("page_id", "body"), "page_id")
    snapshot = listing_entries(parsed).select(
        "page_id", "pos", "cluster", "fetched_at", "id", "state", "kind", "app_id", "application_id",
        "owner", "proxy_user", "proxy_user_name")
    db = C.use_database(spark)
    quarantine.write.mode("overwrite").format("parquet").saveAsTable(f"{db}.listing_quarantine")
    snapshot.write.mode("overwrite").format("parquet").saveAsTable(f"{db}.listing_snapshot")
    return C.scan_table(spark, f"{db}.listing_snapshot")
