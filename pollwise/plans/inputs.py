"""Shared inputs of the named jobs, read from a folder of record tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pollwise.operators import listing as L
from pollwise.operators.logs import session_log_store
from pollwise.sources import listing_entries, log_lines, once_per, parse_listing_pages, read_table


def polls(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "session_polls")


def statement_polls(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "statement_polls")


def requests(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "id_requests")


def log_fetches(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "log_pages")


def listing_pages(spark: SparkSession, base: str) -> DataFrame:
    """Parsed listing replies, one row per page_id."""
    parsed = parse_listing_pages(read_table(spark, base, "listing_pages"))
    return once_per(parsed.drop("body", "sessions"), "page_id")


def entries(spark: SparkSession, base: str) -> DataFrame:
    """Session objects of valid listing replies, one row per (page_id, pos)."""
    return listing_entries(parse_listing_pages(read_table(spark, base, "listing_pages")))


def registry(spark: SparkSession, base: str) -> DataFrame:
    return L.session_registry(entries(spark, base))


def log_store(spark: SparkSession, base: str) -> DataFrame:
    return session_log_store(log_lines(log_fetches(spark, base)))
