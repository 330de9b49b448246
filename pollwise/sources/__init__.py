"""Readers for the raw record tables."""

from pollwise.sources.tables import read_table, once_per, stream_table
from pollwise.sources.listing import parse_listing_pages, listing_entries
from pollwise.sources.logs import log_lines

__all__ = ["read_table", "once_per", "stream_table", "parse_listing_pages", "listing_entries", "log_lines"]
