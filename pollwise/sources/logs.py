"""Turning log fetches into numbered lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def log_lines(fetches: DataFrame) -> DataFrame:
    """One row per returned line: fetch_id, session_id, fetched_at, line_no, line.

    ``line_no`` is the fetch's ``from_line`` plus the 0-based position in its array. Null
    and empty arrays give no rows; text is kept exactly.
    """
    return fetches.select(
        "fetch_id", "session_id", "fetched_at", "from_line",
        F.posexplode("log").alias("pos", "line"),
    ).select(
        "fetch_id", "session_id", "fetched_at",
        (F.col("from_line") + F.col("pos")).alias("line_no"),
        "line",
    )
