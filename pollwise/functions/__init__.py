"""Column expressions shared by the jobs. All are built-in Spark expressions (JVM side)."""

from pollwise.functions.text import (
    clean_state,
    first_set,
    read_integer_text,
    integer_text_problem,
    strip_space,
    log_level,
    log_message,
    error_template,
    count_occurrences,
    LOG_LEVELS,
)
from pollwise.functions.calendar import utc_date, utc_floor, seconds_between

__all__ = [
    "clean_state", "first_set", "read_integer_text", "integer_text_problem", "strip_space",
    "log_level", "log_message", "error_template", "count_occurrences", "LOG_LEVELS",
    "utc_date", "utc_floor", "seconds_between",
]
