"""Text rules: cleaning states, owner fallbacks, reading saved ids, log levels, error templates."""

from __future__ import annotations

import sys
import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Severity words a log line may carry after its time stamp.
LOG_LEVELS = ("INFO", "WARN", "ERROR", "DEBUG", "TRACE", "FATAL")

# A leveled log line starts "dd/dd/dd dd:dd:dd LEVEL " with ASCII digits.
_LEVEL_PATTERN = r"^[0-9]{2}/[0-9]{2}/[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} (" + "|".join(LOG_LEVELS) + ") "

# Text between a pair of single quotes or a pair of backticks; one group per quote kind.
_QUOTED_PATTERN = r"(')[^']*'|(`)[^`]*`"


def _java_class_char(ch: str) -> str:
    return "\\x{%x}" % ord(ch)


@lru_cache(maxsize=None)
def _space_class() -> str:
    """Regex character class of every character Python counts as white space."""
    chars = [chr(c) for c in range(sys.maxunicode + 1) if chr(c).isspace()]
    return "[" + "".join(_java_class_char(c) for c in chars) + "]"


@lru_cache(maxsize=None)
def _decimal_digits() -> tuple[str, str]:
    """Non-ASCII decimal digits (Unicode category Nd) and the ASCII digit of each."""
    src, dst = [], []
    for c in range(128, sys.maxunicode + 1):
        ch = chr(c)
        value = unicodedata.decimal(ch, None)
        if value is not None:
            src.append(ch)
            dst.append(str(value))
    return "".join(src), "".join(dst)


def strip_space(col: Column) -> Column:
    """Remove surrounding white space of any script (Spark's trim removes only spaces)."""
    ws = _space_class()
    return F.regexp_replace(col, f"^{ws}+|{ws}+$", "")


def clean_state(col: Column) -> Column:
    """State lower-cased with surrounding white space removed; null when that leaves nothing."""
    cleaned = F.lower(strip_space(col))
    return F.when(cleaned != "", cleaned)


def first_set(*cols: Column) -> Column:
    """First argument that is neither null nor the empty string, else null."""
    return F.coalesce(*[F.when(c != "", c) for c in cols])


def _ascii_integer_text(col: Column) -> Column:
    src, dst = _decimal_digits()
    return F.translate(strip_space(col), src, dst)


_INTEGER_RE = r"^[+-]?[0-9](_?[0-9])*$"


def read_integer_text(col: Column) -> Column:
    """Read a saved session-id text as a bigint, the way a Python ``int(text)`` reads it.

    Surrounding white space is removed; an optional sign and decimal digits of any script
    follow, with single underscores allowed between digits. Anything else, blank text, or
    a value outside the bigint range gives null.
    """
    text = _ascii_integer_text(col)
    digits = F.regexp_replace(text, "_", "")
    return F.when(text.rlike(_INTEGER_RE), digits.try_cast("bigint"))


def integer_text_problem(col: Column) -> Column:
    """Why a non-null saved-id text cannot be read: 'blank', 'not_integer', or null if it can."""
    text = _ascii_integer_text(col)
    return (
        F.when(col.isNull(), None)
        .when(text == "", F.lit("blank"))
        .when(~text.rlike(_INTEGER_RE), F.lit("not_integer"))
    )


def log_level(line: Column) -> Column:
    """Severity word of a stamped log line, or 'NONE'."""
    word = F.regexp_extract(line, _LEVEL_PATTERN, 1)
    return F.when(word != "", word).otherwise(F.lit("NONE"))


def log_message(line: Column) -> Column:
    """Text of a stamped log line after its severity word; other lines are unchanged."""
    return F.regexp_replace(line, _LEVEL_PATTERN, "")


def error_template(text: Column) -> Column:
    """Mask quoted names (kept quotes, '?' inside) and then runs of ASCII digits ('#')."""
    masked = F.regexp_replace(text, _QUOTED_PATTERN, "$1$2?$1$2")
    return F.regexp_replace(masked, "[0-9]+", "#")


def count_occurrences(text: Column, term: str) -> Column:
    """Non-overlapping occurrences of ``term`` in ``text``, both fully lower-cased."""
    needle = term.lower()
    if not needle:
        raise ValueError("search term must not be empty")
    hay = F.lower(text)
    removed = F.length(hay) - F.length(F.replace(hay, F.lit(needle), F.lit("")))
    return (removed / F.lit(len(needle))).cast("bigint")

