"""Tables that statements printed as text, read back into rows.

A printed table is a border such as ``+---+-----+``, a header line, the same border, row lines
and the same border once more. A line fits a border if it starts and ends with ``|`` and has as
many ``|`` as the border has ``+``.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pollwise.operators.statements import KEY

_BORDER = re.compile(r"\+(?:-+\+)+")
_BATCH_ROWS = 10_000
_LINES = "session_id bigint, statement_id bigint, table_no int, row_no int, names array<string>, cells array<string>, line string, partial boolean"


def _cells(line: str, border: str) -> list[str] | None:
    """Texts between the bars of a line that fits the border, else None."""
    if not (line.startswith("|") and line.endswith("|") and line.count("|") == border.count("+")):
        return None
    return [cell.strip(" ") for cell in line.split("|")[1:-1]]


def table_lines(text: str) -> Iterator[tuple]:
    """Row lines of the tables in ``text``: (table_no, row_no, names, cells, line, partial).

    ``cells`` is None for a line that doesn't fit. Tables are found from the top and don't overlap;
    a table without its last border is other text."""
    lines = text.split("\n")
    borders = [i for i, line in enumerate(lines) if _BORDER.fullmatch(line)]
    following, seen = {}, {}
    for i in reversed(borders):
        following[i] = seen.get(lines[i])
        seen[lines[i]] = i
    table_no = free = 0
    for top in borders:
        if top < free or following[top] != top + 2 or following[top + 2] is None:
            continue
        names, bottom = _cells(lines[top + 1], lines[top]), following[top + 2]
        if names is None:
            continue
        table_no, free = table_no + 1, bottom + 1
        partial = free < len(lines) and lines[free].startswith("only showing top")
        for row_no, line in enumerate(lines[top + 3:bottom], 1):
            yield table_no, row_no, names, _cells(line, lines[top]), line, partial


def _read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    strings = pa.list_(pa.string())
    schema = pa.schema([("session_id", pa.int64()), ("statement_id", pa.int64()), ("table_no", pa.int32()), ("row_no", pa.int32()),
                        ("names", strings), ("cells", strings), ("line", pa.string()), ("partial", pa.bool_())])
    found = []

    def batch() -> pa.RecordBatch:
        columns = zip(*found, strict=True) if found else [()] * len(schema)
        return pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)

    for given in batches:
        for session_id, statement_id, text in zip(*(c.to_pylist() for c in given.columns), strict=True):
            for row in table_lines(text):
                found.append((session_id, statement_id, *row))
                if len(found) == _BATCH_ROWS:
                    yield batch()
                    found.clear()
    yield batch()


def printed_lines(outcomes: DataFrame) -> DataFrame:
    """Row lines of all tables in the output ``text`` of statements. Only texts in which a header
    can follow a border are handed to Python."""
    return outcomes.where(F.col("text").contains("+\n|")).select(*KEY, "text").mapInArrow(_read_batches, _LINES)


def printed_cells(lines: DataFrame) -> DataFrame:
    """One row per cell of the lines that fit their table."""
    cell = F.posexplode(F.arrays_zip("names", "cells")).alias("at", "cell")
    return lines.where("cells is not null").select(*KEY, "table_no", "row_no", "partial", cell).select(
        *KEY, "table_no", "row_no", (F.col("at") + 1).alias("col_no"), F.col("cell.names").alias("column_name"),
        F.col("cell.cells").alias("value"), "partial")


def misfit_lines(lines: DataFrame) -> DataFrame:
    """Row lines that don't fit their table, as printed."""
    return lines.where("cells is null").select(*KEY, "table_no", "row_no", "line")
