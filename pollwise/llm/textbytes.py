"""Arrow string columns as NumPy byte arrays: blocks of documents, words and hashes.

Words are runs of bytes other than space and the control characters 9 to 13. All of those
are ASCII, so cutting UTF-8 bytes gives the same words as cutting characters.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers: dict[int, np.ndarray] = {}

WORD_BYTE = np.ones(256, bool)
WORD_BYTE[[9, 10, 11, 12, 13, 32]] = False
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


class Block(NamedTuple):
    """Rows ``first`` to ``first + len(starts) - 1`` of a column; row i is data[starts[i]:ends[i]]."""

    first: int
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def blocks(column: pa.Array, size: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a string column into blocks of whole rows, of about ``size`` bytes; null is empty."""
    column = pc.fill_null(column, "").cast(pa.large_binary())
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    n = len(column)
    if not n:
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + n + 1]
    held = column.buffers()[2]
    data = np.frombuffer(held, np.uint8) if held is not None and held.size else np.zeros(0, np.uint8)
    row = 0
    while row < n:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1)
        cut = offsets[row:end + 1] - offsets[row]
        yield Block(row, data[offsets[row]:offsets[end]], cut[:-1], cut[1:])
        row = end


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole value."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_table(base: int, n: int) -> np.ndarray:
    held = _powers.get(base)
    if held is None or len(held) < n:
        held = np.full(max(n, BLOCK_BYTES + 1), base, np.uint64)
        held[0] = 1
        held = np.cumprod(held, dtype=np.uint64)
        if n <= 4 * BLOCK_BYTES:
            _powers[base] = held
    return held


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte strings data[starts[i]:ends[i]], from one running sum."""
    n = len(data)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * _power_table(_BASE, n + 1)[:n], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _power_table(_INVERSE, n + 1)[starts]
               + (ends - starts).astype(np.uint64))


class Words(NamedTuple):
    """Words of a block; those of row i are starts[first[i]:first[i + 1]]."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def words(block: Block, word_byte: np.ndarray = WORD_BYTE) -> Words:
    """Find the words of every row. ``word_byte`` says which bytes belong to words."""
    inside = np.zeros(len(block.data) + 1, bool)
    inside[:-1] = word_byte[block.data]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    edges = block.starts[block.starts < len(block.data)]
    opens[edges] = inside[edges]
    closes = inside[:-1] & (~inside[1:] | opens[1:])
    starts = np.flatnonzero(opens)
    ends = np.flatnonzero(closes) + 1
    first = np.searchsorted(starts, np.append(block.starts, len(block.data)))
    return Words(starts, ends, first)


def row_of(first: np.ndarray) -> np.ndarray:
    """The row of every item, given where each row's items begin."""
    return np.repeat(np.arange(len(first) - 1), np.diff(first))


def sum_rows(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum ``values`` of every row, given where each row's values begin; 0 for empty rows."""
    kind = np.float64 if values.dtype.kind == "f" else np.int64
    sums = np.zeros((len(first) - 1, *values.shape[1:]), kind)
    held = np.flatnonzero(np.diff(first))
    if len(held):
        sums[held] = np.add.reduceat(values, first[held], axis=0, dtype=kind)
    return sums
