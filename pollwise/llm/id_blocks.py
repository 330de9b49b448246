"""Patched frame-of-reference coding of token ids.

Ids are cut into blocks of 256. A block stores its smallest id and every id's distance from
it in as many bits as 90 % of the distances need; the high bits of the others are patched in
from a list of exceptions. An index of where each block starts lets a reader decode any span
of ids by itself.

Layout, all little-endian: number of ids, number of exceptions, then per block the smallest
id, the start of its packed bits, the start of its exceptions (4 bytes each) and its width
(1 byte), then the exceptions' places (1 byte) and high bits (4 bytes), then the packed bits.
"""

from __future__ import annotations

import numpy as np

BLOCK = 256
PERCENTILE = 90


def encode(ids: np.ndarray) -> bytes:
    n = len(ids)
    held = np.zeros((-(-n // BLOCK), BLOCK), np.uint32)
    held.ravel()[:n] = ids
    held.ravel()[n:] = ids[-1:]
    least = held.min(axis=1)
    above = held - least[:, None]
    nth = BLOCK * PERCENTILE // 100 - 1
    usual = np.partition(above, nth, axis=1)[:, nth]
    width = np.searchsorted(np.uint64(1) << np.arange(33, dtype=np.uint64), usual.astype(np.uint64), "right").astype(np.uint8)
    high = (above.astype(np.uint64) >> width[:, None]).astype(np.uint32)
    of, place = np.nonzero(high)
    starts = np.cumsum(width.astype(np.uint32) * (BLOCK // 8), dtype=np.uint32)
    packed = np.zeros(int(starts[-1]) if n else 0, np.uint8)
    starts -= width.astype(np.uint32) * (BLOCK // 8)
    for w in np.unique(width[width > 0]):
        rows = np.flatnonzero(width == w)
        bits = (above[rows][:, :, None] >> np.arange(w, dtype=np.uint32)).astype(np.uint8) & 1
        at = starts[rows][:, None] + np.arange(int(w) * BLOCK // 8)
        packed[at] = np.packbits(bits.reshape(len(rows), -1), axis=1, bitorder="little")
    exceptions = np.searchsorted(of, np.arange(len(held)))
    parts = (np.array([n, len(of)]), least, starts, exceptions)
    return b"".join([*(x.astype("<u4").tobytes() for x in parts), width.tobytes(), place.astype(np.uint8).tobytes(),
                     high[of, place].astype("<u4").tobytes(), packed.tobytes()])


def decode(data: bytes, start: int = 0, stop: int | None = None) -> np.ndarray:
    """The ids from ``start`` to ``stop``; only their blocks are unpacked."""
    n, patches = (int(x) for x in np.frombuffer(data, "<u4", 2))
    stop = n if stop is None else min(stop, n)
    blocks = -(-n // BLOCK)
    if start >= stop:
        return np.zeros(0, np.uint32)
    least, starts, exceptions = np.frombuffer(data, "<u4", 3 * blocks, 8).reshape(3, -1)
    at = 8 + 12 * blocks
    width = np.frombuffer(data, np.uint8, blocks, at)
    place = np.frombuffer(data, np.uint8, patches, at + blocks)
    high = np.frombuffer(data, "<u4", patches, at + blocks + patches)
    packed = np.frombuffer(data, np.uint8, offset=at + blocks + 5 * patches)
    first, last = start // BLOCK, -(-stop // BLOCK)
    out = np.zeros((last - first, BLOCK), np.uint32)
    for w in np.unique(width[first:last]):
        if w:
            rows = np.flatnonzero(width[first:last] == w)
            taken = packed[starts[first + rows][:, None] + np.arange(int(w) * BLOCK // 8)]
            bits = np.unpackbits(taken, axis=1, bitorder="little").reshape(len(rows), BLOCK, w)
            full = np.zeros((len(rows), BLOCK, 32), np.uint8)
            full[:, :, :w] = bits
            out[rows] = np.packbits(full, axis=2, bitorder="little").view("<u4")[:, :, 0]
    ends = np.append(exceptions[1:], patches)
    span = slice(int(exceptions[first]), int(ends[last - 1]))
    of = np.repeat(np.arange(last - first), (ends - exceptions)[first:last])
    out[of, place[span]] |= high[span] << width[first:last][of].astype(np.uint32)
    out += least[first:last, None]
    return out.ravel()[start - first * BLOCK:stop - first * BLOCK]
