"""A hash table from 64-bit keys to row numbers that finds whole arrays of keys at once."""

from __future__ import annotations

import numpy as np


class Lookup:
    """Open addressing with linear probing; keys are distinct and numbered as they are added."""

    def __init__(self, keys: np.ndarray | None = None):
        self.count = 0
        self._allocate(0)
        if keys is not None:
            self.add(keys)

    def _allocate(self, count: int) -> None:
        self.bits = max(4, int(count * 2).bit_length())
        self.keys = np.zeros(1 << self.bits, np.uint64)
        self.rows = np.full(1 << self.bits, -1, np.int32)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        spread = keys * np.uint64(0x9E3779B97F4A7C15)
        return (spread >> np.uint64(64 - self.bits)).astype(np.int64)

    def _insert(self, keys: np.ndarray, rows: np.ndarray) -> None:
        slots = self._slots(keys)
        while len(keys):
            free = self.rows[slots] < 0
            self.rows[slots[free]] = rows[free]
            placed = self.rows[slots] == rows
            self.keys[slots[placed]] = keys[placed]
            keys, rows = keys[~placed], rows[~placed]
            slots = (slots[~placed] + 1) & (len(self.rows) - 1)

    def add(self, keys: np.ndarray) -> None:
        """Number new keys after those already held."""
        if 2 * (self.count + len(keys)) > len(self.rows):
            held = self.rows >= 0
            old = self.keys[held], self.rows[held]
            self._allocate(2 * (self.count + len(keys)))
            self._insert(*old)
        self._insert(keys, np.arange(self.count, self.count + len(keys), dtype=np.int32))
        self.count += len(keys)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Row number of each key, -1 where it is absent."""
        slots = self._slots(keys)
        found = self.rows[slots]
        todo = np.flatnonzero((found >= 0) & (self.keys[slots] != keys))
        slots = slots[todo]
        while len(todo):
            slots = (slots + 1) & (len(self.rows) - 1)
            found[todo] = self.rows[slots]
            more = (found[todo] >= 0) & (self.keys[slots] != keys[todo])
            todo, slots = todo[more], slots[more]
        return found
