"""Document fingerprints from prefix polynomial hashes.

The prefix array of a text holds the value of a polynomial over its first i bytes, modulo two
primes. From it the hash of any span follows in one step, so any two spans can be compared
without reading them, and the longest common extension of two places is found by binary search.

A fingerprint is a short sample of that array: the text's length, the hash of the whole, the
prefix hashes at evenly spaced places, and the smallest hashes of all spans of ``SPAN`` bytes.
Two fingerprints tell how far their texts run together from the start (by binary search over
the prefixes) and which share of their spans they have in common, wherever these stand.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pollwise.llm.textbytes import Block, blocks

#: The two largest primes below 2**31; products of two residues fit 64 bits.
PRIMES = np.array([[2147483647], [2147483629]], np.uint64)
SPAN = 16
SPANS_KEPT = 32
#: A text has more than half of so many evenly spaced prefixes, if it is long enough.
MOST_PREFIXES = 64

_draw = np.random.default_rng(23)
_BASES = [int(x) for x in _draw.integers(1 << 20, 1 << 30, 2)]
_INVERSES = [pow(b, -1, int(p)) for b, p in zip(_BASES, PRIMES[:, 0], strict=True)]
_CODES = _draw.integers(1, 1 << 30, (2, 256), dtype=np.uint64)
_held: dict[int, np.ndarray] = {}


def _powers(bases: list[int], n: int) -> np.ndarray:
    """The first ``n`` powers of both bases, each modulo its prime."""
    table = _held.get(bases[0], np.ones((2, 1), np.uint64))
    while table.shape[1] < n:
        step = [[pow(b, table.shape[1], int(p))] for b, p in zip(bases, PRIMES[:, 0], strict=True)]
        table = np.concatenate([table, table * np.array(step, np.uint64) % PRIMES], axis=1)
    if table.shape[1] <= 1 << 22:
        _held[bases[0]] = table
    return table[:, :n]


class PrefixHashes:
    """The prefix array of a byte string; positions can be arrays."""

    def __init__(self, data: np.ndarray):
        self.size = len(data)
        self.sums = np.zeros((2, self.size + 1), np.uint64)
        for row, power in enumerate(_powers(_BASES, self.size)):
            np.cumsum(_CODES[row][data] * power % PRIMES[row], out=self.sums[row, 1:])
        self.sums %= PRIMES

    def span(self, start: np.ndarray | int, end: np.ndarray | int) -> np.ndarray:
        """Hashes of the spans from ``start`` to before ``end``: equal for equal bytes, wherever they are."""
        start, end = np.broadcast_arrays(np.atleast_1d(start), np.atleast_1d(end))
        shift = _powers(_INVERSES, int(start.max(initial=0)) + 1)[:, start]
        first, second = (self.sums[:, end] + PRIMES - self.sums[:, start]) % PRIMES * shift % PRIMES
        return first << np.uint64(31) | second

    def spans_of(self, length: int) -> np.ndarray:
        """Hashes of all spans of one length, by their start."""
        n = max(self.size - length + 1, 0)
        differences = (self.sums[:, length:length + n] + PRIMES - self.sums[:, :n]) % PRIMES
        first, second = differences * _powers(_INVERSES, n) % PRIMES
        return first << np.uint64(31) | second

    def extension(self, one: np.ndarray | int, other: np.ndarray | int) -> np.ndarray:
        """For how many bytes the text runs alike from two places, by binary search."""
        one, other = np.broadcast_arrays(np.atleast_1d(one), np.atleast_1d(other))
        low, high = np.zeros(len(one), np.int64), self.size - np.maximum(one, other)
        while (low < high).any():
            middle = (low + high + 1) // 2
            same = self.span(one, one + middle) == self.span(other, other + middle)
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        return low


class Fingerprint(NamedTuple):
    """What is kept of a text of ``size`` bytes: prefix hashes at the multiples of ``step``, the
    hash of the whole, and the smallest distinct span hashes."""

    size: int
    whole: int
    prefixes: tuple[int, ...]
    spans: tuple[int, ...]

    @property
    def step(self) -> int:
        return 1 << (self.size // MOST_PREFIXES).bit_length()

    def text(self) -> str:
        """The fingerprint in printable form: the length in hexadecimal, then the hashes in base 64."""
        held = (np.array([self.whole, *self.spans], "<u8").tobytes(), np.array(self.prefixes, "<u4").tobytes())
        return "-".join([f"{self.size:x}", *(base64.b64encode(x).decode() for x in held)])


def read_fingerprint(text: str) -> Fingerprint:
    """The fingerprint that ``Fingerprint.text`` wrote."""
    size, spans, prefixes = text.split("-")
    whole, *rest = np.frombuffer(base64.b64decode(spans), "<u8").tolist()
    return Fingerprint(int(size, 16), whole, tuple(np.frombuffer(base64.b64decode(prefixes), "<u4").tolist()), tuple(rest))


def _smallest(hashes: np.ndarray) -> tuple[int, ...]:
    """The ``SPANS_KEPT`` smallest distinct values. A low limit is tried first, to sort few."""
    limit = (1 << 62) * 4 * SPANS_KEPT // max(len(hashes), 1)
    while True:
        found = np.unique(hashes[hashes < np.uint64(min(limit, (1 << 63)))])[:SPANS_KEPT]
        if len(found) == SPANS_KEPT or limit >= 1 << 62:
            return tuple(found.tolist())
        limit *= 16


def fingerprints(texts: pa.Array) -> list[Fingerprint]:
    """The fingerprint of every text; null counts as empty."""
    return [x for block in blocks(texts) for x in _of_block(block)]


def _of_block(block: Block) -> Iterator[Fingerprint]:
    hashes = PrefixHashes(block.data)
    spans = hashes.spans_of(SPAN)
    ends = hashes.span(block.starts, block.ends).tolist()
    for start, end, whole in zip(block.starts.tolist(), block.ends.tolist(), ends, strict=True):
        size = end - start
        bare = Fingerprint(size, whole, (), ())
        places = np.arange(start + bare.step, end, bare.step)
        prefixes = (hashes.span(start, places) >> np.uint64(31)).tolist() if len(places) else ()
        yield bare._replace(prefixes=tuple(prefixes), spans=_smallest(spans[start:max(end - SPAN + 1, start)]))


def common_start(one: Fingerprint, other: Fingerprint) -> int:
    """For how many bytes both texts run alike from the start, down to a multiple of the larger
    step; found by binary search over the prefix hashes."""
    if one.size == other.size and one.whole == other.whole:
        return one.size
    step = max(one.step, other.step)
    a, b = (x.prefixes[step // x.step - 1::step // x.step] for x in (one, other))
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a[middle - 1] == b[middle - 1] else (low, middle - 1)
    return low * step


def likeness(one: Fingerprint, other: Fingerprint) -> float:
    """How much of the longer text the other has too, from 0 to 1: the larger of the common start
    and the share of common spans, which the shorter text's length bounds. Equal texts give 1, an empty and a filled text 0."""
    longer = max(one.size, other.size)
    start = common_start(one, other) / longer if longer else 1.0
    if start == 1 or not one.spans or not other.spans:
        return start
    smallest = set(sorted({*one.spans, *other.spans})[:SPANS_KEPT])
    both = len(smallest & set(one.spans) & set(other.spans)) / len(smallest)
    return max(start, min(2 * both / (1 + both), min(one.size, other.size) / longer))


_RESULT = ("n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
           "near_edited double, near_next double")


class _Row(NamedTuple):
    key: object
    text: str
    fingerprint: Fingerprint
    bucket: int
    guest: bool


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare every row (bucket, guest, key, text) with its edited text and with the row after it."""
    held: _Row | None = None
    for batch in batches:
        for block in blocks(batch.column("text")):
            part = batch.slice(block.first, len(block.starts))
            texts = part.column("text").fill_null("").to_pylist()
            rows = list(map(_Row, part.column("key").to_pylist(), texts, _of_block(block),
                            part.column("bucket").to_pylist(), part.column("guest").to_pylist()))
            line = [held, *rows] if held else rows
            pairs = [(a, b) for a, b in zip(line[:-1], line[1:], strict=True) if not a.guest and a.bucket == b.bucket]
            held = line[-1]
            cut = [len(a.text) - len(a.text) // 4 for a, _ in pairs]
            edited = [a.text[:at] + b.text[:len(a.text) - at] for (a, b), at in zip(pairs, cut, strict=True)]
            changed = fingerprints(pa.array(edited, pa.large_string()))
            yield pa.RecordBatch.from_arrays([
                pa.array([a.key for a, _ in pairs], batch.schema.field("key").type),
                pa.array([len(a.text) for a, _ in pairs], pa.int64()),
                pa.array([hashlib.sha256(x.encode()).hexdigest() for x in edited], pa.string()),
                pa.array([a.fingerprint.text() for a, _ in pairs], pa.string()), pa.array([x.text() for x in changed], pa.string()),
                pa.array([likeness(a.fingerprint, x) for (a, _), x in zip(pairs, changed, strict=True)], pa.float64()),
                pa.array([likeness(a.fingerprint, b.fingerprint) for a, b in pairs], pa.float64())],
                ["key", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])


def _buckets(keys: Column, bounds: list[int], guests: dict[int, int]) -> Column:
    """The bucket of every key, and for the keys in ``guests`` also the bucket before it."""
    edges = np.array(bounds, np.int64)

    @F.arrow_udf("array<int>")
    def place(values: pa.Array) -> pa.Array:
        at = np.searchsorted(edges, values.to_numpy(zero_copy_only=False), side="right")
        return pa.array([[int(x), guests[k]] if k in guests else [int(x)] for x, k in zip(at, values.to_pylist(), strict=True)], pa.list_(pa.int32()))

    return place(keys)


def fingerprint_documents(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Fingerprint every text, an edited version of it, and compare both and the next document.

    The edited text has its last quarter of code points replaced by the start of the next
    document in the order of ``key``, an integer; the first follows the last. Null texts count
    as empty, rows with equal keys follow each other by text, and null keys come first.

    The texts move once, into as many ranges of ``key`` as there are shuffle partitions. The
    first document of every range is sent to the range before it too, where the last one needs it.
    """
    spark = docs.sparkSession
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    at = F.coalesce(F.col(key).cast("long"), F.lit(-(1 << 63)))
    keys = docs.select(at.alias("at"))
    bounds = keys.agg(F.percentile_approx("at", [i / tasks for i in range(1, tasks)] or [0.5], 100 * tasks)).first()[0] or []
    bounds = sorted(set(bounds[:tasks - 1]))
    firsts = (keys.groupBy(_buckets(F.col("at"), bounds, {})[0].alias("bucket")).agg(F.min("at").alias("first"))
              .orderBy("bucket").collect())  # a row for each range
    guests = {row.first: before.bucket for before, row in zip([firsts[-1], *firsts[:-1]], firsts, strict=True)} if firsts else {}
    rows = (docs.select(F.col(key).alias("key"), F.col(text).alias("text"), at.alias("at"))
            .select("key", "text", "at", F.posexplode(_buckets(F.col("at"), bounds, guests)).alias("guest", "bucket"))
            .repartitionById(tasks, F.col("bucket")).sortWithinPartitions("bucket", "guest", "at", "text"))
    kind = docs.schema[key].dataType.simpleString()
    found = rows.select("key", "text", "bucket", (F.col("guest") > 0).alias("guest")).mapInArrow(_compared, f"key {kind}, {_RESULT}")
    return found.withColumnRenamed("key", key)
