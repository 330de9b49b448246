"""Packing documents into training batches by length buckets of least padding.

Documents are cut into pieces of at most ``MOST`` tokens. One histogram of all piece lengths
goes to a dynamic program that chooses the bucket widths with the least padding in total.
Inside a bucket every batch has as many pieces as fit the token budget at that width.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pollwise.llm.storage import Workspace, lanes, number_rows
from pollwise.llm.tokens import encoder

MOST = 2048
BUCKETS = 16
BUDGET = 65_536


def token_counts(docs: DataFrame, vocabulary: str, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``key`` and ``n_tokens`` of every whole text, its end token included; null counts as empty."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = [np.diff(first) for _, first in encoder(vocabulary).encode(batch.column(1))]
            if sizes:
                yield pa.record_batch([batch.column(0), pa.array(np.concatenate(sizes))], ["key", "n_tokens"])

    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    return rows.mapInArrow(counted, "key long, n_tokens long").withColumnRenamed("key", key)


def best_widths(lengths: np.ndarray, counts: np.ndarray, buckets: int = BUCKETS) -> list[int]:
    """At most ``buckets`` widths that cover all ``lengths`` (ascending) with the least padding.

    The cheapest way to cover the first j lengths with one more bucket ends that bucket at
    length j and starts it after some i; the best i for every j is kept."""
    if not len(lengths):
        return []
    rows = np.concatenate([[0], np.cumsum(counts, dtype=float)])
    tokens = np.concatenate([[0], np.cumsum(lengths * counts, dtype=float)])
    n = len(lengths)
    padding = np.full((n + 1, n + 1), np.inf)
    padding[:, 1:] = lengths * (rows[1:] - rows[:, None]) - (tokens[1:] - tokens[:, None])
    padding[np.tril_indices(n + 1)] = np.inf
    cost, choices = np.full(n + 1, np.inf), []
    cost[0] = 0
    for _ in range(min(buckets, n)):
        total = cost[:, None] + padding
        choices.append(total.argmin(axis=0))
        cost = np.minimum(total.min(axis=0), np.where(np.arange(n + 1) == 0, 0, np.inf))
        cost[0] = np.inf
    widths, end = [], n
    for chosen in reversed(choices):
        widths.append(int(lengths[end - 1]))
        end = int(chosen[end])
    return widths[::-1]


def pack(docs: DataFrame, key: str = "doc_id", most: int = MOST, buckets: int = BUCKETS, budget: int = BUDGET) -> DataFrame:
    """Batches for documents with ``key`` and ``n_tokens`` (both non-null).

    Returns one row per piece: ``key``, ``start`` and ``length`` in tokens, the ``width`` it
    is padded to, its ``batch`` within that width and its ``slot`` in the batch. Together the
    pieces hold every token once. Documents without tokens have no piece. Repeated rows are
    packed as often as they occur."""
    cut = F.explode(F.sequence(F.lit(0), F.col("n_tokens") - 1, F.lit(most)))
    pieces = docs.where("n_tokens > 0").select(key, "n_tokens", cut.alias("start")).select(
        key, "start", F.least(F.col("n_tokens") - F.col("start"), F.lit(most)).alias("length"))
    held = Workspace(docs.sparkSession, "packing").save(pieces, "pieces")
    histogram = sorted(tuple(x) for x in held.groupBy("length").count().collect())
    lengths, counts = np.array(histogram, np.int64).reshape(-1, 2).T
    widths = best_widths(lengths, counts, buckets)
    sizes = np.add.reduceat(counts, np.searchsorted(lengths, [0, *widths[:-1]], "right")) if widths else []
    width, rows = F.lit(most), F.lit(0)
    for w, n in sorted(zip(widths, sizes, strict=True), reverse=True):
        width = F.when(F.col("length") <= w, w).otherwise(width)
        rows = F.when(F.col("length") <= w, int(n)).otherwise(rows)
    placed = number_rows(held.withColumn("width", width).withColumn("_lane", lanes(rows, key, "start")),
                         "width", "_lane", [key, "start"], "_row").withColumn("_fit", F.floor(F.lit(budget) / F.col("width")))
    return placed.select(key, "start", "length", "width", F.floor(F.col("_row") / F.col("_fit")).alias("batch"),
                         (F.col("_row") % F.col("_fit")).cast("int").alias("slot"))
