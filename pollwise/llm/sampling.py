"""Labelled training rows: a fixed part of the table, thinned to a bounded expected number."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(key: str, folds: int) -> Column:
    """The fold of a row: CRC-32 of its key as text, modulo ``folds``."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def thin(rows: DataFrame, label: str, key: str, per_label: int) -> DataFrame:
    """Keep about ``per_label`` rows of each label, chosen by a hash of the key.

    Only training uses this: a classifier's cost stays fixed while the table grows. Labels
    with fewer rows keep them all. ``weight`` says how many rows each kept one stands for.
    The counts, one row for each class of the classifier, are sent to every task.
    """
    counts = rows.groupBy(label).agg((F.count(F.lit(1)) / per_label).alias("weight"))
    chance = F.pmod(F.xxhash64(key, F.lit("thin")), F.lit(1 << 30)) / float(1 << 30)
    return (rows.join(F.broadcast(counts), label).where(chance * F.col("weight") < 1)
            .withColumn("weight", F.greatest("weight", F.lit(1.0))))


def labelled(docs: DataFrame, labels: DataFrame, label: str, per_label: int,
             text: str = "text", key: str = "doc_id") -> DataFrame:
    """Whole texts with a 0 or 1 ``label`` and their weight, about ``per_label`` of each.

    The labels are thinned before they meet the texts. Null labels and texts are skipped.
    """
    known = labels.where(F.col(label).isin(0, 1)).select(key, F.col(label).cast("int").alias("label"))
    chosen = F.broadcast(thin(known, "label", key, per_label))  # at most a few times per_label rows
    return (docs.where(F.col(text).isNotNull()).select(key, F.col(text).alias("text")).join(chosen, key)
            .orderBy(key).select("text", "label", "weight"))
