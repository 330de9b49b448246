"""Mixing sources to target weights by systematic sampling.

Every source gets a target size. Its documents are lined up, each with the same expected
number of copies (target / size); the expected copies are summed up along the line after one
random offset, and a document is taken once for every whole number that its part of the sum
passes. The line runs from small documents to large ones, so the words taken stay close to
the target and not only the number of documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pollwise.llm.storage import lanes, number_rows

WEIGHTS = (5, 2, 1)
TOTAL_SHARE = 1.5
MOST_REPEATS = 2


def word_count(text: Column) -> Column:
    """Words of a text: runs of anything but space and control characters 9 to 13; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame) -> DataFrame:
    """(source, source_size, documents, place, target) from documents' (source, size).

    Sources in code point order, null last, have the weights ``WEIGHTS`` in turn and share
    ``TOTAL_SHARE`` of all sizes. No target exceeds ``MOST_REPEATS`` times the source's size;
    what that leaves over is shared by weight among the others. The common level (size per
    unit of weight) comes from one pass in the order in which sources reach their limit: it
    is the highest level that any source would see after those before it are full.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("documents"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*map(F.lit, WEIGHTS))
    ranked = (totals.withColumn("place", F.row_number().over(by_name) - 1)
              .withColumn("weight", F.element_at(cycle, (F.col("place") % len(WEIGHTS) + 1).cast("int")))
              .withColumn("limit", F.col("source_size") * MOST_REPEATS))
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    filling = Window.orderBy(F.col("limit") / F.col("weight"), "place").rowsBetween(Window.unboundedPreceding, -1)
    full, used = (F.coalesce(F.sum(c).over(filling), F.lit(0)) for c in ("limit", "weight"))
    left = F.sum("source_size").over(everything) * TOTAL_SHARE - full
    level = left / (F.sum("weight").over(everything) - used)
    return (ranked.withColumn("level", level).withColumn("level", F.max("level").over(everything))
            .select("source", "source_size", "documents", "place",
                    F.least(F.col("limit").cast("double"), F.col("weight") * F.col("level")).alias("target")))


def mix(docs: DataFrame, targets: DataFrame, key: str = "doc_id", seed: int = 17) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies`` to documents with ``source`` and ``size``.

    ``copies`` says how often the mix takes a document, from 0 to ``MOST_REPEATS``. Reruns
    over the same rows agree. Documents of a source without words are not taken. Columns of
    the documents that have the name of an added one are replaced.
    """
    kept = [c for c in docs.columns if c not in ("source_size", "target", "copies")]
    rows = docs.select(F.struct(*kept).alias("doc"), F.col(key).alias("key"), F.col("source").alias("_source"), F.col("size").alias("words"))
    joined = rows.join(targets, F.col("_source").eqNullSafe(F.col("source")))
    order = F.struct(F.floor(F.log2(F.col("words") + 1)).alias("class"), lanes(F.col("documents"), "key", F.lit(seed)).alias("lane"))
    placed = number_rows(joined.withColumn("lane", order), "place", "lane", ["words", "key"], "row")
    each = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    offset = F.pmod(F.xxhash64("place", F.lit(seed)), F.lit(1 << 30)) / float(1 << 30)
    passed = F.floor((F.col("row") + 1) * each + offset) - F.floor(F.col("row") * each + offset)
    return placed.select("doc.*", "source_size", "target", passed.alias("copies"))


def repeat_rows(mixed: DataFrame) -> DataFrame:
    """Return every row as often as its ``copies`` say."""
    return mixed.where("copies > 0").select(F.struct("*").alias("doc"), F.explode(F.sequence(F.lit(1), F.col("copies")))).select("doc.*")
