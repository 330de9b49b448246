"""A keyed table maintained by a stream, one version folder per micro-batch.

Each micro-batch appends the new values of the keys it changed to ``<path>/batch=<id>``.
A micro-batch replayed after a failure recomputes the same rows from the same offsets and
state, so a replay can only add identical copies to its own folder; nothing is ever
deleted. The current content is, per key, the row of the latest batch that wrote it, which
also collapses such copies. A restart therefore neither loses nor repeats changes.

Every ``compact_every`` batches the current content is written as a snapshot with one row
per key, into a folder of its own (``<path>_snapshots/upto=<id>/attempt=<uuid>``), and only
then recorded in ``<path>_snapshot_marks``. A snapshot whose write failed has no mark and is
never read. A read takes the latest marked snapshot, drops the keys changed after it (an
anti-join against the few recent changes) and adds their newest rows, so only the recent
batches are aggregated, however large the table grows.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

_BATCH = "batch"
_MARKS = StructType([StructField("upto", LongType()), StructField("attempt", StringType())])


def _is_missing(err: Exception) -> bool:
    text = str(err)
    return "PATH_NOT_FOUND" in text or "UNABLE_TO_INFER_SCHEMA" in text


class KeyedChangeTable:
    def __init__(self, path: str, key: Sequence[str], schema: StructType, compact_every: int | None = 200):
        self.path = path.rstrip("/")
        self.snapshots = f"{self.path}_snapshots"
        self.marks = f"{self.path}_snapshot_marks"
        self.key = list(key)
        self.schema = schema
        self.compact_every = compact_every

    def write_batch(self, changes: DataFrame, batch_id: int) -> None:
        """Store the rows a micro-batch changed, compacting every ``compact_every`` batches."""
        changes.select(*self.schema.fieldNames()).write.mode("append").parquet(f"{self.path}/{_BATCH}={batch_id}")
        if self.compact_every and batch_id > 0 and batch_id % self.compact_every == 0:
            self.compact(changes.sparkSession, batch_id)

    def compact(self, spark: SparkSession, upto: int) -> None:
        """Write the content as of batch ``upto`` as a snapshot, then mark it complete."""
        attempt = uuid.uuid4().hex
        self._current(spark, upto).write.parquet(f"{self.snapshots}/upto={upto}/attempt={attempt}")
        spark.createDataFrame([(upto, attempt)], _MARKS).write.mode("append").parquet(self.marks)

    def read(self, spark: SparkSession) -> DataFrame:
        """Current rows: per key, the version written by the latest batch."""
        return self._current(spark, None)

    def _latest_snapshot(self, spark: SparkSession, upto: int | None):
        try:
            marks = spark.read.schema(_MARKS).parquet(self.marks)
        except Exception as err:
            if not _is_missing(err):
                raise
            return None
        if upto is not None:
            marks = marks.where(F.col("upto") <= upto)
        return marks.orderBy(F.desc("upto"), "attempt").first()

    def _changes(self, spark: SparkSession, after: int | None, upto: int | None) -> DataFrame:
        schema = StructType(list(self.schema.fields) + [StructField(_BATCH, LongType())])
        try:
            changes = spark.read.schema(schema).parquet(self.path)
        except Exception as err:
            if not _is_missing(err):
                raise
            return spark.createDataFrame([], schema)
        if after is not None:
            changes = changes.where(F.col(_BATCH) > after)
        if upto is not None:
            changes = changes.where(F.col(_BATCH) <= upto)
        return changes

    def _newest(self, changes: DataFrame) -> DataFrame:
        values = [c for c in self.schema.fieldNames() if c not in self.key]
        latest = changes.groupBy(*self.key).agg(F.max_by(F.struct(*values), F.col(_BATCH)).alias("_v"))
        return latest.select(*self.key, *[F.col(f"_v.{c}").alias(c) for c in values])

    def _current(self, spark: SparkSession, upto: int | None) -> DataFrame:
        snap = self._latest_snapshot(spark, upto)
        recent = self._newest(self._changes(spark, snap.upto if snap else None, upto))
        if snap is None:
            return recent
        base = spark.read.schema(self.schema).parquet(f"{self.snapshots}/upto={snap.upto}/attempt={snap.attempt}")
        kept = base.join(recent.select(*self.key), on=self.key, how="left_anti")
        return kept.unionByName(recent)


class CombinedTable(KeyedChangeTable):
    """A table whose rows are combined from all batches, not taken from the latest one.

    ``combine`` reduces any rows of the table to its current rows. It must not depend on their
    order, repetition or division into batches; then neither does the table, and the stream
    that fills it needs no state. Rows that can meet in it agree in ``key``. A snapshot holds
    combined rows only, so what ``combine`` drops leaves the table for good."""

    def __init__(self, path: str, key: Sequence[str], schema: StructType, combine: Callable[[DataFrame], DataFrame],
                 compact_every: int | None = 200):
        super().__init__(path, key, schema, compact_every)
        self.combine = lambda rows: combine(rows).select(*schema.fieldNames())

    def write_batch(self, changes: DataFrame, batch_id: int) -> None:
        """Store the combined rows of a micro-batch, compacting every ``compact_every`` batches."""
        super().write_batch(self.combine(changes), batch_id)

    def _current(self, spark: SparkSession, upto: int | None) -> DataFrame:
        snap = self._latest_snapshot(spark, upto)
        recent = self._changes(spark, snap.upto if snap else None, upto).drop(_BATCH)
        if snap is None:
            return self.combine(recent)
        base = spark.read.schema(self.schema).parquet(f"{self.snapshots}/upto={snap.upto}/attempt={snap.attempt}")
        touched = recent.select(*self.key).distinct()
        again = base.join(touched, self.key, "left_semi").unionByName(recent)
        return base.join(touched, self.key, "left_anti").unionByName(self.combine(again))
