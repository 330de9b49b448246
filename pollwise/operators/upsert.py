"""Stored tables that new records are merged into by key.

A table is a folder of Parquet partitions, one per hash bucket of the key. A merge rewrites
only the buckets that the new rows fall into: their stored and new rows are combined, set
down next to the table, and then put in place of the old partitions. Combining must not
depend on order or repetition; then a merge that is run again, also after it was cut short,
leaves the same table.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_BUCKET = "bucket"


def read_merged(spark: SparkSession, path: str) -> DataFrame | None:
    """The stored rows, or None before the first merge."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as err:
        if err.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


def merge_into(path: str, changes: DataFrame, key: Sequence[str | Column], combine: Callable[[DataFrame], DataFrame],
               buckets: int = 64) -> DataFrame:
    """Merge ``changes`` into the table at ``path`` and return the table.

    ``changes`` and the stored rows have the same columns; ``combine`` reduces their union to
    one row per key; rows that can meet in it must agree in ``key``, which chooses the bucket. More ``buckets`` make a merge of few keys cheaper on a large table;
    the number must stay the same for the life of a table."""
    spark = changes.sparkSession
    columns = changes.columns
    new = combine(changes).withColumn(_BUCKET, F.pmod(F.xxhash64(*key), F.lit(buckets)).cast("int"))
    staged = f"{path}_merging/{uuid.uuid4().hex}"
    new.write.parquet(f"{staged}/new")
    new = spark.read.parquet(f"{staged}/new")
    stored = read_merged(spark, path)
    if stored is not None:
        touched = [r[0] for r in new.select(_BUCKET).distinct().collect()]  # at most ``buckets`` numbers
        old = stored.where(F.col(_BUCKET).isin(touched))
        both = combine(old.select(*columns).unionByName(new.select(*columns)))
        both = both.withColumn(_BUCKET, F.pmod(F.xxhash64(*key), F.lit(buckets)).cast("int"))
        both.write.parquet(f"{staged}/merged")
        new = spark.read.parquet(f"{staged}/merged")
    # As many tasks write a bucket as its size asks for.
    (new.hint("rebalance", _BUCKET).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(_BUCKET).parquet(path))
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(staged)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
    table = read_merged(spark, path)
    return table.select(*columns) if table is not None else changes.where(F.lit(False))
