"""Intermediate tables in the cluster's shared folder, and row numbers without gathering."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def shared_folder(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names, which every machine can reach.

    Where the setting is absent, the checkpoint folder set in code is used, or else one
    under the warehouse directory.
    """
    context = spark.sparkContext
    named = context.getConf().get("spark.checkpoint.dir") or context.getCheckpointDir()
    return (named or f"{spark.conf.get('spark.sql.warehouse.dir')}/_corpus_work").rstrip("/")


class Workspace:
    """A new folder for one run of a job. Tables saved here cut the lineage, so that a lost
    executor costs the running tasks and not the steps before them."""

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.path = f"{shared_folder(spark)}/{job}-{uuid.uuid4().hex}"
        self._saved: dict[int, str] = {}

    def folder(self, name: str) -> str:
        return f"{self.path}/{name}-{uuid.uuid4().hex[:8]}"

    def save(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` as Parquet and return the stored table."""
        path = self.folder(name)
        df.write.parquet(path)
        stored = self.spark.read.schema(df.schema).parquet(path)
        self._saved[id(stored)] = path
        return stored

    def discard(self, *tables: DataFrame) -> None:
        """Delete tables that ``save`` returned and that no later step reads."""
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        for table in tables:
            path = jvm.org.apache.hadoop.fs.Path(self._saved.pop(id(table)))
            path.getFileSystem(conf).delete(path, True)


def lanes(rows: Column, *keys: str, rows_per_lane: int = 10_000) -> Column:
    """Spread a group of ``rows`` rows over lanes of about ``rows_per_lane`` rows by hash."""
    return F.pmod(F.xxhash64(*keys), F.greatest(F.lit(1), F.ceil(rows / rows_per_lane)))


def number_rows(df: DataFrame, group: str, lane: str, order: list[str], name: str) -> DataFrame:
    """Add ``name``: the row's place in its group, from 0, in the order of lane and ``order``.

    Each lane is numbered by itself, after the counts of the lanes before it, so no task
    ever holds a whole group. ``group`` and ``lane`` must not be null.
    """
    before = Window.partitionBy(group).orderBy(lane).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (df.groupBy(group, lane).agg(F.count(F.lit(1)).alias("_rows"))
               .select(group, lane, F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before")))
    within = Window.partitionBy(group, lane).orderBy(*order)
    return (df.join(offsets, [group, lane])
            .withColumn(name, F.col("_before") + F.row_number().over(within) - 1)
            .drop("_before"))
