"""Table and view lifecycle: build rows, name views, run SQL, create, fill, scan, count, drop.

Managed tables live in a database whose location sits under the session's checkpoint
folder (``spark.checkpoint.dir``), a folder the whole cluster shares.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

DEFAULT_DATABASE = "pollwise_work"


def shared_folder(spark: SparkSession) -> str:
    """The cluster-wide checkpoint folder of this application.

    It is the folder named by ``spark.checkpoint.dir``. Where that is unset, a folder under
    the warehouse directory (the shared storage of managed tables) is made the checkpoint
    folder.
    """
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        sc.setCheckpointDir(f"{warehouse}/_pollwise_checkpoints")
    return sc.getCheckpointDir().rstrip("/")


def lasting_folder(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names, the same for every application, for what
    a later run must find again. Without the setting it is :func:`shared_folder`."""
    return (spark.sparkContext.getConf().get("spark.checkpoint.dir") or shared_folder(spark)).rstrip("/")


def use_database(spark: SparkSession, name: str | None = None) -> str:
    """Create (once) a database located in the shared folder and return its name.

    The default name holds the application's id, so applications that share a metastore keep
    their working tables apart."""
    name = name or f"{DEFAULT_DATABASE}_{spark.sparkContext.applicationId}".replace("-", "_").lower()
    location = f"{shared_folder(spark)}/{name}.db"
    spark.sql("CREATE DATABASE IF NOT EXISTS IDENTIFIER(:db) LOCATION :loc", args={"db": name, "loc": location})
    return name


def from_rows(spark: SparkSession, rows: Iterable[Any], schema: StructType | list[str] | str) -> DataFrame:
    """A DataFrame of literal rows; with column names only, Spark infers the types."""
    return spark.createDataFrame(list(rows), schema)


def register_view(df: DataFrame, name: str) -> None:
    """Name a DataFrame for SQL, replacing a temporary view of that name."""
    df.createOrReplaceTempView(name)


def drop_view(spark: SparkSession, name: str) -> bool:
    """Remove a temporary view; False when there was none."""
    return bool(spark.catalog.dropTempView(name))


def run_sql(spark: SparkSession, text: str, args: Mapping[str, Any] | None = None) -> DataFrame:
    """Run one SQL statement; values and names are bound from ``args`` (``:name``,
    ``IDENTIFIER(:name)``), never pasted into the text."""
    return spark.sql(text, args=dict(args) if args else None)


def create_table(spark: SparkSession, name: str, schema: StructType | str, replace: bool = False) -> None:
    """Create an empty managed Parquet table; with ``replace``, an old one is dropped first."""
    ddl = schema if isinstance(schema, str) else schema.toDDL()
    if replace:
        drop_table(spark, name, if_exists=True)
    spark.sql(f"CREATE TABLE IDENTIFIER(:t) ({ddl}) USING PARQUET", args={"t": name})


def insert_into(df: DataFrame, name: str) -> None:
    """Append rows, matching columns by position as ``INSERT INTO`` does."""
    df.write.insertInto(name)


def scan_table(spark: SparkSession, name: str) -> DataFrame:
    """Every row and column of a table."""
    return spark.table(name)


def drop_table(spark: SparkSession, name: str, if_exists: bool = False) -> None:
    """Drop a table and its data; without ``if_exists`` a missing table is an error."""
    clause = "IF EXISTS " if if_exists else ""
    spark.sql(f"DROP TABLE {clause}IDENTIFIER(:t)", args={"t": name})


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def count_rows(df: DataFrame, alias: str = "c") -> DataFrame:
    """One row holding the number of rows (0 for empty input)."""
    return df.agg(F.count(F.lit(1)).alias(alias))


def preview(df: DataFrame, n: int = 20, order_by: list[str] | None = None) -> DataFrame:
    """The first ``n`` rows; with ``order_by`` the preview is repeatable (a top-n sort)."""
    if order_by:
        df = df.orderBy(*order_by)
    return df.limit(n)


def materialize(df: DataFrame) -> DataFrame:
    """Write a result into the shared checkpoint folder and cut its lineage, so it stays
    readable after the tables it came from are dropped, and survives lost executors."""
    return df.checkpoint(eager=True)
