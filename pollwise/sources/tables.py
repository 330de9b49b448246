"""Reading record tables as batch DataFrames or as streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pollwise.schemas import TABLE_SCHEMAS


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` stored as Parquet under folder ``base``."""
    return spark.read.parquet(table_path(base, name))


def table_identity(spark: SparkSession, path: str) -> str:
    """A name for a stored table that stays when files are added and changes when the table is
    written anew: its path with the name, size and time of its oldest file."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(folder)
    oldest = min(((f.getModificationTime(), f.getPath().getName(), f.getLen()) for f in files), default=())
    return f"{path}:{oldest}"


def once_per(df: DataFrame, *id_cols: str) -> DataFrame:
    """Keep one copy of each re-delivered record; copies are equal in their id columns."""
    return df.dropDuplicates(list(id_cols))


def stream_table(spark: SparkSession, path: str, name: str | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a Parquet table as a stream of its files, oldest first.

    ``path`` is a folder of Parquet files, or a single Parquet file. The file source takes
    a single file only through a glob, so a file path is turned into a one-file glob.
    """
    schema = TABLE_SCHEMAS.get(name) if name else None
    if schema is None:
        schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if path.endswith(".parquet"):
        source = path[:-1] + "[" + path[-1] + "]"
    else:
        source = path
    return reader.parquet(source)
