"""Binary files written and read through Spark's text source, on any store that Spark reads.

The text source copies bytes as they are. A writer ends every row with a line separator, so
records that end in a zero byte are written without it and the separator puts it back. A
reader cuts a byte range at every occurrence of a marker and gives each record to the range
in which it starts, so one large file is read by many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


#: Spark's text source unpacks files by their ending. An unpacker that changes nothing is put between
#: ".gz" and all longer endings in the order in which endings are looked up, so that none is found for
#: files in ".gz": their bytes are read as they are, in ranges. The setting has a longer name in the
#: Hadoop classes that come with Spark.
_AS_STORED = {"io.compression.codecs": "org.apache.hadoop.io.compress.PassthroughCodec",
              "io.compress.passthrough.extension": ".!.gz", "org.apache.hadoop.shaded.io.compress.passthrough.extension": ".!.gz"}


def write_records(records: DataFrame, column: str, path: str) -> None:
    """Write a binary column, one file per partition. Records must end in a zero byte, which
    the rows leave out."""
    records.select(F.col(column).cast("string").alias("value")).write.option("lineSep", "\0").text(path)


def read_records(spark: SparkSession, path: str, marker: bytes) -> DataFrame:
    """What follows each ``marker``, up to the next: (record, file, range_start), in file order.
    A file's first record is what lies before the first marker."""
    return (spark.read.options(**_AS_STORED).option("lineSep", marker.decode("latin-1")).option("encoding", "ISO-8859-1").text(path)
            .select(F.col("value").cast("binary").alias("record"), F.col("_metadata.file_path").alias("file"),
                    F.col("_metadata.file_block_start").alias("range_start")))
