"""Token ids of a corpus in binary files, in the order of the documents' keys.

Every file is a run of sections. A section opens with ``MARKER`` and holds a few hundred
documents: its length and checksum, the number of its file, how many ids stand before it in
the file, the documents' keys and sizes, and all their ids in one stream of coded blocks.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pollwise.llm import id_blocks
from pollwise.llm.binary_files import read_records, write_records
from pollwise.llm.storage import Workspace
from pollwise.llm.tokens import encoder

MARKER = b"\x93IDS\r\n\x1a\xf7"
_HEAD = "<QIIQI"
_HEAD_BYTES = struct.calcsize(_HEAD)


def write_token_files(docs: DataFrame, path: str, vocabulary: str, text: str = "text", key: str = "doc_id") -> None:
    """Encode every whole text (null: empty), end it with id 0, and write the files to ``path``.

    ``key`` must be a non-null integer. Rows are dealt out by ranges of the key, one file each."""

    def sections(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file, before = TaskContext.get().partitionId(), 0
        for batch in batches:
            row, keys = 0, batch.column(0).to_numpy()
            for ids, first in encoder(vocabulary).encode(batch.column(1)):
                sizes = np.diff(first)
                body = b"".join([keys[row:row + len(sizes)].astype("<i8").tobytes(), sizes.astype("<u4").tobytes(), id_blocks.encode(ids)])
                head = struct.pack(_HEAD, len(body), zlib.crc32(body), file, before, len(sizes))
                yield pa.record_batch([pa.array([MARKER + head + body], pa.binary())], ["section"])
                before += len(ids)
                row += len(sizes)

    files = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    ordered = rows.repartitionByRange(files, "key").sortWithinPartitions("key", "text")
    write_records(ordered.mapInArrow(sections, "section binary"), "section", path)


def sections_of(records: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, bytes]]:
    """Checked sections: file, ids before it, keys, sizes and coded ids."""
    for record in records:
        data = record.as_buffer() if record.is_valid else b""
        if len(data) < _HEAD_BYTES:
            continue
        size, check, file, before, n = struct.unpack_from(_HEAD, data)
        body = memoryview(data)[_HEAD_BYTES:_HEAD_BYTES + size]
        if zlib.crc32(body) != check:
            raise ValueError("damaged section in a token file")
        yield file, before, np.frombuffer(body, "<i8", n), np.frombuffer(body, "<u4", n, 8 * n), bytes(body[12 * n:])


def read_token_files(spark: SparkSession, path: str, key: str = "doc_id") -> DataFrame:
    """One row per document: ``key``, ``start`` (ids of all documents before it), ``n_tokens``
    and ``ids_crc32`` (checksum of its ids as little-endian 32-bit integers)."""

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, before, keys, sizes, coded in sections_of(batch.column(0)):
                ids = memoryview(id_blocks.decode(coded).astype("<u4").tobytes())
                ends = np.cumsum(sizes, dtype=np.int64)
                checks = [zlib.crc32(ids[4 * a:4 * b]) for a, b in zip((ends - sizes).tolist(), ends.tolist(), strict=True)]
                yield pa.record_batch([pa.array(keys), pa.array(np.full(len(keys), file, np.int64)), pa.array(before + ends - sizes),
                                       pa.array(sizes.astype(np.int64)), pa.array(checks, pa.int64())],
                                      ["key", "file", "at", "n_tokens", "ids_crc32"])

    work = Workspace(spark, "token-index")
    found = work.save(read_records(spark, path, MARKER).select("record")
                      .mapInArrow(described, "key long, file long, at long, n_tokens long, ids_crc32 long"), "documents")
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    files = (found.groupBy("file").agg(F.sum("n_tokens").alias("ids"))
             .select("file", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("before")))
    return found.join(files, "file").select(F.col("key").alias(key), (F.col("before") + F.col("at")).alias("start"), "n_tokens", "ids_crc32")
