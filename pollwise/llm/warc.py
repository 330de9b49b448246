"""Web archives: write pages as WARC records and read archives in splittable ranges.

Every record is a gzip member of its own. A reader task scans its byte range for the gzip
magic and tries each place as a member: one that decodes to a WARC header is a record, and it
belongs to the range in which it starts. Compressed data holds the magic by chance once in
16 MB; such a place doesn't decode and is given back to the member around it, also when that
member began in an earlier range.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator
from itertools import groupby
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pollwise.llm.binary_files import read_records, write_records

MAGIC = b"\x1f\x8b\x08"
SMALLEST_REVISIT = 100
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_ANY_URL = "".join(map(chr, range(33, 127)))
_PAGE = re.compile(r"<urn:page:(-?\d+)>")
RECORDS = ("page_id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long, "
           "payload binary, file string, range_start long, place long, fragment binary")


def record(page: int, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record: a response with its payload, or a revisit that names an equal one."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    fields = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{page}>",
              f"WARC-Date: {date}", f"WARC-Target-URI: {quote(url, safe=_ANY_URL) if url else f'urn:page:{page}'}",
              f"WARC-Payload-Digest: sha256:{digest}"]
    if refers_to is not None:
        fields += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {_PROFILE}"]
    fields += ["Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}", "", ""]
    return "\r\n".join(fields).encode() + block + b"\r\n\r\n"


def member(data: bytes) -> bytes:
    """A gzip member that ends in a zero byte: its last four bytes are the size, so data of 16 MB
    and more are followed by an empty member."""
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    packed = packer.compress(data) + packer.flush()
    return packed if packed[-1] == 0 else packed + member(b"")


def write_archives(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write a record per page (page_id, url, html) to archives under ``path``, one per partition.

    Null html is an empty payload, a null url is replaced by the record's own name. Of equal
    payloads of at least ``SMALLEST_REVISIT`` bytes only the smallest page_id's is stored."""
    payload = F.coalesce(F.encode("html", "UTF-8"), F.lit(b""))
    held = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                        payload.alias("payload"), F.sha2(payload, 256).alias("digest"))
    named = held.where(F.octet_length("payload") >= SMALLEST_REVISIT).select("page_id", "digest")
    first = named.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    again = named.join(first, "digest").where("page_id != refers_to").select("page_id", "refers_to").distinct()

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 200):
                rows = batch.slice(at, 200).to_pylist()
                records = [member(record(r["page_id"], r["url"], r["payload"], r["digest"], r["refers_to"], date))[:-1] for r in rows]
                yield pa.record_batch([pa.array(records, pa.binary())], ["record"])

    write_records(held.join(again, "page_id", "left").mapInArrow(packed, "record binary"), "record", path)


class _Member:
    """A member being put together from the pieces between magics."""

    def __init__(self) -> None:
        self.unpacker = zlib.decompressobj(31)
        self.raw, self.out = [], []

    def take(self, piece: bytes) -> bool:
        """Add a piece; false if the data can't be a WARC record."""
        self.raw.append(piece)
        try:
            self.out.append(self.unpacker.decompress(piece))
        except zlib.error:
            return False
        begin = b"".join(self.out[:3])[:5] if len(self.out) < 4 else b"WARC/"
        return begin == b"WARC/"[:len(begin)]


def _assembled(pieces: Iterator[bytes]) -> Iterator[tuple[bytes | None, bytes]]:
    """(record, b"") for whole records, (None, piece) for what belongs to another range.

    When a place turns out to be no member, only its own piece is given back; those after it
    are tried anew."""
    again: list[bytes] = []
    current = _Member()
    while (piece := again.pop() if again else next(pieces, None)) is not None:
        if not current.take(piece):
            yield None, current.raw[0]
            again += reversed(current.raw[1:])
            current = _Member()
        elif current.unpacker.eof:
            if any(current.out):
                yield b"".join(current.out), b""
            current = _Member()
    for piece in current.raw:
        yield None, piece


def _fields(data: bytes) -> dict:
    """The columns of a record."""
    head, _, block = data.partition(b"\r\n\r\n")
    named = {k.lower(): v.strip() for k, _, v in (x.partition(":") for x in head.decode().split("\r\n")[1:])}
    http, _, payload = block[:int(named["content-length"])].partition(b"\r\n\r\n")
    out = {"url": named.get("warc-target-uri"), "record_type": named["warc-type"]}
    for column, field in (("page_id", "warc-record-id"), ("refers_to", "warc-refers-to")):
        found = _PAGE.fullmatch(named.get(field, ""))
        out[column] = int(found[1]) if found else None
    if out["record_type"] == "response":
        return out | {"payload": payload, "payload_bytes": len(payload), "payload_digest": hashlib.sha256(payload).hexdigest()}
    size = re.search(rb"(?i)\r\ncontent-length: *(\d+)", http)
    return out | {"payload_bytes": int(size[1]) if size else None, "payload_digest": named.get("warc-payload-digest", "").rpartition(":")[2] or None}


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """One row per record of the gzipped archives under ``path``: page_id, url, record_type,
    refers_to, payload_digest (SHA-256), payload_bytes, and ``payload`` if asked for (null in
    revisits). Size and digest of a response are taken from the payload read; a revisit gives
    those of the payload it stands for. Equal rows written twice are read twice, an empty folder
    of archives gives no rows, and a file that is no such archive raises an error."""
    names = [x.split()[0] for x in RECORDS.split(", ")]

    def rows(found: list[dict]) -> pa.RecordBatch:
        types = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
        return pa.record_batch([pa.array([r.get(n) for r in found], types[x.split()[1]]) for n, x in zip(names, RECORDS.split(", "), strict=True)], names)

    def parsed(batches: Iterator[pa.RecordBatch], marker: bytes) -> Iterator[pa.RecordBatch]:
        def ranges() -> Iterator[tuple[tuple[str, int], bytes]]:
            before = None
            for batch in batches:
                for record, *place in zip(*batch.columns, strict=True):
                    data, (file, start) = record.as_py(), (x.as_py() for x in place)
                    if marker and data and start == 0 and before != (file, start):
                        raise ValueError(f"{file} doesn't begin with a gzip member, so it is no archive of compressed records")
                    before = file, start
                    if data:
                        yield before, marker + data

        found, held = [], 0
        for (file, start), pieces in groupby(ranges(), lambda x: x[0]):
            for place, (data, fragment) in enumerate(_assembled(x for _, x in pieces)):
                row = _fields(data) if data is not None else {"file": file, "range_start": start, "place": place, "fragment": fragment}
                if not payloads:
                    row.pop("payload", None)
                found.append(row)
                held += len(row.get("payload") or row.get("fragment") or b"")
                if len(found) >= 1000 or held > 1 << 24:
                    yield rows(found)
                    found, held = [], 0
        if found:
            yield rows(found)

    records = read_records(spark, path, MAGIC).mapInArrow(lambda x: parsed(x, MAGIC), RECORDS)
    fragments = (records.where("fragment is not null").repartition("file").sortWithinPartitions("file", "range_start", "place")
                 .select(F.col("fragment").alias("record"), "file", F.lit(0).cast("long").alias("range_start"))
                 .mapInArrow(lambda x: parsed(x, b""), RECORDS))
    whole = records.where("fragment is null").union(fragments.where("fragment is null"))
    return whole.drop("file", "range_start", "place", "fragment", *([] if payloads else ["payload"]))
