import hashlib
import zlib

import pytest

from pollwise.llm import warc

PAGES = [(i, f"http://made.up/{i} ä\r\n" if i % 5 else None, x) for i, x in enumerate(
    [None, "", "ü" * 49, "ü" * 49, "same page " * 20, "other", "same page " * 20, "\r\n\r\n" * 30, *(f"page {i} " * (i * 50) for i in range(40)), "same page " * 20])]


def test_archives_return_every_page(spark, tmp_path):
    warc.write_archives(spark.createDataFrame(PAGES, "page_id long, url string, html string").repartition(3), f"{tmp_path}/a")
    rows = {r.page_id: r for r in warc.read_archives(spark, f"{tmp_path}/a").collect()}
    assert len(rows) == len(PAGES)
    for page, _, html in PAGES:
        data = (html or "").encode()
        first = min(i for i, _, x in PAGES if x == html) if len(data) >= 100 else page
        row = rows[page]
        assert (row.payload_bytes, row.payload_digest) == (len(data), hashlib.sha256(data).hexdigest())
        assert (row.record_type, row.refers_to) == (("response", None) if first == page else ("revisit", first))
        assert row.payload is None if first != page else bytes(row.payload) == data


def test_empty_table_and_repeated_rows(spark, tmp_path):
    schema = "page_id long, url string, html string"
    warc.write_archives(spark.createDataFrame([], schema), f"{tmp_path}/none")
    assert warc.read_archives(spark, f"{tmp_path}/none").count() == 0
    warc.write_archives(spark.createDataFrame([PAGES[4], PAGES[4], PAGES[6]], schema), f"{tmp_path}/twice")
    found = sorted((r.page_id, r.record_type, r.refers_to) for r in warc.read_archives(spark, f"{tmp_path}/twice").collect())
    assert found == [(4, "response", None), (4, "response", None), (6, "revisit", 4)]


def test_other_files_raise_an_error(spark, tmp_path):
    (tmp_path / "plain.warc").write_bytes(b"WARC/1.1\r\nWARC-Type: response\r\n\r\n")
    with pytest.raises(Exception, match="no archive of compressed records"):
        warc.read_archives(spark, str(tmp_path)).collect()


@pytest.mark.parametrize("name", ["one.warc", "one.warc.gz"])
@pytest.mark.parametrize("range_bytes", ["1000", "7000", "1m"])
def test_magic_inside_a_record_does_not_cut_it(spark, tmp_path, range_bytes, name):
    """Payloads stored without compression keep the gzip magic as it is, here many times."""
    payloads = [(bytes([i]) * 97 + warc.MAGIC + bytes([i, 0, 8])) * (1 + i * 9) for i in range(12)]
    packed = b""
    for i, payload in enumerate(payloads):
        writer = zlib.compressobj(0, zlib.DEFLATED, 31)
        packed += writer.compress(warc.record(i, None, payload, hashlib.sha256(payload).hexdigest(), None, "2020-01-01T00:00:00Z")) + writer.flush()
    (tmp_path / name).write_bytes(packed)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", range_bytes)
    try:
        archives = warc.read_archives(spark, str(tmp_path))
        rows = archives.collect()
        assert range_bytes != "1000" or archives.rdd.getNumPartitions() > 8
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert {r.page_id: bytes(r.payload) for r in rows} == dict(enumerate(payloads)) and len(rows) == len(payloads)
