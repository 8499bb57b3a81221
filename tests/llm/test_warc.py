"""Web archives: exact round trips, repeated payloads, damaged files."""

import hashlib
import io
import os
import zlib

import pytest

from invoicemart.llm import warc
from invoicemart.llm.storage import shared_dir

LONG = "<p>é " + "word " * 40 + "</p>"
PAGES = [
    (7, "http://a/7", LONG),
    (3, "http://a/3", LONG),
    (9, None, LONG),
    (3, "http://a/3", LONG),
    (4, "http://a/4\r\nWARC-Type: revisit", "short"),
    (5, "http://a/5", "short"),
    (6, "http://a/6", None),
    (8, "", ""),
    (10, "http://a/10", "\r\n\r\n" + "x" * 3_000_000),
    (None, "http://a/none", LONG),
    (None, "http://a/none", "a" * 200),
    (11, "http://a/11", "y" * 99),
    (12, "http://a/12", "y" * 99),
    (13, "http://a/13", "z" * 100),
    (14, "http://a/14", "z" * 100),
]


def pages(spark, rows):
    """The rows with further columns whose names the archives use themselves."""
    return spark.createDataFrame([(*row, "x", 1) for row in rows], "page_id bigint, url string, html string, digest string, part int")


def archived(spark, rows):
    folder = shared_dir(spark, "test-archives")
    archives = warc.write_archives(pages(spark, rows), folder)
    return folder, archives, warc.read_archives(archives, folder).collect()


def test_every_page_comes_back(spark):
    folder, archives, records = archived(spark, PAGES)
    assert all(r.intact for r in records) and len(records) == len(PAGES)
    assert sum(a.records for a in archives.collect()) == len(PAGES)
    contents = sorted((r.page_id or 0, r.payload_bytes, r.payload_digest) for r in records)
    payloads = [(i or 0, (html or "").encode()) for i, _, html in PAGES]
    assert contents == sorted((i, len(data), hashlib.sha256(data).hexdigest()) for i, data in payloads)
    revisits = {(r.page_id, r.refers_to) for r in records if r.record_type == "revisit"}
    assert revisits == {(7, 3), (9, 3), (None, 3), (14, 13)}
    responses = [(r.page_id, r.payload) for r in records if r.record_type == "response"]
    assert len(responses) == len(PAGES) - 4 and all((i or 0, bytes(data)) in payloads for i, data in responses)
    assert {r.url for r in records if r.page_id == 4} == {"http://a/4%0D%0AWARC-Type: revisit"}


def test_no_pages(spark):
    assert archived(spark, [])[2] == []


def test_large_archives_are_split(spark, monkeypatch):
    monkeypatch.setattr(warc, "ARCHIVE_BYTES", 2000)
    _, archives, records = archived(spark, [(i, "u", str(i) * 50) for i in range(100)])
    assert archives.count() > 10 and sorted(r.page_id for r in records) == list(range(100))


@pytest.mark.parametrize("block", [1, 7, 1 << 20])
def test_reader_takes_any_block_size(monkeypatch, block):
    monkeypatch.setattr(warc, "READ_BYTES", block)
    digest = hashlib.sha256(b"page").hexdigest()
    one, two = (warc.archive_record(i, "u", b"page", digest, None, "2020-01-01T00:00:00Z") for i in (1, 2))
    assert [r["page_id"] for r in warc.RecordReader(io.BytesIO(one + two))] == [1, 2]
    with pytest.raises(ValueError):
        list(warc.RecordReader(io.BytesIO(one + two[:-20])))


def test_changed_content_is_noticed():
    """Deliberately altered records: the letters of a payload and its stated length."""
    record = warc.archive_record(1, "u", b"page", hashlib.sha256(b"page").hexdigest(), None, "2020-01-01T00:00:00Z")
    plain = zlib.decompress(record, wbits=31)
    pack = zlib.compressobj(wbits=31)
    changed = pack.compress(plain.replace(b"\r\n\r\npage", b"\r\n\r\nPAGE")) + pack.flush()
    assert [r["intact"] for r in warc.RecordReader(io.BytesIO(changed))] == [False]
    pack = zlib.compressobj(wbits=31)
    with pytest.raises(ValueError):
        list(warc.RecordReader(io.BytesIO(pack.compress(plain + b"more") + pack.flush())))


def test_pages_table(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    found = warc.archived_pages(spark, folder).collect()
    given = {r.page_id: (r.html or "").encode() for r in spark.read.parquet(f"{folder}/pages.parquet").collect()}
    assert {r.page_id: (r.payload_bytes, r.payload_digest) for r in found} == {
        i: (len(data), hashlib.sha256(data).hexdigest()) for i, data in given.items()
    }
