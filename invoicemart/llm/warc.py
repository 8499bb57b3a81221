"""Web archives (WARC 1.1) of crawled pages: written by Spark tasks, read back record by record.

Each record is a gzip member of its own, so a reader can start at any of them. A page whose
payload equals that of another becomes a revisit record, which names the page it repeats and
holds only the HTTP headers. Tasks write archives under names of their own and report them;
only the files that Spark's commit accepts are listed, so those of a lost or repeated task
are never read.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from invoicemart.llm.storage import read_table, shared_dir, stage

REVISIT_BYTES = 100  # smaller payloads are always stored in full
ARCHIVE_BYTES = 1 << 30  # a task begins a new file beyond this size
READ_BYTES = 1 << 20
BATCH_BYTES = 1 << 24
SPREADS = 32  # parts among which the pages of one payload are dealt out
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE_ID = "urn:page:"
ARCHIVES = "file string, records bigint"
RECORDS = pa.schema(
    [
        ("page_id", pa.int64()),
        ("url", pa.string()),
        ("record_type", pa.string()),
        ("refers_to", pa.int64()),
        ("payload_bytes", pa.int64()),
        ("payload_digest", pa.string()),
        ("payload", pa.binary()),
        ("intact", pa.bool_()),
    ]
)


def _headers(first: str, fields: dict[str, object]) -> bytes:
    """A block of header lines; fields without a value are left out."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([first, *lines, "", ""]).encode()


def _page_urn(page_id: int | None) -> str:
    return f"<{PAGE_ID}{'none' if page_id is None else page_id}>"


def _page_of(urn: str | None) -> int | None:
    number = (urn or "").strip("<>").removeprefix(PAGE_ID)
    return int(number) if number.lstrip("-").isdigit() else None


def archive_record(page_id: int | None, url: str | None, html: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One record as a gzip member: the page in full, or without payload if it repeats another."""
    http = _headers("HTTP/1.1 200 OK", {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(html)})
    revisit = refers_to is not None
    block = http if revisit else http + html
    record = _headers(
        "WARC/1.1",
        {
            "WARC-Type": "revisit" if revisit else "response",
            "WARC-Record-ID": _page_urn(page_id),
            "WARC-Date": date,
            "WARC-Target-URI": url and url.replace("\r", "%0D").replace("\n", "%0A"),
            "WARC-Payload-Digest": f"sha256:{digest}",
            "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
            "WARC-Refers-To": _page_urn(refers_to) if revisit else None,
            "WARC-Profile": REVISIT_PROFILE if revisit else None,
            "Content-Type": "application/http; msgtype=response",
            "Content-Length": len(block),
        },
    )
    packer = zlib.compressobj(wbits=31)
    return packer.compress(record) + packer.compress(block) + packer.compress(b"\r\n\r\n") + packer.flush()


def _with_originals(pages: DataFrame) -> DataFrame:
    """The pages with their payload, its digest, and the page that each revisit repeats."""
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    content = pages.select(F.col("page_id").cast("bigint"), "url", payload.alias("payload"))
    content = content.withColumn("digest", F.sha2("payload", 256))
    repeated = (
        content.where(F.octet_length("payload") >= REVISIT_BYTES)
        .groupBy("digest")
        .agg(F.min("page_id").alias("original"), F.count("*").alias("pages"))
        .where("pages > 1 and original is not null")
    )
    # Each repeated payload is listed once for each part, so that its pages spread over many tasks.
    parts = F.explode(F.sequence(F.lit(0), F.lit(SPREADS - 1))).alias("part")
    spread = content.withColumn("part", F.pmod(F.xxhash64("page_id", "url"), F.lit(SPREADS)).cast("int"))
    known = spread.join(repeated.select("digest", "original", parts), ["digest", "part"], "left")
    return known.withColumn("refers_to", F.when(~F.col("page_id").eqNullSafe(F.col("original")), F.col("original")))


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write each row of ``pages`` (page_id, url, html) as a record; returns the files and their number of records.

    ``folder`` is a path or URI that all executors reach. Of pages with equal payloads of at
    least REVISIT_BYTES, the one with the smallest page_id is a response and the others
    revisit it; rows that repeat its page_id are responses too. NULL html is an empty
    payload; pages without page_id can revisit others but are never revisited. Other columns are ignored.
    An empty table gives no files.
    """
    date = dt.datetime.now(dt.UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = fs.FileSystem.from_uri(folder)
        files.create_dir(path, recursive=True)
        archive, name, records = None, "", 0

        def finish() -> pa.RecordBatch:
            archive.close()
            return pa.RecordBatch.from_pydict({"file": [name], "records": [records]})

        for batch in batches:
            for row in zip(*(batch.column(i) for i in range(batch.num_columns))):
                if archive is None:
                    name, records = f"{uuid.uuid4().hex}.warc.gz", 0
                    archive = files.open_output_stream(f"{path}/{name}", compression=None)
                archive.write(archive_record(*(value.as_py() for value in row), date))
                records += 1
                if archive.tell() > ARCHIVE_BYTES:
                    yield finish()
                    archive = None
        if archive:
            yield finish()

    columns = ["page_id", "url", "payload", "digest", "refers_to"]
    return stage(_with_originals(pages).select(columns).mapInArrow(write, ARCHIVES), "archives")


class RecordReader:
    """Reads an archive from front to end, holding one record and a block of the file at a time."""

    def __init__(self, file: BinaryIO):
        self.file = file
        self.packed = b""  # read but not yet decompressed
        self.plain = bytearray()  # decompressed but not yet used
        self.member = None

    def _more(self) -> bool:
        """Decompress further; False at the end of the current member."""
        if self.member.eof:
            return False
        data = self.packed or self.file.read(READ_BYTES)
        if not data:
            raise ValueError("the archive ends within a record")
        self.plain += self.member.decompress(data, READ_BYTES)
        self.packed = self.member.unused_data if self.member.eof else self.member.unconsumed_tail
        return True

    def _headers(self) -> tuple[str, dict[str, str]]:
        while (end := self.plain.find(b"\r\n\r\n")) < 0:
            if not self._more():
                raise ValueError("a record has no complete header")
        first, *lines = self.plain[:end].decode().split("\r\n")
        del self.plain[: end + 4]
        return first, {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}

    def _take(self, size: int) -> Iterator[bytes]:
        while size:
            if not self.plain and not self._more():
                raise ValueError("a record is shorter than its content length")
            part = bytes(self.plain[:size])
            del self.plain[:size]
            size -= len(part)
            yield part

    def __iter__(self) -> Iterator[dict]:
        while packed := self.packed or self.file.read(READ_BYTES):
            self.packed, self.plain = packed, bytearray()
            self.member = zlib.decompressobj(wbits=31)
            version, record = self._headers()
            if not version.startswith("WARC/"):
                raise ValueError("not a web archive")
            digest, block = hashlib.sha256(), bytearray()
            for part in self._take(int(record["content-length"])):
                digest.update(part)
                block += part
            end = b"".join(self._take(4))
            while self._more():
                pass
            if end != b"\r\n\r\n" or self.plain:
                raise ValueError("a record is longer than its content length")
            yield self._page(record, bytes(block), digest.hexdigest())

    @staticmethod
    def _page(record: dict[str, str], block: bytes, digest: str) -> dict:
        head, _, payload = block.partition(b"\r\n\r\n")
        http = dict(line.lower().split(": ", 1) for line in head.decode().split("\r\n")[1:])
        stated = record["warc-payload-digest"].removeprefix("sha256:")
        revisit = record["warc-type"] == "revisit"
        intact = record["warc-block-digest"] == f"sha256:{digest}"
        if not revisit:
            intact &= hashlib.sha256(payload).hexdigest() == stated and len(payload) == int(http["content-length"])
        return {
            "page_id": _page_of(record["warc-record-id"]),
            "url": record.get("warc-target-uri"),
            "record_type": record["warc-type"],
            "refers_to": _page_of(record.get("warc-refers-to")),
            "payload_bytes": int(http["content-length"]),
            "payload_digest": stated,
            "payload": None if revisit else payload,
            "intact": intact,
        }


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """The records of the files that ``archives`` names (column file) in ``folder``, one row each.

    payload_bytes and payload_digest describe the full payload, also for revisits, whose
    payload is NULL. ``intact`` tells whether the content agrees with the digests and
    lengths that the record states. An archive that can't be split into records is an error.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name in batch.column("file").to_pylist():
                with files.open_input_stream(f"{path}/{name}", compression=None) as file:
                    rows, size = [], 0
                    for row in RecordReader(file):
                        rows.append(row)
                        size += len(row["payload"] or b"") + 200
                        if size > BATCH_BYTES:
                            yield pa.RecordBatch.from_pylist(rows, RECORDS)
                            rows, size = [], 0
                    yield pa.RecordBatch.from_pylist(rows, RECORDS)

    schema = (
        "page_id bigint, url string, record_type string, refers_to bigint, "
        "payload_bytes bigint, payload_digest string, payload binary, intact boolean"
    )
    # Few rows that stand for much work each: every file gets a task of its own.
    spark = archives.sparkSession
    count = max(1, archives.count())
    return archives.select("file").repartitionByRange(count, "file").mapInArrow(read, schema)


def _checked(column: str) -> Column:
    """The column, or an error if its record does not hold what was written."""
    return F.when(F.col("intact"), F.col(column)).otherwise(F.raise_error(F.lit("a record differs from its digest")))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the pages table and list what the archives hold."""
    folder = shared_dir(spark, "web-archives")
    records = read_archives(write_archives(read_table(spark, data_dir, "pages"), folder), folder)
    return records.select("page_id", "payload_bytes", _checked("payload_digest").alias("payload_digest"), "record_type", "refers_to")
