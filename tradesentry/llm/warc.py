"""Web archives: WARC files as a data source that Spark reads and writes.

``read`` plans a partition for each group of files. A record's headers are
parsed first and held against the filters of the query, as far as those concern
its headers; the payload is decoded only for records that pass, and only if the
query asks for it. Files are compressed record by record, as usual. Each
record tells its compressed length in its gzip header, so unwanted ones are
passed over unread; records of other writers, which don't, are decompressed to
find their end.

``pages_to_records`` archives each payload once: pages with an equal payload
become ``revisit`` records, which refer to the one that holds it.
"""

from __future__ import annotations

import datetime as dt
import io
import struct
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceReader,
    EqualTo,
    Filter,
    In,
    InputPartition,
    IsNotNull,
    StringStartsWith,
    WriterCommitMessage,
)
from pyspark.sql.types import StructType

from tradesentry.llm.tables import join_checked, materialize, small_batches

#: Columns that come from headers, with the header's name, and their kinds.
HEADERS = {
    "record_id": "WARC-Record-ID",
    "record_type": "WARC-Type",
    "target_uri": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To",
    "payload_digest": "WARC-Payload-Digest",
}
SCHEMA = ", ".join(f"{name} string" for name in HEADERS) + ", payload_bytes bigint, payload binary"
#: Payloads of fewer bytes are stored again rather than referred to.
LEAST_SHARED = 1000
#: Bytes after which a new file is begun, that a partition reads at least, and of a record's first look.
FILE_BYTES = 1_000_000_000
PARTITION_BYTES = 128_000_000
FIRST_LOOK = 4096
#: Bytes of payloads put in one batch for Spark.
BATCH_BYTES = 4_000_000


def _filesystem(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path)


# --- records as bytes -------------------------------------------------------


def record_bytes(fields: dict[str, object], date: str) -> bytes:
    """A record with HTTP headers, and with the payload unless it only refers to another one."""
    body = b"" if fields["record_type"] == "revisit" else fields["payload"] or b""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {fields['payload_bytes']}\r\n\r\n"
    lines = ["WARC/1.1", f"WARC-Date: {date}"]
    for name, header in HEADERS.items():
        if fields[name] is not None:
            value = f"sha1:{fields[name]}" if name == "payload_digest" else " ".join(str(fields[name]).split())
            lines.append(f"{header}: {f'<{value}>' if name in ('record_id', 'refers_to') else value}")
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(http) + len(body)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + http.encode() + body + b"\r\n\r\n"


def compressed(record: bytes) -> bytes:
    """A gzip member whose header holds the member's length in a field named ``sl``."""
    deflate = zlib.compressobj(6, zlib.DEFLATED, -15)
    data = deflate.compress(record) + deflate.flush()
    sizes = struct.pack("<II", 24 + len(data) + 8, len(record) & 0xFFFFFFFF)
    head = b"\x1f\x8b\x08\x04" + bytes(6) + struct.pack("<H2sH", 12, b"sl", 8) + sizes
    return head + data + struct.pack("<II", zlib.crc32(record), len(record) & 0xFFFFFFFF)


def _lines(block: bytes) -> dict[str, str]:
    """Headers by their name in lower case."""
    pairs = (line.partition(":") for line in block.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


@dataclass
class Record:
    """Headers of a record, and a way to its content."""

    headers: dict[str, str]
    content: Callable[[int | None], bytes]

    def field(self, name: str) -> str | None:
        value = self.headers.get(HEADERS[name].lower())
        if value is None:
            return None
        return value.removeprefix("sha1:") if name == "payload_digest" else value.removeprefix("<").removesuffix(">")

    def _http_size(self) -> tuple[dict[str, str], int]:
        """The HTTP headers at the beginning of the content and their length."""
        if not self.headers.get("content-type", "").startswith("application/http"):
            return {}, 0
        look = FIRST_LOOK
        while True:
            begin = self.content(look)
            end = begin.find(b"\r\n\r\n")
            if end >= 0 or len(begin) < look:
                return (_lines(begin[:end]), end + 4) if end >= 0 else ({}, 0)
            look *= 4

    def payload_bytes(self) -> int | None:
        http, size = self._http_size()
        if "content-length" in http:
            return int(http["content-length"])
        return None if self.field("record_type") == "revisit" else int(self.headers["content-length"]) - size

    def payload(self) -> bytes | None:
        return None if self.field("record_type") == "revisit" else self.content(None)[self._http_size()[1] :]


def _member_size(head: bytes) -> int | None:
    """The length of a gzip member, if its header tells."""
    if head[3] & 4:
        at, end = 12, 12 + struct.unpack_from("<H", head, 10)[0]
        while at + 4 <= min(end, len(head)):
            name, size = struct.unpack_from("<2sH", head, at)
            if name == b"sl":
                return struct.unpack_from("<I", head, at + 4)[0]
            at += 4 + size
    return None


def _inflate(file: io.BufferedReader, begin: int, most: int | None) -> tuple[bytes, int]:
    """What a gzip member holds, up to ``most`` bytes, and where it ends (if it was read whole)."""
    file.seek(begin)
    inflate, parts, held = zlib.decompressobj(31), [], 0
    while not inflate.eof and (most is None or held < most):
        data = inflate.unconsumed_tail or file.read(1 << 16 if most is None else most)
        if not data:
            raise ValueError(f"the compressed record at byte {begin} is cut off")
        parts.append(inflate.decompress(data, 0 if most is None else most - held))
        held += len(parts[-1])
    return b"".join(parts), file.tell() - len(inflate.unused_data)


def _compressed_records(file: io.BufferedReader) -> Iterator[Record]:
    at = 0
    while True:
        file.seek(at)
        head = file.read(64)
        if not head:
            return
        size, look, start = _member_size(head), FIRST_LOOK, at
        while True:
            begin, _ = _inflate(file, start, look)
            end = begin.find(b"\r\n\r\n")
            if end >= 0 or len(begin) < look:
                break
            look *= 4
        headers = _lines(begin[:end])
        length = int(headers["content-length"])

        def content(most: int | None, start=start, skip=end + 4, length=length, begin=begin) -> bytes:
            wanted = skip + (length if most is None else min(most, length))
            return (begin if wanted <= len(begin) else _inflate(file, start, wanted)[0])[skip:wanted]

        yield Record(headers, content)
        at = start + size if size else _inflate(file, start, None)[1]


def _plain_records(file: io.BufferedReader) -> Iterator[Record]:
    at = 0
    while True:
        file.seek(at)
        lines = []
        while (line := file.readline()) not in (b"\r\n", b""):
            lines.append(line)
        if not lines:
            return
        headers, start = _lines(b"".join(lines)), file.tell()
        length = int(headers["content-length"])

        def content(most: int | None, start=start, length=length) -> bytes:
            file.seek(start)
            return file.read(length if most is None else min(most, length))

        yield Record(headers, content)
        at = start + length + 4


def records(file: io.BufferedReader) -> Iterator[Record]:
    """The records of an archive in order, compressed or not."""
    return _compressed_records(file) if file.peek(2)[:2] == b"\x1f\x8b" else _plain_records(file)


# --- the data source --------------------------------------------------------


@dataclass
class Files(InputPartition):
    """Archives that one task reads."""

    paths: list[str]


class WarcReader(DataSourceReader):
    """Reads archives: headers first, payloads only where they are wanted."""

    def __init__(self, path: str, schema: StructType):
        self.path, self.names = path, schema.names
        self.arrow = pa.schema(
            [(n, pa.binary() if n == "payload" else pa.int64() if n == "payload_bytes" else pa.string()) for n in self.names]
        )
        self.filters: list[Filter] = []

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        for some in filters:
            if isinstance(some, (EqualTo, In, IsNotNull, StringStartsWith)) and some.attribute[0] in HEADERS:
                self.filters.append(some)
            else:
                yield some

    def partitions(self) -> list[Files]:
        system, folder = _filesystem(self.path)
        found = system.get_file_info(fs.FileSelector(folder))
        found = [f for f in found if f.is_file and f.path.endswith((".warc", ".warc.gz"))]
        plan, held = [Files([])], 0
        for file in sorted(found, key=lambda f: f.path):
            if held >= PARTITION_BYTES:
                plan.append(Files([]))
                held = 0
            plan[-1].paths.append(file.path)
            held += file.size
        return plan

    def _wanted(self, record: Record) -> bool:
        for some in self.filters:
            value = record.field(some.attribute[0])
            if value is None:
                return False
            if isinstance(some, EqualTo) and value != some.value:
                return False
            if isinstance(some, In) and value not in some.value:
                return False
            if isinstance(some, StringStartsWith) and not value.startswith(some.value):
                return False
        return True

    def read(self, partition: Files) -> Iterator[pa.RecordBatch]:
        system, _ = _filesystem(self.path)
        rows: list[list] = []
        held = 0
        for path in partition.paths:
            with io.BufferedReader(system.open_input_file(path), 1 << 20) as file:
                for record in filter(self._wanted, records(file)):
                    row = [getattr(record, n)() if n.startswith("payload") and n not in HEADERS else record.field(n) for n in self.names]
                    rows.append(row)
                    held += 200 + (len(row[self.names.index("payload")] or b"") if "payload" in self.names else 0)
                    if held > BATCH_BYTES:
                        yield self._batch(rows)
                        rows, held = [], 0
        yield self._batch(rows)

    def _batch(self, rows: list[list]) -> pa.RecordBatch:
        columns = zip(*rows, strict=True) if rows else [[] for _ in self.names]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, self.arrow.types, strict=True)], schema=self.arrow)


@dataclass
class Written(WriterCommitMessage):
    """Archives that a task has written."""

    names: list[str]


class WarcWriter(DataSourceArrowWriter):
    """Writes archives aside and puts them in place once all tasks are done."""

    def __init__(self, path: str, file_bytes: int):
        self.path, self.file_bytes = path, file_bytes
        self.aside = f"_writing-{uuid.uuid4().hex}"

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        system, folder = _filesystem(self.path)
        system.create_dir(f"{folder}/{self.aside}")
        names, file = [], None
        date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
        for batch in iterator:
            for row in batch.to_pylist():
                if file is None:
                    names.append(f"{uuid.uuid4().hex}.warc.gz")
                    file = system.open_output_stream(f"{folder}/{self.aside}/{names[-1]}", compression=None)
                file.write(compressed(record_bytes(row, date)))
                if file.tell() > self.file_bytes:
                    file.close()
                    file = None
        if file is not None:
            file.close()
        return Written(names)

    def commit(self, messages: list[Written | None]) -> None:
        system, folder = _filesystem(self.path)
        for message in messages:
            for name in message.names if message else []:
                system.move(f"{folder}/{self.aside}/{name}", f"{folder}/{name}")

    def abort(self, messages: list[Written | None]) -> None:
        """Nothing was put in place; what tasks wrote aside is never read."""


class WarcSource(DataSource):
    """``spark.read.format("warc")`` and ``df.write.format("warc")``, for a folder of archives."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(self.options["path"], schema)

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        return WarcWriter(self.options["path"], int(self.options.get("file_bytes", FILE_BYTES)))


# --- reading and writing with Spark -----------------------------------------


def read(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """The records of the archives in a folder, with some or all columns of ``SCHEMA``.

    Filters on columns that come from headers are applied before anything
    else of a record is read. ``payload`` is null for revisits; leave it out
    where it isn't needed. A folder without archives gives no rows.
    """
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)
    kinds = dict(field.split(" ") for field in SCHEMA.split(", "))
    return spark.read.format("warc").schema(", ".join(f"{c} {kinds[c]}" for c in columns or kinds)).load(path)


def write(rows: DataFrame, path: str, file_bytes: int = FILE_BYTES) -> None:
    """Add records with the columns of ``SCHEMA`` to a folder, in files of about ``file_bytes`` at most."""
    rows.sparkSession.dataSource.register(WarcSource)
    columns = [field.split(" ")[0] for field in SCHEMA.split(", ")]
    small_batches(rows).select(*columns).write.format("warc").mode("append").option("file_bytes", str(file_bytes)).save(path)


def page_record(page_id: Column) -> Column:
    """The record id of a page."""
    return F.concat(F.lit("urn:page:"), F.coalesce(page_id.cast("string"), F.lit("")))


def pages_to_records(pages: DataFrame, page_id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """A record for each page, with the columns of ``SCHEMA``.

    Of pages with equal payloads of at least ``LEAST_SHARED`` bytes, that
    with the largest id holds it, and the others refer to it. A null text is
    an empty payload. Pages without an id hold their own payload; so do all
    rows that repeat the largest id.
    """
    payload = F.encode(F.coalesce(F.col(html), F.lit("")), "UTF-8")
    rows = pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("target_uri"), payload.alias("payload"))
    rows = rows.withColumn("payload_digest", F.sha1("payload"))
    rows = rows.withColumn("payload_bytes", F.octet_length("payload").cast("bigint"))
    large = rows.filter((F.col("payload_bytes") >= LEAST_SHARED) & F.col("page_id").isNotNull())
    held = large.groupBy("payload_digest").agg(F.max("page_id").alias("held_by"), F.count(F.lit(1)).alias("pages"))
    marked = join_checked(rows, materialize(held.filter("pages > 1").drop("pages")), "payload_digest", "left")
    again = F.coalesce(F.col("page_id") != F.col("held_by"), F.lit(False))
    return marked.select(
        page_record(F.col("page_id")).alias("record_id"),
        F.when(again, "revisit").otherwise("response").alias("record_type"),
        "target_uri",
        F.when(again, page_record(F.col("held_by"))).alias("refers_to"),
        "payload_digest",
        "payload_bytes",
        F.when(~again, F.col("payload")).alias("payload"),
    )
