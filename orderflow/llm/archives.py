"""Web archives kept in ZIP packages: written from tables, read back by byte ranges.

A package is an uncompressed ZIP file with two stored members: `archive/data.warc.gz`, one
gzip member per WARC record, and `indexes/index.cdxj`, one line per record with its place.
The reader parses the ZIP directories itself (ZIP64 included) to find where the stored
members lie, and then reads single records without extracting anything. Packages are opened
through pyarrow's file systems, so any store that pyarrow reaches can hold them.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import struct
import uuid
import zipfile
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.llm.frames import materialize
from orderflow.session import work_dir

DATA_MEMBER, INDEX_MEMBER = "archive/data.warc.gz", "indexes/index.cdxj"
#: A package is closed when its records reach this size.
PACKAGE_BYTES = 64 << 20
#: Equal payloads below this size are stored again instead of being referred to.
MIN_SHARED_BYTES = 1000
#: Parts over which the pages with one payload are spread.
SPREAD = 32

_ID = "urn:page:"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


class Member(NamedTuple):
    """A stored member of a package: name, place of its first byte, size, compression method."""

    name: str
    start: int
    size: int
    method: int


def read_range(file, start: int, size: int) -> bytes:
    """Read exactly `size` bytes from `start`."""
    file.seek(start)
    data = file.read(size)
    if len(data) != size:
        raise ValueError(f"the package ends within a range of {size} bytes at {start}")
    return data


def members(file, size: int) -> list[Member]:
    """List a ZIP file's members from its central directory, with ZIP64 fields where present."""
    tail_start = max(0, size - 22 - 65535)
    tail = read_range(file, tail_start, size - tail_start)
    at = tail.rfind(b"PK\x05\x06")
    if at < 0:
        raise ValueError("no end-of-directory record: this is not a ZIP package")
    count, length, start = struct.unpack_from("<HII", tail, at + 10)
    if 0xFFFF == count or 0xFFFFFFFF in (length, start):
        signature, _, where = struct.unpack("<4sIQ", read_range(file, tail_start + at - 20, 16))
        if signature != b"PK\x06\x07":
            raise ValueError("the ZIP64 locator is missing")
        count, length, start = struct.unpack("<QQQ", read_range(file, where + 32, 24))
    directory, found, at = read_range(file, start, length), [], 0
    for _ in range(count):
        method, = struct.unpack_from("<H", directory, at + 10)
        packed, plain, name_size, extra_size, note_size = struct.unpack_from("<IIHHH", directory, at + 20)
        offset, = struct.unpack_from("<I", directory, at + 42)
        name = directory[at + 46:at + 46 + name_size].decode()
        extra = directory[at + 46 + name_size:at + 46 + name_size + extra_size]
        packed, offset = _wide_fields(extra, plain, packed, offset)
        name_size_here, extra_size_here = struct.unpack("<HH", read_range(file, offset + 26, 4))
        found.append(Member(name, offset + 30 + name_size_here + extra_size_here, packed, method))
        at += 46 + name_size + extra_size + note_size
    return found


def _wide_fields(extra: bytes, plain: int, packed: int, offset: int) -> tuple[int, int]:
    """Packed size and offset, taken from the ZIP64 field where the 32-bit ones are full."""
    at = 0
    while at + 4 <= len(extra):
        kind, size = struct.unpack_from("<HH", extra, at)
        if kind == 1:
            wide = iter(struct.unpack_from(f"<{size // 8}Q", extra, at + 4))
            if plain == 0xFFFFFFFF:
                next(wide)
            packed = next(wide) if packed == 0xFFFFFFFF else packed
            offset = next(wide) if offset == 0xFFFFFFFF else offset
        at += 4 + size
    return packed, offset


def format_record(page: int | None, url: str | None, payload: bytes | None, size: int, digest: str,
                  refers_to: int | None) -> bytes:
    """A WARC record: a response with its payload, or a revisit that only refers to one."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http + (payload or b"")
    shown = base64.b32encode(bytes.fromhex(digest)).decode()
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
             f"WARC-Record-ID: <{_ID}{'' if page is None else page}>",
             "WARC-Target-URI: " + " ".join((url or "").split()), "WARC-Date: 1970-01-01T00:00:00Z",
             f"WARC-Payload-Digest: sha1:{shown}", "Content-Type: application/http; msgtype=response"]
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <{_ID}{refers_to}>", f"WARC-Profile: {_REVISIT_PROFILE}"]
    head = "\r\n".join([*lines, f"Content-Length: {len(block)}", "", ""])
    return head.encode() + block + b"\r\n\r\n"


def parse_record(record: bytes) -> dict:
    """Fields of one record; a response's payload is checked against its digest."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[:int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    size = int(http.rpartition(b"Content-Length: ")[2])
    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    number = lambda name: int(n) if (n := fields.get(name, "").strip("<>").removeprefix(_ID)) else None
    response = fields["WARC-Type"] == "response"
    if response and (len(payload) != size or hashlib.sha1(payload).hexdigest() != digest):
        raise ValueError(f"record {fields['WARC-Record-ID']} is damaged")
    return {"page_id": number("WARC-Record-ID"), "url": fields["WARC-Target-URI"], "record_type": fields["WARC-Type"],
            "refers_to": number("WARC-Refers-To"), "payload_bytes": size, "payload_digest": digest,
            "payload": payload if response else None}


def _locate(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path within it."""
    return fs.FileSystem.from_uri(path) if ":/" in path else (fs.LocalFileSystem(), path)


class _Package:
    """Writes records into a new package."""

    def __init__(self, folder: str):
        self.path = f"{folder}/{uuid.uuid4().hex}.wacz"
        self.store, self.where = _locate(self.path)
        self.store.create_dir(self.where.rpartition("/")[0], recursive=True)
        self.index, self.size = [], 0
        self.stream = self.store.open_output_stream(self.where)
        self.zip = zipfile.ZipFile(self.stream, "w", zipfile.ZIP_STORED)
        self.data = self.zip.open(DATA_MEMBER, "w", force_zip64=True)

    def add(self, record: bytes) -> None:
        packed = gzip.compress(record, 6, mtime=0)
        self.data.write(packed)
        self.index.append(json.dumps({"offset": self.size, "length": len(packed)}))
        self.size += len(packed)

    def close(self) -> tuple[str, int]:
        self.data.close()
        self.zip.writestr(INDEX_MEMBER, "\n".join(self.index))
        self.zip.close()
        self.stream.close()
        return self.path, self.store.get_file_info(self.where).size


def write_packages(pages: DataFrame, folder: str, *, page: str = "page_id", url: str = "url",
                   payload: str = "html") -> DataFrame:
    """Write one WARC record per row into packages under `folder`; return their `path` and `size`.

    Payloads are stored in UTF-8, null as empty. Among records with equal payloads of
    `MIN_SHARED_BYTES` or more, the one with the largest page id is the response and the
    others revisit it; rows that repeat that id, and rows without an id, are responses. A
    task that is run again writes new packages, and the returned table lists only those of
    tasks that succeeded. Other columns are ignored.
    """
    rows = pages.select(F.col(page).cast("long").alias("page"), F.col(url).cast("string").alias("url"),
                        F.coalesce(F.col(payload).cast("binary"), F.lit(b"")).alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload")).withColumn("part", F.pmod(F.xxhash64("page"), F.lit(SPREAD)))
    shared = (rows.where(F.length("payload") >= MIN_SHARED_BYTES)
              .groupBy("digest").agg(F.max("page").alias("response"), F.count("page").alias("n")).where("n > 1")
              .select("digest", "response", F.explode(F.expr(f"sequence(0L, {SPREAD - 1}L)")).alias("part")))
    rows = (rows.join(shared, ["digest", "part"], "left")
            .withColumn("refers_to", F.when(F.col("page") != F.col("response"), F.col("response")))
            .select("page", "url", F.when(F.col("refers_to").isNull(), F.col("payload")).alias("payload"),
                    F.length("payload").alias("size"), "digest", "refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        package, done = None, []
        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                package = package or _Package(folder)
                package.add(format_record(*row))
                if package.size >= PACKAGE_BYTES:
                    done.append(package.close())
                    package = None
        if package:
            done.append(package.close())
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*done)], names=["path", "size"])

    return materialize(rows.mapInArrow(write, "path string, size bigint"), "packages")


def locate_records(packages: DataFrame) -> DataFrame:
    """Where every record lies: package `path`, `start` and `length`, read from the stored indexes.

    `packages` has the columns `path` and `size`. Only directories and index members are read.
    """
    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, size in zip(*(batch.column(name).to_pylist() for name in ("path", "size"))):
                store, where = _locate(path)
                with store.open_input_file(where) as file:
                    found = {member.name: member for member in members(file, size)}
                    data, index = found[DATA_MEMBER], found[INDEX_MEMBER]
                    if data.method or index.method:
                        raise ValueError(f"{path}: members must be stored, not compressed")
                    lines = [json.loads(line) for line in read_range(file, index.start, index.size).splitlines()]
                starts = pa.array([data.start + line["offset"] for line in lines], pa.int64())
                lengths = pa.array([line["length"] for line in lines], pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array([path] * len(lines), pa.string()), starts, lengths],
                                                 names=["path", "start", "length"])

    return packages.select("path", "size").mapInArrow(locate, "path string, start bigint, length bigint")


def read_records(places: DataFrame) -> DataFrame:
    """Read the records at the given places, each by its own byte range.

    Returns `page_id`, `url`, `record_type`, `refers_to`, `payload_bytes`, `payload_digest`
    (SHA-1, hexadecimal) and `payload` (null for revisits). A damaged record is an error.
    """
    fields = [("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
              ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            path, file, rows, size = None, None, [], 0
            for where, start, length in zip(*(column.to_pylist() for column in batch.columns)):
                if where != path:
                    store, inner = _locate(where)
                    path, file = where, store.open_input_file(inner)
                rows.append(parse_record(gzip.decompress(read_range(file, start, length))))
                size += rows[-1]["payload_bytes"]
                if size >= 8 << 20:
                    yield pa.RecordBatch.from_pylist(rows, schema=pa.schema(fields))
                    rows, size = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema=pa.schema(fields))

    return places.select("path", "start", "length").mapInArrow(
        read, "page_id bigint, url string, record_type string, refers_to bigint, payload_bytes bigint, "
              "payload_digest string, payload binary")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all crawled pages to WARC packages and list the records read back from them."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    packages = write_packages(pages, work_dir(spark, "archives"))
    return read_records(locate_records(packages)).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
