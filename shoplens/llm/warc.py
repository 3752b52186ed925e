"""WARC archives in seekable Zstandard bundles.

A bundle is a run of independent Zstandard frames, each holding some whole WARC
records, and ends with a seek table: a skippable frame that lists the compressed
and the plain size of every frame, in the public seekable format. Ordinary
Zstandard tools read a bundle from front to back. An index names the bundle,
frame and place within the frame of every record, so one record costs one frame.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import tables
from shoplens.session import fresh_dir

FRAME_BYTES = 1 << 20
BUNDLE_BYTES = 1 << 28
READ_BYTES = 1 << 28
_SKIPPABLE, _SEEKABLE = 0x184D2A5E, 0x8F92EAB1
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a folder that all executors share."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", uri) if ":" in uri else f"file://{uri}")


def record_name(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page_of(name: str) -> int | None:
    digits = name[len("<urn:page:") : -1]
    return int(digits) if digits else None


def make_record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One record; a revisit keeps the HTTP header but not the payload."""
    revisit = refers_to is not None
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block += b"" if revisit else payload
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: {record_name(page_id)}", f"WARC-Date: {date}"]
    if url is not None:
        lines.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url))
    lines.append(f"WARC-Payload-Digest: sha1:{digest}")
    if revisit:
        lines += [f"WARC-Refers-To: {record_name(refers_to)}", f"WARC-Profile: {_PROFILE}"]
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(record: bytes) -> dict:
    """Header fields in lower case, and under ``http`` and ``payload`` what the block holds."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = {k.lower(): v for k, _, v in (line.partition(": ") for line in head.decode().split("\r\n")[1:])}
    http, _, payload = rest[: int(fields["content-length"])].partition(b"\r\n\r\n")
    return fields | {"http": http.decode(), "payload": payload}


class BundleWriter:
    """Writes records into frames, and frames into bundles of bounded size."""

    def __init__(self, folder: str):
        self.system, self.folder = open_folder(folder)
        self.compressor, self.out = zstandard.ZstdCompressor(level=6), None
        self.frame, self.waiting = bytearray(), []

    def add(self, name: int | None, record: bytes) -> list[tuple]:
        """Add a record; return index rows of a frame that this completes."""
        self.waiting.append((name, len(self.frame), len(record)))
        self.frame += record
        return self.flush() if len(self.frame) >= FRAME_BYTES else []

    def flush(self) -> list[tuple]:
        if not self.waiting:
            return []
        if self.out is None:
            self.path, self.sizes, self.start = f"{self.folder}/{uuid.uuid4().hex}.warc.zst", [], 0
            self.out = self.system.open_output_stream(self.path, compression=None)  # the frames are the compression
        packed = self.compressor.compress(bytes(self.frame))
        self.out.write(packed)
        rows = [(name, self.path, len(self.sizes), offset, length) for name, offset, length in self.waiting]
        self.sizes.append((len(packed), len(self.frame)))
        self.start += len(packed)
        self.frame, self.waiting = bytearray(), []
        if self.start >= BUNDLE_BYTES:
            self.close()
        return rows

    def close(self) -> None:
        """Append the seek table."""
        if self.out is not None:
            table = b"".join(struct.pack("<II", *size) for size in self.sizes) + struct.pack("<IBI", len(self.sizes), 0, _SEEKABLE)
            self.out.write(struct.pack("<II", _SKIPPABLE, len(table)) + table)
            self.out.close()
            self.out = None


class BundleReader:
    """Reads single frames of a bundle by its seek table."""

    def __init__(self, system: fs.FileSystem, path: str):
        self.file = system.open_input_file(path)
        end = self.file.size()
        count, _, magic = struct.unpack("<IBI", self.file.read_at(9, end - 9))
        if magic != _SEEKABLE:
            raise ValueError(f"{path} has no seek table")
        sizes = struct.iter_unpack("<II", self.file.read_at(8 * count, end - 9 - 8 * count))
        self.frames, start = [], 0
        for packed, plain in sizes:
            self.frames.append((start, packed, plain))
            start += packed

    def frame(self, number: int) -> bytes:
        start, packed, plain = self.frames[number]
        return zstandard.ZstdDecompressor().decompress(self.file.read_at(packed, start), max_output_size=plain)


_INDEX = "page_id long, path string, frame int, offset long, length long"


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = 0) -> DataFrame:
    """Archive ``pages (page_id, url, html)`` in ``folder``; return the written index.

    Of pages with equal payloads of at least ``min_revisit_bytes`` bytes, that
    with the largest id is stored and the others refer to it. Rows that repeat
    the largest id are each stored. A null payload is empty; a null id is
    smaller than any other and never referred to. The index lists only bundles
    of tasks that ended well, so what a lost executor left behind is not read.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    pages = pages.select("page_id", "url", payload.alias("payload"), F.sha1(payload).alias("digest"))
    latest = pages.where(F.length("payload") >= min_revisit_bytes).groupBy("digest").agg(F.max("page_id").alias("latest"), F.count("*").alias("n"))
    pages = pages.join(latest.where("n > 1").select("digest", "latest"), "digest", "left")
    refers_to = F.when(~F.col("latest").eqNullSafe(F.col("page_id")), F.col("latest"))
    open_folder(folder)[0].create_dir(open_folder(folder)[1], recursive=True)
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer, kinds = BundleWriter(folder), (pa.int64(), pa.string(), pa.int32(), pa.int64(), pa.int64())

        def index(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], ["page_id", "path", "frame", "offset", "length"])

        for batch in batches:
            for page, url, body, digest, refers in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                code = base64.b32encode(bytes.fromhex(digest)).decode()
                if rows := writer.add(page, make_record(page, url, body, code, refers, date)):
                    yield index(rows)
        rows = writer.flush()
        writer.close()
        if rows:
            yield index(rows)

    tables.small_batches(pages.sparkSession)
    return tables.store(pages.select("page_id", "url", "payload", "digest", refers_to.alias("refers_to")).mapInArrow(write, _INDEX), "warc-index")


def read_records(index: DataFrame, folder: str, payloads: bool = True) -> DataFrame:
    """Read the records of an index, or of any rows of it, from their frames.

    Returns ``page_id``, ``payload_bytes``, ``payload_digest`` (computed anew
    where the payload is stored), ``record_type``, ``refers_to``, ``url`` and,
    if asked for, ``payload`` (null for revisits).
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path, number = open_folder(folder)[0], None, None
        names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url", "payload"]
        kinds = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.binary())
        for batch in batches:
            rows = []
            for _, file, frame, offset, length in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if file != path:
                    bundle, path, number = BundleReader(system, file), file, None
                if frame != number:
                    plain, number = bundle.frame(frame), frame
                record = parse_record(plain[offset : offset + length])
                size = int(re.search(r"Content-Length: (\d+)", record["http"])[1])
                revisit, body = record["warc-type"] == "revisit", record["payload"]
                digest = record["warc-payload-digest"].removeprefix("sha1:") if revisit else base64.b32encode(hashlib.sha1(body).digest()).decode()
                refers = _page_of(record["warc-refers-to"]) if revisit else None
                rows.append((_page_of(record["warc-record-id"]), size, digest, record["warc-type"], refers, record.get("warc-target-uri"), body if payloads and not revisit else None))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)

    # An index row is small but stands for a whole record, so tasks are counted by the bytes of the records.
    size = index.agg(F.sum("length")).first()[0] or 0
    tasks = max(int(index.sparkSession.conf.get("spark.sql.shuffle.partitions")), size // READ_BYTES)
    places = index.repartition(tasks, "path", "frame").sortWithinPartitions("path", "frame", "offset")
    return places.mapInArrow(read, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string, payload binary")


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive all ``pages`` and read the archives back."""
    folder = fresh_dir(spark, "warc")
    index = write_archives(tables.read(spark, root, "pages").select("page_id", "url", "html"), folder)
    return read_records(index, folder, payloads=False).drop("payload", "url")
