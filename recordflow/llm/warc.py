"""Web archives: WARC records in dictionary-compressed ``.warc.zst`` files.

Each file starts with a skippable frame that holds a Zstandard dictionary built from the
file's own first records; every record is then a frame of its own, so one record can be
read without the others and short ones still compress well. Of records with the same
payload one is stored as a response and the others refer to it as revisits.

Every task writes files of its own below a shared folder and names them in a manifest. A
file of a task that was lost or run twice isn't in the manifest and is never read.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote, unquote

import pyarrow as pa
import zstandard as zstd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.llm.graph import stored
from recordflow.session import new_run_dir
from recordflow.sources.tables import read_table

FILE_BYTES = 1 << 30
SAMPLE_BYTES = 2 << 20
DICTIONARY_BYTES = 1 << 16
_SKIPPABLE = 0x184D2A5D
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_READ_BYTES = 1 << 20
_ROWS_AT_ONCE = 1000


def _record(key: str | None, url: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    name = f"urn:record:{quote(key, safe='')}" if key is not None else f"urn:uuid:{uuid.uuid4()}"
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (payload if refers_to is None else b"")
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <{name}>", f"WARC-Date: {date}",
            f"WARC-Target-URI: {re.sub(r'\s', '%20', url) if url else name}",
            f"WARC-Payload-Digest: sha1:{digest}"]
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:record:{quote(refers_to, safe='')}>", f"WARC-Profile: {_REVISIT}"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def build_dictionary(samples: list[bytes], size: int = DICTIONARY_BYTES) -> zstd.ZstdCompressionDict | None:
    """A dictionary of the samples; None if they are too few or too small to build one."""
    try:
        return zstd.train_dictionary(size, samples, k=256, d=8, f=18, accel=4)
    except zstd.ZstdError:
        return None


class _File:
    """One archive file: held back until there are enough records for its dictionary."""

    def __init__(self, folder: str):
        self.store, root = fs.FileSystem.from_uri(folder)
        name = f"{uuid.uuid4().hex}.warc.zst"
        self.path, self.uri = f"{root}/{name}", f"{folder}/{name}"
        self.out = self.store.open_output_stream(self.path, compression=None)
        self.held: list[bytes] = []
        self.compress = None
        self.bytes = self.records = 0

    def add(self, record: bytes) -> None:
        self.bytes += len(record)
        self.records += 1
        if self.compress:
            self.out.write(self.compress(record))
            return
        self.held.append(record)
        if self.bytes >= SAMPLE_BYTES:
            self._start()

    def _start(self) -> None:
        dictionary = build_dictionary([r[:1 << 17] for r in self.held])
        if dictionary:
            data = dictionary.as_bytes()
            self.out.write(struct.pack("<II", _SKIPPABLE, len(data)) + data)
        self.compress = zstd.ZstdCompressor(dict_data=dictionary, write_checksum=True).compress
        for record in self.held:
            self.out.write(self.compress(record))
        self.held = []

    def close(self) -> dict:
        if not self.compress:
            self._start()
        self.out.close()
        return {"path": self.uri, "records": self.records, "bytes": self.bytes}


def _writer(folder: str, date: str, file_bytes: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file, done = None, []
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                file = file or _File(folder)
                file.add(_record(*row, date))
                if file.bytes >= file_bytes:
                    done.append(file.close())
                    file = None
        if file:
            done.append(file.close())
        yield pa.RecordBatch.from_pylist(done, pa.schema(
            [("path", pa.string()), ("records", pa.int64()), ("bytes", pa.int64())]))
    return run


def _address(spark: SparkSession, folder: str) -> str:
    """``folder`` with its scheme, host and whole path, as Spark's own writers would take it: a path
    without a scheme lies on the cluster's default file system."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    whole = path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(path).toUri()
    return f"{whole.getScheme()}://{whole.getAuthority() or ''}{whole.getPath()}"


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url",
                   payload_col: str = "html", revisit_bytes: int = 0,
                   file_bytes: int = FILE_BYTES) -> DataFrame:
    """Write one record per row below ``folder`` and return the manifest (path, records, bytes).

    Of rows with equal payloads of at least ``revisit_bytes`` bytes, the one with the largest
    id is a response and the others are revisits of it. Text payloads are stored in UTF-8, a
    null as an empty payload. A null url is replaced by the record's own name. A row without an
    id gets a random name. Rows that repeat the largest id are all responses. Other columns
    aren't archived. A file with too few records to build a dictionary has none. ``folder`` is a
    path or address that every executor can write to.
    """
    key = F.col(id_col)
    rows = pages.select(key.alias("id"), F.col(url_col).cast("string").alias("url"),
                        F.coalesce(F.col(payload_col).cast("binary"), F.lit(b"")).alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload"))
    responses = stored(rows.where(F.octet_length("payload") >= revisit_bytes).groupBy("digest")
                       .agg(F.max("id").alias("response"), F.count("*").alias("n"))
                       .where("n > 1").drop("n"), "archive-responses")
    refers_to = F.when(~F.col("id").eqNullSafe(F.col("response")), F.col("response").cast("string"))
    records = rows.join(responses, "digest", "left").select(
        F.col("id").cast("string").alias("id"), "url", "payload", refers_to.alias("refers_to"))
    fs_root = _address(pages.sparkSession, folder)
    store, path = fs.FileSystem.from_uri(fs_root)
    store.create_dir(path, recursive=True)
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    return stored(records.mapInArrow(_writer(fs_root, date, file_bytes), "path string, records bigint, bytes bigint"),
                  "archive-manifest")


def _frames(path: str) -> Iterator[bytes]:
    """The records of one file, decompressed one at a time."""
    store, name = fs.FileSystem.from_uri(path)
    with store.open_input_stream(name, compression=None) as source:
        data = source.read(8)
        magic, size = struct.unpack("<II", data)
        dictionary = None
        if magic == _SKIPPABLE:
            dictionary, data = zstd.ZstdCompressionDict(source.read(size)), b""
        reader = zstd.ZstdDecompressor(dict_data=dictionary)
        while data := data or source.read(_READ_BYTES):
            frame, parts = reader.decompressobj(), []
            while not frame.eof:
                if not (data := data or source.read(_READ_BYTES)):
                    raise ValueError(f"{path} ends inside a record")
                parts.append(frame.decompress(data))
                data = frame.unused_data if frame.eof else b""
            yield b"".join(parts)


def _fields(head: bytes) -> dict[str, str]:
    return {k.lower(): v for k, _, v in (line.partition(": ") for line in head.decode().split("\r\n")[1:])}


def _key(field: str | None) -> str | None:
    return unquote(field[12:-1]) if field and field.startswith("<urn:record:") else None


def _parse(record: bytes) -> dict:
    head, _, rest = record.partition(b"\r\n\r\n")
    warc = _fields(head)
    http, _, body = rest[:int(warc["content-length"])].partition(b"\r\n\r\n")
    digest = warc["warc-payload-digest"].removeprefix("sha1:")
    if warc["warc-type"] == "response" and base64.b32encode(hashlib.sha1(body).digest()).decode() != digest:
        raise ValueError(f"payload of {warc['warc-record-id']} doesn't match its digest")
    return {"id": _key(warc["warc-record-id"]), "url": warc["warc-target-uri"], "record_type": warc["warc-type"],
            "payload_bytes": int(_fields(http)["content-length"]), "payload_digest": digest,
            "refers_to": _key(warc.get("warc-refers-to")), "payload": body if warc["warc-type"] == "response" else None}


_PARSED = pa.schema([("id", pa.string()), ("url", pa.string()), ("record_type", pa.string()),
                     ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                     ("refers_to", pa.string()), ("payload", pa.binary())])


def read_archives(manifest: DataFrame, payloads: bool = True) -> DataFrame:
    """The records of every file in ``manifest`` (column ``path``), payloads checked against
    their digests: (id, url, record_type, payload_bytes, payload_digest, refers_to, payload).
    A revisit has the size and digest of the payload that it refers to, and a null payload;
    with ``payloads`` off all are null."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("path").to_pylist():
                rows, size = [], 0
                for record in _frames(path):
                    row = _parse(record)
                    if not payloads:
                        row["payload"] = None
                    rows.append(row)
                    size += len(row["payload"] or b"")
                    if len(rows) == _ROWS_AT_ONCE or size > _READ_BYTES * 16:
                        yield pa.RecordBatch.from_pylist(rows, _PARSED)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, _PARSED)

    spread = manifest.select("path").repartition(manifest.sparkSession.sparkContext.defaultParallelism * 4, "path")
    return spread.mapInArrow(run, "id string, url string, record_type string, payload_bytes bigint, "
                                  "payload_digest string, refers_to string, payload binary")


def archived_pages(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Archive every page, read the archives back and return what they hold of each page."""
    manifest = write_archives(read_table(spark, data_dir, "pages"), folder or new_run_dir(spark, "archives"))
    return read_archives(manifest, payloads=False).select(
        F.col("id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("long").alias("refers_to"))
