"""Web archives (WARC files) as a Spark data source that reads no more than a query asks for.

    register(spark)
    pages = spark.read.format("warc").load(folder).where("record_type = 'response'")

A file is the unit of work: the plan puts whole files together until a partition reaches a set size,
since a compressed archive has no index of its records. A task reads a record's headers first. Filters
on header columns reach it there, and a record that they rule out is passed over, as is the payload of
every record where the query's schema leaves the payload out:

    spark.read.format("warc").schema("record_id string, payload_bytes bigint").load(folder)

Writing with mode("append") adds one compressed file for each task; files become visible together,
when all tasks have finished.
"""

from __future__ import annotations

import base64
import hashlib
import posixpath
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime
from io import BufferedReader
from typing import Any

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession
from pyspark.sql import datasource as ds
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType, TimestampType

#: The header that each column comes from; payload and payload_bytes come from the record's body.
HEADERS = {
    "record_id": "WARC-Record-ID",
    "record_type": "WARC-Type",
    "target_uri": "WARC-Target-URI",
    "date": "WARC-Date",
    "refers_to": "WARC-Refers-To",
    "payload_digest": "WARC-Payload-Digest",
    "content_type": "Content-Type",
}
SCHEMA = StructType(
    [StructField(name, TimestampType() if name == "date" else StringType()) for name in HEADERS]
    + [StructField("payload_bytes", LongType()), StructField("payload", BinaryType())]
)
#: Bytes of archives that one task reads, unless a single file is larger.
PARTITION_BYTES = 128 << 20
#: Bytes taken from a file at a time, plain or compressed, and records handed to Spark at a time.
CHUNK = 1 << 20
PACKED = 64 << 10
ROWS = 256
#: An HTTP message whose headers are longer counts as one without headers.
HTTP_HEADERS = 64 << 10
DATE = "%Y-%m-%dT%H:%M:%SZ"
_HTTP = "application/http"


class ArchiveError(ValueError):
    """A file does not continue with a complete record."""


class _Inflated:
    """The bytes of a gzip file of many members, taken piece by piece."""

    def __init__(self, source: Any):
        self.source, self.rest, self.open = source, b"", False
        self.member = zlib.decompressobj(31)

    def more(self) -> bytes:
        """The next bytes of the file, or none at its end."""
        while True:
            self.rest = self.rest or self.source.read(PACKED)
            if not self.rest:
                if self.open:
                    raise ArchiveError("the file ends within a compressed record")
                return b""
            out = self.member.decompress(self.rest)
            self.rest, self.open = self.member.unused_data, not self.member.eof
            if self.member.eof:
                self.member = zlib.decompressobj(31)
            if out:
                return out


class _Plain:
    """The bytes of an uncompressed file, taken piece by piece."""

    def __init__(self, source: Any):
        self.source = source

    def more(self) -> bytes:
        return self.source.read(CHUNK)


class _Records:
    """Steps through a file: header block, then as much of the body as is wanted."""

    def __init__(self, source: Any):
        magic = source.read(2)
        source.seek(0)
        self.pieces = (_Inflated if magic == b"\x1f\x8b" else _Plain)(source)
        self.held, self.at = b"", 0

    def _fill(self) -> bool:
        piece = self.pieces.more()
        self.held, self.at = self.held[self.at :] + piece, 0
        return bool(piece)

    def headers(self) -> dict[str, str] | None:
        """The next record's headers by lower-case name, or None at the end of the file."""
        while True:
            while self.held[self.at : self.at + 2] == b"\r\n":
                self.at += 2
            end = self.held.find(b"\r\n\r\n", self.at)
            if end >= 0:
                break
            if not self._fill():
                if self.held[self.at :].strip():
                    raise ArchiveError("the file ends within a record's headers")
                return None
        lines = self.held[self.at : end].decode("utf-8", "replace").split("\r\n")
        self.at = end + 4
        if not lines[0].startswith("WARC/"):
            raise ArchiveError(f"no record starts with {lines[0][:40]!r}")
        return _fields(lines[1:])

    def body(self, size: int) -> bytes:
        parts, missing = [], size
        while missing:
            part = self.held[self.at : self.at + missing]
            parts.append(part)
            self.at += len(part)
            missing -= len(part)
            if missing and not self._fill():
                raise ArchiveError("the file ends within a record")
        return b"".join(parts)

    def skip(self, size: int) -> None:
        while size > len(self.held) - self.at:
            size -= len(self.held) - self.at
            self.at = len(self.held)
            if not self._fill():
                raise ArchiveError("the file ends within a record")
        self.at += size


def _fields(lines: list[str]) -> dict[str, str]:
    found: dict[str, str] = {}
    name = ""
    for line in lines:
        if line[:1] in (" ", "\t") and name:  # a folded line continues the one before
            found[name] += " " + line.strip()
            continue
        name, _, value = line.partition(":")
        name = name.strip().lower()
        found[name] = value.strip()
    return found


def _uri(text: str | None) -> str | None:
    return text[1:-1] if text and text.startswith("<") and text.endswith(">") else text


def _column(name: str, headers: dict[str, str]) -> Any:
    value = _uri(headers.get(HEADERS[name].lower()))
    if name == "date" and value:
        try:
            return datetime.fromisoformat(value)
        except ValueError:
            return None
    return value


@dataclass
class _Files(ds.InputPartition):
    paths: tuple[str, ...]


@dataclass
class _Written(ds.WriterCommitMessage):
    name: str


class WarcReader(ds.DataSourceReader):
    def __init__(self, path: str, schema: StructType, partition_bytes: int):
        self.path, self.schema, self.partition_bytes = path, schema, partition_bytes
        self.wanted: list[tuple[str, frozenset[str]]] = []

    def pushFilters(self, filters: list[ds.Filter]) -> Iterator[ds.Filter]:
        """Takes equality and IN on text headers; Spark checks everything else afterwards."""
        for f in filters:
            name = f.attribute[0] if isinstance(f, (ds.EqualTo, ds.In)) and len(f.attribute) == 1 else None
            if name in HEADERS and name != "date":
                values = (f.value,) if isinstance(f, ds.EqualTo) else f.value
                self.wanted.append((name, frozenset(v for v in values if v is not None)))
            else:
                yield f

    def partitions(self) -> list[ds.InputPartition]:
        system, root = fs.FileSystem.from_uri(self.path)
        top = system.get_file_info(root)
        if top.type == fs.FileType.NotFound:
            raise FileNotFoundError(self.path)
        inside = [top] if top.is_file else system.get_file_info(fs.FileSelector(root, recursive=True))
        found = sorted((f.size, f.path) for f in inside if f.is_file and not _hidden(f.path[len(root) :]))
        plan: list[ds.InputPartition] = []
        paths: list[str] = []
        filled = 0
        for size, path in found:
            if paths and filled + size > self.partition_bytes:
                plan.append(_Files(tuple(paths)))
                paths, filled = [], 0
            paths.append(path)
            filled += size
        return [*plan, _Files(tuple(paths))]

    def read(self, partition: _Files) -> Iterator[pa.RecordBatch]:
        system, _ = fs.FileSystem.from_uri(self.path)
        schema = to_arrow_schema(self.schema)
        names = schema.names
        rows: list[list[Any]] = []
        held = 0
        for path in partition.paths:
            with system.open_input_file(path) as source:
                for row in self._rows(_Records(BufferedReader(source, CHUNK)), names):
                    rows.append(row)
                    held += len(row[names.index("payload")] or b"") if "payload" in names else 0
                    if len(rows) == ROWS or held > 16 * CHUNK:
                        yield _batch(rows, schema)
                        rows, held = [], 0
        if rows:
            yield _batch(rows, schema)

    def _rows(self, records: _Records, names: list[str]) -> Iterator[list[Any]]:
        wanted, sized = "payload" in names, "payload_bytes" in names
        while (headers := records.headers()) is not None:
            size = int(headers.get("content-length") or 0)
            if any(_column(name, headers) not in values for name, values in self.wanted):
                records.skip(size)
                continue
            payload, length = None, size
            if not wanted and not sized:
                records.skip(size)
            elif headers.get("content-type", "").startswith(_HTTP):
                payload, length = _http_payload(records, size, wanted, headers.get("warc-type") == "revisit")
            elif wanted:
                payload = records.body(size)
            else:
                records.skip(size)
            body = {"payload": payload, "payload_bytes": length}
            yield [body[n] if n in body else _column(n, headers) for n in names]


def _http_payload(records: _Records, size: int, wanted: bool, revisit: bool) -> tuple[bytes | None, int]:
    """The body of an HTTP message and its length. A revisit has no body; its headers keep the length."""
    start = b""
    while len(start) < min(size, HTTP_HEADERS) and b"\r\n\r\n" not in start:
        start += records.body(min(size - len(start), 1024))
    head, end, payload = start.partition(b"\r\n\r\n")
    if not end:
        head, payload = b"", start
    rest = size - len(start)
    if revisit:
        records.skip(rest)
        stated = _fields(head.decode("latin-1").split("\r\n")[1:]).get("content-length", "")
        return None, int(stated) if stated.isdigit() else 0
    if wanted:
        payload += records.body(rest)
        return payload, len(payload)
    records.skip(rest)
    return None, len(payload) + rest


def _batch(rows: list[list[Any]], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(column, f.type) for column, f in zip(zip(*rows), schema)], schema=schema)


def _hidden(path: str) -> bool:
    return any(part[:1] in ("_", ".") for part in path.strip("/").split("/"))


def record(row: dict[str, Any]) -> bytes:
    """One record as bytes, with the payload as an HTTP response.

    The digest is computed where it is missing. A revisit's payload is digested and measured, but not written.
    """
    payload = row.get("payload") or b""
    digest = row.get("payload_digest") or "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = b"HTTP/1.1 200 OK\r\nContent-Length: %d\r\n\r\n" % len(payload)
    if row.get("record_type") != "revisit":
        http += payload
    lines = ["WARC/1.1"]
    for name, value in {**row, "payload_digest": digest, "content_type": f"{_HTTP}; msgtype=response"}.items():
        if name not in HEADERS or value is None:
            continue
        value = value.strftime(DATE) if name == "date" else " ".join(str(value).split())
        lines.append(f"{HEADERS[name]}: <{value}>" if name in ("record_id", "refers_to") else f"{HEADERS[name]}: {value}")
    lines.append(f"Content-Length: {len(http)}")
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + http + b"\r\n\r\n"


class WarcWriter(ds.DataSourceArrowWriter):
    """Each task writes a file of its own attempt; the files of finished tasks then get their names together."""

    def __init__(self, path: str, level: int):
        self.path, self.level = path, level
        self.attempts = f"_attempts-{uuid.uuid4().hex}"

    def _place(self, *parts: str) -> tuple[fs.FileSystem, str]:
        system, root = fs.FileSystem.from_uri(self.path)
        return system, posixpath.join(root, *parts)

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _Written:
        name = f"{uuid.uuid4().hex}.warc.gz"
        system, folder = self._place(self.attempts)
        system.create_dir(folder, recursive=True)
        with system.open_output_stream(f"{folder}/{name}", compression=None) as out:
            for batch in iterator:
                for start in range(0, batch.num_rows, ROWS):
                    for row in batch.slice(start, ROWS).to_pylist():
                        member = zlib.compressobj(self.level, wbits=31)
                        out.write(member.compress(record(row)) + member.flush())
        return _Written(name)

    def commit(self, messages: list[_Written | None]) -> None:
        system, folder = self._place(self.attempts)
        for message in filter(None, messages):
            system.move(f"{folder}/{message.name}", self._place(message.name)[1])
        self._forget()

    def abort(self, messages: list[_Written | None]) -> None:
        self._forget()

    def _forget(self) -> None:
        system, folder = self._place(self.attempts)
        if system.get_file_info(folder).type == fs.FileType.Directory:
            system.delete_dir(folder)


class WarcSource(ds.DataSource):
    """Format "warc". Options: path, partitionBytes for reading, level (0 to 9) of compression for writing."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> StructType:
        return SCHEMA

    def _path(self) -> str:
        path = self.options["path"]
        return path if "://" in path or path.startswith("file:") else f"file://{path}"

    def reader(self, schema: StructType) -> WarcReader:
        odd = [f.name for f in schema if f.name not in SCHEMA.names or f.dataType != SCHEMA[f.name].dataType]
        if odd:
            raise ValueError(f"a web archive has no such columns: {', '.join(odd)}")
        return WarcReader(self._path(), schema, int(self.options.get("partitionBytes", PARTITION_BYTES)))

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives are only added to; write with mode('append')")
        return WarcWriter(self._path(), int(self.options.get("level", 6)))


def register(spark: SparkSession) -> None:
    """Makes format "warc" known to the session and lets filters reach it."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)
