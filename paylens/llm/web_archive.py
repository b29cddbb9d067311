"""Web pages as WARC records inside ZIP packages, written and read in parallel.

A package holds two stored (uncompressed) members: ``archive/data.warc.gz``,
in which every record is a gzip member of its own, and ``indexes/index.cdxj``,
one line per record with its place. Both are found through the ZIP central
directory, ZIP64 included, and records are read by byte range; nothing is
extracted.

Pages with the same payload are stored once: the one with the largest page id
is a ``response``, the others are ``revisit`` records that name it. Payloads
under 1000 bytes are always stored. A NULL payload is an empty one. A page
without an id can revisit but is never revisited; when no page of a group has
an id, all are responses. Rows that repeat the largest id are all responses.
"""

from __future__ import annotations

import gzip
import json
import struct
import uuid
import zipfile
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.llm.text import read_table
from paylens.sources.workspace import checkpoint_dir

MIN_SHARED_BYTES = 1000
OWNERS_TO_BROADCAST = 200_000
RECORDS = "archive/data.warc.gz"
INDEX = "indexes/index.cdxj"
GZIP_LEVEL = 3


def _record(page: dict, written: str) -> bytes:
    """One WARC/1.1 record: the HTTP response, or for a revisit its header alone."""
    revisit = page["refers_to"] is not None
    http = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {page['payload_bytes']}\r\n\r\n"
    ).encode()
    body = http if revisit else http + page["payload"]
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:page:{page['page_id']}>",
        "WARC-Date": written,
        "WARC-Target-URI": quote(page["url"] or "urn:unknown", safe=":/?#[]@!$&'()*+,;=%~"),
        "WARC-Payload-Digest": f"sha1:{page['payload_digest']}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(body)),
    }
    if revisit:
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        fields["WARC-Refers-To"] = f"<urn:page:{page['refers_to']}>"
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return head.encode() + b"\r\n" + body + b"\r\n\r\n"


def write_package(stream, pages: Iterator[dict]) -> int:
    """Writes a package to a stream that need not be seekable; returns the number of records."""
    written = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    lines, offset = [], 0
    with zipfile.ZipFile(stream, "w", zipfile.ZIP_STORED) as package:
        with package.open(RECORDS, "w", force_zip64=True) as member:
            for page in pages:
                packed = gzip.compress(_record(page, written), GZIP_LEVEL, mtime=0)
                member.write(packed)
                place = {"id": page["page_id"], "offset": offset, "length": len(packed)}
                lines.append(json.dumps(place))
                offset += len(packed)
        package.writestr(INDEX, "\n".join(lines))
    return len(lines)


class ZipPackage:
    """Reads byte ranges of the stored members of a ZIP file, ZIP64 or not."""

    def __init__(self, source, size: int):
        self.source = source
        self.members = self._directory(size)

    def _at(self, offset: int, length: int) -> bytes:
        self.source.seek(offset)
        return self.source.read(length)

    def _directory(self, size: int) -> dict[str, tuple[int, int]]:
        """Local header offset and size of each member."""
        tail_start = max(0, size - 65_557)  # end record with the longest comment
        tail = self._at(tail_start, size - tail_start)
        end = tail.rfind(b"PK\x05\x06")
        if end < 0:
            raise ValueError("not a ZIP file: no end of central directory")
        count, length, start = struct.unpack("<HII", tail[end + 10 : end + 20])
        if 0xFFFF == count or 0xFFFFFFFF in (length, start):
            locator = self._at(tail_start + end - 20, 20)
            wide = self._at(struct.unpack("<Q", locator[8:16])[0], 56)
            count, length, start = struct.unpack("<QQQ", wide[32:56])
        entries, at, members = self._at(start, length), 0, {}
        for _ in range(count):
            method = struct.unpack("<H", entries[at + 10 : at + 12])[0]
            packed, plain, name_size, extra_size, comment_size = struct.unpack("<IIHHH", entries[at + 20 : at + 34])
            offset = struct.unpack("<I", entries[at + 42 : at + 46])[0]
            name = entries[at + 46 : at + 46 + name_size].decode()
            extra = entries[at + 46 + name_size : at + 46 + name_size + extra_size]
            packed, offset = self._wide(extra, plain, packed, offset)
            if method != zipfile.ZIP_STORED:
                raise ValueError(f"member {name} is compressed; only stored members can be read by range")
            members[name] = offset, packed
            at += 46 + name_size + extra_size + comment_size
        return members

    @staticmethod
    def _wide(extra: bytes, plain: int, packed: int, offset: int) -> tuple[int, int]:
        """Packed size and offset, taken from the ZIP64 field where the entry has no room for them."""
        while len(extra) >= 4:
            kind, length = struct.unpack("<HH", extra[:4])
            if kind == 1:
                values = iter(struct.unpack(f"<{length // 8}Q", extra[4 : 4 + length // 8 * 8]))
                _, packed, offset = (next(values) if x == 0xFFFFFFFF else x for x in (plain, packed, offset))
            extra = extra[4 + length :]
        return packed, offset

    def data_start(self, name: str) -> int:
        offset = self.members[name][0]
        name_size, extra_size = struct.unpack("<HH", self._at(offset + 26, 4))
        return offset + 30 + name_size + extra_size

    def read(self, name: str) -> bytes:
        return self._at(self.data_start(name), self.members[name][1])

    def records(self) -> Iterator[tuple[dict, bytes]]:
        """Index entry and WARC record of every page, each read by its own range."""
        start = self.data_start(RECORDS)
        for line in self.read(INDEX).splitlines():
            place = json.loads(line)
            yield place, gzip.decompress(self._at(start + place["offset"], place["length"]))


def parse_record(record: bytes) -> dict:
    """Type, URI, digest, payload and its full size, and the record referred to."""
    head, _, body = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = body[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    sizes = [line.split(b": ")[1] for line in http.split(b"\r\n") if line.startswith(b"Content-Length")]
    refers_to = fields.get("WARC-Refers-To")
    return {
        "record_type": fields["WARC-Type"],
        "url": fields["WARC-Target-URI"],
        "declared_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"),
        "declared_bytes": int(sizes[0]),
        "payload": None if refers_to else payload,
        "refers_to": refers_to and refers_to[len("<urn:page:") : -1],
    }


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Writes a package per task into ``folder`` and returns (path, n_records).

    A task that runs again writes a new file; only the paths returned count.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    heads = pages.select(
        "page_id", "url", payload.alias("payload"), F.octet_length(payload).cast("bigint").alias("payload_bytes"),
        F.sha1(payload).alias("payload_digest"),
    )
    owners = (
        heads.filter(F.col("payload_bytes") >= MIN_SHARED_BYTES)
        .groupBy(F.col("payload_digest").alias("shared_digest"))
        .agg(F.max("page_id").alias("owner"), F.count("*").alias("n"))
        .filter("n > 1")
        .select("shared_digest", "owner")
        .checkpoint()
    )
    few = owners.count() <= OWNERS_TO_BROADCAST
    marked = heads.join(
        F.broadcast(owners) if few else owners, F.col("payload_digest") == F.col("shared_digest"), "left"
    ).select(
        "page_id",
        "url",
        F.when(F.col("owner").eqNullSafe(F.col("page_id")) | F.col("owner").isNull(), F.col("payload")).alias("payload"),
        "payload_bytes",
        "payload_digest",
        F.when(~F.col("owner").eqNullSafe(F.col("page_id")), F.col("owner")).alias("refers_to"),
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for small in _slices(batch) for row in small.to_pylist())
        first = next(rows, None)
        if first is None:
            return
        store, base = fs.FileSystem.from_uri(folder)
        store.create_dir(base, recursive=True)
        name = f"{uuid.uuid4().hex}.wacz"
        with store.open_output_stream(f"{base}/{name}") as stream:
            count = write_package(stream, (row for part in ([first], rows) for row in part))
        yield pa.RecordBatch.from_arrays([pa.array([f"{folder}/{name}"]), pa.array([count])], ["path", "n_records"])

    return marked.mapInArrow(write, "path string, n_records bigint")


def _slices(batch: pa.RecordBatch, rows: int = 200) -> Iterator[pa.RecordBatch]:
    return (batch.slice(first, rows) for first in range(0, batch.num_rows, rows))


def read_archives(packages: DataFrame, id_type: str = "bigint") -> DataFrame:
    """Every record of the packages at ``path``: page id, URI, type, payload, declared size and digest, and reference."""
    schema = (
        f"page_id {id_type}, url string, record_type string, payload binary, declared_bytes bigint,"
        f" declared_digest string, refers_to string"
    )
    names = [part.strip().split(" ")[0] for part in schema.split(",")]
    kinds = {"declared_bytes": pa.int64(), "payload": pa.binary()}

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (path.as_py() for batch in batches for path in batch.column(0)):
            store, name = fs.FileSystem.from_uri(path)
            with store.open_input_file(name) as source:
                waiting: list[dict] = []
                for place, record in ZipPackage(source, source.size()).records():
                    waiting.append(parse_record(record) | {"page_id": place["id"]})
                    if len(waiting) == 200:
                        yield batch_of(waiting)
                        waiting = []
                if waiting:
                    yield batch_of(waiting)

    page_kind = pa.int64() if id_type == "bigint" else pa.string()

    def batch_of(rows: list[dict]) -> pa.RecordBatch:
        columns = [
            pa.array([row[n] for row in rows], page_kind if n == "page_id" else kinds.get(n, pa.string())) for n in names
        ]
        return pa.RecordBatch.from_arrays(columns, names)

    return packages.select("path").mapInArrow(read, schema)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all pages to packages in the shared checkpoint folder and returns what reading them back gives."""
    target = f"{checkpoint_dir(spark)}/paylens/web-archive-{uuid.uuid4().hex}"
    packages = write_archives(read_table(spark, folder, "pages"), target).checkpoint()
    stored = F.col("payload").isNotNull()
    return read_archives(packages).select(
        "page_id",
        F.when(stored, F.octet_length("payload").cast("bigint")).otherwise(F.col("declared_bytes")).alias("payload_bytes"),
        F.when(stored, F.sha1("payload")).otherwise(F.col("declared_digest")).alias("payload_digest"),
        "record_type",
        F.col("refers_to").cast("bigint").alias("refers_to"),
    )
