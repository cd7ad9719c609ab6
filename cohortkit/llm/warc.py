"""Web archives: writing pages as WARC files, and a Spark data source that reads them.

Each record is a gzip member of its own with its compressed length in an extra header field, so that a reader inflates
a record's headers, decides, and jumps over a payload that nobody asked for. Pages with equal payloads are stored once:
the others become revisit records that name the first.
"""

from __future__ import annotations

import base64
import hashlib
import json
import re
import struct
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (DataSource, DataSourceReader, EqualNullSafe, EqualTo, Filter, In, InputPartition,
                                    IsNotNull, StringStartsWith)
from pyspark.sql.types import StructType

from cohortkit.llm.storage import create, fresh_name, open_input, resolve
from cohortkit.session import ship_package

SCHEMA = ("record_type string, record_id string, target_uri string, refers_to string, payload_digest string, "
          "payload_bytes long, payload binary")
HEADERS = {"record_type": "warc-type", "record_id": "warc-record-id", "target_uri": "warc-target-uri",
           "refers_to": "warc-refers-to", "payload_digest": "warc-payload-digest"}
PARTITION_BYTES = 64 << 20
ID = "urn:page:"


def gzip_member(data: bytes) -> bytes:
    """``data`` as a gzip member whose extra field ``sl`` holds the member's own length and that of the data."""
    packer = zlib.compressobj(1, zlib.DEFLATED, -15)
    body = packer.compress(data) + packer.flush()
    extra = b"sl" + struct.pack("<HII", 8, 24 + len(body) + 8, len(data) & 0xFFFFFFFF)
    return (b"\x1f\x8b\x08\x04\0\0\0\0\0\xff" + struct.pack("<H", len(extra)) + extra + body
            + struct.pack("<II", zlib.crc32(data), len(data) & 0xFFFFFFFF))


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(kind: str, identity: str, uri: str | None, refers_to: str | None, payload: bytes) -> bytes:
    """An HTTP response record, or a revisit record with the response's headers alone."""
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    digest = payload_digest(payload)
    if kind == "response":
        block += payload
    head = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <{identity}>", f"WARC-Payload-Digest: sha1:{digest}"]
    if uri is not None:
        head.append("WARC-Target-URI: " + re.sub(r"[\r\n]", lambda m: f"%{ord(m[0]):02X}", uri))
    if refers_to is not None:
        head += [f"WARC-Refers-To: <{refers_to}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    head += ["Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}", "", ""]
    return "\r\n".join(head).encode() + block + b"\r\n\r\n"


def write_warc(pages: DataFrame, folder: str, revisit_bytes: int = 0) -> list[str]:
    """Write a record per row of ``pages`` (page_id, url, html) and return the files' paths.

    The payload is the html in UTF-8, empty if null. Of equal payloads of at least ``revisit_bytes`` bytes the rows
    with the smallest page_id are responses and the others revisit them; a smaller payload is always a response. If
    all page_ids of a payload are null, all are responses. An empty table gives no records.
    """
    ship_package(pages.sparkSession)
    pages = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"),
                         F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"))
    digested = pages.withColumn("digest", F.sha1(F.encode("html", "UTF-8")))
    shared = digested.where(F.octet_length("html") >= revisit_bytes).groupBy("digest").agg(
        F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    typed = digested.join(shared, "digest", "left").select(
        "page_id", "url", "html", F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first")).alias("first"))

    def write(batches):
        stream = None
        for batch in batches:
            for page, url, html, first in zip(*(c.to_pylist() for c in batch.columns)) if batch.num_rows else ():
                if stream is None:
                    path = fresh_name(folder, "pages", ".warc.gz")
                    stream = create(path)
                stream.write(gzip_member(record("response" if first is None else "revisit", f"{ID}{'' if page is None else page}", url,
                                                None if first is None else f"{ID}{first}", html.encode())))
        if stream is not None:
            stream.close()
            yield pa.RecordBatch.from_pydict({"path": [path]})

    return [r["path"] for r in typed.mapInArrow(write, "path string").collect()]


class Files(InputPartition):
    """Archive files that one task reads."""

    def __init__(self, paths: list[str]):
        self.paths = paths


class WarcReader(DataSourceReader):
    """Plans partitions over files, takes filters on header fields and skips payloads of records that fail them."""

    def __init__(self, schema: StructType, options: dict):
        self.columns, self.path, self.filters = schema.fieldNames(), options["path"], []
        self.files = json.loads(options["files"]) if "files" in options else None
        self.check = options.get("check", "false") == "true"

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        """Keep equality, membership, prefix and not-null tests on header fields; return the others."""
        for f in filters:
            name = f.attribute[0] if getattr(f, "attribute", None) else None
            if name in HEADERS and isinstance(f, (EqualTo, EqualNullSafe, In, StringStartsWith, IsNotNull)):
                self.filters.append((type(f).__name__, name, getattr(f, "value", None)))
            else:
                yield f

    def partitions(self) -> list[Files]:
        store, path = resolve(self.path)
        prefix = self.path[:len(self.path) - len(path)] if "://" in self.path else ""
        if self.files is None:
            found = store.get_file_info(fs.FileSelector(path, recursive=True, allow_not_found=True))
        else:
            found = store.get_file_info([resolve(f)[1] for f in self.files]) if self.files else []
        parts, size = [[]], 0
        for info in sorted((i for i in found if i.is_file and ".warc" in i.base_name), key=lambda i: i.path):
            if parts[-1] and size + info.size > PARTITION_BYTES:
                parts.append([])
                size = 0
            parts[-1].append(prefix + info.path)
            size += info.size
        return [Files(p) for p in parts]

    def wanted(self, fields: dict[str, str | None]) -> bool:
        for kind, name, value in self.filters:
            own = fields[name]
            if kind == "IsNotNull" and own is None or kind in ("EqualTo", "EqualNullSafe") and own != value \
                    or kind == "In" and own not in value or kind == "StringStartsWith" and not (own or "").startswith(value):
                return False
        return True

    def read(self, partition: Files) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(c, pa.binary() if c == "payload" else pa.int64() if c == "payload_bytes" else pa.string())
                            for c in self.columns])
        rows, size = [], 0
        for path in partition.paths:
            for fields in records(path, self.wanted, "payload" in self.columns or self.check):
                rows.append({c: fields[c] for c in self.columns})
                size += len(fields["payload"] or b"") + 200
                if size > 8 << 20:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)


def header_fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}


def records(path: str, wanted, with_payload: bool) -> Iterator[dict]:
    """The records of an archive that ``wanted`` accepts by their header fields; payloads are read only if asked for."""
    with open_input(path) as f:
        total, at = f.size(), 0
        while at < total:
            start = f.read_at(min(4096, total - at), at)
            length = struct.unpack_from("<I", start, 16)[0] if start[3:4] == b"\x04" and start[12:14] == b"sl" else None
            inflate = zlib.decompressobj(31)
            data, fed = inflate.decompress(start, 4096), len(start)
            while data.count(b"\r\n\r\n") < 2 and not inflate.eof:
                more = inflate.unconsumed_tail or f.read_at(min(65536, total - at - fed), at + fed)
                fed += 0 if inflate.unconsumed_tail else len(more)
                if not more:
                    break
                data += inflate.decompress(more, 65536)
            head, _, block = data.partition(b"\r\n\r\n")
            found = header_fields(head)
            fields = {c: found.get(h) for c, h in HEADERS.items()}
            for c in ("record_id", "refers_to"):
                fields[c] = fields[c] and fields[c].strip("<>")
            fields["payload_digest"] = fields["payload_digest"] and fields["payload_digest"].rpartition(":")[2]
            accepted = wanted(fields)
            if accepted and with_payload or length is None:
                parts = [data]
                while not inflate.eof:
                    more = inflate.unconsumed_tail or f.read_at(min(1 << 20, total - at - fed), at + fed)
                    fed += 0 if inflate.unconsumed_tail else len(more)
                    if not more:
                        break
                    parts.append(inflate.decompress(more))
                length = length or fed - len(inflate.unused_data)
                block = b"".join(parts)[len(head) + 4:]
            at += length
            if accepted:
                http, _, payload = block.partition(b"\r\n\r\n")
                is_http = found.get("content-type", "").startswith("application/http")
                declared = header_fields(http).get("content-length") if is_http else found.get("content-length")
                stored = int(found.get("content-length", 0)) - (len(http) + 4 if is_http else 0)
                fields["payload_bytes"], fields["payload"] = int(declared or stored), None
                if with_payload and fields["record_type"] != "revisit":
                    fields["payload"] = payload = (payload if is_http else block)[:max(0, stored)]
                    digest = payload_digest(payload)
                    if len(payload) != fields["payload_bytes"] or re.fullmatch("[A-Z2-7]{32}", fields["payload_digest"] or digest) \
                            and digest != (fields["payload_digest"] or digest):
                        raise ValueError(f"damaged payload: {fields['record_id']} in {path}")
                    fields["payload_digest"] = fields["payload_digest"] or digest
                yield fields


class WarcSource(DataSource):
    """``spark.read.format("warc").load(folder)``; give a schema without ``payload`` to leave payloads unread."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(schema, self.options)


def read_warc(spark: SparkSession, folder: str, columns: list[str] | None = None, files: list[str] | None = None,
              check: bool = False) -> DataFrame:
    """The records of the archives in ``folder``; only ``columns`` are read, if given.

    ``files`` names the archives to read, as ``write_warc`` returns them, and leaves out what failed tasks left behind. Each
    payload that is read is compared with its record's length and SHA-1 digest, and a difference is an error; ``check``
    does so even if payloads aren't asked for.
    """
    ship_package(spark)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)
    reader = spark.read.format("warc").option("check", str(check).lower())
    if files is not None:
        reader = reader.option("files", json.dumps(files))
    if columns:
        reader = reader.schema(", ".join(c for c in SCHEMA.split(", ") if c.split()[0] in columns))
    return reader.load(folder)
