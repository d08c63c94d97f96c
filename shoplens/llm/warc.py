"""Web pages as WARC archives: one gzip member per record, repeated payloads stored once."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.files import read_files, write_file
from shoplens.llm.store import keep
from shoplens.operators.common import bounded_broadcast
from shoplens.session import fresh_path

FILE_BYTES = 16 << 20
_READ_BYTES = 64 << 10
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


class DamagedArchive(ValueError):
    """An archive that is cut short, badly framed or fails a digest."""


def digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def page_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, revisit: bool,
                date: str) -> bytes:
    """A response record with the payload, or a revisit record with only its HTTP header, as a gzip member."""
    name = "" if page_id is None else page_id
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n").encode()
    block = http if revisit else http + payload
    address = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or "") or f"urn:page:{name}"
    fields = [("WARC-Type", "revisit" if revisit else "response"), ("WARC-Record-ID", f"<urn:page:{name}>"),
              ("WARC-Date", date), ("WARC-Target-URI", address), ("WARC-Payload-Digest", f"sha1:{digest(payload)}"),
              ("WARC-Block-Digest", f"sha1:{digest(block)}"), ("Content-Type", "application/http; msgtype=response")]
    if revisit:
        fields += [("WARC-Profile", _SAME_PAYLOAD), ("WARC-Refers-To", f"<urn:page:{refers_to}>")]
    fields.append(("Content-Length", str(len(block))))
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields) + "\r\n"
    pack = zlib.compressobj(6, zlib.DEFLATED, 31)
    return pack.compress(head.encode("utf-8", "surrogatepass")) + pack.compress(block + b"\r\n\r\n") + pack.flush()


def _fields(head: bytes) -> dict[str, str]:
    pairs = (line.partition(b":") for line in head.split(b"\r\n")[1:] if line)
    return {k.decode().lower(): v.strip().decode("utf-8", "surrogatepass") for k, _, v in pairs}


def read_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """The header fields and block of each record, in order.

    Decompresses one gzip member at a time in small steps, takes as many bytes
    as the record's length says, and checks the end mark and block digest.
    """
    data, at = memoryview(archive), 0
    while at < len(data):
        member, unpack = bytearray(), zlib.decompressobj(31)
        while not unpack.eof:
            if at >= len(data):
                raise DamagedArchive("the archive ends inside a record")
            piece = data[at:at + _READ_BYTES]
            member += unpack.decompress(piece)
            at += len(piece) - len(unpack.unused_data)
        start = member.find(b"\r\n\r\n") + 4
        if not member.startswith(b"WARC/") or start < 4:
            raise DamagedArchive("a record has no WARC header")
        fields = _fields(bytes(member[:start - 4]))
        end = start + int(fields["content-length"])
        block = bytes(member[start:end])
        if member[end:] != b"\r\n\r\n":
            raise DamagedArchive(f"record {fields['warc-record-id']} is not as long as it says")
        if fields["warc-block-digest"] != f"sha1:{digest(block)}":
            raise DamagedArchive(f"record {fields['warc-record-id']} fails its digest")
        yield fields, block


def _page_of(address: str | None) -> int | None:
    number = address[len("<urn:page:"):-1] if address else ""
    return int(number) if number else None


def _write(batches: Iterator[pa.RecordBatch], folder: str, date: str) -> Iterator[pa.RecordBatch]:
    records, size = [], 0
    for batch in batches:
        for page_id, url, html, refers_to, revisit in zip(*(c.to_pylist() for c in batch.columns)):
            records.append(page_record(page_id, url, html or b"", refers_to, revisit, date))
            size += len(records[-1])
            if size >= FILE_BYTES:
                yield pa.RecordBatch.from_pydict({"name": [write_file(folder, ".warc.gz", *records)]})
                records, size = [], 0
    if records:
        yield pa.RecordBatch.from_pydict({"name": [write_file(folder, ".warc.gz", *records)]})


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for content in batch.column("content"):
            rows = []
            for fields, block in read_records(content.as_py()):
                http, _, payload = block.partition(b"\r\n\r\n")
                checksum = fields["warc-payload-digest"].removeprefix("sha1:")
                if fields["warc-type"] == "response" and digest(payload) != checksum:
                    raise DamagedArchive(f"the payload of {fields['warc-record-id']} fails its digest")
                rows.append({"page_id": _page_of(fields["warc-record-id"]),
                             "payload_bytes": int(_fields(http)["content-length"]), "payload_digest": checksum,
                             "record_type": fields["warc-type"], "refers_to": _page_of(fields.get("warc-refers-to"))})
            yield pa.RecordBatch.from_pylist(rows, pa.schema([
                ("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                ("record_type", pa.string()), ("refers_to", pa.int64())]))


def write_archives(pages: DataFrame, folder: str, date: str | None = None) -> DataFrame:
    """Write pages (page_id, url, html) as WARC files under ``folder``; returns their names.

    Of pages with equal payloads the one with the largest id keeps the payload;
    the others become revisit records that refer to it.  A null html is an empty
    payload, a null url is replaced by a name made from the id, and a row
    without an id refers to others but is never referred to unless all its
    copies lack one too, in which case each keeps its payload.  Rows repeating
    the largest id all keep theirs.  Other columns are ignored.
    """
    date = date or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                        F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary").alias("html"))
    rows = rows.withColumn("digest", F.sha1("html"))
    repeated = keep(rows.groupBy("digest").agg(F.max("page_id").alias("kept"), F.count("*").alias("n"))
                    .where("n > 1 and kept is not null").drop("n"))
    revisit = F.coalesce(~F.col("page_id").eqNullSafe(F.col("kept")) & F.col("kept").isNotNull(), F.lit(False))
    return keep(rows.join(bounded_broadcast(repeated), "digest", "left")
                .select("page_id", "url", "html", "kept", revisit.alias("revisit"))
                .mapInArrow(partial(_write, folder=folder, date=date), "name string"))


def read_archives(spark: SparkSession, folder: str, files: DataFrame) -> DataFrame:
    """A row per record: page, payload size and digest, record type and the page it refers to."""
    return read_files(spark, folder, files).mapInArrow(
        _read, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")


def archive_round_trip(spark: SparkSession, base: str) -> DataFrame:
    """Archive the ``pages`` table and report each record from what the archives hold."""
    folder = fresh_path(spark, "warc")
    files = write_archives(spark.read.parquet(f"{base}/pages.parquet"), folder)
    if files.isEmpty():
        return spark.createDataFrame(
            [], "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")
    return read_archives(spark, folder, files)
