"""Write web pages as WARC archives and read archives back, record by record.

An archive is a sequence of gzip members, one for each record, so a reader
needs one record's text at a time and a damaged record ends only its own archive.
Archives lie in a folder that all executors reach, through the file system its
URI names.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courierscope.workspace import checkpoint_root

_RECORD_ID = "<urn:page:{}>"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Payloads below this size are stored again rather than referred to.
MIN_REVISIT_BYTES = 100
_READ_BYTES = 1 << 16


def file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a URI or absolute path, and the path in it."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", uri))


def format_record(kind: str, record_id: str, url: str | None, date: str, payload: bytes, digest: str, refers_to: str | None = None) -> bytes:
    """One record, not compressed. A revisit has the response's HTTP header but no payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if kind == "revisit" else http + payload
    fields = {
        "WARC-Type": kind, "WARC-Record-ID": record_id, "WARC-Date": date,
        "WARC-Target-URI": None if url is None else re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url),
        "WARC-Profile": _REVISIT_PROFILE if kind == "revisit" else None, "WARC-Refers-To": refers_to,
        "WARC-Payload-Digest": f"sha256:{digest}", "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block)),
    }
    header = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return f"WARC/1.1\r\n{header}\r\n".encode() + block + b"\r\n\r\n"


def read_records(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (names in lower case) and block of each record of an archive, in order.

    A gzip member that is cut short, a block of another length than its header
    states or with another digest raises ``ValueError``.
    """
    waiting = stream.read(_READ_BYTES)
    while waiting:
        member, parts = zlib.decompressobj(wbits=31), []
        while not member.eof:
            if not waiting:
                raise ValueError("the archive ends within a record")
            parts.append(member.decompress(waiting))
            waiting = member.unused_data if member.eof else stream.read(_READ_BYTES)
        waiting = waiting or stream.read(_READ_BYTES)
        header, _, rest = b"".join(parts).partition(b"\r\n\r\n")
        version, *lines = header.decode().split("\r\n")
        fields = {k.lower(): v for k, _, v in (x.partition(": ") for x in lines)}
        length = int(fields["content-length"])
        block = rest[:length]
        if not version.startswith("WARC/") or len(block) < length or rest[length:] != b"\r\n\r\n":
            raise ValueError(f"record {fields.get('warc-record-id')} isn't as long as its header states")
        if fields.get("warc-block-digest", "") not in ("", f"sha256:{hashlib.sha256(block).hexdigest()}"):
            raise ValueError(f"record {fields.get('warc-record-id')} doesn't match its digest")
        yield fields, block


def _write(folder: str, date: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = file_system(folder)
        files.create_dir(root)
        name, records = f"{uuid.uuid4().hex}.warc.gz", 0
        with files.open_output_stream(f"{root}/{name}", compression=None) as out:
            for batch in batches:
                for page, url, html, digest, response in zip(*(batch[x].to_pylist() for x in ("page_id", "url", "html", "digest", "refers_to")), strict=True):
                    kind, other = ("response", None) if response is None else ("revisit", _RECORD_ID.format(response))
                    packed = zlib.compressobj(6, wbits=31)
                    out.write(packed.compress(format_record(kind, _RECORD_ID.format(page), url, date, html.encode(), digest, other)) + packed.flush())
                    records += 1
        yield pa.RecordBatch.from_arrays([pa.array([f"{folder}/{name}"]), pa.array([records])], names=["archive", "records"])

    return write


def write_archives(pages: DataFrame, folder: str, date: datetime | None = None) -> DataFrame:
    """Write one record per page to archives in ``folder``, one for each partition.

    ``pages`` has ``page_id`` (a whole number, unique), ``url`` and ``html``; other
    columns are ignored. The payload is the html in UTF-8, empty for a null. Of
    the pages with equal payloads of at least ``MIN_REVISIT_BYTES`` bytes, the one
    with the smallest page_id is a response and the others are revisits of it.
    Rows without a page_id aren't written.

    Returns ``archive`` and ``records`` for each archive. A task that runs again
    writes a new archive; only those listed in the result count.
    """
    checkpoint_root(pages.sparkSession)
    html = F.coalesce(F.col("html").cast("string"), F.lit(""))
    rows = pages.where("page_id is not null").select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), html.alias("html"))
    digests = rows.select("page_id", F.sha2("html", 256).alias("digest"), F.octet_length("html").alias("n"))
    first = digests.where(F.col("n") >= MIN_REVISIT_BYTES).groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.max("page_id").alias("last")).where("refers_to < last")
    revisits = digests.join(first, "digest").where("page_id > refers_to").select("page_id", "refers_to")
    records = rows.join(revisits, "page_id", "left").withColumn("digest", F.sha2("html", 256))
    stamp = (date or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    return records.mapInArrow(_write(folder, stamp), "archive string, records long").checkpoint()


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["page_id", "url", "record_type", "refers_to", "payload_bytes", "payload_digest", "payload"]
    kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
    page = lambda text: None if text is None else int(text.rpartition(":")[2].rstrip(">"))

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*rows, strict=True), kinds, strict=True)], names=names)

    for batch in batches:
        for archive in batch["archive"].to_pylist():
            files, path = file_system(archive)
            rows, held = [], 0
            with files.open_input_stream(path, compression=None) as stream:
                for fields, block in read_records(stream):
                    http, _, payload = block.partition(b"\r\n\r\n")
                    size = int(re.search(rb"(?i)\r\ncontent-length: (\d+)", http)[1])
                    kind, digest = fields["warc-type"], fields["warc-payload-digest"].removeprefix("sha256:")
                    if kind == "response" and (len(payload) != size or hashlib.sha256(payload).hexdigest() != digest):
                        raise ValueError(f"the payload of {fields['warc-record-id']} doesn't match its digest")
                    rows.append((page(fields["warc-record-id"]), fields.get("warc-target-uri"), kind, page(fields.get("warc-refers-to")), size, digest, payload if kind == "response" else None))
                    held += len(payload)
                    if held > 1 << 23 or len(rows) >= 10_000:
                        yield batch_of(rows)
                        rows, held = [], 0
            if rows:
                yield batch_of(rows)


def read_archives(archives: DataFrame) -> DataFrame:
    """Read the records of the archives named in column ``archive``, one task for each archive.

    Returns ``page_id``, ``url``, ``record_type`` (response or revisit), ``refers_to``
    (the response's page_id for a revisit), ``payload_bytes`` and ``payload_digest``
    (SHA-256 in hex), both of the full payload, and ``payload`` (null for a revisit).
    """
    spread = archives.select("archive").repartition(max(1, archives.count()), "archive")
    return spread.mapInArrow(_read, "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary")
