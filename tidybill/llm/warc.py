"""WARC archives with an index: records are written once and read back by byte range.

Each record is its own gzip member, so it can be read alone. Tasks write whole archives under names of their own and
report an index row for each record; only rows of tasks that succeeded reach the index, so archives left by lost
or repeated tasks are never read. Paths may be in any store that Arrow opens (local, HDFS, S3, GCS).
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidybill.session import checkpoint_root

INDEX = "page_id bigint, url string, digest string, record_type string, file string, start bigint, length bigint"
RECORD = "page_id bigint, record_type string, refers_to bigint, payload_digest string, payload binary"
#: Ranges closer than this are read at once, up to a total of READ_BYTES.
GAP_BYTES, READ_BYTES = 64 << 10, 8 << 20
ARCHIVE_BYTES = 1 << 30
#: Archived bytes that one task reads.
TASK_BYTES = 16 << 20


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def opened(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder and the path in it."""
    for spark_name, name in (("s3a://", "s3://"), ("file:///", "/"), ("file:/", "/")):
        if path.startswith(spark_name):
            path = name + path[len(spark_name):]
    return fs.FileSystem.from_uri(path)


def _urn(page_id: int | None, digest: str) -> str:
    """Names a record. Rows may share an id, so the digest is part of the name."""
    return f"<urn:page:{'' if page_id is None else page_id}:{digest}>"


def _record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    target = "".join(c if c.isprintable() and c != " " else "".join(f"%{b:02X}" for b in c.encode("utf-8", "replace")) for c in url or f"urn:page:{page_id}")
    fields = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": _urn(page_id, digest),
              "WARC-Date": date, "WARC-Target-URI": target, "WARC-Payload-Digest": f"sha1:{digest}"}
    if refers_to is not None:
        fields |= {"WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", "WARC-Refers-To": _urn(refers_to, digest)}
    fields |= {"Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    return f"WARC/1.1\r\n{''.join(f'{k}: {v}\r\n' for k, v in fields.items())}\r\n".encode() + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, min_bytes: int = 0, date: str = "1970-01-01T00:00:00Z", id_col: str = "page_id",
                   url_col: str = "url", payload_col: str = "html") -> DataFrame:
    """Writes a record for each row of ``pages`` to archives in ``folder`` and returns their stored index.

    Of equal payloads of at least ``min_bytes``, the row of largest id is the response and the others revisit it
    without storing the payload again. Null payloads are empty. Rows without an id revisit a row that has one; where no row of
    a payload has one, each is a response. Repeated rows of the largest id are all responses. Rows may share an id: each
    gets a record of its own, and a record only ever refers to one of equal payload. An empty table gives an empty index.
    """
    checkpoint_root(pages.sparkSession)
    payload = F.coalesce(F.col(payload_col).cast("binary"), F.lit(b""))
    rows = pages.select(F.col(id_col).cast("bigint").alias("page_id"), F.col(url_col).cast("string").alias("url"), payload.alias("payload"),
                        F.when(F.octet_length(payload) >= min_bytes, F.sha1(payload)).alias("digest"))
    # Only payloads that occur more than once are joined, each by its digest; the response is the row of the largest id.
    largest = rows.where("digest is not null").groupBy("digest").agg(F.max("page_id").alias("largest"), F.count("*").alias("n")).where(
        "n > 1 and largest is not null").select(F.col("digest").alias("_digest"), "largest")
    typed = rows.join(largest, F.col("digest") == F.col("_digest"), "left").select(
        "page_id", "url", "payload", F.when(~F.col("page_id").eqNullSafe(F.col("largest")), F.col("largest")).alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, start, name = None, 0, ""
        try:
            for batch in batches:
                index = []
                for row in batch.to_pylist():
                    if out is None or start >= ARCHIVE_BYTES:
                        if out:
                            out.close()
                        store, path = opened(folder)
                        store.create_dir(path, recursive=True)
                        name, start = f"{uuid.uuid4().hex}.warc.gz", 0
                        out = store.open_output_stream(f"{path}/{name}", compression=None)
                    digest = payload_digest(row["payload"])
                    record = gzip.compress(_record(row["page_id"], row["url"], row["payload"], digest, row["refers_to"], date), 4, mtime=0)
                    out.write(record)
                    index.append((row["page_id"], row["url"], digest, "response" if row["refers_to"] is None else "revisit", name, start, len(record)))
                    start += len(record)
                if index:
                    yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*index, strict=True), INDEX_TYPES, strict=True)], names=INDEX_NAMES)
        finally:
            if out:
                out.close()

    return typed.mapInArrow(write, INDEX).checkpoint()


INDEX_NAMES = [c.split()[0] for c in INDEX.split(", ")]
INDEX_TYPES = [pa.int64(), pa.string(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.int64()]


def _parsed(record: bytes) -> tuple[int | None, str, int | None, str, bytes | None]:
    head, _, block = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    page, refers = (fields.get(k, "<urn:page:>").split(":")[2].rstrip(">") for k in ("WARC-Record-ID", "WARC-Refers-To"))
    kind, digest, payload = fields["WARC-Type"], fields["WARC-Payload-Digest"].removeprefix("sha1:"), None
    if kind == "response":
        payload = block[:int(fields["Content-Length"])].partition(b"\r\n\r\n")[2]
        if payload_digest(payload) != digest:
            raise ValueError(f"the payload of page {page} does not match its digest")
    return int(page) if page else None, kind, int(refers) if refers else None, digest, payload


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """The records that the rows of ``index`` name, read from the archives in ``folder``.

    Select rows of the index first: only their byte ranges are read, in order, and near ones in one request. There are as many
    tasks as the ranges' total size calls for. A revisit's payload is that of the response with its digest. Payloads are
    checked against their digests; revisits have a null payload. A damaged record raises an error.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = opened(folder)
        for batch in batches:
            found, held, source, name = [], 0, None, ""
            places = list(zip(*(batch[c].to_pylist() for c in ("file", "start", "length")), strict=True))
            at = 0
            while at < len(places):
                file, start, length = places[at]
                stop, end = at + 1, start + length
                while stop < len(places) and places[stop][0] == file and places[stop][1] <= end + GAP_BYTES and places[stop][1] + places[stop][2] - start <= READ_BYTES:
                    end = places[stop][1] + places[stop][2]
                    stop += 1
                if file != name:
                    source, name = store.open_input_file(f"{path}/{file}"), file
                data = source.read_at(end - start, start)
                found += [_parsed(gzip.decompress(data[a - start:a - start + n])) for _, a, n in places[at:stop]]
                held, at = held + sum(len(f[4] or b"") for f in found[at - stop:]), stop
                if held > READ_BYTES or at == len(places):
                    yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*found, strict=True), RECORD_TYPES, strict=True)], names=RECORD_NAMES)
                    found, held = [], 0

    tasks = (index.agg(F.sum("length")).first()[0] or 0) // TASK_BYTES + 1
    return index.select("file", "start", "length").repartitionByRange(tasks, "file", "start").sortWithinPartitions("file", "start").mapInArrow(read, RECORD)


RECORD_NAMES = [c.split()[0] for c in RECORD.split(", ")]
RECORD_TYPES = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.binary()]
