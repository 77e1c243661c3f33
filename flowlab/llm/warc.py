"""Web archives: written once, indexed by record, read back by coalesced byte ranges."""

from __future__ import annotations

import gzip
import hashlib
import uuid
from base64 import b32encode
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlab.workspace import shared_root

INDEX = "path string, offset long, length long, page_id long, url string, record_type string, digest string"
RECORD = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"
_HEAD = ("WARC/1.1\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:page:{page}>\r\nWARC-Target-URI: {url}\r\n"
         "WARC-Date: {date}\r\nWARC-Payload-Digest: sha1:{digest}\r\n{refers}"
         "Content-Type: application/http;msgtype=response\r\nContent-Length: {length}\r\n\r\n")
_SAME = ("WARC-Refers-To: <urn:page:{page}>\r\n"
         "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\n")
_HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {n}\r\n\r\n"


def base32_sha1(data: bytes) -> str:
    return b32encode(hashlib.sha1(data).digest()).decode()


def _record(page: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    http = _HTTP.format(n=len(payload)).encode()
    block = http if refers_to is not None else http + payload
    head = _HEAD.format(kind="response" if refers_to is None else "revisit", page="" if page is None else page,
                        url=" ".join((url or "").split()), date=date, digest=digest, length=len(block),
                        refers="" if refers_to is None else _SAME.format(page=refers_to))
    return head.encode() + block + b"\r\n\r\n"


def _parse(data: bytes) -> tuple:
    """The fields of ``RECORD`` from one record."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(x.split(": ", 1) for x in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(http.rpartition(b" ")[2])
    page = lambda name: int(x) if (x := fields.get(name, "")[10:-1]) else None
    kind = fields["WARC-Type"]
    digest = fields["WARC-Payload-Digest"][5:] if kind == "revisit" else base32_sha1(payload)
    return (page("WARC-Record-ID"), fields["WARC-Target-URI"], kind, page("WARC-Refers-To"), size, digest,
            None if kind == "revisit" else payload)


def first_of_payload(pages: DataFrame, id_column: str, min_bytes: int = 0) -> DataFrame:
    """``pages`` (with columns payload and digest) plus ``_first``, the smallest id with an equal payload."""
    long_enough = pages.where((F.octet_length("payload") >= min_bytes) & F.col(id_column).isNotNull())
    first = long_enough.groupBy("digest").agg(F.min(id_column).alias("_first"), F.max(id_column).alias("_last"))
    first = first.where("_first < _last").select(F.col("digest").alias("_digest"), "_first")
    return pages.join(first, (F.col("digest") == F.col("_digest")) & (F.octet_length("payload") >= min_bytes), "left")


def write_archives(pages: DataFrame, folder: str, id_column: str = "page_id", url_column: str = "url",
                   payload: str = "html", min_bytes: int = 0, date: str = "2026-01-01T00:00:00Z") -> DataFrame:
    """Write one record for each page and return the index, which is stored beside the archives.

    Of pages with equal payloads, the one with the smallest id holds the payload
    and the others refer to it. Each task writes an archive under a name of its
    own; only archives of tasks that Spark committed are in the index, so a lost
    executor leaves at most a file that nothing refers to. A null payload is
    empty, and a null id or url is written as an empty field. Pages with a null id
    always hold their payload, and so do all rows that repeat the smallest id.
    Records are compressed one by one.
    """
    rows = pages.select(F.col(id_column).cast("long").alias("page_id"), F.col(url_column).alias("url"),
                        F.coalesce(F.col(payload).cast("binary"), F.lit(b"")).alias("payload"))
    marked = first_of_payload(rows.withColumn("digest", F.sha1("payload")), "page_id", min_bytes).select(
        "page_id", "url", "payload",
        F.when(F.col("_first") < F.col("page_id"), F.col("_first")).alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        path, offset, out = f"{root}/archives/{uuid.uuid4().hex}.warc.gz", 0, None
        for b in batches:
            if out is None:
                store.create_dir(f"{root}/archives")
                out = store.open_output_stream(path, compression=None)
            index = []
            for page, url, data, refers_to in zip(*(c.to_pylist() for c in b.columns)):
                digest = base32_sha1(data)
                record = gzip.compress(_record(page, url, data, digest, refers_to, date), 3, mtime=0)
                out.write(record)
                kind = "response" if refers_to is None else "revisit"
                index.append((path, offset, len(record), page, url, kind, digest))
                offset += len(record)
            yield _batch(index, b"path offset length page_id url record_type digest")
        if out is not None:
            out.close()

    place = f"{folder}/index-{uuid.uuid4().hex}"
    marked.mapInArrow(write, INDEX).write.parquet(place)
    return pages.sparkSession.read.parquet(place)


def _batch(rows: list[tuple], names: bytes) -> pa.RecordBatch:
    kinds = {"path": pa.string(), "url": pa.string(), "record_type": pa.string(), "digest": pa.string(),
             "payload_digest": pa.string(), "payload": pa.binary()}
    columns = list(zip(*rows)) or [()] * len(names.split())
    return pa.RecordBatch.from_arrays(
        [pa.array(c, kinds.get(n, pa.int64())) for c, n in zip(columns, names.decode().split())], names.decode().split())


def _ranges(index: list[tuple[int, int]], gap: int, most: int) -> Iterator[list[tuple[int, int]]]:
    """Group sorted (offset, length) pairs that one read can fetch."""
    group: list[tuple[int, int]] = []
    for at, size in index:
        if group and (at - sum(group[-1]) > gap or at + size - group[0][0] > most):
            yield group
            group = []
        group.append((at, size))
    if group:
        yield group


def read_records(index: DataFrame, folder: str, gap: int = 65_536, most: int = 8_388_608,
                 task_bytes: int = 16_777_216) -> DataFrame:
    """The records that ``index`` selects (``RECORD`` has the columns).

    Entries are sorted by archive and offset; neighbours at most ``gap`` bytes
    apart are fetched by one read of up to ``most`` bytes. Tasks are as many as
    the records' bytes ask for, ``task_bytes`` each, however short the index is.
    """
    tasks = 1 + (index.agg(F.sum("length")).first()[0] or 0) // task_bytes
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(folder)
        for b in batches:
            rows = zip(*(b.column(n).to_pylist() for n in ("path", "offset", "length")))
            for path, own in groupby(rows, key=lambda r: r[0]):
                with store.open_input_file(path) as source:
                    for group in _ranges([r[1:] for r in own], gap, most):
                        start = group[0][0]
                        source.seek(start)
                        data = source.read(sum(group[-1]) - start)
                        found = [_parse(gzip.decompress(data[at - start:at - start + size])) for at, size in group]
                        yield _batch(found, b"page_id url record_type refers_to payload_bytes payload_digest payload")

    spread = index.select("path", "offset", "length").repartitionByRange(tasks, "path", "offset")
    return spread.sortWithinPartitions("path", "offset").mapInArrow(read, RECORD)


def archive_folder(spark) -> str:
    """A new folder for archives, shared by all executors."""
    root = f"{shared_root(spark)}/archives-{uuid.uuid4().hex}"
    return root if ":" in root else f"file://{root}"
