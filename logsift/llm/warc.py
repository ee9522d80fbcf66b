"""Write web pages as WARC archives and read archives record by record.

Every record is a gzip member of its own, so an archive can be read from any record's
start. The reader inflates a member bit by bit, takes as many bytes as the record's
``Content-Length`` says, and checks digests on the way. A page whose payload was
stored before is a revisit record that names the first one.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window, functions as F

from logsift.session import fresh_dir

ARCHIVE_BYTES = 1 << 30
CHUNK = 1 << 16
LAST = 2**63 - 1  # stands for a missing page id and orders it behind all others

PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_SCHEMA = (
    "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, html string"
)


class BadRecord(ValueError):
    """The archive breaks the format or a digest does not fit."""


def record_bytes(
    page_id: int | None, copy: int, url: str | None, payload: bytes, digest: str, refers_to: int | None, revisit: bool, date: str
) -> bytes:
    """One record as a gzip member. ``copy`` tells repeated rows of a page apart."""
    name = lambda page, number: f"<urn:page:{'' if page is None else page}:{number}:{digest[:16]}>"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": name(page_id, copy),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "", safe="%/:=&?~#+!$,;'@()*[]"),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        **({"WARC-Refers-To": name(refers_to, 1), "WARC-Profile": PROFILE} if revisit else {}),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(head.encode()) + packer.compress(block) + packer.compress(b"\r\n\r\n") + packer.flush()


class Members:
    """The gzip members of a stream, one after the other, inflated only as far as they are read."""

    def __init__(self, stream: BinaryIO):
        self.stream, self.packed, self.plain = stream, b"", b""

    def next(self) -> bool:
        """Go to the next member; false at the stream's end."""
        self.packed = self.packed or self.stream.read(CHUNK)
        self.inflater, self.plain = zlib.decompressobj(31), b""
        return bool(self.packed)

    def more(self) -> bytes:
        """Some more bytes of this member; none at its end."""
        while not self.inflater.eof:
            self.packed = self.packed or self.stream.read(CHUNK)
            if not self.packed:
                raise BadRecord("the archive ends inside a record")
            piece = self.inflater.decompress(self.packed, CHUNK)
            self.packed = self.inflater.unused_data if self.inflater.eof else self.inflater.unconsumed_tail
            if piece:
                return piece
        return b""

    def head(self) -> dict[str, str]:
        """The lines up to an empty one, as fields; the first line's field has an empty name."""
        while b"\r\n\r\n" not in self.plain:
            piece = self.more()
            if not piece:
                raise BadRecord("a header does not end")
            self.plain += piece
        head, _, self.plain = self.plain.partition(b"\r\n\r\n")
        first, *lines = head.decode().split("\r\n")
        return {"": first} | {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}

    def take(self, size: int) -> Iterator[bytes]:
        """Exactly ``size`` bytes in pieces."""
        while size:
            piece = self.plain or self.more()
            if not piece:
                raise BadRecord("a record is shorter than its length says")
            self.plain = piece[size:]
            yield piece[:size]
            size -= len(piece[:size])


def page_of(name: str) -> int | None:
    number = name.split(":")[2]
    return int(number) if number else None


def read_records(stream: BinaryIO) -> Iterator[tuple]:
    """The records of an archive as rows of :data:`RECORD_SCHEMA`; raises :class:`BadRecord` for a damaged one."""
    members = Members(stream)
    while members.next():
        fields = members.head()
        if not fields[""].startswith("WARC/"):
            raise BadRecord("a member does not start with a record")
        block, payload, http, kept = hashlib.sha256(), hashlib.sha256(), None, []
        start = b""
        for piece in members.take(int(fields["content-length"])):
            block.update(piece)
            if http is None:
                start += piece
                if b"\r\n\r\n" not in start:
                    continue
                http, _, piece = start.partition(b"\r\n\r\n")
            payload.update(piece)
            kept.append(piece)
        if b"".join(members.take(4)) != b"\r\n\r\n" or members.plain or members.more():
            raise BadRecord("a record is longer than its length says")
        revisit = fields["warc-type"] == "revisit"
        digest = fields["warc-payload-digest"].removeprefix("sha256:")
        if f"sha256:{block.hexdigest()}" != fields["warc-block-digest"] or not revisit and payload.hexdigest() != digest:
            raise BadRecord(f"a digest of {fields['warc-record-id']} does not fit")
        size = int(next(v for k, _, v in (x.partition(b":") for x in http.split(b"\r\n")) if k.lower() == b"content-length"))
        yield (
            page_of(fields["warc-record-id"]),
            fields["warc-target-uri"],
            fields["warc-type"],
            page_of(fields["warc-refers-to"]) if revisit else None,
            size,
            digest,
            None if revisit else b"".join(kept).decode(),
        )


def with_first_copies(pages: DataFrame, least_bytes: int) -> DataFrame:
    """Pages with ``digest``, ``copy`` (1, 2, ... among equal rows) and ``first``, the smallest page id with this payload."""
    rows = pages.select(
        F.coalesce(F.col("page_id").cast("long"), F.lit(LAST)).alias("page"), "url", F.coalesce("html", F.lit("")).alias("html")
    ).withColumn("digest", F.sha2(F.col("html").cast("binary"), 256))
    known = rows.where(F.octet_length("html") >= least_bytes).select("digest", "page").distinct()
    firsts = known.groupBy("digest").agg(F.min("page").alias("first"))
    copies = F.row_number().over(Window.partitionBy("digest", "page").orderBy("url"))
    return rows.join(known.join(firsts, "digest"), ["digest", "page"], "left").withColumn("copy", copies)


def write_archives(pages: DataFrame, folder: str | None = None, least_bytes: int = 100, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write ``pages`` (``page_id, url, html``) as archives under ``folder``, a new shared one by default.

    Among equal payloads of at least ``least_bytes`` the one with the smallest page id is stored (a null
    id comes last; of repeated rows, one) and the others refer to it; shorter payloads are all stored. A null html is
    an empty payload. Returns the finished archives (``path``, ``records``): a task that runs again writes new
    files, and those of the lost run are not listed. ``folder`` must be a place that pyarrow can write to.
    """
    folder = folder or fresh_dir(pages.sparkSession, "archives")

    def write(batches):
        task = TaskContext.get()
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        out, done = None, []
        for batch in batches:
            for row in zip(*(batch.column(c) for c in ("page", "copy", "url", "html", "digest", "first"))):
                page, copy, url, html, digest, first = (value.as_py() for value in row)
                revisit = first is not None and (page != first or copy > 1)
                if out is None or out.tell() > ARCHIVE_BYTES:
                    if out:
                        out.close()
                    name = f"pages-{task.partitionId():05d}-{task.taskAttemptId()}-{len(done)}.warc.gz"
                    out = store.open_output_stream(f"{root}/{name}", compression=None)
                    done.append([f"{folder}/{name}", 0])
                known = lambda number: None if number == LAST else number
                out.write(record_bytes(known(page), copy, url, html.encode(), digest, known(first), revisit, date))
                done[-1][1] += 1
        if out:
            out.close()
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], ["path", "records"])

    listed = fresh_dir(pages.sparkSession, "archive-list")
    with_first_copies(pages, least_bytes).mapInArrow(write, "path string, records long").write.parquet(listed)
    return pages.sparkSession.read.schema("path string, records long").parquet(listed)


def read_archives(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """All records of the archives listed in column ``path``, one archive per task at a time.

    Returns ``page_id, url, record_type, refers_to, payload_bytes, payload_digest, html``. ``html`` is
    null for revisits and without ``payloads``; byte counts and digests of revisits are those of the full payload.
    """
    fields = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("html", pa.string())])

    def read(batches):
        for batch in batches:
            for path in batch.column(0).to_pylist():
                store, place = fs.FileSystem.from_uri(path)
                rows, size = [], 0
                with store.open_input_stream(place, compression=None) as stream:
                    for row in read_records(stream):
                        rows.append(row if payloads else (*row[:-1], None))
                        size += len(rows[-1][-1] or "") + 200
                        if size > 4 << 20:
                            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), fields)], schema=fields)
                            rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), fields)], schema=fields)

    tasks = max(1, archives.count())
    return archives.select("path").repartition(tasks, "path").mapInArrow(read, RECORD_SCHEMA)
