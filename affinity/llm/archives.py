"""Write web pages to seekable Zstandard bundles of WARC records, and read records back by their place.

A bundle is a series of independent Zstandard frames, each with several
records, and ends with a seek table (a skippable frame that lists the frames'
sizes), so any Zstandard tool can read it whole. The index says for each record
which frame holds it and where in the frame it starts: reading one record
decompresses one frame.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from affinity.llm.common import broadcast_if_small, settle

SKIPPABLE_MAGIC, SEEKABLE_MAGIC = 0x184D2A5E, 0x8F92EAB1
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX = "page_id bigint, bundle string, frame_at bigint, frame_bytes bigint, record_at bigint, record_bytes bigint"
RECORD = "page_id bigint, url string, record_type string, refers_to bigint, payload_digest string, payload_bytes bigint, payload binary"


def _line(value: str | None) -> str:
    """A header value: without line breaks, which would end it."""
    return " ".join((value or "").split("\r")).replace("\n", " ")


def to_record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record. A revisit keeps the HTTP header, with the payload's length, and leaves out the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    name = lambda i: f"<urn:page:{'' if i is None else i}>"
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: {name(page_id)}",
        f"WARC-Target-URI: {_line(url)}",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{digest}",
        *([] if refers_to is None else [f"WARC-Refers-To: {name(refers_to)}", f"WARC-Profile: {REVISIT_PROFILE}"]),
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def from_record(data: bytes) -> dict[str, object]:
    """The record's fields; a response's payload must match its digest."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[: int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    length = int(http.rpartition(b"Content-Length: ")[2])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    number = lambda name: int(text) if (text := fields.get(name, "")[len("<urn:page:") : -1]) else None
    if fields["WARC-Type"] == "response" and (len(payload) != length or base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest):
        raise ValueError(f"record {fields['WARC-Record-ID']} is damaged")
    return {
        "page_id": number("WARC-Record-ID"),
        "url": fields["WARC-Target-URI"],
        "record_type": fields["WARC-Type"],
        "refers_to": number("WARC-Refers-To"),
        "payload_digest": digest,
        "payload_bytes": length,
        "payload": payload if fields["WARC-Type"] == "response" else None,
    }


class Bundle:
    """A bundle being written: collects records into frames."""

    def __init__(self, folder: str, frame_bytes: int) -> None:
        self.name, self.frame_bytes = f"{folder}/{uuid.uuid4().hex}.warc.zst", frame_bytes
        files, path = fs.FileSystem.from_uri(folder)
        files.create_dir(path, recursive=True)
        self.out = files.open_output_stream(f"{path}/{self.name.rpartition('/')[2]}", compression=None)
        self.at, self.frames, self.waiting, self.size = 0, [], [], 0

    def add(self, page_id: int | None, record: bytes) -> Iterator[tuple]:
        """Index rows of a frame, once it is full."""
        self.waiting.append((page_id, record))
        self.size += len(record)
        if self.size >= self.frame_bytes:
            yield from self.end_frame()

    def end_frame(self) -> Iterator[tuple]:
        if self.waiting:
            frame = zstandard.ZstdCompressor().compress(b"".join(r for _, r in self.waiting))
            self.out.write(frame)
            at = 0
            for page_id, record in self.waiting:
                yield page_id, self.name, self.at, len(frame), at, len(record)
                at += len(record)
            self.frames.append((len(frame), at))
            self.at, self.waiting, self.size = self.at + len(frame), [], 0

    def close(self) -> None:
        """Write the seek table: sizes of every frame, then their number, flags and the format's mark."""
        table = b"".join(struct.pack("<II", *sizes) for sizes in self.frames) + struct.pack("<IBI", len(self.frames), 0, SEEKABLE_MAGIC)
        self.out.write(struct.pack("<II", SKIPPABLE_MAGIC, len(table)) + table)
        self.out.close()


def seek_table(bundle: str) -> list[tuple[int, int, int]]:
    """(start, compressed bytes, bytes) of every frame, from the bundle's last bytes."""
    files, path = fs.FileSystem.from_uri(bundle)
    with files.open_input_file(path) as f:
        count, _, magic = struct.unpack("<IBI", f.read_at(9, f.size() - 9))
        if magic != SEEKABLE_MAGIC:
            raise ValueError(f"{bundle} has no seek table")
        sizes = list(struct.iter_unpack("<II", f.read_at(8 * count, f.size() - 9 - 8 * count)))
    starts = [0]
    for compressed, _ in sizes:
        starts.append(starts[-1] + compressed)
    return [(at, *own) for at, own in zip(starts, sizes)]


def mark_revisits(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """page_id, url, payload, sha1 and refers_to of each page.

    Of pages with equal payloads of at least ``min_bytes``, all refer to the one with the largest page_id.
    """
    payload = F.coalesce(F.col("html"), F.lit(""))
    rows = pages.select("page_id", "url", payload.cast("binary").alias("payload"), F.sha1(payload).alias("sha1"))
    copies = rows.where(F.octet_length("payload") >= min_bytes).groupBy("sha1").agg(F.max("page_id").alias("last"), F.count("*").alias("n"))
    copies = broadcast_if_small(settle(copies.where("n > 1").select("sha1", "last")))
    other = F.when(~F.col("last").eqNullSafe(F.col("page_id")), F.col("last"))
    return rows.join(copies, "sha1", "left").select("page_id", "url", "payload", "sha1", other.alias("refers_to"))


def write_archive(pages: DataFrame, folder: str, date: str, frame_bytes: int = 1 << 20, bundle_bytes: int = 1 << 30) -> DataFrame:
    """Write ``pages`` (page_id, url, html) below ``folder`` and return the index of its records.

    ``folder`` is a URI that every executor can write to. A null html is an
    empty payload; null ids and repeated rows get records of their own; other
    columns are ignored. A task that is run again writes new bundles, and the
    index names only those of the run that counted.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundle, names = None, [c.split()[0] for c in INDEX.split(", ")]
        for batch in batches:
            rows: list[tuple] = []
            for page in zip(*(c.to_pylist() for c in batch.columns)):
                if bundle and bundle.at >= bundle_bytes:
                    rows += bundle.end_frame()
                    bundle.close()
                    bundle = None
                bundle = bundle or Bundle(folder, frame_bytes)
                page_id, url, payload, sha1, refers_to = page
                digest = base64.b32encode(bytes.fromhex(sha1)).decode()
                rows += bundle.add(page_id, to_record(page_id, url, payload, digest, refers_to, date))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), INDEX_TYPES)], names=names)
        if bundle:
            rows = list(bundle.end_frame())
            bundle.close()
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), INDEX_TYPES)], names=names)

    return settle(mark_revisits(pages).mapInArrow(write, INDEX))


INDEX_TYPES = [pa.string() if "string" in c else pa.int64() for c in INDEX.split(", ")]
RECORD_TYPES = {"bigint": pa.int64(), "string": pa.string(), "binary": pa.binary()}
RECORD_SCHEMA = pa.schema([(c.split()[0], RECORD_TYPES[c.split()[1]]) for c in RECORD.split(", ")])


def read_records(index: DataFrame, task_bytes: int = 64 << 20) -> DataFrame:
    """The records that the rows of ``index`` point to: all of an archive, or those chosen by a filter or join.

    Rows of one frame are read together, so a frame is decompressed once. A task
    reads about ``task_bytes`` of records, however few bytes their index rows have.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name = frame_at = file = None
        frame = b""
        for batch in batches:
            rows, size = [], 0
            for _, bundle, at, length, start, size_here in zip(*(c.to_pylist() for c in batch.columns)):
                if bundle != name:
                    files, path = fs.FileSystem.from_uri(bundle)
                    name, frame_at, file = bundle, None, files.open_input_file(path)
                if at != frame_at:
                    frame_at, frame = at, zstandard.ZstdDecompressor().decompress(file.read_at(length, at))
                rows.append(from_record(frame[start : start + size_here]))
                size += size_here
                if size >= 16 << 20:
                    yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
                    rows, size = [], 0
            if rows:
                yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)

    order = ["bundle", "frame_at", "record_at"]
    tasks = (index.agg(F.sum("record_bytes")).first()[0] or 0) // task_bytes + 1
    return index.repartitionByRange(tasks, *order[:2]).sortWithinPartitions(*order).mapInArrow(read, RECORD)
