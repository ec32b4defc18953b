"""Web archives as seekable Zstandard bundles of WARC records."""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spamflow.llm.shared import write_shared
from spamflow.session import ensure_workers_can_import
from spamflow.sources.tables import read_table

#: Records are gathered into frames, and frames into bundles, of about this many bytes before compression.
FRAME_BYTES, BUNDLE_BYTES = 256 << 10, 16 << 20
#: Shorter payloads are stored again rather than referred to.
LEAST_SHARED = 100
SEEK_TABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1  # magic numbers of the Zstandard seekable format

BUNDLE = pa.schema([("bundle", pa.string()), ("content", pa.binary()), ("records", pa.list_(pa.struct([
    ("record_id", pa.int64()), ("frame", pa.int32()), ("start", pa.int32())])))])
BUNDLE_DDL = "bundle string, content binary, records array<struct<record_id:long,frame:int,start:int>>"
RECORD = pa.schema([("record_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                    ("refers_to", pa.int64()), ("payload", pa.binary()), ("payload_digest", pa.string())])
RECORD_DDL = ("record_id long, url string, record_type string, refers_to long, payload binary, "
              "payload_digest string")


def warc_record(record_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One WARC/1.1 record: a response with its HTTP block, or a revisit without payload."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    head = {"WARC-Type": "response" if refers_to is None else "revisit",
            "WARC-Record-ID": f"<urn:page:{'' if record_id is None else record_id}>",
            "WARC-Date": "1970-01-01T00:00:00Z", "WARC-Payload-Digest": f"sha256:{digest}",
            "Content-Type": "application/http;msgtype=response"}
    if url is not None:
        head["WARC-Target-URI"] = quote(url, safe="!#$&'()*+,/:;=?@[]~")
    if refers_to is None:
        block = http + b"Content-Length: %d\r\n\r\n" % len(payload) + payload
    else:
        head["WARC-Refers-To"] = f"<urn:page:{refers_to}>"
        head["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        block = http + b"\r\n"
    head["Content-Length"] = str(len(block))
    lines = "".join(f"{name}: {value}\r\n" for name, value in head.items())
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def parse_record(data: bytes, start: int = 0) -> tuple[dict[str, str], bytes, int]:
    """Headers, payload and end of the record that begins at ``start``."""
    body = data.index(b"\r\n\r\n", start) + 4
    head = dict(line.split(": ", 1) for line in data[start:body - 4].decode().split("\r\n")[1:])
    end = body + int(head["Content-Length"])
    return head, data[data.index(b"\r\n\r\n", body) + 4:end], end + 4


def seekable(frames: list[bytes]) -> bytes:
    """Compress each frame on its own and append the seek table of the seekable format."""
    packed = [zstandard.ZstdCompressor(level=3).compress(frame) for frame in frames]
    entries = b"".join(struct.pack("<II", len(small), len(large)) for small, large in zip(packed, frames))
    footer = struct.pack("<IBI", len(frames), 0, SEEKABLE)
    return b"".join(packed) + struct.pack("<II", SEEK_TABLE, len(entries) + len(footer)) + entries + footer


def read_frames(content: bytes, wanted: set[int] | None = None) -> Iterator[tuple[int, bytes]]:
    """Decompress the wanted frames (default: all), each found by the seek table at the end."""
    count, _, magic = struct.unpack("<IBI", content[-9:])
    if magic != SEEKABLE:
        raise ValueError("no seek table at the end of the bundle")
    at = 0
    for number, (small, large) in enumerate(struct.iter_unpack("<II", content[-9 - 8 * count:-9])):
        if wanted is None or number in wanted:
            yield number, zstandard.ZstdDecompressor().decompress(content[at:at + small], max_output_size=large)
        at += small


def _bundles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    frames, index, size = [bytearray()], [], 0

    def close() -> pa.RecordBatch:
        content = seekable([bytes(frame) for frame in frames])
        name = f"{hashlib.sha256(content).hexdigest()[:32]}.warc.zst"
        return pa.RecordBatch.from_pylist([{"bundle": name, "content": content, "records": index}], schema=BUNDLE)

    for batch in batches:
        for row in zip(*(column.to_pylist() if column.type != pa.string() else column for column in batch.columns)):
            record_id, url, html, digest, refers_to = (v.as_py() if isinstance(v, pa.Scalar) else v for v in row)
            if len(frames[-1]) >= FRAME_BYTES:
                frames.append(bytearray())
            index.append({"record_id": record_id, "frame": len(frames) - 1, "start": len(frames[-1])})
            record = warc_record(record_id, url, (html or "").encode(), digest, refers_to)
            frames[-1] += record
            size += len(record)
            if size >= BUNDLE_BYTES:
                yield close()
                frames, index, size = [bytearray()], [], 0
    if index:
        yield close()


def write_bundles(pages: DataFrame) -> DataFrame:
    """Archive pages (page_id, url, html) in bundles below the shared folder.

    Returns the stored table: ``bundle`` (file name), ``content`` (the bytes of a ``.warc.zst`` file) and
    ``records``, which maps each record id to its frame and its place in the frame.  Of the pages with one
    payload of ``LEAST_SHARED`` bytes or more, the smallest id is stored as the response and the others refer
    to it; rows that repeat this id are responses too, and so is a null id if the payload has no other.  A null
    payload is empty.
    """
    html = F.coalesce("html", F.lit(""))
    digest = F.sha2(html, 256)
    first = pages.where(F.octet_length(html) >= LEAST_SHARED).groupBy(digest.alias("_digest")).agg(
        F.min("page_id").alias("_first"), F.count("*").alias("_copies")).where("_copies > 1").drop("_copies")
    records = pages.select("page_id", "url", "html", digest.alias("digest")).join(
        first, F.col("digest") == F.col("_digest"), "left").select(
        "page_id", "url", "html", "digest",
        F.when(~F.col("page_id").eqNullSafe(F.col("_first")), F.col("_first")).alias("refers_to"))
    records = records.withColumn("html", F.when(F.col("refers_to").isNull(), F.col("html")))
    ensure_workers_can_import(pages.sparkSession)
    return write_shared(records.mapInArrow(_bundles, BUNDLE_DDL), "warc")


def _record_rows(content: bytes, places: dict[int, list[int]] | None = None) -> Iterator[dict]:
    for number, frame in read_frames(content, None if places is None else set(places)):
        starts, at = iter(places[number]) if places else None, 0
        while (at := next(starts, len(frame)) if starts else at) < len(frame):
            head, payload, at = parse_record(frame, at)
            ids = [head.get(name, "")[10:-1] for name in ("WARC-Record-ID", "WARC-Refers-To")]
            whole = head["WARC-Type"] == "response"
            yield {"record_id": int(ids[0]) if ids[0] else None, "url": head.get("WARC-Target-URI"),
                   "record_type": head["WARC-Type"], "refers_to": int(ids[1]) if ids[1] else None,
                   "payload": payload if whole else None, "payload_digest":
                       hashlib.sha256(payload).hexdigest() if whole else head["WARC-Payload-Digest"][7:]}


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            places = None
            if "wanted" in row:
                places = {}
                for place in sorted((p["frame"], p["start"]) for p in row["wanted"]):
                    places.setdefault(place[0], []).append(place[1])
            rows = []
            for record in _record_rows(row["content"], places):
                rows.append(record)
                if len(rows) == 256:
                    yield pa.RecordBatch.from_pylist(rows, schema=RECORD)
                    rows = []
            yield pa.RecordBatch.from_pylist(rows, schema=RECORD)


def read_bundles(bundles: DataFrame) -> DataFrame:
    """Every record of the bundles; the digest of a response is taken from the payload as read."""
    return bundles.select("content").mapInArrow(_read, RECORD_DDL)


def find_records(bundles: DataFrame, record_ids: DataFrame) -> DataFrame:
    """Only the records with the ids in column ``record_id``; other frames are not decompressed."""
    places = bundles.select("bundle", F.explode("records").alias("place")).join(
        record_ids.select("record_id").distinct(), F.col("place.record_id") == F.col("record_id"), "left_semi")
    wanted = places.groupBy("bundle").agg(F.collect_list("place").alias("wanted"))
    return bundles.join(wanted, "bundle").select("content", "wanted").mapInArrow(_read, RECORD_DDL)


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive every page and report what the archives hold of it; a revisit has its response's payload."""
    read = read_bundles(write_bundles(read_table(spark, root, "pages").select("page_id", "url", "html"))).select(
        F.col("record_id").alias("page_id"), F.octet_length("payload").cast("long").alias("size"), "payload_digest",
        "record_type", "refers_to")
    read = write_shared(read, "warc-read")
    stored = read.where("record_type = 'response'").select(
        F.col("page_id").alias("_id"), F.col("payload_digest").alias("_digest"), F.col("size").alias("_size")).distinct()
    same = (F.col("refers_to") == F.col("_id")) & (F.col("payload_digest") == F.col("_digest"))
    return read.join(stored, same, "left").select(
        "page_id", F.coalesce("size", "_size").alias("payload_bytes"), "payload_digest", "record_type", "refers_to")
