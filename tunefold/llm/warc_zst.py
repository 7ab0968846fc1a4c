"""WARC archives compressed with Zstandard (``.warc.zst``).

An archive begins with a skippable frame that holds the compression
dictionary; each record after it is a frame of its own. Archives are written by
the tasks that hold the pages and read by tasks that decode one frame at a
time, so neither side holds more than a record and a read buffer.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from hashlib import sha256
from typing import BinaryIO

import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunefold.llm.common import slices, written
from tunefold.session import fresh_dir

DICTIONARY_FRAME = 0x184D2A5D
MIN_REVISIT_BYTES = 100
DICTIONARY_BYTES, SAMPLE_ROWS, SAMPLE_CHARS = 1 << 16, 400, 4000
_ARCHIVE_BYTES, _READ_BYTES = 1 << 28, 1 << 20
_LINE_END = b"\r\n"
_REQUIRED = ("WARC-Type", "WARC-Record-ID", "WARC-Date", "Content-Length")


class WarcError(ValueError):
    """An archive that does not hold what its headers say."""


def train_dictionary(samples: list[bytes]) -> bytes:
    """A dictionary for similar payloads; empty if there are too few to learn from."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b""


def record_bytes(headers: dict[str, str | int | None], block: bytes) -> bytes:
    """One record. Headers that are null are left out; characters that would break a line are percent-encoded."""
    lines = ["WARC/1.1"]
    for name, value in (headers | {"Content-Length": len(block)}).items():
        if value is not None:
            lines.append(f"{name}: " + re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", str(value)))
    return _LINE_END.join([*(line.encode() for line in lines), b"", block, b"", b""])


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Headers and block of one whole record, after checking version, required headers, length and digest."""
    head, found, rest = record.partition(2 * _LINE_END)
    version, *lines = head.decode().split("\r\n")
    if not found or not version.startswith("WARC/1."):
        raise WarcError(f"not a WARC record: {record[:40]!r}")
    headers = dict(line.split(": ", 1) for line in lines)
    if missing := [h for h in _REQUIRED if h not in headers]:
        raise WarcError(f"no {', '.join(missing)} in a record")
    length = int(headers["Content-Length"])
    if len(rest) != length + 4 or rest[length:] != 2 * _LINE_END:
        raise WarcError(f"record {headers['WARC-Record-ID']} has {len(rest) - 4} bytes, its header says {length}")
    block = rest[:length]
    if headers["WARC-Type"] != "revisit" and headers.get("WARC-Payload-Digest", f"sha256:{sha256(block).hexdigest()}") != f"sha256:{sha256(block).hexdigest()}":
        raise WarcError(f"record {headers['WARC-Record-ID']} does not match its digest")
    return headers, block


def read_frames(stream: BinaryIO) -> Iterator[bytes]:
    """The content of each frame after the dictionary's, if there is one."""
    data = stream.read(8)
    dictionary = None
    if len(data) == 8 and int.from_bytes(data[:4], "little") == DICTIONARY_FRAME:
        size = int.from_bytes(data[4:], "little")
        content = stream.read(size)
        if len(content) != size:
            raise WarcError("the dictionary frame is cut off")
        if content[:4] == zstandard.FRAME_HEADER:  # a dictionary may itself be compressed
            content = zstandard.ZstdDecompressor().decompress(content, max_output_size=1 << 27)
        dictionary, data = zstandard.ZstdCompressionDict(content), b""
    decompressor = zstandard.ZstdDecompressor(dict_data=dictionary) if dictionary else zstandard.ZstdDecompressor()
    while data or (data := stream.read(_READ_BYTES)):
        frame, parts = decompressor.decompressobj(), []
        while True:
            parts.append(frame.decompress(data))
            if frame.eof:
                break
            if not (data := stream.read(_READ_BYTES)):
                raise WarcError("the last frame is cut off")
        data = frame.unused_data
        yield b"".join(parts)


def write_archives(pages: DataFrame, folder: str, date: str | None = None) -> DataFrame:
    """Write a record per row of ``pages`` below ``folder`` and return the archives' ``path`` and ``records``.

    ``pages`` has ``page_id``, ``url``, ``html``, ``digest`` and ``refers_to``; a
    row with the latter becomes a revisit without payload. Only archives in
    the returned table are complete: a task that failed may leave others.
    """
    chosen = pages.where("html is not null").orderBy(F.xxhash64("page_id"), "page_id").limit(SAMPLE_ROWS).select("page_id").collect()
    sample = pages.where(F.col("page_id").isin([r[0] for r in chosen])).where("html is not null").select(F.substring("html", 1, SAMPLE_CHARS))
    dictionary = train_dictionary([r[0].encode() for r in sample.collect()])
    date = date or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches):
        trained = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        compressor = zstandard.ZstdCompressor(level=3, dict_data=trained, write_checksum=True)
        store, base = FileSystem.from_uri(folder if ":/" in folder else f"file://{folder}")
        store.create_dir(base)
        path, out, size, records, done = "", None, 0, 0, []
        for part in slices(batches, "html", 256, 1 << 20):
            for row in part.to_pylist():
                if out is None:
                    path, size, records = f"{base}/{uuid.uuid4().hex}.warc.zst", 0, 0
                    out = store.open_output_stream(path)
                    if dictionary:
                        out.write(DICTIONARY_FRAME.to_bytes(4, "little") + len(dictionary).to_bytes(4, "little") + dictionary)
                payload, again = (row["html"] or "").encode(), row["refers_to"]
                frame = compressor.compress(record_bytes({
                    "WARC-Type": "response" if again is None else "revisit",
                    "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>" if row["page_id"] is None else f"<urn:page:{row['page_id']}>",
                    "WARC-Date": date,
                    "WARC-Target-URI": row["url"],
                    "WARC-Payload-Digest": f"sha256:{row['digest']}",
                    "WARC-Payload-Length": len(payload),
                    "WARC-Refers-To": None if again is None else f"<urn:page:{again}>",
                    "WARC-Profile": None if again is None else "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                }, payload if again is None else b""))
                out.write(frame)
                size, records = size + len(frame), records + 1
                if size >= _ARCHIVE_BYTES:
                    out.close()
                    out = done.append((path, records))
        if out is not None:
            out.close()
            done.append((path, records))
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done), (pa.string(), pa.int64()))], ["path", "records"])

    return written(pages.select("page_id", "url", "html", "digest", "refers_to").mapInArrow(write, "path string, records long"), "archives")


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """All records of the archives at ``path`` in the store of ``folder``: headers of interest and the payload.

    An archive that breaks off, or a record whose headers, length or digest
    are wrong, fails the job with a message that names it.
    """
    names = ("WARC-Type", "WARC-Record-ID", "WARC-Target-URI", "WARC-Refers-To", "WARC-Payload-Digest", "WARC-Payload-Length")
    columns = ["record_type", "record_id", "url", "refers_to", "payload_digest", "payload_length", "payload"]

    def read(batches):
        store, _ = FileSystem.from_uri(folder if ":/" in folder else f"file://{folder}")
        for batch in batches:
            for path in batch.column("path").to_pylist():
                rows, size = [], 0
                with store.open_input_stream(path) as stream:
                    for frame in read_frames(stream):
                        headers, block = parse_record(frame)
                        rows.append((*(headers.get(n) for n in names), block))
                        size += len(block)
                        if size > _READ_BYTES or len(rows) == 1000:
                            yield _record_batch(rows, columns)
                            rows, size = [], 0
                if rows:
                    yield _record_batch(rows, columns)

    return archives.select("path").repartition(max(1, min(archives.count(), 10_000)), "path").mapInArrow(
        read, ", ".join(f"{c} string" for c in columns[:-1]) + ", payload binary")


def _record_batch(rows: list[tuple], columns: list[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, pa.binary() if n == "payload" else pa.string()) for n, c in zip(columns, zip(*rows))], columns)


def with_revisits(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``html``, the payload's ``digest``, and ``refers_to`` where an earlier page has the same payload."""
    rows = pages.select("page_id", "url", "html", F.sha2(F.coalesce("html", F.lit("")).cast("binary"), 256).alias("digest"))
    long = rows.where(F.octet_length("html") >= MIN_REVISIT_BYTES)
    first = written(long.groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"), "payloads")
    return rows.join(first, "digest", "left").select(
        "page_id", "url", "html", "digest", F.when(F.col("first") < F.col("page_id"), F.col("first")).alias("refers_to"))


def archived_pages(pages: DataFrame) -> DataFrame:
    """Archive every row of ``pages``, read the archives back, and describe each record by page.

    Of pages with equal payloads of 100 bytes or more the smallest ``page_id``
    is the response and the others revisit it. A null html is an empty
    payload, a null url leaves out the header. A page without ``page_id`` is
    always a response, under a random record id.
    """
    folder = fresh_dir(pages.sparkSession, "warc")
    records = read_archives(write_archives(with_revisits(pages), folder), folder)
    kind = pages.schema["page_id"].dataType.simpleString()
    page = lambda column: F.when(F.startswith(F.col(column), F.lit("<urn:page:")), F.regexp_extract(column, r"^<urn:page:(.*)>$", 1).cast(kind))
    return records.select(
        page("record_id").alias("page_id"), F.col("payload_length").cast("long").alias("payload_bytes"),
        F.substring_index("payload_digest", ":", -1).alias("payload_digest"), "record_type", page("refers_to").alias("refers_to"))
