"""WARC archives as seekable Zstandard bundles.

Records are grouped into independent frames of about a megabyte; a footer lists the size
of every frame, so a reader can go straight to one. The index written with the archives
maps each record to its archive, frame and offset within the frame. Equal payloads are
stored once: the record with the smallest id is the response, the others are revisits
that name it.
"""

from __future__ import annotations

import base64
import hashlib
import posixpath
import re
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.session import checkpoint, table_location

FRAME_BYTES = 1 << 20
ARCHIVE_BYTES = 256 << 20
# the seekable format: a skippable frame holding frame sizes, their count, flags and a mark
_SKIPPABLE, _MARK = 0x184D2A5E, 0x8F92EAB1
_INDEX = "record_id long, archive string, frame int, frame_offset long"


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_bytes(record_id: int | None, url: str | None, payload: bytes, refers_to: int | None,
                 revisit: bool) -> bytes:
    """One WARC/1.1 record. A revisit has no payload; its headers keep the length and digest."""
    url = "".join(c for c in url or "" if c > " ")
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}",
            f"WARC-Record-ID: <urn:record:{'' if record_id is None else record_id}>",
            "WARC-Date: 1970-01-01T00:00:00Z", f"WARC-Target-URI: {url or 'urn:none'}",
            f"WARC-Payload-Digest: sha1:{_digest(payload)}", f"X-Payload-Length: {len(payload)}",
            "Content-Type: text/html"]
    if revisit:
        head += [f"WARC-Refers-To: <urn:record:{refers_to}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    body = b"" if revisit else payload
    head.append(f"Content-Length: {len(body)}")
    return "\r\n".join(head).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


def parse_record(data: bytes | memoryview, at: int) -> tuple[dict[str, str], bytes, int]:
    """Headers, body and end of the record at an offset of an opened frame."""
    stop = data.find(b"\r\n\r\n", at)
    lines = data[at:stop].decode().split("\r\n")
    head = dict(line.split(": ", 1) for line in lines[1:])
    end = stop + 4 + int(head["Content-Length"])
    return head, data[stop + 4:end], end + 4


class ArchiveWriter:
    """Writes records to one archive, frame by frame, and the seek table at its end."""

    def __init__(self, files: fs.FileSystem, path: str):
        self._out, self._frames, self._open = files.open_output_stream(path, compression=None), [], []
        self._size, self.bytes = 0, 0

    def add(self, record: bytes) -> tuple[int, int]:
        """The frame and the offset within it at which the record begins."""
        if self._size and self._size + len(record) > FRAME_BYTES:
            self._flush()
        place = len(self._frames), self._size
        self._open.append(record)
        self._size += len(record)
        self.bytes += len(record)
        return place

    def _flush(self) -> None:
        packed = zstandard.ZstdCompressor(level=3).compress(b"".join(self._open))
        self._out.write(packed)
        self._frames.append((len(packed), self._size))
        self._open, self._size = [], 0

    def close(self) -> None:
        if self._open:
            self._flush()
        table = b"".join(struct.pack("<II", *f) for f in self._frames)
        self._out.write(struct.pack("<II", _SKIPPABLE, len(table) + 9) + table
                        + struct.pack("<IBI", len(self._frames), 0, _MARK))
        self._out.close()


class ArchiveReader:
    """Opens single frames of an archive by its seek table."""

    def __init__(self, files: fs.FileSystem, path: str):
        self._in = files.open_input_file(path)
        size = self._in.size()
        count, _, mark = struct.unpack("<IBI", self._in.read_at(9, size - 9))
        if mark != _MARK:
            raise ValueError(f"{path} has no seek table")
        table = struct.unpack(f"<{2 * count}I", self._in.read_at(8 * count, size - 9 - 8 * count))
        self.frames, at = [], 0
        for packed, full in zip(table[::2], table[1::2]):
            self.frames.append((at, packed, full))
            at += packed

    def frame(self, number: int) -> bytes:
        at, packed, full = self.frames[number]
        return zstandard.ZstdDecompressor().decompress(self._in.read_at(packed, at), full)

    def close(self) -> None:
        self._in.close()


def _writer(folder: str):
    """Each task writes its own archives under new names; the index names only finished ones,
    so files of a task that was lost or run twice are never read."""
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, base = fs.FileSystem.from_uri(folder)
        archive, places = None, []

        def finish() -> pa.RecordBatch:
            archive.close()
            ids, frames, offsets = zip(*places)
            return pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array([name] * len(ids)),
                 pa.array(frames, pa.int32()), pa.array(offsets, pa.int64())],
                ["record_id", "archive", "frame", "frame_offset"])
        for batch in batches:
            for i in range(batch.num_rows):
                if archive is None:
                    name, places = f"{uuid.uuid4().hex}.warc.zst", []
                    archive = ArchiveWriter(files, posixpath.join(base, name))
                key, url, payload, first, revisit = (c[i].as_py() for c in batch.columns)
                places.append((key, *archive.add(
                    record_bytes(key, url, (payload or "").encode(), first, revisit))))
                if archive.bytes >= ARCHIVE_BYTES:
                    yield finish()
                    archive = None
        if archive is not None:
            yield finish()
    return write


def write_archives(records: DataFrame, folder: str, min_payload: int = 0) -> DataFrame:
    """Write ``record_id, url, payload`` rows as archives in ``folder`` and return their index.

    Of records whose payloads are equal and at least ``min_payload`` bytes long, the one
    with the smallest id is the response (all rows of that id, if it repeats). NULL ids come
    last, and where no equal payload has an id, all are responses. A NULL payload is empty.
    ``folder`` must exist and be a URI that all machines reach.
    """
    payload = F.coalesce("payload", F.lit(""))
    own = records.select(F.col("record_id").cast("long"), F.col("url").cast("string"), "payload",
                         F.unhex(F.sha2(payload, 256)).alias("_same"))
    # payloads that occur once need no partner, so only the others take part in the join
    first = records.where(F.octet_length(payload) >= min_payload) \
        .groupBy(F.unhex(F.sha2(payload, 256)).alias("_same")) \
        .agg(F.min(F.col("record_id").cast("long")).alias("_first"), F.count("*").alias("_n")) \
        .where("_n > 1 and _first is not null").select("_same", "_first")
    marked = own.join(first, "_same", "left").select(
        "record_id", "url", "payload", "_first",
        F.expr("_first is not null and not (record_id <=> _first)").alias("_revisit"))
    return checkpoint(marked.mapInArrow(_writer(folder), _INDEX), "archive-index")


def read_archives(index: DataFrame, folder: str) -> DataFrame:
    """Every indexed record: id, payload length and digest, type, and the record it refers to.

    Opens each frame once. The payload of a response is read and its digest compared with
    the record's; a difference is an error. A revisit's length and digest come from its
    headers. To fetch single records, pass the filtered index.
    """
    def read(batches):
        files, base = fs.FileSystem.from_uri(folder)
        for batch in batches:
            out = []
            for name, frame, offsets in zip(*(c.to_pylist() for c in batch.columns)):
                archive = ArchiveReader(files, posixpath.join(base, name))
                data = archive.frame(frame)
                archive.close()
                for at in offsets:
                    head, body, _ = parse_record(data, at)
                    digest = head["WARC-Payload-Digest"].removeprefix("sha1:")
                    revisit = head["WARC-Type"] == "revisit"
                    if not revisit and _digest(body) != digest:
                        raise ValueError(f"{name}, frame {frame}: a payload is damaged")
                    key, other = (head.get(h, "").rpartition(":")[2].rstrip(">")
                                  for h in ("WARC-Record-ID", "WARC-Refers-To"))
                    out.append((int(key) if key else None, int(head["X-Payload-Length"]), digest,
                                head["WARC-Type"], int(other) if other else None))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.int64(), pa.string(),
                                                            pa.string(), pa.int64()))],
                ["record_id", "payload_bytes", "payload_digest", "record_type", "refers_to"])
    # a frame holds about a megabyte, so the offsets of one frame are few; index rows are tiny next to
    # the records behind them, so a stated number of partitions keeps Spark from merging them
    parts = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    frames = index.repartition(parts, "archive", "frame").groupBy("archive", "frame").agg(
        F.array_sort(F.collect_list("frame_offset")).alias("offsets"))
    return frames.mapInArrow(read, "record_id long, payload_bytes long, payload_digest string, "
                                   "record_type string, refers_to long")


def archive_pages(pages: DataFrame) -> DataFrame:
    """Archive a table of ``page_id, url, html`` in the shared folder and read it back."""
    # Spark may write file:/x or /x where Arrow expects file:///x
    folder = re.sub(r"^(file:)?/(?!/)", "file:///", table_location(pages.sparkSession, "archives"))
    files, base = fs.FileSystem.from_uri(folder)
    files.create_dir(base)
    index = write_archives(pages.select(F.col("page_id").alias("record_id"), "url",
                                        F.col("html").alias("payload")), folder)
    return read_archives(index, folder).withColumnRenamed("record_id", "page_id")
