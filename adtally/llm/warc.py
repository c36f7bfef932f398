"""WARC archives compressed with Zstandard: a shared dictionary first, then one frame per record.

The dictionary lies in a leading skippable frame (magic 0x184D2A5D), itself compressed or plain.  Archives
are read as streams, one record in memory at a time.
"""

from __future__ import annotations

import base64
import re
import struct
import uuid
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.llm.frames import cut_lineage, lookup_join, with_workers
from adtally.sources.paths import file_system
from adtally.sources.workspace import fresh_dir

SKIPPABLE, ZSTD = struct.pack("<I", 0x184D2A5D), struct.pack("<I", 0xFD2FB528)
RECORDS = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary, error string"
TYPES = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary(), pa.string()]


def payload_digest(sha1: bytes) -> str:
    return base64.b32encode(sha1).decode()


def open_path(uri: str, write: bool = False):
    """A stream on a file in any store that Arrow knows."""
    fs, path = file_system(uri)
    if write:
        fs.create_dir(path.rsplit("/", 1)[0], recursive=True)
        return fs.open_output_stream(path)
    return fs.open_input_stream(path)


def record_bytes(page_id: int | None, url: str | None, payload: bytes, sha1: bytes, refers_to: int | None, date: str) -> bytes:
    """One response record, or a revisit record when the payload is stored under another page."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    target = re.sub(rb"[\x00-\x20\x7f-\xff]", lambda m: b"%%%02X" % m[0][0], (url or "urn:none").encode()).decode()
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
        f"WARC-Target-URI: {target}",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{payload_digest(sha1)}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        head[2:2] = ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: <urn:page:{refers_to}>"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


class ArchiveWriter:
    """Writes records as frames; the first ones also train the archive's dictionary."""

    def __init__(self, out: BinaryIO, train_bytes: int = 256 << 10, dictionary_bytes: int = 16 << 10):
        self.out, self.train_bytes, self.dictionary_bytes = out, train_bytes, dictionary_bytes
        self.waiting: list[bytes] = []
        self.held = self.written = 0
        self.packer = None

    def add(self, record: bytes) -> None:
        if self.packer:
            self._frame(record)
            return
        self.waiting.append(record)
        self.held += len(record)
        if self.held >= self.train_bytes:
            self._start()

    def _frame(self, record: bytes) -> None:
        self.written += self.out.write(self.packer.compress(record)) or 0

    def _start(self) -> None:
        import zstandard

        try:
            samples = [r[i : i + 2048] for r in self.waiting for i in range(0, min(len(r), self.train_bytes), 2048)]
            words = zstandard.train_dictionary(self.dictionary_bytes, samples)
        except zstandard.ZstdError:  # too little to learn from
            words = None
        if words:
            packed = zstandard.ZstdCompressor().compress(words.as_bytes())
            self.out.write(SKIPPABLE + struct.pack("<I", len(packed)) + packed)
        self.packer = zstandard.ZstdCompressor(level=3, dict_data=words, write_checksum=True)
        for record in self.waiting:
            self._frame(record)
        self.waiting = []

    def close(self) -> None:
        if not self.packer:
            self._start()
        self.out.close()


def frames(stream: BinaryIO, chunk: int = 1 << 18) -> Iterator[bytes]:
    """The decompressed frames of an archive, read with its own dictionary."""
    import zstandard

    data, words = stream.read(8), None
    if data[:4] == SKIPPABLE:
        size = struct.unpack("<I", data[4:])[0]
        raw = stream.read(size)
        if len(raw) < size:
            raise ValueError("the dictionary frame is cut short")
        if raw[:4] == ZSTD:
            raw = zstandard.ZstdDecompressor().decompressobj().decompress(raw)
        words, data = zstandard.ZstdCompressionDict(raw), b""
    reader = zstandard.ZstdDecompressor(dict_data=words)
    data = data or stream.read(chunk)
    while data:
        frame, parts = reader.decompressobj(), []
        while not frame.eof:
            if not data:
                raise ValueError("the last frame is cut short")
            parts.append(frame.decompress(data))
            data = frame.unused_data if frame.eof else stream.read(chunk)
        yield b"".join(parts)
        data = data or stream.read(chunk)


def _headers(raw: bytes) -> tuple[str, dict[str, str]]:
    first, *lines = raw.decode("utf-8").split("\r\n")
    pairs = [line.partition(":") for line in lines]
    if any(not sep for _, sep, _ in pairs):
        raise ValueError("a header line has no colon")
    return first, {k.strip().lower(): v.strip() for k, _, v in pairs}


def parse_record(raw: bytes) -> tuple:
    """A record's values as in ``RECORDS``; ValueError says what is wrong with it."""
    import hashlib

    head, found, rest = raw.partition(b"\r\n\r\n")
    version, fields = _headers(head)
    if not found or not re.fullmatch(r"WARC/1\.[01]", version):
        raise ValueError("not a WARC record")
    for name in ("warc-type", "warc-record-id", "warc-date", "content-length"):
        if name not in fields:
            raise ValueError(f"no {name} header")
    if not rest.endswith(b"\r\n\r\n") or not fields["content-length"].isdigit() or len(rest) - 4 != int(fields["content-length"]):
        raise ValueError("the block's length is not its Content-Length")
    http, _, payload = rest[:-4].partition(b"\r\n\r\n")
    size = _headers(http)[1].get("content-length", "") if http.startswith(b"HTTP/") else ""
    kind, digest = fields["warc-type"], fields.get("warc-payload-digest", "").removeprefix("sha1:")
    if kind == "response":
        if size.isdigit() and int(size) != len(payload):
            raise ValueError("the payload's length is not that of its HTTP header")
        own = payload_digest(hashlib.sha1(payload).digest())
        if digest and digest != own:
            raise ValueError("the payload doesn't match its digest")
        size, digest = str(len(payload)), own
    page, refers = (re.search(r"urn:page:(\d+|-\d+)>", fields.get(k, "")) for k in ("warc-record-id", "warc-refers-to"))
    return (
        page and int(page[1]), fields.get("warc-target-uri"), int(size) if size.isdigit() else None, digest or None, kind,
        refers and int(refers[1]), payload if kind == "response" else None, None,
    )


def write_archives(pages: DataFrame, folder: str, date: str, revisit_from: int = 0, archive_bytes: int = 64 << 20) -> DataFrame:
    """Write one record for every row of ``pages`` (``page_id, url, html``); returns ``path, records``.

    Of equal payloads of at least ``revisit_from`` bytes the row with the smallest page id is stored, the
    others refer to it; rows that repeat that id are stored each.  Null html is an empty payload.  Read
    only the archives returned: a lost or repeated task may leave others.
    """
    with_workers(pages.sparkSession)
    html = F.coalesce("html", F.lit(""))
    rows = pages.select(F.col("page_id").cast("long"), "url", html.alias("html"), F.sha1(html).alias("sha1"))
    same = rows.where(F.octet_length("html") >= revisit_from).groupBy("sha1").agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n"))
    rows = lookup_join(rows, cut_lineage(same.where("n > 1").drop("n")), "sha1", "left", row_bytes=120)
    rows = rows.select("page_id", "url", "html", "sha1", F.when(F.col("page_id").eqNullSafe(F.col("first")), None).otherwise(F.col("first")).alias("first"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archive, path, n = None, "", 0
        for batch in batches:
            for page_id, url, text, sha1, first in zip(*(c.to_pylist() for c in batch.columns)):
                if archive is None:
                    path, n = f"{folder}/{uuid.uuid4().hex}.warc.zst", 0
                    archive = ArchiveWriter(open_path(path, write=True))
                archive.add(record_bytes(page_id, url, text.encode(), bytes.fromhex(sha1), first, date))
                n += 1
                if archive.written >= archive_bytes:
                    archive.close()
                    archive = None
                    yield pa.RecordBatch.from_pydict({"path": [path], "records": [n]})
        if archive:
            archive.close()
            yield pa.RecordBatch.from_pydict({"path": [path], "records": [n]})

    return cut_lineage(rows.mapInArrow(write, "path string, records long"))


def read_archives(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """The records of the archives named in ``path``, with the columns of ``RECORDS``.

    A record that fails a check has only ``error``; an archive that can't be decoded further ends with
    such a row.  Without ``payloads`` these are checked but not returned.
    """
    with_workers(archives.sparkSession)
    names = [c.split()[0] for c in RECORDS.split(", ")]

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), TYPES)], names)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                rows, held = [], 0
                with open_path(path) as stream:
                    records = frames(stream)
                    while True:
                        try:
                            raw = next(records, None)
                            if raw is None:
                                break
                            row = parse_record(raw)
                        except Exception as e:  # frames() has ended after an error of its own
                            row = (*[None] * 7, f"{path}: {e}")
                        held += len(row[6] or b"")
                        rows.append(row if payloads else (*row[:6], None, row[7]))
                        if len(rows) >= 2000 or held >= 16 << 20:
                            yield batch_of(rows)
                            rows, held = [], 0
                if rows:
                    yield batch_of(rows)

    return archives.select("path").mapInArrow(read, RECORDS)


def archived_pages(pages: DataFrame, date: str = "2024-01-01T00:00:00Z") -> DataFrame:
    """Write ``pages`` to archives in the shared checkpoint folder and read their records back."""
    written = write_archives(pages, fresh_dir(pages.sparkSession, "warc"), date)
    return read_archives(written, payloads=False).drop("payload")
