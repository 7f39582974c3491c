"""Web archives (WARC) that are written with revisits and can be read when damaged.

Pages with equal payloads are stored once, as a response; the others become
revisit records that refer to it.

The reader checks every record: version line, header, length, end mark and
payload digest.  After a failed check it searches for the next compressed member
or version line that starts a sound record, goes on from there, and reports the
bytes between as a gap.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.staging import new_folder, open_folder, write_file

BLOCK = 1 << 20
PIECE = 1 << 14
BEYOND_ANY_FILE = 1 << 62
_STARTS = re.compile(rb"\x1f\x8b\x08|WARC/1\.")
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
RECORDS = (
    "file string, position bigint, length bigint, gap string, record_id string, record_type string,"
    " url string, refers_to string, payload_digest string, payload_bytes bigint, payload binary"
)


class Damaged(ValueError):
    """A record that fails a check."""


@dataclass
class Record:
    """One record: its headers in lower case, and its payload without the HTTP header."""

    headers: dict[str, str]
    payload: bytes


def sha1_base32(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def format_record(record_id: str, url: str | None, payload: bytes, refers_to: str | None) -> bytes:
    """A response, or without a body a revisit of ``refers_to``, as an uncompressed WARC record."""
    body = _HTTP + (b"" if refers_to else payload)
    headers = {
        "WARC-Type": "revisit" if refers_to else "response",
        "WARC-Record-ID": record_id,
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Target-URI": re.sub(r"[\x00-\x20\x7f]", "", url or "") or None,
        "WARC-Refers-To": refers_to,
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if refers_to else None,
        "WARC-Payload-Digest": f"sha1:{sha1_base32(payload)}",
        "Payload-Length": len(payload),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(body),
    }
    lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items() if value is not None)
    return f"WARC/1.1\r\n{lines}\r\n".encode("utf-8", "replace") + body + b"\r\n\r\n"


class _Window:
    """A file read in blocks, where short steps back stay within what is in memory."""

    def __init__(self, file):
        self.file, self.at, self.start, self.block = file, 0, 0, b""

    def seek(self, position: int) -> None:
        self.at = position

    def read(self, size: int) -> bytes:
        end = self.start + len(self.block)
        if not self.start <= self.at <= end:
            self.start, self.block, end = self.at, b"", self.at
        if self.at + size > end:
            kept = max(self.start, min(self.at, end - PIECE))
            self.file.seek(end)
            self.block = self.block[kept - self.start :] + self.file.read(max(size, BLOCK))
            self.start = kept
        begin = self.at - self.start
        found = self.block[begin : begin + size]
        self.at += len(found)
        return found


def _headers(block: bytes) -> tuple[dict[str, str], int]:
    version, *lines = block.decode("utf-8", "replace").split("\r\n")
    fields = dict(line.partition(":")[::2] for line in lines)
    headers = {name.strip().lower(): value.strip() for name, value in fields.items()}
    if not re.fullmatch(r"WARC/1\.[01]", version):
        raise Damaged("no version line")
    length = headers.get("content-length", "")
    if not (length.isascii() and length.isdecimal()):
        raise Damaged("no content length")
    return headers, int(length) if len(length) < 19 else BEYOND_ANY_FILE


def _checked(headers: dict[str, str], body: bytes, end: bytes) -> Record:
    if end != b"\r\n\r\n":
        raise Damaged("no end mark after the content")
    payload = body.partition(b"\r\n\r\n")[2] if headers.get("content-type", "").startswith("application/http") else body
    digest = headers.get("warc-payload-digest", "")
    if headers.get("warc-type") == "response" and digest.startswith("sha1:") and digest[5:] != sha1_base32(payload):
        raise Damaged("payload digest differs")
    return Record(headers, payload)


def _header_at(file) -> bytes:
    """The header that starts here, however long, up to its empty line."""
    head = b""
    while True:
        piece = file.read(PIECE)
        searched = max(0, len(head) - 3)
        head += piece
        end = head.find(b"\r\n\r\n", searched)
        if end >= 0:
            return head[:end]
        # What holds no header fields is not read to its end.
        if not piece or not head.startswith(b"WARC/") or any(b":" not in line for line in head.split(b"\r\n")[1:-1]):
            raise Damaged("header does not end")


def _record_at(file, position: int, size: int) -> tuple[Record, int]:
    """The record that starts at a position, and the position after it."""
    file.seek(position)
    block = file.read(PIECE)
    if block[:2] == b"\x1f\x8b":
        member, parts, read = zlib.decompressobj(31), [], 0
        while not member.eof:
            if not block:
                raise Damaged("compressed member ends early")
            read += len(block)
            try:
                parts.append(member.decompress(block))
            except zlib.error:
                raise Damaged("compressed member is damaged") from None
            block = b"" if member.eof else file.read(PIECE)
        data = b"".join(parts)
        head, _, rest = data.partition(b"\r\n\r\n")
        headers, length = _headers(head)
        if len(rest) != length + 4:
            raise Damaged("content length differs")
        return _checked(headers, rest[:length], rest[length:]), position + read - len(member.unused_data)
    if not block.startswith(b"WARC/"):
        raise Damaged("no version line")
    file.seek(position)
    head = _header_at(file)
    headers, length = _headers(head)
    start = position + len(head) + 4
    if start + length + 4 > size:
        raise Damaged("content goes beyond the file")
    file.seek(start)
    body = file.read(length)
    return _checked(headers, body, file.read(4)), start + length + 4


def _next_sound(file, position: int, size: int) -> int:
    """Where the next sound record after a position starts; the end of the file if there is none."""
    while position < size:
        file.seek(position)
        block = file.read(BLOCK)
        for match in _STARTS.finditer(block):
            try:
                _record_at(file, position + match.start(), size)
                return position + match.start()
            except Damaged:
                continue
        # A start may lie across the end of the block.
        position += len(block) - 6 if position + len(block) < size else len(block)
    return size


def read_records(file, size: int) -> Iterator[tuple[int, int, Record | str]]:
    """``(position, length, record)`` for sound records, with the reason in its place for each gap.

    ``file`` is a binary file that can seek.  It is read in blocks, each about once; only one
    record at a time is held.
    """
    position, file = 0, _Window(file)
    while position < size:
        try:
            found, end = _record_at(file, position, size)
        except Damaged as reason:
            found, end = str(reason), _next_sound(file, position + 1, size)
        yield position, end - position, found
        position = end


def write_archives(pages: DataFrame) -> DataFrame:
    """Write a record for each row of ``pages(page_id, url, html)`` and return the files ``(file)``.

    Of pages with equal payloads that with the smallest id is the response.  A
    null payload is an empty one.  Rows that repeat the response's id and payload are
    responses too; a page without an id is a response only if no page with an id has its payload.
    """
    folder = new_folder(pages.sparkSession, "archives")
    payloads = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).withColumn(
        "digest", F.sha1("html")
    )
    shared = payloads.groupBy("digest").agg(F.min("page_id").alias("original"), F.count("*").alias("copies"))
    revisits = (
        payloads.select("page_id", "digest")
        .join(shared.where("copies > 1"), "digest")
        .where(F.col("page_id").isNull() | (F.col("page_id") != F.col("original")))
        .select(F.col("page_id").alias("copy_id"), F.col("digest").alias("copy_digest"), "original")
        .distinct()
    )
    same = F.col("page_id").eqNullSafe(F.col("copy_id")) & (F.col("digest") == F.col("copy_digest"))

    def write_file_of_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first = next(batches, None)
        if first is None:
            return
        name = f"pages-{TaskContext.get().partitionId():05d}.warc.gz"

        def members(stream) -> None:
            batch = first
            while batch is not None:
                for page_id, url, html, original in batch.itertuples(index=False):
                    refers_to = None if pd.isna(original) else f"<urn:page:{int(original)}>"
                    record_id = f"<urn:page:{'' if pd.isna(page_id) else int(page_id)}>"
                    record = format_record(record_id, url, html.encode("utf-8", "replace"), refers_to)
                    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
                    stream.write(packer.compress(record) + packer.flush())
                batch = next(batches, None)

        write_file(folder, name, members)
        yield pd.DataFrame({"file": [f"{folder}/{name}"]})

    rows = payloads.join(revisits, same, "left").select(
        F.col("page_id").cast("string"), "url", "html", F.col("original").cast("string")
    )
    rows.mapInPandas(write_file_of_partition, "file string").write.parquet(f"{folder}/files")
    return pages.sparkSession.read.schema("file string").parquet(f"{folder}/files")


def read_archives(files: DataFrame, with_payload: bool = True) -> DataFrame:
    """All records of the archives ``files(file)``, and a row with ``gap`` set for each damaged stretch.

    Every file is a task of its own.  ``payload`` is null for revisits, or for
    all if not asked for.  ``payload_bytes`` is the full payload's length.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [field.split()[0] for field in RECORDS.split(",")]
        for name in (name for batch in batches for name in batch["file"]):
            folder, _, base = name.rpartition("/")
            opened, path = open_folder(folder)
            rows, held = [], 0
            with opened.open_input_file(f"{path}/{base}") as file:
                for position, length, found in read_records(file, file.size()):
                    if isinstance(found, str):
                        rows.append((name, position, length, found, *[None] * 7))
                    else:
                        get, revisit = found.headers.get, found.headers.get("warc-type") == "revisit"
                        digest = (get("warc-payload-digest") or f"sha1:{sha1_base32(found.payload)}").partition(":")[2]
                        stated = get("payload-length", "")
                        size = int(stated) if stated.isascii() and stated.isdecimal() and len(stated) < 19 else len(found.payload)
                        payload = found.payload if with_payload and not revisit else None
                        url, refers_to = get("warc-target-uri"), get("warc-refers-to")
                        rows.append((name, position, length, None, get("warc-record-id"), get("warc-type"), url, refers_to, digest, size, payload))
                        held += len(payload or b"")
                    if len(rows) >= 5000 or held > 1 << 25:
                        yield pd.DataFrame(rows, columns=names)
                        rows, held = [], 0
            if rows:
                yield pd.DataFrame(rows, columns=names)

    spread = files.repartition(max(1, files.count()))
    return spread.mapInPandas(read, RECORDS)
