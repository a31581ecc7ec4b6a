"""Read and write web archive (WARC 1.1) records and files, and decode their HTTP responses.

A records DataFrame has a single binary column, ``record``, holding the raw bytes of one complete
record per row.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Iterable, Iterator
from contextlib import suppress
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VERSION = "WARC/1.1"
RECORD_END = "\r\n\r\n"

_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_HEADER_CONTINUATION = re.compile(r"\r?\n[ \t]+")
_CHUNK_START = re.compile(rb"\s*([0-9a-fA-F]+)[^\n]*\n")
_GZIP_MAGIC = b"\x1f\x8b"
# Payloads that would inflate beyond this are treated as decompression bombs and left undecoded.
_MAX_INFLATED_BYTES = 256 << 20
_BATCH_BYTES = 4 << 20


class Message(NamedTuple):
    """A WARC record or HTTP response with a start line, ordered header fields and a body."""

    first_line: str
    fields: list[tuple[str, str]]
    body: bytes

    @classmethod
    def parse(cls, data: bytes) -> Message:
        """Parse headers and body, split at the first blank line. Without one, the body is empty."""
        header, body = (*_BLANK_LINE.split(data, maxsplit=1), b"")[:2]
        first_line, *lines = _HEADER_CONTINUATION.sub(
            " ", header.decode(errors="replace")
        ).split("\n")
        split_lines = (line.partition(":") for line in lines)
        fields = [
            (name.strip(), value.strip(" \t\r"))
            for name, colon, value in split_lines
            if colon
        ]
        return cls(first_line.strip(), fields, body)

    def get(self, name: str) -> str | None:
        """Return the first value of a header field, matching its name case-insensitively."""
        lower_name = name.lower()
        return next(
            (value for field, value in self.fields if field.lower() == lower_name), None
        )


def parse_record(data: bytes) -> Message | None:
    """Parse a record with its content block as the body. Return None if invalid or truncated."""
    record = Message.parse(data)
    length = _parse_content_length(record)
    if length is None or length > len(record.body):
        return None
    return record._replace(body=record.body[:length])


def format_record(fields: Iterable[tuple[str, str | None]], block: bytes) -> bytes:
    """Serialize a record, omitting fields whose value is None and adding ``Content-Length``."""
    lines = [f"{name}: {value}" for name, value in fields if value is not None]
    header = "\r\n".join([VERSION, *lines, f"Content-Length: {len(block)}", "", ""])
    return header.encode() + block + RECORD_END.encode()


def digest(data: bytes) -> str:
    """Return a labelled digest in the conventional WARC format, Base32-encoded SHA-1."""
    return f"sha1:{base64.b32encode(hashlib.sha1(data).digest()).decode()}"


def digest_matches(expected: str | None, data: bytes) -> bool | None:
    """Verify a labelled hex or Base32 digest. Return None if it is missing or unsupported."""
    algorithm, _, value = (expected or "").partition(":")
    algorithm = algorithm.lower().replace("-", "")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return None
    actual = hashlib.new(algorithm, data).digest()
    value = value.upper().rstrip("=")
    return value == actual.hex().upper() or value == base64.b32encode(
        actual
    ).decode().rstrip("=")


def decode_payload(response: Message) -> bytes | None:
    """Return the dechunked, decompressed response body, or None if it cannot be decoded."""
    is_chunked = "chunked" in (response.get("Transfer-Encoding") or "").lower()
    payload = _decode_chunked(response.body) if is_chunked else response.body
    encoding = (response.get("Content-Encoding") or "identity").lower()
    if encoding not in ("gzip", "x-gzip", "deflate"):
        return payload if encoding == "identity" else None
    # Auto-detect a gzip or zlib header first, then fall back to raw deflate.
    for wbits in (zlib.MAX_WBITS | 32, -zlib.MAX_WBITS):
        inflater = zlib.decompressobj(wbits)
        with suppress(zlib.error):
            inflated = inflater.decompress(payload, _MAX_INFLATED_BYTES)
            return None if inflater.unconsumed_tail else inflated
    return None


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read records from plain or gzipped WARC files. Each file must fit in one task's memory.

    Malformed data, such as the tail of a truncated file, is also returned as a row.
    """
    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(_split_files, "record binary")


def write_records(records: DataFrame, path: str, compression: str = "gzip") -> None:
    """Write one WARC file per task to a new directory. Compression is per file, not per record."""
    without_terminator = F.substring("record", 1, F.length("record") - len(RECORD_END))
    lines = records.filter(F.isnotnull("record")).select(
        without_terminator.cast("string")
    )
    lines.write.text(path, compression=compression, lineSep=RECORD_END)


def _parse_content_length(record: Message) -> int | None:
    raw_length = record.get("Content-Length") or ""
    is_valid = record.first_line.startswith("WARC/") and re.fullmatch(
        "[0-9]{1,12}", raw_length
    )
    return int(raw_length) if is_valid else None


def _decode_chunked(body: bytes) -> bytes:
    chunks, position = [], 0
    while (chunk_header := _CHUNK_START.match(body, position)) and (
        size := int(chunk_header[1], 16)
    ):
        position = min(chunk_header.end() + size, len(body))
        chunks.append(body[chunk_header.end() : position])
    return b"".join(chunks) if chunks or chunk_header else body


def _split_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for content in (
        file_bytes for batch in batches for file_bytes in batch["content"].to_pylist()
    ):
        stream = io.BytesIO(content)
        for record in _iter_records(
            gzip.open(stream) if content.startswith(_GZIP_MAGIC) else stream
        ):
            buffer.append(record)
            buffered_bytes += len(record)
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.record_batch({"record": buffer})
                buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.record_batch({"record": buffer})


def _iter_records(stream: BinaryIO) -> Iterator[bytes]:
    header = bytearray()
    try:
        for line in stream:
            if header and not line.strip():
                block = stream.read(
                    _parse_content_length(Message.parse(bytes(header))) or 0
                )
                yield bytes(header + line + block + RECORD_END.encode())
                header.clear()
            elif line.strip():
                header += line
    except (EOFError, gzip.BadGzipFile, zlib.error):
        yield bytes(header)
    else:
        if header:
            yield bytes(header)
