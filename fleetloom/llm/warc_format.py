"""Encode and parse WARC 1.1 records and HTTP chunked transfer encoding."""

import gzip
import io
import re
import zlib
from collections.abc import Iterator, Mapping

CRLF = b"\r\n"
BLANK_LINE = CRLF + CRLF

_GZIP_MAGIC = b"\x1f\x8b"
_CHUNKED = re.compile(
    rb"^transfer-encoding:.*\bchunked\s*$", re.IGNORECASE | re.MULTILINE
)
_CHUNK_SIZE = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r\n")


class MalformedRecord(ValueError):
    """Raised when a WARC record or HTTP response cannot be parsed."""


def encode_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Encode a record as a standalone gzip member, omitting headers whose value is None."""
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    header_text = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"])
    return zlib.compress(
        header_text.encode() + BLANK_LINE + block + BLANK_LINE, 1, wbits=31
    )


def iter_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's headers (by lower-case name) and block from a plain or gzipped file."""
    stream = io.BytesIO(archive)
    if archive.startswith(_GZIP_MAGIC):
        stream = gzip.GzipFile(fileobj=stream)
    try:
        while version := stream.readline():
            if not version.strip():
                continue
            if not version.startswith(b"WARC/"):
                raise MalformedRecord("no version line")
            headers, name = {}, ""
            while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
                if line[0] in " \t":
                    headers[name] += f" {line.strip()}"
                else:
                    name, _, value = line.partition(":")
                    headers[name := name.lower()] = value.strip()
            length = int(headers["content-length"])
            if len(block := stream.read(length)) != length:
                raise MalformedRecord("cut off")
            yield headers, block
    except (
        EOFError,
        KeyError,
        OSError,
        OverflowError,
        ValueError,
        zlib.error,
    ) as error:
        raise MalformedRecord(str(error)) from error


def build_http_response(payload: bytes | None, chunk_bytes: int) -> bytes:
    """Build a chunked HTTP response, or only its headers if ``payload`` is None."""
    headers = (
        b"HTTP/1.1 200 OK\r\n"
        b"Content-Type: text/html; charset=utf-8\r\n"
        b"Transfer-Encoding: chunked\r\n\r\n"
    )
    if payload is None:
        return headers
    chunks = [
        payload[offset : offset + chunk_bytes]
        for offset in range(0, len(payload), chunk_bytes)
    ]
    return b"".join(
        [headers, *(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""])]
    )


def extract_http_payload(response: bytes) -> bytes:
    """Return the response body, stripped of any chunk sizes, chunk extensions and trailers."""
    headers, separator, body = response.partition(BLANK_LINE)
    if not separator:
        raise MalformedRecord("no end of the HTTP head")
    if not _CHUNKED.search(headers):
        return body
    chunks, offset = [], 0
    while size_line := _CHUNK_SIZE.match(body, offset):
        start = size_line.end()
        size = int(size_line[1], 16)
        if size == 0:
            return b"".join(chunks)
        if body[start + size : start + size + 2] != CRLF:
            break
        chunks.append(body[start : start + size])
        offset = start + size + 2
    raise MalformedRecord("broken chunk framing")
