"""Serialization and parsing of WARC 1.1 records and the HTTP responses they contain."""

import base64
import hashlib
import re
from collections.abc import Iterable, Iterator

MAGIC = b"WARC/"

_BLANK_LINE = b"\r\n\r\n"
_VERSION = re.compile(rb"WARC/\d\.\d+\r\n")
_MAX_HEADER_BYTES = 1 << 20
_HEADER_CONTINUATION = re.compile(r"\r?\n[ \t]+")
_HTTP_HEAD_END = re.compile(rb"\r?\n\r?\n")
_CHUNK_HEAD = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?(\r?\n)")


def sha1_base32(payload: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest that web archives use to identify payloads."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def format_record(headers: dict[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, omitting headers whose value is None."""
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    return b"%s1.1\r\n%sContent-Length: %d\r\n\r\n%s\r\n\r\n" % (
        MAGIC,
        lines.encode(),
        len(block),
        block,
    )


def format_response(payload: bytes, chunk_bytes: int) -> bytes:
    """Build an HTTP response for an HTML payload, using chunked transfer encoding if it exceeds `chunk_bytes`."""
    header = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    if len(payload) <= chunk_bytes:
        return b"%sContent-Length: %d\r\n\r\n%s" % (header, len(payload), payload)
    chunks = [
        payload[start : start + chunk_bytes]
        for start in range(0, len(payload), chunk_bytes)
    ]
    chunked_body = b"".join(
        b"%x\r\n%s\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""]
    )
    return b"%sTransfer-Encoding: chunked\r\n\r\n%s" % (header, chunked_body)


def _parse_fields(header: bytes) -> dict[str, str]:
    """Parse the header fields after the start line into a dict keyed by lowercase name."""
    lines = _HEADER_CONTINUATION.sub(" ", header.decode(errors="replace")).split("\n")[
        1:
    ]
    return {
        name.strip().lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }


def parse_count(value: str | None) -> int | None:
    """Parse a header value as a non-negative integer, or return None if it is missing or invalid."""
    return (
        int(value)
        if value and value.isascii() and value.isdigit() and len(value) < 19
        else None
    )


def parse_records(
    fragments: Iterable[bytes],
) -> Iterator[tuple[dict[str, str], bytes | None]]:
    """Yield (headers, block) for each record in a stream of file fragments, buffering one record at a time.

    If a record does not match its Content-Length, its block is None and parsing resumes at the next header.
    """
    fragments, buffer = iter(fragments), bytearray()

    def read_more() -> bool:
        fragment = next(fragments, None)
        buffer.extend(fragment or b"")
        return fragment is not None

    while True:
        while not (version := _VERSION.search(buffer)):
            del buffer[:-16]
            if not read_more():
                return
        del buffer[: version.start()]
        while (
            (header_end := buffer.find(_BLANK_LINE)) < 0
            and len(buffer) < _MAX_HEADER_BYTES
            and read_more()
        ):
            pass
        header_end = len(buffer) if header_end < 0 else header_end
        headers = _parse_fields(buffer[:header_end])
        del buffer[: header_end + len(_BLANK_LINE)]
        length = parse_count(headers.get("content-length"))
        while (
            length is not None
            and len(buffer) < length + len(_BLANK_LINE)
            and read_more()
        ):
            pass
        if length is not None and buffer.startswith(_BLANK_LINE, length):
            yield headers, bytes(buffer[:length])
            del buffer[: length + len(_BLANK_LINE)]
        else:
            yield headers, None


def decode_chunks(body: bytes) -> bytes | None:
    """Decode a chunked HTTP body, discarding extensions and trailers. Return None if it is malformed."""
    chunks, offset = [], 0
    while header := _CHUNK_HEAD.match(body, offset):
        end = header.end() + int(header[1], 16)
        if end == header.end():
            return b"".join(chunks)
        if end > len(body) or not body.startswith(header[2], end):
            break
        chunks.append(body[header.end() : end])
        offset = end + len(header[2])
    return None


def http_payload(message: bytes) -> bytes | None:
    """Return the HTTP message body with any chunked encoding removed, or None if the framing is malformed."""
    if not (header_end := _HTTP_HEAD_END.search(message)):
        return None
    encodings = _parse_fields(message[: header_end.start()]).get(
        "transfer-encoding", ""
    )
    body = message[header_end.end() :]
    return (
        decode_chunks(body)
        if encodings.lower().rpartition(",")[2].strip() == "chunked"
        else body
    )
