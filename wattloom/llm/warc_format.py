"""Serialization and streaming parsing of WARC (ISO 28500) records."""

import base64
import hashlib
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping

BLANK_LINE = b"\r\n\r\n"
VERSION_PREFIX = b"WARC/1."

Headers = Mapping[str, list[str]]

_CONTROL_CHARACTERS = re.compile(r"[\x00-\x1f\x7f]")
_HEADER_CONTINUATION = re.compile(r"\r?\n[ \t]+")


def payload_digest(payload: bytes) -> str:
    """Return the payload's SHA-1 digest in uppercase Base32, the encoding used in WARC files."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def render_head(start_line: str, fields: Mapping[str, object]) -> bytes:
    """Serialize a WARC or HTTP header, omitting null fields and percent-encoding control characters."""
    lines = [
        start_line,
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    if not "".join(lines).isprintable():
        lines = [
            _CONTROL_CHARACTERS.sub(lambda match: f"%{ord(match[0]):02X}", line)
            for line in lines
        ]
    return "\r\n".join(lines).encode() + BLANK_LINE


def render_record(fields: Mapping[str, object], block: bytes) -> bytes:
    return b"".join(
        [
            render_head("WARC/1.1", {**fields, "Content-Length": len(block)}),
            block,
            BLANK_LINE,
        ]
    )


def parse_fields(raw_headers: bytes) -> Headers:
    """Parse `name: value` lines into lists of values keyed by lowercase name."""
    fields = defaultdict(list)
    text = raw_headers.decode(errors="replace")
    for line in (
        _HEADER_CONTINUATION.sub(" ", text) if "\n " in text or "\n\t" in text else text
    ).split("\n"):
        name, colon, value = line.partition(":")
        if colon:
            fields[name.lower()].append(value.strip())
    return fields


def parse_records(chunks: Iterable[bytes]) -> Iterator[tuple[Headers | None, bytes]]:
    """Yield the headers and content block of each record in a file, buffering one record at a time.

    Every record must start at a chunk boundary. Blocks are read by Content-Length, so they may contain anything,
    including a nested archive. Malformed or truncated records are yielded with None as their headers.
    """
    chunks = iter(chunks)
    for chunk in chunks:
        raw_headers, separator, body = chunk.partition(BLANK_LINE)
        headers = (
            parse_fields(raw_headers)
            if separator and raw_headers.startswith(VERSION_PREFIX)
            else {}
        )
        content_length = headers.get("content-length", [""])[0]
        if not (
            content_length.isascii()
            and content_length.isdigit()
            and len(content_length) < 19
        ):
            if chunk.strip():
                yield None, chunk
            continue
        parts = [body]
        remaining_bytes = int(content_length) - len(body)
        while remaining_bytes > 0 and (part := next(chunks, None)) is not None:
            parts.append(part)
            remaining_bytes -= len(part)
        content = b"".join(parts)
        if remaining_bytes > 0 or content[int(content_length) :].strip():
            yield None, raw_headers + separator + content
        else:
            yield headers, content[: int(content_length)]
