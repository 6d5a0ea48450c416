"""Write pages to WARC archives and read archives into a DataFrame of records."""

import gzip
import hashlib
import uuid
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    make_valid_utf8,
    md5,
    octet_length,
    sha2,
    struct,
    to_json,
    unhex,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wattloom.llm.batches import BATCH_BYTES, map_batches, iter_slices, sanitize_text
from wattloom.llm.warc_format import (
    BLANK_LINE,
    VERSION_PREFIX,
    Headers,
    parse_fields,
    parse_records,
    payload_digest,
    render_head,
    render_record,
)
from wattloom.operators.joins import broadcast_if_small
from wattloom.scratch import materialize
from wattloom.sources.storage import Storage

RECORDS_SCHEMA = (
    "record_id string, record_type string, concurrent_to array<string>, refers_to string, target_uri string,"
    "date string, stated_digest string, http_line string, fields map<string, string>,"
    "payload binary, payload_bytes long, payload_digest string"
)
UNKNOWN_DATE = datetime(1970, 1, 1, tzinfo=timezone.utc)
UNKNOWN_URI = "about:blank"
HTML_CONTENT_TYPE = "text/html; charset=utf-8"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MAX_MEMBER_BYTES = (1 << 24) - 1


def write_archives(
    pages: DataFrame,
    path: str,
    *,
    captured_at: datetime = UNKNOWN_DATE,
    min_revisit_bytes: int = 0,
) -> None:
    """Write `pages` (`page_id`, `url`, `html`) to a new directory of .warc.gz files, one per task.

    Each page produces a request, a response and a metadata record containing its id. Identical payloads of at least
    `min_revisit_bytes` are deduplicated: the page with the largest id keeps its response, and the others get revisit
    records that refer to it. Null html becomes an empty payload and a null URL becomes about:blank. Record ids are
    derived from the page's content, so duplicate rows and task retries write identical records.
    """
    df = pages.select(
        "page_id",
        make_valid_utf8("url").alias("url"),
        sanitize_text("html").alias("html"),
    )
    df = df.withColumn("content", unhex(sha2("html", 256)))
    df = df.withColumn("capture", md5(to_json(struct("page_id", "url", "content"))))
    groups = df.where(octet_length("html") >= min_revisit_bytes).groupBy("content")
    originals_df = groups.agg(
        F.max(struct("page_id", "capture"))["capture"].alias("original"),
        count("*").alias("n"),
    )
    joined_df = df.join(
        broadcast_if_small(materialize(originals_df.where("n > 1").drop("n"))),
        "content",
        "left",
    )

    render = partial(
        _render_pages,
        date=captured_at.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ"),
    )
    captures_df = joined_df.select(
        col("html").cast("binary"), "page_id", "url", "capture", "original"
    )
    # Every gzip member written here ends in a zero byte. Each row omits its last one, which `lineSep` then restores.
    members_df = map_batches(captures_df, render, "value binary").select(
        col("value").cast("string")
    )
    members_df.write.text(path, compression="none", lineSep="\0")
    storage = Storage(pages.sparkSession, path)
    for name in storage.names():
        if name.endswith(".txt"):
            storage.rename(name, name.removesuffix(".txt") + ".warc.gz")


def read_records(
    spark: SparkSession, path: str, *, with_payload: bool = True
) -> DataFrame:
    """Read the .warc.gz and .warc files at `path` into one row per record.

    For HTTP messages, `http_line` is the start line, `fields` holds the headers, and the payload is the raw body.
    Otherwise the whole block is the payload, and WARC fields blocks are also parsed into `fields`. `payload_bytes` and
    `payload_digest` are computed from the bytes read. A corrupt or truncated section becomes a row of type `malformed`.

    Compressed files are streamed regardless of size. An uncompressed file must fit in a task's memory.
    """
    separator = b"\n" + VERSION_PREFIX
    compressed_df = spark.read.text(
        path, lineSep=separator.decode(), pathGlobFilter="*.warc.gz"
    )
    uncompressed_df = spark.read.text(path, wholetext=True, pathGlobFilter="*.warc")
    columns = xxhash64("_metadata.file_path").alias("file"), col("value").cast("binary")
    chunks_df = compressed_df.select(*columns).unionByName(
        uncompressed_df.select(*columns)
    )
    schema = StructType(
        [
            field
            for field in StructType.fromDDL(RECORDS_SCHEMA)
            if with_payload or field.name != "payload"
        ]
    )
    records_df = map_batches(
        chunks_df, partial(_parse_files, schema=to_arrow_schema(schema)), schema
    )
    return records_df.withColumn("date", col("date").try_cast("timestamp"))


def _render_pages(
    batches: Iterator[pa.RecordBatch], date: str
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        metadata = iter(batch.drop_columns("html").to_pylist())
        for payloads in iter_slices(batch["html"], BATCH_BYTES):
            captures = (
                _render_capture_records(payload, date, **next(metadata))
                for payload in payloads.to_pylist()
            )
            members = [
                b"".join(map(_compress_record, records))[:-1] for records in captures
            ]
            yield pa.record_batch({"value": pa.array(members, pa.binary())})


def _render_capture_records(
    payload: bytes,
    date: str,
    page_id: int | None,
    url: str | None,
    capture: str,
    original: str | None,
) -> list[bytes]:
    def build_record(record_type: str, block: bytes, fields: dict) -> bytes:
        base_headers = {
            "WARC-Type": record_type,
            "WARC-Record-ID": _make_record_id(capture, record_type),
        }
        return render_record(
            base_headers | {"WARC-Date": date, "WARC-Target-URI": uri} | fields, block
        )

    uri = (url or UNKNOWN_URI).replace(" ", "%20")
    response = render_head(
        "HTTP/1.1 200 OK",
        {"Content-Type": HTML_CONTENT_TYPE, "Content-Length": len(payload)},
    )
    response_fields = {
        "Content-Type": "application/http; msgtype=response",
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
    }
    if original in (None, capture):
        response += payload
    else:
        response_fields |= {"WARC-Type": "revisit", "WARC-Profile": REVISIT_PROFILE}
        response_fields["WARC-Refers-To"] = _make_record_id(original, "response")
    concurrent_to = {"WARC-Concurrent-To": _make_record_id(capture, "response")}
    request = render_head(f"GET {uri} HTTP/1.0", {})
    metadata = "" if page_id is None else f"page-id: {page_id}\r\n"
    return [
        build_record(
            "request",
            request,
            concurrent_to | {"Content-Type": "application/http; msgtype=request"},
        ),
        build_record("response", response, response_fields),
        build_record(
            "metadata",
            metadata.encode(),
            concurrent_to | {"Content-Type": "application/warc-fields"},
        ),
    ]


def _make_record_id(capture: str, record_type: str) -> str:
    return f"<{uuid.UUID(bytes=hashlib.md5(f'{capture} {record_type}'.encode()).digest(), version=3).urn}>"


def _compress_record(record: bytes) -> bytes:
    """Gzip a record independently. Each member ends with its uncompressed size, whose last byte is 0 below 16 MiB."""
    parts = (
        record[start : start + MAX_MEMBER_BYTES]
        for start in range(0, len(record), MAX_MEMBER_BYTES)
    )
    return b"".join(gzip.compress(part, compresslevel=3, mtime=0) for part in parts)


def _parse_files(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    def iter_values(batch: pa.RecordBatch) -> Iterator[bytes]:
        return (
            value for part in iter_slices(batch["value"]) for value in part.to_pylist()
        )

    chunks = (
        row
        for batch in batches
        for row in zip(batch["file"].to_pylist(), iter_values(batch))
    )
    rows, buffered_bytes = [], 0
    for _, file_chunks in groupby(chunks, key=lambda row: row[0]):
        for headers, block in parse_records(
            _iter_chunks(value for _, value in file_chunks)
        ):
            rows.append(_record_to_row(headers, block))
            buffered_bytes += len(block) + 1000
            if buffered_bytes > BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)


def _iter_chunks(values: Iterable[bytes]) -> Iterator[bytes]:
    """Yield a file's bytes split at each potential record start, restoring the separator that the reader stripped."""
    parts = (part for value in values for part in value.split(b"\n" + VERSION_PREFIX))
    chunk = next(parts, b"")
    for part in parts:
        yield chunk + b"\n"
        chunk = VERSION_PREFIX + part
    yield chunk


def _record_to_row(headers: Headers | None, block: bytes) -> dict:
    headers = headers or {"warc-type": ["malformed"]}
    get_header = {name: values[0] for name, values in headers.items()}.get
    http_line, fields, payload = None, b"", block
    if get_header("content-type", "").startswith("application/http"):
        head, _, payload = block.partition(BLANK_LINE)
        start_line, _, fields = head.partition(b"\r\n")
        http_line = start_line.decode(errors="replace")
    elif get_header("content-type", "").startswith("application/warc-fields"):
        fields = block
    return {
        "record_id": get_header("warc-record-id"),
        "record_type": get_header("warc-type"),
        "concurrent_to": headers.get("warc-concurrent-to", []),
        "refers_to": get_header("warc-refers-to"),
        "target_uri": get_header("warc-target-uri"),
        "date": get_header("warc-date"),
        "stated_digest": get_header("warc-payload-digest"),
        "http_line": http_line,
        "fields": [
            (name, ", ".join(values)) for name, values in parse_fields(fields).items()
        ],
        "payload": payload,
        "payload_bytes": len(payload),
        "payload_digest": payload_digest(payload),
    }
