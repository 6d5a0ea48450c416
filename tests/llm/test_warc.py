"""All pages and archives here are synthetic test data."""

import base64
import gzip
import hashlib
import zlib
from datetime import datetime, timezone

import pytest
from pyspark.sql.functions import lit

from wattloom.llm import queries, warc
from wattloom.llm.captures import assemble_captures
from wattloom.llm.warc import read_records, write_archives

PAGES_SCHEMA = "page_id long, url string, html string"


def make_warc_record(
    record_type: str, record_id: str, *concurrent_ids: str, block: bytes = b""
) -> bytes:
    lines = ["WARC/1.0", f"WARC-Type: {record_type}", f"warc-record-id: <{record_id}>"]
    lines += [
        *(f"WARC-Concurrent-To:\r\n <{other_id}>" for other_id in concurrent_ids),
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def outline(capture) -> tuple:
    record_ids = (
        " ".join(record.record_id for record in group)
        for group in (capture.requests, capture.metadata)
    )
    return (
        capture.capture_id,
        capture.response and bytes(capture.response.payload),
        *record_ids,
    )


def test_pages_round_trip_and_duplicates_become_revisits(splintered, tmp_path):
    nested_record = (
        "\n"
        + make_warc_record(
            "response", "inner", block=b"an archive inside a page"
        ).decode()
    )
    bodies = [
        None,
        "",
        "é😀\0\r\n\r\n",
        nested_record,
        "\nWARC/1.",
        "long " * 300_000,
        *["hot"] * 30,
    ]
    urls = [None, "http://a.example/x y\r\nWARC-Type: forged", "http://b.example/é"]
    pages = [(page_id, urls[page_id % 3], body) for page_id, body in enumerate(bodies)]
    pages_df = splintered.createDataFrame(pages + pages[:4], PAGES_SCHEMA).withColumn(
        "content", lit(1)
    )
    pages_df.write.parquet(str(tmp_path / "pages.parquet"))

    expected = []
    for page_id, _, body in pages:
        payload = (body or "").encode()
        original_id = max(
            other_id
            for other_id, _, other_body in pages
            if (other_body or "") == (body or "")
        )
        role = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        expected.append(
            (
                page_id,
                len(payload),
                base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                *role,
            )
        )
    assert (
        sorted(queries.archive_and_report_pages(splintered, str(tmp_path)).collect())
        == expected
    )


def test_each_record_is_a_separate_gzip_member(spark, tmp_path):
    captured_at = datetime(2024, 5, 1, 12, tzinfo=timezone.utc)
    pages_df = spark.createDataFrame(
        [(1, "http://a.example/", "<p>é</p>")], PAGES_SCHEMA
    ).coalesce(1)
    write_archives(pages_df, str(tmp_path / "out"), captured_at=captured_at)
    (archive_path,) = (tmp_path / "out").glob("*.warc.gz")
    remaining, members = archive_path.read_bytes(), []
    while remaining:
        decompressor = zlib.decompressobj(31)
        members.append(decompressor.decompress(remaining))
        assert decompressor.eof
        remaining = decompressor.unused_data
    assert [member.split()[2] for member in members] == [
        b"request",
        b"response",
        b"metadata",
    ]
    (capture,) = assemble_captures(read_records(spark, str(tmp_path / "out"))).collect()
    assert (capture.response.http_line, capture.response.payload) == (
        "HTTP/1.1 200 OK",
        "<p>é</p>".encode(),
    )
    assert capture.response.date.astimezone(timezone.utc) == captured_at
    assert capture.response.stated_digest == f"sha1:{capture.response.payload_digest}"
    assert capture.requests[0].http_line == "GET http://a.example/ HTTP/1.0"


def test_small_payloads_stay_responses_and_large_records_span_members(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(warc, "MAX_MEMBER_BYTES", 100)
    pages_df = spark.createDataFrame(
        [(None, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")],
        PAGES_SCHEMA,
    )
    write_archives(pages_df, str(tmp_path / "out"), min_revisit_bytes=3)
    counts_by_type = dict(
        read_records(spark, str(tmp_path / "out"))
        .groupBy("record_type")
        .count()
        .collect()
    )
    assert counts_by_type == {"request": 4, "metadata": 4, "response": 3, "revisit": 1}


def test_records_are_joined_in_either_direction_across_files(splintered, tmp_path):
    payload = bytes(range(256))
    first_archive = (
        make_warc_record("warcinfo", "i")
        + make_warc_record("response", "a", block=payload)
        + make_warc_record("response", "b", "bq", "gone")
    )
    record_specs = [
        ("request", "aq", "a"),
        ("request", "bq"),
        ("metadata", "bm", "bq"),
        ("metadata", "am2", "aq", "a"),
    ]
    record_specs += [
        ("metadata", "am1", "a"),
        ("metadata", "am1", "a"),
        ("request", "cq", "c"),
        ("metadata", "cm", "c"),
    ]
    (tmp_path / "1.warc.gz").write_bytes(gzip.compress(first_archive))
    (tmp_path / "2.warc").write_bytes(
        b"".join(make_warc_record(*fields) for fields in record_specs)
    )
    assert sorted(
        map(
            outline,
            assemble_captures(read_records(splintered, str(tmp_path))).collect(),
        )
    ) == [
        ("<a>", payload, "<aq>", "<am1> <am2>"),
        ("<b>", b"", "<bq>", "<bm>"),
        ("<c>", None, "<cq>", "<cm>"),
    ]


def test_capture_exceeding_max_companions_is_split_across_rows(spark, tmp_path):
    metadata_records = b"".join(
        make_warc_record("metadata", f"m{i}", "a") for i in range(100)
    )
    (tmp_path / "hot.warc").write_bytes(
        make_warc_record("response", "a") + metadata_records
    )
    parts = assemble_captures(
        read_records(spark, str(tmp_path)), max_companions=10
    ).collect()
    assert sum(len(part.metadata) for part in parts) == 100
    assert max(len(part.metadata) for part in parts) < 25
    assert [part.part for part in parts if part.response] == [0]


@pytest.mark.parametrize(
    "damage",
    [b"WARC/1.0\r\nContent-Length: many\r\n\r\n\r\n", b"WARC/1.0\r\ncut off\n"],
)
def test_malformed_records_are_reported_and_valid_records_are_read(
    spark, tmp_path, damage
):
    # Deliberately corrupted: leading junk, a malformed header in the middle, and a truncated final block.
    content = (
        b"junk\n"
        + make_warc_record("response", "a")
        + damage
        + make_warc_record("request", "q")
        + make_warc_record("x", "x", block=b"y" * 9)
    )
    (tmp_path / "damaged.warc").write_bytes(content[:-8])
    record_types = [
        row.record_type for row in read_records(spark, str(tmp_path)).collect()
    ]
    assert record_types == [
        "malformed",
        "response",
        "malformed",
        "request",
        "malformed",
    ]


def test_empty_input_produces_no_captures(spark, tmp_path):
    spark.createDataFrame([], PAGES_SCHEMA).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    assert queries.archive_and_report_pages(spark, str(tmp_path)).collect() == []
