"""Tests for WARC archives: round trips and out-of-order, duplicate or corrupt segments."""

import base64
import gzip
import hashlib
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, length, lit

from fleetloom.llm import warc
from fleetloom.llm.warc_format import (
    MalformedRecord,
    extract_http_payload,
    build_http_response,
    encode_record,
)
from tests.llm.documents import make_random_text
from tests.support import to_multiset

CHUNKED_RESPONSE_HEADERS = b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\n\r\n"


def create_pages_df(spark, rows):
    df = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    return df.withColumns(
        dict.fromkeys(["id", "digest", "payload", "original"], lit("mine"))
    )


def digest(html):
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


@given(st.binary(max_size=99), st.integers(1, 40))
def test_chunked_encoding_round_trips(payload, chunk_bytes):
    assert extract_http_payload(build_http_response(payload, chunk_bytes)) == payload


def test_chunk_extensions_and_trailers_are_skipped():
    body = b"2;a=b\r\nab\r\nA\r\n0\r\n\r\n56789\r\n0\r\nX: y\r\n\r\n"
    assert extract_http_payload(CHUNKED_RESPONSE_HEADERS + body) == b"ab0\r\n\r\n56789"
    with pytest.raises(MalformedRecord):
        extract_http_payload(CHUNKED_RESPONSE_HEADERS + b"5\r\nab\r\n0\r\n\r\n")


def test_pages_round_trip_through_segments_and_revisits(spark, tmp_path):
    long_text = make_random_text(1, 30_000)
    warc_like_text = "é\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n0\r\n\r\n\0"
    rows = [
        (1, "https://a.test/", long_text),
        (7, "https://a.test/é\r\nWARC-Type: warcinfo", long_text),
        (3, None, long_text),
        (4, "", None),
        (5, "https://b.test/", ""),
        *[(6, "https://c.test/", warc_like_text)] * 2,
        (None, "https://d.test/", "<p>"),
    ]
    archive_dir = str(tmp_path / "archives")
    warc.write_archives(
        create_pages_df(spark, rows),
        archive_dir,
        warc.ArchiveLayout(segment_bytes=150, chunk_bytes=37),
    )
    records_df = warc.read_archives(spark, archive_dir)
    payloads_df = records_df.filter("record_type = 'response'").selectExpr(
        "page_id", "string(payload)"
    )
    assert dict(payloads_df.collect()) == {
        7: long_text,
        5: "",
        6: warc_like_text,
        None: "<p>",
    }

    original_page_ids = {1: 7, 3: 7, 4: 5}
    assert to_multiset(warc.build_catalogue(records_df)) == Counter(
        (page_id, len((html or "").encode()), digest(html))
        + (
            "revisit" if page_id in original_page_ids else "response",
            original_page_ids.get(page_id),
            None,
        )
        for page_id, _, html in set(rows)
    )
    archive_bytes = b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.glob("*/*.warc.gz")
    )
    assert (
        archive_bytes.startswith(b"WARC/1.1\r\n")
        and archive_bytes.count(b"WARC-Type: continuation") > 1_000
    )


def test_payloads_below_revisit_threshold_are_not_deduplicated(spark, tmp_path):
    rows = [(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")]
    warc.write_archives(
        create_pages_df(spark, rows),
        str(tmp_path / "a"),
        warc.ArchiveLayout(revisit_bytes=3),
    )
    revisits_df = warc.read_archives(spark, str(tmp_path / "a")).filter(
        "record_type = 'revisit'"
    )
    assert to_multiset(revisits_df, "page_id") == Counter([(3,)])


def test_segments_are_reassembled_across_files_and_validated(spark, tmp_path):
    # Synthetic records; all but the first are intentionally corrupted.
    block = build_http_response(b"0123456789" * 9, 25)

    def make_segments(
        record_id, block=block, total_length=len(block), payload_digest=None
    ):
        response_headers = {
            "WARC-Type": "response",
            "WARC-Record-ID": record_id,
            "WARC-Payload-Digest": payload_digest,
        }
        continuation_headers = {
            "WARC-Type": "continuation",
            "WARC-Segment-Origin-ID": record_id,
        }
        final_headers = continuation_headers | {
            "WARC-Segment-Total-Length": total_length
        }
        headers = (
            response_headers | {"Content-Type": "application/http"},
            continuation_headers,
            final_headers,
        )
        parts = block[:100], block[100:130], block[130:]
        return [
            encode_record(headers[i] | {"WARC-Segment-Number": i + 1}, parts[i])
            for i in range(3)
        ]

    first, second, third = make_segments("whole")
    corrupt_segments = [
        *make_segments("no middle")[::2],
        *make_segments("no end")[:2],
        *make_segments("no start")[1:],
        *make_segments("too short", total_length=len(block) + 1),
        *make_segments("unframed", block.replace(b"19\r\n", b"1a\r\n")),
        *make_segments("altered", payload_digest=f"sha1:{digest('other')}"),
    ]
    (tmp_path / "a.warc.gz").write_bytes(b"".join([third, *corrupt_segments, second]))
    (tmp_path / "b.warc").write_bytes(gzip.decompress(second))
    (tmp_path / "c.warc.gz").write_bytes(first + second[:-30])
    actual = to_multiset(
        warc.read_archives(spark, str(tmp_path)),
        "record_id",
        "fault",
        length("payload"),
    )
    assert actual == Counter(
        [
            ("whole", None, 90),
            ("no middle", "missing_segment", None),
            ("no end", "missing_segment", None),
            ("no start", "missing_segment", None),
            ("too short", "length_mismatch", None),
            ("unframed", "bad_framing", None),
            ("altered", "digest_mismatch", None),
            (None, "damaged_file", None),
        ]
    )


def test_large_record_is_split_across_files(spark, tmp_path):
    html = make_random_text(2, 60_000)
    layout = warc.ArchiveLayout(file_bytes=40_000, segment_bytes=1_000)
    warc.write_archives(
        create_pages_df(spark, [(1, "u", html)]), str(tmp_path / "a"), layout
    )
    file_sizes = [file.stat().st_size for file in tmp_path.glob("a/*.warc.gz")]
    assert len(file_sizes) > 5 and max(file_sizes) <= layout.file_bytes
    records_df = warc.read_archives(spark, str(tmp_path / "a"))
    assert to_multiset(records_df, col("payload").cast("string"), "fault") == Counter(
        [(html, None)]
    )


def test_segments_without_origin_id_are_not_reassembled(spark, tmp_path):
    # Synthetic records with their IDs intentionally omitted.
    segment_headers = {"WARC-Segment-Number": 1}, {
        "WARC-Segment-Number": 2,
        "WARC-Segment-Total-Length": 4,
    }
    (tmp_path / "a.warc.gz").write_bytes(
        b"".join(encode_record(headers, b"ab") for headers in segment_headers)
    )
    actual = to_multiset(warc.read_archives(spark, str(tmp_path)), "fault", "payload")
    assert actual == {("no_origin", None): 2}


def test_empty_input_produces_empty_catalogue(spark, tmp_path):
    warc.write_archives(create_pages_df(spark, []), str(tmp_path / "a"))
    assert (
        warc.build_catalogue(warc.read_archives(spark, str(tmp_path / "a"))).count()
        == 0
    )
