"""Write web pages to WARC archives and read them back, with support for segmented records.

A large response is stored as a first segment and ``continuation`` records, which may be in any
file. The reader groups them by origin id, orders them by segment number, validates completeness
and total length, and then decodes the payload's chunked transfer encoding. Only segments are
shuffled; unsegmented records are decoded in the task that reads them.
"""

import base64
import gzip
import hashlib
import time
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    length,
    lit,
    md5,
    sequence,
    sort_array,
    struct,
    to_json,
    unhex,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from fleetloom.llm.batches import SLICE_BYTES, limit_arrow_batch_size, slice_batches
from fleetloom.llm.corpus import join_annotations, null_to_empty
from fleetloom.llm.warc_format import (
    MalformedRecord,
    extract_http_payload,
    build_http_response,
    encode_record,
    iter_records,
)
from fleetloom.operators.keyed import salted_lookup_join
from fleetloom.runtime import checkpoint_to_scratch
from fleetloom.sources.files import list_names, rename

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# Maps each column to the WARC header field it is read from.
_FIELDS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "page_id": "page-id",
    "url": "warc-target-uri",
    "refers_to": "warc-refers-to",
    "payload_digest": "warc-payload-digest",
    "content_type": "content-type",
}
_SEGMENT_FIELDS = {
    "origin_id": "warc-segment-origin-id",
    "number": "warc-segment-number",
    "total_length": "warc-segment-total-length",
}
_BUNDLES_PER_FILE = 32
_EMPTY_MEMBER = gzip.compress(b"", mtime=0)
_RECORD_SCHEMA = pa.schema(
    [*((n, pa.string()) for n in (*_FIELDS, "fault")), ("payload", pa.binary())]
)
_SEGMENT_SCHEMA = pa.schema(
    [*_RECORD_SCHEMA, *((name, pa.string()) for name in _SEGMENT_FIELDS)]
)


@dataclass(frozen=True)
class ArchiveLayout:
    """Options for writing WARC archives.

    Identical payloads of at least ``revisit_bytes`` are deduplicated. ``date`` sets the record
    date and defaults to the write time. Files are capped at ``file_bytes``, provided that 32
    segments fit in that size; a long record's segments continue in the next file.
    """

    file_bytes: int = 32 << 20
    segment_bytes: int = 16 << 10
    chunk_bytes: int = 4 << 10
    revisit_bytes: int = 0
    date: str | None = None


def write_archives(
    pages: DataFrame, output_dir: str, layout: ArchiveLayout = ArchiveLayout()
) -> None:
    """Write one record per row of ``page_id``, ``url`` and ``html`` to ``.warc.gz`` files.

    ``output_dir`` must not exist. Among pages with identical payloads, the one with the largest id
    is written as a ``response`` and the rest as ``revisit`` records. Null html becomes an empty
    payload; a null id or URL omits that header. Duplicate rows produce the same record id.
    """
    layout = replace(
        layout, date=layout.date or time.strftime("%Y-%m-%dT%H:%M:%SZ", time.gmtime())
    )
    payload = null_to_empty("html").cast("binary")
    captures = pages.select(
        col("page_id").cast("bigint").alias("page_id"),
        "url",
        payload.alias("payload"),
        unhex(F.sha1(payload)).alias("digest"),
    ).withColumn("id", md5(to_json(struct("page_id", "url", "digest"))))

    dedup_candidates = captures.where(length("payload") >= layout.revisit_bytes)
    dedup_candidates = checkpoint_to_scratch(
        dedup_candidates.select("digest", "page_id", "id"), "digests"
    )
    originals = dedup_candidates.groupBy("digest").agg(
        F.max(struct("page_id", "id"))["id"].alias("original"), count("*").alias("n")
    )
    revisits = salted_lookup_join(
        dedup_candidates, originals.where("n > 1"), ["digest"], "id", "inner"
    )
    revisits = revisits.where("id != original").select("id", "original")
    annotated = join_annotations(captures, revisits, ["id"])

    # Spark's text writer commits files safely on any file system, but appends a separator to each
    # value. Use a zero byte as the separator and drop each bundle's own trailing zero byte.
    bundles = limit_arrow_batch_size(annotated).mapInArrow(
        partial(_serialise, layout=layout), "value binary"
    )
    writer = bundles.select(col("value").cast("string")).write
    writer.option("maxRecordsPerFile", _BUNDLES_PER_FILE).text(
        output_dir, "none", lineSep="\0"
    )
    spark = pages.sparkSession
    for name in list_names(spark, output_dir):
        if name.endswith(".txt"):
            rename(
                spark,
                f"{output_dir}/{name}",
                f"{output_dir}/{name.removesuffix('.txt')}.warc.gz",
            )


def read_archives(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the ``.warc`` and ``.warc.gz`` files under ``input_dir``, one row per logical record.

    The columns are ``record_id``, ``record_type``, ``page_id``, ``url``, ``refers_to``,
    ``payload_digest``, ``content_type``, ``fault`` and ``payload``. The payload is null for
    revisits and for records with a fault: ``missing_segment``, ``length_mismatch``,
    ``bad_framing`` or ``digest_mismatch``. A segment with no origin id or record id gets its own
    row, with the fault ``no_origin``. A corrupt file yields the records before the corruption,
    then one row with the fault ``damaged_file`` and the file path as its URL. Each task holds one
    file in memory at a time.
    """
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    files = limit_arrow_batch_size(reader.load(input_dir).select("path", "content"))
    unsegmented = files.mapInArrow(_read_unsegmented, from_arrow_schema(_RECORD_SCHEMA))
    segments = files.mapInArrow(_read_segments, from_arrow_schema(_SEGMENT_SCHEMA))
    reassembled = (
        reassemble_segments(segments)
        .select(*_RECORD_SCHEMA.names)
        .mapInArrow(_decode_batches, unsegmented.schema)
    )
    return unsegmented.union(reassembled).withColumn(
        "page_id", col("page_id").try_cast("bigint")
    )


def reassemble_segments(segments: DataFrame) -> DataFrame:
    """Return one row per segmented record: its first segment's headers, full block and any fault.

    Duplicate segments are dropped.
    """
    parsed_segments = segments.select(
        coalesce("origin_id", "record_id").alias("origin"),
        col("number").try_cast("bigint").alias("number"),
        col("total_length").try_cast("bigint").alias("total_length"),
        struct(*_FIELDS).alias("head"),
        col("payload").cast("string").alias("block"),
    )
    grouped = (
        parsed_segments.distinct()
        .groupBy("origin")
        .agg(
            sort_array(collect_list(struct("number", "block"))).alias("parts"),
            F.min(when(col("number") == 1, col("head"))).alias("head"),
            F.max("total_length").alias("total_length"),
        )
        .withColumn("block", concat_ws("", "parts.block").cast("binary"))
    )
    is_contiguous = col("parts.number") == sequence(
        lit(1), F.size("parts").cast("bigint")
    )
    fault = when(~is_contiguous | col("total_length").isNull(), "missing_segment").when(
        length("block") != col("total_length"), "length_mismatch"
    )
    header_cols = (col(f"head.{name}") for name in _FIELDS if name != "record_id")
    return grouped.select(
        col("origin").alias("record_id"),
        *header_cols,
        fault.alias("fault"),
        col("block").alias("payload"),
    )


def build_catalogue(records: DataFrame) -> DataFrame:
    """Return one row per distinct record, resolving each revisit to the response it references.

    ``payload_bytes`` and ``payload_digest`` describe the full payload, and ``refers_to`` is the
    response's ``page_id``. A revisit of a missing or invalid response has the fault ``dangling``.
    """
    entries = records.select(
        *(
            "record_id",
            "page_id",
            "payload_digest",
            "record_type",
            "refers_to",
            "fault",
        ),
        length("payload").cast("bigint").alias("payload_bytes"),
    )
    entries = checkpoint_to_scratch(entries.distinct(), "catalogue")
    is_revisit = col("record_type").eqNullSafe("revisit")
    originals = entries.where(
        "record_id IS NOT NULL AND payload_bytes IS NOT NULL"
    ).selectExpr("record_id AS refers_to", "page_id AS original", "payload_bytes")
    revisits = entries.where(is_revisit).drop("payload_bytes")
    resolved = salted_lookup_join(
        revisits, originals, ["refers_to"], "record_id"
    ).withColumn("fault", when(col("payload_bytes").isNull(), "dangling"))
    catalogue = entries.where(~is_revisit).unionByName(
        resolved, allowMissingColumns=True
    )
    return catalogue.selectExpr(
        *("page_id", "payload_bytes", "payload_digest", "record_type"),
        "original AS refers_to",
        "fault",
    )


def _base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def _urn(identifier: str, segment: int = 1) -> str:
    base_uuid = uuid.UUID(identifier, version=3)
    return (
        f"<{(base_uuid if segment == 1 else uuid.uuid3(base_uuid, str(segment))).urn}>"
    )


def _page_to_members(page: dict, layout: ArchiveLayout) -> Iterator[bytes]:
    """Yield a page's records as gzip members: a revisit, or a response and any continuations."""
    url = page["url"] and quote(page["url"], safe="%/:?#[]@!$&'()*+,;=")
    common_headers = {"WARC-Date": layout.date, "WARC-Target-URI": url}
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": _urn(page["id"]),
        **common_headers,
        "WARC-Payload-Digest": f"sha1:{_base32(page['digest'])}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if page["original"]:
        revisit_headers = {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _urn(page["original"]),
        }
        yield encode_record(
            headers | {"WARC-Type": "revisit"} | revisit_headers,
            build_http_response(None, 0),
        )
        return
    block = build_http_response(page["payload"], layout.chunk_bytes)
    size = layout.segment_bytes
    first_headers = headers | {"WARC-Segment-Number": 1 if len(block) > size else None}
    yield encode_record(first_headers, block[:size])
    for segment_number, start in enumerate(range(size, len(block), size), 2):
        continuation_headers = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": _urn(page["id"], segment_number),
            **common_headers,
            "WARC-Segment-Origin-ID": headers["WARC-Record-ID"],
            "WARC-Segment-Number": segment_number,
            "WARC-Segment-Total-Length": (
                len(block) if start + size >= len(block) else None
            ),
        }
        yield encode_record(continuation_headers, block[start : start + size])


def _serialise(
    batches: Iterator[pa.RecordBatch], layout: ArchiveLayout
) -> Iterator[pa.RecordBatch]:
    pages = (
        page
        for batch in slice_batches(batches, "payload")
        for page in batch.to_pylist()
    )
    members = (member for page in pages for member in _page_to_members(page, layout))
    for bundle in _bundle_members(members, layout.file_bytes // _BUNDLES_PER_FILE):
        # A gzip member ends with the high byte of its uncompressed size, which is zero below
        # 16 MiB. In the rare case that it is non-zero, append an empty member.
        value = (bundle + _EMPTY_MEMBER if bundle[-1] else bundle)[:-1]
        yield pa.record_batch({"value": pa.array([value], pa.binary())})


def _bundle_members(members: Iterable[bytes], max_bytes: int) -> Iterator[bytes]:
    """Concatenate members into bundles of up to ``max_bytes``. An oversized member gets its own."""
    bundle = bytearray()
    for member in members:
        if bundle and len(bundle) + len(member) > max_bytes:
            yield bytes(bundle)
            bundle.clear()
        bundle += member
    if bundle:
        yield bytes(bundle)


def _scan_archives(
    batches: Iterator[pa.RecordBatch], segmented: bool
) -> Iterator[dict]:
    """Yield segments if ``segmented`` is true, otherwise unsegmented records and fault rows."""
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            try:
                for headers, block in iter_records(content.as_py()):
                    record = {
                        n: headers.get(f)
                        for n, f in (_FIELDS | _SEGMENT_FIELDS).items()
                    }
                    is_segment = record["number"] is not None
                    is_orphan = is_segment and not (
                        record["origin_id"] or record["record_id"]
                    )
                    if (is_segment and not is_orphan) == segmented:
                        yield record | {
                            "payload": block,
                            "fault": "no_origin" if is_orphan else None,
                        }
            except MalformedRecord:
                if not segmented:
                    yield {"url": path.as_py(), "fault": "damaged_file"}


def _decode_record(record: dict) -> dict:
    """Replace the record's block with its payload and verify the SHA-1 digest, if declared."""
    if record.get("fault"):
        return record | {"payload": None, "payload_digest": None}
    algorithm, _, expected_digest = (
        (record["payload_digest"] or "").upper().partition(":")
    )
    if record["record_type"] == "revisit":
        return record | {"payload": None, "payload_digest": expected_digest or None}
    payload = record["payload"]
    try:
        if (record["content_type"] or "").startswith("application/http"):
            payload = extract_http_payload(payload)
    except MalformedRecord:
        return _decode_record(record | {"fault": "bad_framing"})
    sha1 = hashlib.sha1(payload)
    digest = _base32(sha1.digest())
    if algorithm == "SHA1" and expected_digest not in (
        digest,
        sha1.hexdigest().upper(),
    ):
        return _decode_record(record | {"fault": "digest_mismatch"})
    return record | {"payload": payload, "payload_digest": digest}


def _to_record_batches(
    records: Iterator[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for record in records:
        buffer.append(record)
        buffered_bytes += len(record["payload"] or b"") + 512
        if buffered_bytes >= SLICE_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, schema)


def _read_unsegmented(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return _to_record_batches(
        map(_decode_record, _scan_archives(batches, segmented=False)), _RECORD_SCHEMA
    )


def _read_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return _to_record_batches(_scan_archives(batches, segmented=True), _SEGMENT_SCHEMA)


def _decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    records = (
        record
        for batch in slice_batches(batches, "payload")
        for record in batch.to_pylist()
    )
    return _to_record_batches(map(_decode_record, records), _RECORD_SCHEMA)
