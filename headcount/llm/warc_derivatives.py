"""Derive linked metadata records and plain-text conversion records from WARC response records."""

import json
import uuid
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame

from headcount.llm import web_pages
from headcount.llm.warc import Fields, Record, digest, field, split_message
from headcount.llm.workers import slice_batches
from headcount.sources.tasks import Batches, map_batches

_MARKUP_TYPES = ("", "text/html", "application/xhtml+xml")
_UNKNOWN_DATE = "1970-01-01T00:00:00Z"

# Maps the output columns of ``describe_records`` to their WARC header fields.
_HEADER_BY_COLUMN = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "refers_to": "warc-refers-to",
    "target_uri": "warc-target-uri",
    "date": "warc-date",
    "content_type": "content-type",
    "block_digest": "warc-block-digest",
    "source_payload_digest": "source-payload-digest",
}


def derive_records(
    records: DataFrame, most_inflated_bytes: int = 256 << 20
) -> DataFrame:
    """Derive records from each response ``record``, returning ``record_type`` and ``record``.

    Every response produces a ``metadata`` record. Its JSON contains all WARC and HTTP headers in
    order, the digests of the stored block and payload, and the page's title, meta tags and links.
    HTML and plain-text responses also produce a ``conversion`` record with the full text. Both
    reference the response by ID, URI and date, and include its digests. Their own IDs are derived
    from the response, so reruns are byte-identical.

    An empty page produces empty text. A body that can't be decompressed within
    ``most_inflated_bytes`` produces only a metadata record with the error, as does a null or
    malformed record. Responses are not deduplicated. Other record types and columns are ignored,
    and empty input produces empty output.
    """
    derive_partition = partial(_derive_batches, most_inflated_bytes)
    return map_batches(
        records.select("record"), derive_partition, "record_type string, record binary"
    )


def describe_records(records: DataFrame) -> DataFrame:
    """Parse each derived ``record`` into columns for its main headers and its block (``content``)."""
    schema = ", ".join(f"{name} string" for name in [*_HEADER_BY_COLUMN, "content"])
    return map_batches(records.select("record"), _describe_batches, schema)


def _derive_batches(most_bytes: int, batches: Batches) -> Batches:
    for batch in slice_batches(batches, "record"):
        raw_records = batch["record"].to_pylist()
        derived = [
            record
            for raw in raw_records
            for record in _iter_derived_records(raw or b"", most_bytes)
        ]
        record_types = [field(record.fields, "WARC-Type") for record in derived]
        yield pa.record_batch(
            {
                "record_type": pa.array(record_types, pa.string()),
                "record": pa.array([bytes(record) for record in derived], pa.binary()),
            }
        )


def _iter_derived_records(raw: bytes, most_bytes: int) -> Iterator[Record]:
    try:
        source = Record.parse(raw)
    except ValueError as error:
        reference_fields = [
            ("WARC-Date", _UNKNOWN_DATE),
            ("Source-Block-Digest", digest(raw)),
        ]
        yield _metadata(reference_fields, {"problem": str(error)})
        return
    if (source["WARC-Type"] or "").lower() != "response":
        return

    is_http = source.block.startswith(b"HTTP/")
    status, headers, body = (
        split_message(source.block) if is_http else (None, [], source.block)
    )
    digests = {"block": digest(source.block), "payload": digest(body)}
    metadata = {
        "warc_headers": source.fields,
        "http_status": status,
        "http_headers": headers,
        "digests": digests,
        "payload_bytes": len(body),
    }
    text = None
    content_type = field(headers if is_http else source.fields, "Content-Type") or ""
    media_type = content_type.partition(";")[0].strip().lower()
    if media_type in (*_MARKUP_TYPES, "text/plain"):
        try:
            text = web_pages.decode(
                web_pages.decode_http_body(headers, body, most_bytes), content_type
            )
        except ValueError as error:
            metadata["problem"] = str(error)
    if text is not None and media_type in _MARKUP_TYPES:
        page = web_pages.Page.parse(text)
        text = page.text
        metadata |= {"title": page.title, "metas": page.metas, "links": page.links}

    reference_fields = _build_reference_fields(source, digests)
    yield _metadata(reference_fields, metadata)
    if text is not None:
        yield _build_derived_record(
            "conversion", reference_fields, "text/plain; charset=utf-8", text.encode()
        )


def _build_reference_fields(source: Record, digests: dict[str, str]) -> Fields:
    uri = source["WARC-Target-URI"]
    date = source["WARC-Date"]
    reference_fields = {
        "WARC-Date": date or _UNKNOWN_DATE,
        "WARC-Target-URI": uri,
        "WARC-Refers-To": source["WARC-Record-ID"],
        "WARC-Refers-To-Target-URI": uri,
        "WARC-Refers-To-Date": date,
        "Source-Block-Digest": source["WARC-Block-Digest"] or digests["block"],
        "Source-Payload-Digest": source["WARC-Payload-Digest"] or digests["payload"],
    }
    return [
        (name, value) for name, value in reference_fields.items() if value is not None
    ]


def _metadata(reference_fields: Fields, metadata: dict) -> Record:
    block = json.dumps(metadata, ensure_ascii=False, separators=(",", ":")).encode()
    return _build_derived_record(
        "metadata", reference_fields, "application/json", block
    )


def _build_derived_record(
    record_type: str, reference_fields: Fields, content_type: str, block: bytes
) -> Record:
    record_id = uuid.uuid5(uuid.NAMESPACE_URL, f"{record_type} {reference_fields}")
    fields = [
        ("WARC-Type", record_type),
        ("WARC-Record-ID", f"<{record_id.urn}>"),
        *reference_fields,
    ]
    fields += [("WARC-Block-Digest", digest(block)), ("Content-Type", content_type)]
    return Record(fields, block)


def _describe_batches(batches: Batches) -> Batches:
    for batch in slice_batches(batches, "record"):
        records = [Record.parse(raw) for raw in batch["record"].to_pylist()]
        columns = {
            column: [record[name] for record in records]
            for column, name in _HEADER_BY_COLUMN.items()
        }
        columns["content"] = [
            record.block.decode(errors="replace") for record in records
        ]
        yield pa.record_batch(
            {name: pa.array(values, pa.string()) for name, values in columns.items()}
        )
