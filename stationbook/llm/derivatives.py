"""Derive metadata (WAT) and plain-text conversion (WET) records from WARC responses.

Both types reference the source response in ``WARC-Refers-To`` and keep its target URI and date. The
metadata record holds, as JSON, all WARC and HTTP headers of the source, its digests and their
verification status, and the page's title, meta tags and links. It references its conversion record
in ``WARC-Concurrent-To``. Record ids are derived deterministically from the source, so a retried
task writes identical bytes. Each response is processed within its partition, without a shuffle.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stationbook.llm import warc
from stationbook.llm.html_pages import Page, decode_page, parse_page
from stationbook.llm.text import text_slices
from stationbook.llm.warc import Message

METADATA = "metadata"
CONVERSION = "conversion"
UNREADABLE = "unreadable"

_DERIVATIVE_SCHEMA = (
    "warc_type string, record_id string, refers_to string, target_uri string, warc_date string, "
    "block_digest string, source_digest string, source_intact boolean, record binary"
)
_CONTENT_TYPES = {METADATA: "application/json", CONVERSION: "text/plain; charset=utf-8"}


class Derivative(NamedTuple):
    """A derived WARC ``record`` and its lookup fields."""

    warc_type: str
    record_id: str | None = None
    refers_to: str | None = None
    target_uri: str | None = None
    warc_date: str | None = None
    block_digest: str | None = None
    # The source's payload digest, read from its header or computed if missing.
    source_digest: str | None = None
    # Whether the source matches its declared digests; None if it declares none.
    source_intact: bool | None = None
    record: bytes | None = None


def derive_records(records_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return a row per derivative of each ``record``, with the ``keep`` and ``Derivative`` columns.

    Every response produces a metadata record. HTML and text responses, even empty ones, also
    produce a conversion record. Other record types are skipped. A null or malformed record produces
    one ``unreadable`` row with a null ``record``. Duplicate responses produce duplicate rows.
    """
    derived_schema = StructType.fromDDL(_DERIVATIVE_SCHEMA)
    if conflicting_columns := set(keep) & set(derived_schema.names):
        raise ValueError(
            f"cannot keep {sorted(conflicting_columns)}, which the result has columns for"
        )
    source_df = records_df.select(*keep, "record")
    output_schema = StructType([*source_df.schema.fields[:-1], *derived_schema.fields])
    return source_df.mapInArrow(
        partial(_derive_batches, pa.struct(to_arrow_schema(derived_schema))),
        output_schema,
    )


def derivatives_of(data: bytes) -> list[Derivative]:
    """Return the records derived from one serialized WARC record."""
    source = warc.parse_record(data)
    if source is None:
        return [Derivative(UNREADABLE)]
    if (source.get("WARC-Type") or "").lower() != "response":
        return []
    is_http = source.body.startswith(b"HTTP/")
    response = Message.parse(source.body) if is_http else Message("", [], source.body)
    base = _build_base_derivative(source, response)
    page = _extract_page(response) if is_http else None
    conversions = []
    if page is not None:
        text = "\n".join(filter(None, [page.title, *page.lines]))
        conversions.append(_build_derivative(base, CONVERSION, text.encode()))
    metadata_json = json.dumps(
        _build_envelope(source, response, base, page), ensure_ascii=False
    )
    extra_fields = [
        ("WARC-Concurrent-To", conversion.record_id) for conversion in conversions
    ]
    return [
        _build_derivative(base, METADATA, metadata_json.encode(), *extra_fields),
        *conversions,
    ]


def _derive_batches(
    row_type: pa.StructType, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice, records in text_slices(batch["record"]):
            derived = pa.array(
                map(derivatives_of, records.to_pylist()), pa.list_(row_type)
            )
            passthrough = batch[row_slice].drop_columns("record")
            columns = [
                column.take(derived.value_parent_indices())
                for column in passthrough.columns
            ]
            names = [*passthrough.column_names, *row_type.names]
            yield pa.record_batch([*columns, *derived.flatten().flatten()], names)


def _build_base_derivative(source: Message, response: Message) -> Derivative:
    """Build a ``Derivative`` with the fields shared by all derivatives of a response."""
    payload_digest = source.get("WARC-Payload-Digest")
    digest_checks = {
        warc.digest_matches(source.get("WARC-Block-Digest"), source.body),
        warc.digest_matches(payload_digest, response.body),
    } - {None}
    return Derivative(
        warc_type="",
        refers_to=source.get("WARC-Record-ID"),
        target_uri=source.get("WARC-Target-URI"),
        warc_date=source.get("WARC-Date"),
        source_digest=payload_digest or warc.digest(response.body),
        source_intact=all(digest_checks) if digest_checks else None,
    )


def _build_derivative(
    base: Derivative, warc_type: str, block: bytes, *extra_fields: tuple[str, str]
) -> Derivative:
    capture_key = f"{base.refers_to} {base.target_uri} {base.warc_date}"
    uuid_name = f"{warc_type} {capture_key} {base.source_digest}"
    record_id = f"<{uuid.uuid5(uuid.NAMESPACE_URL, uuid_name).urn}>"
    block_digest = warc.digest(block)
    fields = [
        ("WARC-Type", warc_type),
        ("WARC-Record-ID", record_id),
        ("WARC-Date", base.warc_date),
        ("WARC-Target-URI", base.target_uri),
        ("WARC-Refers-To", base.refers_to),
        *extra_fields,
        ("WARC-Source-Payload-Digest", base.source_digest),
        ("WARC-Block-Digest", block_digest),
        ("Content-Type", _CONTENT_TYPES[warc_type]),
    ]
    record = warc.format_record(fields, block)
    return base._replace(
        warc_type=warc_type,
        record_id=record_id,
        block_digest=block_digest,
        record=record,
    )


def _extract_page(response: Message) -> Page | None:
    """Parse a response into a ``Page``, or return None if it is not text or cannot be decoded.

    A missing ``Content-Type`` defaults to HTML.
    """
    content_type = (response.get("Content-Type") or "text/html").lower()
    is_html = content_type.startswith(("text/html", "application/xhtml"))
    if not is_html and not content_type.startswith("text/"):
        return None
    payload = warc.decode_payload(response)
    if payload is None:
        return None
    text = decode_page(payload, content_type)
    return parse_page(text) if is_html else Page(lines=[text])


def _build_envelope(
    source: Message, response: Message, base: Derivative, page: Page | None
) -> dict:
    version, status, reason = (*response.first_line.split(" ", 2), None, None)[:3]
    http_metadata = {
        "Response-Message": {"Version": version, "Status": status, "Reason": reason},
        "Headers": _fields_to_dict(response),
        "Entity-Length": len(response.body),
        "Entity-Digest": base.source_digest,
    }
    if page is not None:
        head = {"Title": page.title, "Metas": page.metas}
        http_metadata["HTML-Metadata"] = {"Head": head, "Links": page.links}
    payload_metadata = {
        "Actual-Content-Length": len(source.body),
        "Block-Digest": source.get("WARC-Block-Digest") or warc.digest(source.body),
        "Digests-Verified": base.source_intact,
        "HTTP-Response-Metadata": http_metadata if response.first_line else None,
    }
    headers = {
        "Format": source.first_line,
        "WARC-Header-Metadata": _fields_to_dict(source),
    }
    return {"Envelope": {**headers, "Payload-Metadata": payload_metadata}}


def _fields_to_dict(message: Message) -> dict[str, str | list[str]]:
    """Convert a message's header fields to a dict. Repeated fields map to a list of values."""
    values_by_name: dict[str, list[str]] = {}
    for name, value in message.fields:
        values_by_name.setdefault(name, []).append(value)
    return {
        name: values if len(values) > 1 else values[0]
        for name, values in values_by_name.items()
    }
