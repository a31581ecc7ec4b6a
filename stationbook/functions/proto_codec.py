"""Protobuf codec for reports, using this proto3 schema::

    message Report { string date = 1; double degrees = 2; string station_id = 3; }

Spark's protobuf functions require a separate package and a compiled descriptor. With only three
fields, encoding and decoding are implemented directly on Arrow batches instead.
"""

import struct

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from stationbook.functions.batches import decode_with_fallback

# Wire types and field tags (tag = field number * 8 + wire type).
_VARINT = 0
_FIXED_64 = 1
_LENGTH_PREFIXED = 2
_FIXED_32 = 5
_DATE_TAG = 0x0A
_DEGREES_TAG = 0x11
_STATION_TAG = 0x1A
_FIXED_SIZES = {_FIXED_64: 8, _FIXED_32: 4}
_VARINT_MAX_BYTES = 10

# Matches the standard producer layout: each field once and in order, with short ASCII strings.
_FAST_PATH_PATTERN = (
    r"(?s)^\x0a\x0a(?P<date>[[:print:]]{10})"
    r"\x11(?P<degrees>.{8})"
    r"\x1a(?P<id_size>[\x00-\x7f])(?P<station_id>[[:print:]]*)$"
)


def encode_proto(report: Column) -> Column:
    """Serialize a ``struct<date, degrees, station_id>`` to protobuf bytes.

    Null, empty and positive zero fields are omitted, as proto3 does with defaults, and every NaN
    is normalized to the canonical NaN.
    """

    @F.arrow_udf("binary")
    def proto_bytes(
        date: pa.Array, degrees: pa.Array, station_id: pa.Array
    ) -> pa.Array:
        fields = (
            _encode_string_field(_DATE_TAG, date),
            _encode_double_field(_DEGREES_TAG, degrees),
            _encode_string_field(_STATION_TAG, station_id),
        )
        return pc.binary_join_element_wise(*fields, b"", null_handling="replace")

    return proto_bytes(report["date"], report["degrees"], report["station_id"])


def decode_proto(data: Column) -> Column:
    """Decode a message into a raw ``struct<date, degrees, station_id>``, or null if malformed.

    Fields may appear in any order, duplicate fields use the last value and unknown fields are
    skipped. Missing strings default to empty and missing ``degrees`` defaults to 0.
    """

    @F.arrow_udf("date string, degrees double, station_id string")
    def proto_fields(messages: pa.Array) -> pa.Array:
        return decode_with_fallback(
            _decode_fast_path(messages), messages, _decode_message
        )

    return proto_fields(data)


def _encode_string_field(tag: int, text: pa.Array) -> pa.Array:
    """Encode each value as tag, length and payload, or null if the field is omitted."""
    payloads = text.cast(pa.binary())
    sizes = pc.binary_length(payloads).dictionary_encode()
    headers = [
        bytes([tag]) + _encode_varint(size) if size else None
        for size in sizes.dictionary.tolist()
    ]
    row_headers = pa.array(headers, pa.binary()).take(sizes.indices)
    return pc.binary_join_element_wise(row_headers, payloads, b"")


def _encode_double_field(tag: int, numbers: pa.Array) -> pa.Array:
    """Encode each value as tag and little-endian bytes, or null if the field is omitted."""
    values = numbers.fill_null(0.0).to_numpy()
    fields = np.empty(len(values), dtype=[("tag", "u1"), ("value", "<f8")])
    fields["tag"] = tag
    fields["value"] = np.where(np.isnan(values), np.nan, values)
    buffers = [None, pa.py_buffer(fields.tobytes())]
    encoded = pa.Array.from_buffers(pa.binary(fields.itemsize), len(fields), buffers)
    return pc.if_else(
        (values != 0) | np.signbit(values), encoded.cast(pa.binary()), None
    )


def _encode_varint(number: int) -> bytes:
    return (
        bytes([number])
        if number < 128
        else bytes([number & 127 | 128]) + _encode_varint(number >> 7)
    )


def _decode_fast_path(messages: pa.Array) -> pa.StructArray:
    """Decode messages in the standard producer layout, returning null for all others."""
    date, degrees, id_size, station_id = pc.extract_regex(
        messages, _FAST_PATH_PATTERN
    ).flatten()
    length_matches = pc.equal(
        _unpack_numbers(id_size, pa.uint8()), pc.binary_length(station_id)
    )
    fields = {
        "date": date.cast(pa.string()),
        "degrees": _unpack_numbers(degrees, pa.float64()),
        "station_id": station_id.cast(pa.string()),
    }
    null_mask = pc.invert(length_matches.fill_null(False))
    return pa.StructArray.from_arrays(
        list(fields.values()), list(fields), mask=null_mask
    )


def _unpack_numbers(payloads: pa.Array, number_type: pa.DataType) -> pa.Array:
    """Reinterpret each payload's bytes as ``number_type``, treating null as 0."""
    width = number_type.byte_width
    return payloads.fill_null(bytes(width)).cast(pa.binary(width)).view(number_type)


def _decode_message(data: bytes) -> tuple[str, float, str] | None:
    date, degrees, station_id = "", 0.0, ""
    end = 0
    try:
        while end < len(data):
            tag, start, end = _read_field(data, end)
            if tag == _DATE_TAG:
                date = data[start:end].decode("utf-8")
            elif tag == _DEGREES_TAG:
                (degrees,) = struct.unpack_from("<d", data, start)
            elif tag == _STATION_TAG:
                station_id = data[start:end].decode("utf-8")
    except ValueError:
        return None
    return date, degrees, station_id


def _read_field(data: bytes, offset: int) -> tuple[int, int, int]:
    """Read the field at ``offset`` and return its tag and its payload's start and end offsets."""
    tag, start = _read_varint(data, offset)
    field_number, wire_type = divmod(tag, 8)
    if wire_type == _LENGTH_PREFIXED:
        size, start = _read_varint(data, start)
    elif wire_type == _VARINT:
        size = _read_varint(data, start)[1] - start
    else:
        size = _FIXED_SIZES.get(wire_type)
    if field_number == 0 or size is None or start + size > len(data):
        raise ValueError("broken field")
    return tag, start, start + size


def _read_varint(data: bytes, offset: int) -> tuple[int, int]:
    """Read the varint at ``offset`` and return its value and the next offset."""
    number = 0
    for index, byte in enumerate(data[offset : offset + _VARINT_MAX_BYTES]):
        number |= (byte & 127) << (7 * index)
        if byte < 128:
            return number, offset + index + 1
    raise ValueError("broken varint")
