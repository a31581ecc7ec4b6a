"""Row-by-row reference implementations of the library's logic in pure Python."""

import datetime
import io
import json
import math
import re
import struct

import pyarrow.parquet as pq


def load(data_dir, name):
    """Read a Parquet table as a list of dictionaries."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def parse_date(text):
    """Parse a strict YYYY-MM-DD date, or return None if it is invalid."""
    if not isinstance(text, str) or not re.fullmatch(
        r"\d{4}-\d\d-\d\d", text, re.ASCII
    ):
        return None
    try:
        return datetime.date.fromisoformat(text)
    except ValueError:
        return None


def is_valid(report):
    """Return whether a report has a valid station ID, temperature and date."""
    has_station_id = (
        isinstance(report.get("station_id"), str) and report["station_id"] != ""
    )
    return (
        has_station_id
        and isinstance(report.get("degrees"), float)
        and bool(parse_date(report.get("date")))
    )


def distinct(readings):
    """Deduplicate readings by ``seq`` and return them in arrival order."""
    return sorted(
        {row["seq"]: row for row in readings}.values(), key=lambda row: row["seq"]
    )


def get_latest_degrees(readings):
    """Return the latest valid temperature for each station and date."""
    valid_readings = filter(is_valid, distinct(readings))
    return {
        (row["station_id"], parse_date(row["date"])): row["degrees"]
        for row in valid_readings
    }


def spark_max(values):
    """Return the maximum using Spark semantics: nulls are ignored and NaN is the largest value."""
    non_null = [value for value in values if value is not None]
    return math.nan if any(map(math.isnan, non_null)) else max(non_null, default=None)


def encode_varint(number):
    """Encode an integer as a minimal-length base-128 varint."""
    groups = [
        number >> shift & 127 for shift in range(0, max(number.bit_length(), 1), 7)
    ]
    return bytes([group | 128 for group in groups[:-1]] + groups[-1:])


def to_proto(date, degrees, station_id):
    """Serialize a report in the protobuf wire format."""

    def encode_string(tag, value):
        return (
            tag + encode_varint(len(value.encode())) + value.encode() if value else b""
        )

    def encode_double(tag, value):
        packed = (
            b""
            if value is None
            else struct.pack("<d", math.nan if value != value else value)
        )
        return tag + packed if any(packed) else b""

    return (
        encode_string(b"\x0a", date)
        + encode_double(b"\x11", degrees)
        + encode_string(b"\x1a", station_id)
    )


def from_proto(data):
    """Decode a protobuf message into a dictionary, or return None if it is malformed."""
    if data is None:
        return None
    stream = io.BytesIO(data)
    report = {"date": "", "degrees": 0.0, "station_id": ""}

    def read_bytes(size):
        if size > len(data) - stream.tell():
            raise ValueError
        return stream.read(size)

    def read_varint(bytes_left=10):
        if bytes_left == 0:
            raise ValueError
        (byte,) = read_bytes(1)
        return byte if byte < 128 else byte - 128 + 128 * read_varint(bytes_left - 1)

    readers = {
        0: read_varint,
        1: lambda: read_bytes(8),
        2: lambda: read_bytes(read_varint()),
        5: lambda: read_bytes(4),
    }
    try:
        while stream.tell() < len(data):
            field, wire_type = divmod(read_varint(), 8)
            if field == 0 or wire_type not in readers:
                return None
            payload = readers[wire_type]()
            if (field, wire_type) == (2, 1):
                (report["degrees"],) = struct.unpack("<d", payload)
            elif (field, wire_type) in ((1, 2), (3, 2)):
                report["date" if field == 1 else "station_id"] = payload.decode()
    except ValueError:
        return None
    return report


def from_json(data):
    """Decode a JSON message into a dictionary, or return None if it is not a single object."""
    try:
        parsed = json.loads(data.decode(), parse_int=float)
    except (ValueError, AttributeError):
        return None
    return parsed if isinstance(parsed, dict) else None
