"""JSON codec for reports: one UTF-8 object per message, with NaN and Infinity unquoted.

``from_json`` is too permissive for validation: it ignores trailing content after the object,
coerces numbers to strings and reads a quoted ``"NaN"`` as a number. Messages are decoded in Arrow
batches instead. A regex fast path handles the standard producer layout, and the few remaining
messages fall back to the standard library's strict parser.
"""

import json
import math
import re
from collections.abc import Callable, Mapping
from functools import partial
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from stationbook.functions.batches import decode_with_fallback

# Report fields and their Spark types, in serialization order.
REPORT_FIELDS = {"date": "string", "degrees": "double", "station_id": "string"}

_BIGINT_RANGE = range(-(2**63), 2**63)
_STRING_OR_BRACKET = re.compile(r'("[^"\\]*(?:\\.[^"\\]*)*"?|[][{}])', re.DOTALL)


def encode_json(members: Column) -> Column:
    """Serialize a struct with a ``degrees`` field to JSON, keeping nulls and unquoting NaN."""
    text = F.to_json(members, {"ignoreNullFields": "false"})
    unquoted = F.regexp_replace(text, '"degrees":"(NaN|-?Infinity)"', '"degrees":$1')
    return F.when(F.abs(members["degrees"]) >= math.inf, unquoted).otherwise(text)


def decode_json(data: Column, members: Mapping[str, str] = REPORT_FIELDS) -> Column:
    """Decode the given fields into a struct, or null unless ``data`` is one UTF-8 JSON object.

    ``members`` maps field names to ``string``, ``double`` or ``bigint``. Missing fields and type
    mismatches become null. Extra fields are ignored, and duplicate keys use the last value.
    """
    types = {name: _FIELD_TYPES[spark_type] for name, spark_type in members.items()}

    @F.arrow_udf(
        ", ".join(f"{name} {spark_type}" for name, spark_type in members.items())
    )
    def json_members(messages: pa.Array) -> pa.Array:
        return decode_with_fallback(
            _decode_fast_path(messages, types),
            messages,
            partial(_decode_message, types),
        )

    return json_members(data)


class _FieldType(NamedTuple):
    arrow_type: pa.DataType
    # Fast-path regex for simple literals. Group ``name`` captures text Arrow can cast losslessly.
    usual_pattern: str
    # Converts a parsed JSON value to this type, or returns None if it is incompatible.
    convert: Callable[[object], object]


def _decode_fast_path(
    messages: pa.Array, types: Mapping[str, _FieldType]
) -> pa.StructArray:
    """Decode messages with exactly these fields, in order, as simple literals; null otherwise."""
    field_patterns = (
        f'"{name}": ?' + field_type.usual_pattern.replace("<name>", f"<{name}>")
        for name, field_type in types.items()
    )
    matches = pc.extract_regex(messages, r"^\{" + ", ?".join(field_patterns) + r"\}$")
    columns = [
        captured.cast(pa.string()).cast(field_type.arrow_type)
        for captured, field_type in zip(matches.flatten(), types.values(), strict=True)
    ]
    return pa.StructArray.from_arrays(columns, list(types), mask=matches.is_null())


def _decode_message(types: Mapping[str, _FieldType], data: bytes) -> tuple | None:
    try:
        parsed = _parse_json(data.decode("utf-8"))
    except ValueError:
        return None
    if not isinstance(parsed, dict):
        return None
    return tuple(
        field_type.convert(parsed.get(name)) for name, field_type in types.items()
    )


def _parse_json(text: str) -> object:
    try:
        return json.loads(text, parse_int=_parse_integer)
    except RecursionError:
        return json.loads(_nullify_nested_values(text), parse_int=_parse_integer)


def _nullify_nested_values(text: str) -> str:
    """Replace nested arrays and objects with null, regardless of nesting depth.

    Each is parsed at its closing bracket, after its own nested values have been replaced, so
    malformed JSON at any depth still raises ``ValueError``.
    """
    stack: list[list[str]] = [[]]
    for token in _STRING_OR_BRACKET.split(text):
        if token in ("[", "{"):
            stack.append([])
        stack[-1].append(token)
        if token in ("]", "}") and len(stack) > 2:
            json.loads("".join(stack.pop()), parse_int=_parse_integer)
            stack[-1].append(" null ")
    if len(stack) > 2:
        raise ValueError("an array or object is not closed")
    return "".join(token for tokens in stack for token in tokens)


def _parse_integer(digits: str) -> int | float:
    """Parse an integer of any length as an int if it fits a bigint, else as the nearest float."""
    fits_bigint = (
        len(digits) <= len(str(_BIGINT_RANGE.start)) and int(digits) in _BIGINT_RANGE
    )
    return int(digits) if fits_bigint else float(digits)


def _as_string(value: object) -> bytes | None:
    """Encode a string as UTF-8. Return None for other types or strings with unpaired surrogates."""
    try:
        return value.encode("utf-8") if type(value) is str else None
    except UnicodeEncodeError:
        return None


def _as_double(value: object) -> float | None:
    return float(value) if type(value) in (int, float) else None


def _as_bigint(value: object) -> int | None:
    return value if type(value) is int else None


_INTEGER_PATTERN = "-?(?:0|[1-9][0-9]{0,17})"
# Matches the bytes of a character that needs no escaping: printable ASCII or valid multibyte UTF-8.
_CHARACTER_PATTERN = (
    r'[^"\\[:^print:]]|[\xc2-\xdf][\x80-\xbf]'
    r"|(?:\xe0[\xa0-\xbf]|[\xe1-\xec\xee\xef][\x80-\xbf]|\xed[\x80-\x9f])[\x80-\xbf]"
    r"|(?:\xf0[\x90-\xbf]|[\xf1-\xf3][\x80-\xbf]|\xf4[\x80-\x8f])[\x80-\xbf]{2}"
)
_FIELD_TYPES = {
    "string": _FieldType(
        pa.string(), f'"(?P<name>(?:{_CHARACTER_PATTERN})*)"', _as_string
    ),
    "double": _FieldType(
        pa.float64(), rf"(?P<name>{_INTEGER_PATTERN}(?:\.[0-9]{{1,24}})?)", _as_double
    ),
    "bigint": _FieldType(pa.int64(), f"(?P<name>{_INTEGER_PATTERN})", _as_bigint),
}
