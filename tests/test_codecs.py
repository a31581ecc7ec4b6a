"""Tests for the JSON and protobuf codecs. All corrupted messages are synthetic test data."""

import json
import math
import random
import struct

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stationbook.functions.json_codec import decode_json, encode_json
from stationbook.functions.proto_codec import decode_proto, encode_proto
from stationbook.operators.messages import decode_json_messages
from stationbook.session import create_small_dataframe
from tests.support import brute_force
from tests.support.compare import assert_same_rows, collect_rows

REPORT_SCHEMA = "date string, degrees double, station_id string"
TEXT_STRATEGY = (
    st.none() | st.text() | st.sampled_from(["x" * 127, "é" * 64, "y" * 20_000])
)
REPORTS_STRATEGY = st.lists(
    st.tuples(TEXT_STRATEGY, st.none() | st.floats(), TEXT_STRATEGY),
    min_size=30,
    max_size=60,
)

JSON_TEMPLATE = '{"date": "2024-03-12", "degrees": %s, "station_id": "A"}'
DEEP_NESTING_TEMPLATE = '1, "extra": ' + '[{"]": ' * 50_000 + "%s" + "}]" * 50_000
JSON_CASES = [
    (None, "empty", None),
    ("", "empty", None),
    (JSON_TEMPLATE % "10", None, 10.0),
    (JSON_TEMPLATE % "-1.5E+2", None, -150.0),
    (JSON_TEMPLATE % "NaN", None, math.nan),
    (JSON_TEMPLATE % "-Infinity", None, -math.inf),
    (JSON_TEMPLATE % ("9" * 400), None, math.inf),
    (JSON_TEMPLATE % ('1, "counter": ' + "9" * 5_000), None, 1.0),
    (JSON_TEMPLATE % '"7", "degrees": 8', None, 8.0),
    (JSON_TEMPLATE % '1, "inner": {"degrees": 2}', None, 1.0),
    (JSON_TEMPLATE % '1, "de\\u0067rees": 3', None, 3.0),
    (f" \n{JSON_TEMPLATE % 1}\t\r\n", None, 1.0),
    (JSON_TEMPLATE % '8, "degrees": null', "degrees", None),
    (JSON_TEMPLATE % '"NaN"', "degrees", None),
    (JSON_TEMPLATE % "true", "degrees", None),
    (JSON_TEMPLATE % "[1]", "degrees", None),
    (JSON_TEMPLATE.replace("degrees", "Degrees") % 1, "degrees", None),
    (JSON_TEMPLATE % '1, "date": "2024-02-30"', "date", 1.0),
    (JSON_TEMPLATE.replace('"A"', "5") % '1, "date": 5', "station_id", 1.0),
    (JSON_TEMPLATE.replace("A", "\\ud800") % 1, "station_id", 1.0),
    ("{}", "station_id", None),
    (" ", "malformed", None),
    ("null", "malformed", None),
    (f"[{JSON_TEMPLATE % 1}]", "malformed", None),
    (JSON_TEMPLATE % 1 + JSON_TEMPLATE % 2, "malformed", None),
    (JSON_TEMPLATE % 1 + "\0", "malformed", None),
    ("\ufeff" + JSON_TEMPLATE % 1, "malformed", None),
    (JSON_TEMPLATE % "01", "malformed", None),
    (JSON_TEMPLATE % "+Infinity", "malformed", None),
    (JSON_TEMPLATE % "nan", "malformed", None),
    (JSON_TEMPLATE.replace('"', "'") % 1, "malformed", None),
    (JSON_TEMPLATE.replace("}", ",}") % 1, "malformed", None),
    (JSON_TEMPLATE % ("[" * 100_000), "malformed", None),
    (JSON_TEMPLATE % (DEEP_NESTING_TEMPLATE % '"\\"["'), None, 1.0),
    (JSON_TEMPLATE % ("[" * 100_000 + "]" * 100_000), "degrees", None),
    (JSON_TEMPLATE % (DEEP_NESTING_TEMPLATE % "[1,]"), "malformed", None),
    (JSON_TEMPLATE % (DEEP_NESTING_TEMPLATE % "[}"), "malformed", None),
    (JSON_TEMPLATE % (DEEP_NESTING_TEMPLATE % "1")[:-1], "malformed", None),
    (JSON_TEMPLATE % (DEEP_NESTING_TEMPLATE % "1") + "[]", "malformed", None),
]


def to_canonical_bits(number):
    """Return a double's bit pattern for exact comparison, treating all NaNs as equal."""
    return (
        None
        if number is None
        else "NaN" if math.isnan(number) else struct.pack("<d", number)
    )


def corrupt_message(rng, message, alphabet):
    """Replace up to two short slices of a message with random bytes from ``alphabet``."""
    data = bytearray(message)
    for _ in range(rng.randrange(3)):
        start = rng.randrange(len(data) + 1)
        data[start : start + rng.randrange(3)] = rng.choices(
            alphabet, k=rng.randrange(3)
        )
    return bytes(data)


def test_json_messages_get_first_matching_rejection_reason(spark):
    rows = [
        (i, None if text is None else text.encode())
        for i, (text, *_) in enumerate(JSON_CASES)
    ]
    decoded = decode_json_messages(
        create_small_dataframe(spark, rows, "number int, msg_value binary")
    )
    expected = [
        (i, reason, degrees) for i, (_, reason, degrees) in enumerate(JSON_CASES)
    ]
    assert_same_rows(decoded.select("number", "reason", "degrees"), expected)


def test_corrupted_json_decoding_matches_brute_force(spark):
    rng = random.Random(4)
    alphabet = b'019.eE+-"\\{},: \n\x7f\xff'
    messages = [
        corrupt_message(rng, (JSON_TEMPLATE % rng.uniform(-9, 9)).encode(), alphabet)
        for _ in range(20_000)
    ]
    df = create_small_dataframe(spark, zip(messages), "data binary")
    field_types = {"date": str, "degrees": float, "station_id": str}
    for data, report in collect_rows(
        df.withColumn("report", decode_json(F.col("data")))
    ):
        expected = brute_force.from_json(data)
        if expected is not None:
            expected = {
                n: expected[n] if type(expected.get(n)) is field_types[n] else None
                for n in field_types
            }
        assert report == expected


def test_non_ascii_ids_decode_only_if_valid_utf8(spark):
    rng = random.Random(5)
    boundary_bytes = b"\x80\x8f\x90\x9f\xa0\xbf\xc1\xc2\xdf\xe0\xed\xef\xf0\xf4\xf5"
    ids = [
        bytes(rng.choices(boundary_bytes, k=rng.randrange(2, 5))) for _ in range(20_000)
    ]
    messages = [
        ((JSON_TEMPLATE % 1).encode().replace(b"A", station_id),) for station_id in ids
    ]
    df = create_small_dataframe(spark, messages, "data binary")
    decoded = collect_rows(df.select(decode_json(F.col("data"))["station_id"]))
    reports = (brute_force.from_json(data) or {} for (data,) in messages)
    assert decoded == [(report.get("station_id"),) for report in reports]


@settings(max_examples=10, deadline=None, database=None)
@given(REPORTS_STRATEGY)
def test_json_round_trip_is_lossless(spark, reports):
    encoded = create_small_dataframe(spark, reports, REPORT_SCHEMA).select(
        encode_json(F.struct("*")).alias("text")
    )
    results = collect_rows(
        encoded.withColumn("back", decode_json(F.col("text").cast("binary")))
    )
    for (date, degrees, station_id), (text, decoded) in zip(
        reports, results, strict=True
    ):
        for actual in (json.loads(text), decoded):
            assert list(actual) == ["date", "degrees", "station_id"]
            assert (actual["date"], actual["station_id"]) == (date, station_id)
            assert to_canonical_bits(actual["degrees"]) == to_canonical_bits(degrees)


@settings(max_examples=10, deadline=None, database=None)
@given(REPORTS_STRATEGY)
def test_proto_encoding_is_exact_and_nulls_decode_to_defaults(spark, reports):
    encoded = create_small_dataframe(spark, reports, REPORT_SCHEMA).select(
        encode_proto(F.struct("*")).alias("data")
    )
    results = collect_rows(encoded.withColumn("back", decode_proto(F.col("data"))))
    for (date, degrees, station_id), (data, decoded) in zip(
        reports, results, strict=True
    ):
        assert data == brute_force.to_proto(date, degrees, station_id)
        assert (decoded["date"], decoded["station_id"]) == (
            date or "",
            station_id or "",
        )
        assert to_canonical_bits(decoded["degrees"]) == to_canonical_bits(
            0.0 if degrees is None else degrees
        )


@pytest.mark.parametrize(
    ("report", "expected"),
    [
        (("d", 1.5, "é"), "0a0164" "11000000000000f83f" "1a02c3a9"),
        ((None, -0.0, ""), "110000000000000080"),
        ((None, -math.nan, None), "11000000000000f87f"),
        (("", 0.0, None), ""),
        ((None, None, "a" * 300), "1aac02" + "61" * 300),
    ],
    ids=["all fields", "negative zero", "NaN", "defaults", "two length bytes"],
)
def test_proto_encodes_expected_bytes(spark, report, expected):
    encoded = create_small_dataframe(spark, [report], REPORT_SCHEMA).select(
        encode_proto(F.struct("*"))
    )
    assert encoded.first()[0].hex() == expected


def test_proto_decoding_rules(spark):
    cases = {
        "": ("", 0.0, ""),
        "1a0141" "0a0164" "1a0142": ("d", 0.0, "B"),
        "0805" "1501020304" "220100" "1a0141": ("", 0.0, "A"),
        "20" + "80" * 9 + "01": ("", 0.0, ""),
        "20" + "80" * 10 + "01": None,
        "0001": None,
        "1a0241": None,
        "11000000": None,
        "1a01ff" "1a0141": None,
        "1a" + "ff" * 9 + "01": None,
        "2324": None,
        b'{"a": 1}'.hex(): None,
    }
    df = create_small_dataframe(
        spark, [(hex_payload,) for hex_payload in cases], "digits string"
    )
    decoded = dict(df.withColumn("report", decode_proto(F.unhex("digits"))).collect())
    assert decoded == cases


def test_corrupted_proto_decoding_matches_brute_force(spark):
    rng, messages = random.Random(5), []
    for _ in range(5_000):
        valid_message = brute_force.to_proto(
            "2024-03-12", rng.random(), rng.choice(["Zü", "ZV01"])
        )
        messages.append(
            corrupt_message(rng, valid_message * rng.choice([1, 2]), range(256))
        )
    df = create_small_dataframe(spark, [(data,) for data in messages], "data binary")
    decoded = [
        report for (report,) in collect_rows(df.select(decode_proto(F.col("data"))))
    ]
    assert list(map(repr, decoded)) == [
        repr(brute_force.from_proto(data)) for data in messages
    ]
