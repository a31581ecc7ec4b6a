"""Synthetic input tables covering edge cases that are rare in real feeds.

The invalid dates, IDs and messages are deliberately corrupted.
"""

import json
import math
import random
from datetime import date, datetime, timedelta, timezone

import pyarrow as pa
import pyarrow.parquet as pq

from stationbook.sources.tables import TABLE_SCHEMAS
from tests.support.brute_force import to_proto

START_TIME = datetime(2024, 5, 12, tzinfo=timezone.utc)
HOT_STATION_ID = "QX0000001"

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "timestamp": pa.timestamp("us", "UTC"),
    "string": pa.string(),
    "double": pa.float64(),
    "date": pa.date32(),
    "binary": pa.binary(),
}
_EDGE_CASE_IDS = [
    "A",
    "a",
    "A ",
    " ",
    "Zürich",
    "Zu\u0308rich",
    "\U0001f321",
    "～",
    'say "hi"\\\n',
    "a|b/c=d%",
    '"degrees":"NaN"',
    "x" * 300,
]
_DATES = [f"2024-05-{day:02d}" for day in range(8, 19)]
_EDGE_CASE_DATES = [
    "0001-01-01",
    "1582-10-10",
    "1969-12-31",
    "2024-02-29",
    "9999-12-31",
]
_INVALID_DATES = [
    None,
    "",
    "0000-01-01",
    "1500-02-29",
    "2023-02-29",
    "2024-5-01",
    "2024-05-1 ",
    "2024-05-12\n",
    " 2024-05-12",
    "2024-05-12T00:00",
    "12024-05-12",
    "２０２４-05-12",
]
_EDGE_CASE_DEGREES = [None, None, 0.0, -0.0, 5e-324, 1e22, -99.9, 0.1 + 0.2]
_INVALID_JSON = [
    None,
    b"",
    b" ",
    b"{}",
    b"null",
    b'["2024-05-12", 1.0, "A"]',
    b'{"date": "2024-05-12", "degrees": 1.0, "station_id": "A"',
    b'{"date": "2024-05-12", "degrees": 1.0, "station_id": "A"}{}',
    b'{"date": "2024-05-12", "degrees": 1.0, "station_id": "\xff"}',
    b'{"date": "2024-05-12", "degrees": "NaN", "station_id": "A"}',
    b'{"date": "2024-05-12", "degrees": true, "station_id": "A"}',
    b'{"date": "2024-05-12", "degrees": 1.0, "station_id": 7}',
    b'{"date": 20240512, "degrees": 1.0, "station_id": "A"}',
]
_INVALID_PROTO = [None, b"", b"\x00", b"\x0a\x0a2024", b"\x1a\x01\xff", b"\x0b"]


def write_tables(data_dir, **rows_by_table):
    """Write all input tables to ``data_dir`` from row tuples. Omitted tables are written empty."""
    for name in TABLE_SCHEMAS:
        write_parquet_file(
            f"{data_dir}/{name}.parquet",
            TABLE_SCHEMAS[name],
            rows_by_table.get(name, []),
        )
    return str(data_dir)


def write_parquet_file(path, ddl, rows):
    """Write row tuples to a single Parquet file using a DDL schema."""
    columns = [column.split() for column in ddl.split(", ")]
    schema = pa.schema([(name, _ARROW_TYPES[data_type]) for name, data_type in columns])
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema), path
    )


def write_edge_case_tables(data_dir, seed=1):
    """Write tables with hot keys, many duplicates, ties and every kind of invalid row."""
    rng = random.Random(seed)
    return write_tables(
        data_dir,
        readings=_generate_readings(rng),
        stations=_generate_stations(rng),
        topic_json=_generate_messages(rng, _make_json_payload, _INVALID_JSON),
        topic_proto=_generate_messages(rng, _make_proto_payload, _INVALID_PROTO),
        lookup_requests=[
            (
                i * 3 - 50,
                _generate_timestamp(rng),
                rng.choice(
                    [HOT_STATION_ID] * 9 + _EDGE_CASE_IDS + [None, "", "nobody"]
                ),
            )
            for i in range(400)
        ],
    )


def _generate_timestamp(rng):
    return START_TIME + timedelta(minutes=30 * rng.randrange(240))


def _generate_report(rng):
    if rng.random() < 1 / 3:
        return "2024-05-13", round(rng.uniform(10, 45), 1), HOT_STATION_ID
    station_id = rng.choice(
        [HOT_STATION_ID] * 3 + _EDGE_CASE_IDS + ["faulty", "new", None, ""]
    )
    day = rng.choice(
        rng.choices([_DATES, _EDGE_CASE_DATES, _INVALID_DATES], [20, 1, 2])[0]
    )
    degrees = (
        rng.choice(_EDGE_CASE_DEGREES)
        if rng.random() < 0.05
        else round(rng.uniform(-5, 45), 1)
    )
    if station_id == "faulty":
        degrees = rng.choice([degrees, math.nan, math.inf, -math.inf])
    return day, degrees, station_id


def _generate_readings(rng):
    seqs = [-(2**63), 2**63 - 1, *rng.sample(range(-5_000, 5_000), 1_500)]
    rows = [(seq, _generate_timestamp(rng), *_generate_report(rng)) for seq in seqs]
    before_epoch = datetime(1969, 12, 31, 23, 30, tzinfo=timezone.utc)
    rows.append((6_000, before_epoch, "1969-12-31", 1.0, "A"))
    rows += (
        rng.sample(rows, 60) + [(-6_000, START_TIME, "2024-05-12", 20.5, "A")] * 1_100
    )
    rng.shuffle(rows)
    return rows


def _generate_stations(rng):
    rows = []
    for station_id in [HOT_STATION_ID, "", "faulty", "closed", *_EDGE_CASE_IDS]:
        base_temp = rng.uniform(0, 20)
        last_date = date(2024, 5, 15) - timedelta(rng.choice([0, 0, 9]))
        for days_back in range(rng.choice([3, 70, 70, 1_300])):
            tmax = round(base_temp + 12 * math.cos(days_back / 58) + rng.gauss(0, 2), 1)
            values = [
                rng.choices([tmax, None, -99.9], [200, 4, 1])[0],
                tmax - rng.choice([5, 7.5]),
            ]
            if rng.random() < 0.03:
                values[rng.randrange(2)] = math.nan if station_id == "faulty" else None
            if rng.random() > 0.1 and not 200 < days_back < 400:
                rows.append((station_id, last_date - timedelta(days_back), *values))
    rows += [
        ("ancient", date.fromisoformat(day), 3.0, -2.0) for day in _EDGE_CASE_DATES[:-1]
    ]
    rows += [
        ("steady", date(1969, 12, 20) + timedelta(day), 0.1, 0.0) for day in range(30)
    ]
    rows += [("blank", date(2024, 5, day), None, None) for day in (1, 2, 9)]
    rows += [("faulty", date(2020, 1, 1), math.nan, math.nan)]
    rng.shuffle(rows)
    return rows


def _make_json_payload(rng, report):
    fields = list(zip(("date", "degrees", "station_id"), report))
    if rng.random() < 0.2:
        fields.append(("sensor", {"degrees": "C", "station_id": "inner"}))
        rng.shuffle(fields)
    json_options = rng.choice([{}, {}, {"ensure_ascii": False}, {"indent": 1}])
    return json.dumps(dict(fields), **json_options).encode()


def _make_proto_payload(rng, report):
    return _make_json_payload(rng, report) if rng.random() < 0.1 else to_proto(*report)


def _generate_messages(rng, encode, invalid_payloads):
    messages, offsets = [], [-3, -3, -3]
    for _ in range(900):
        report = _generate_report(rng)
        key = None if report[2] is None else report[2].encode()
        key = rng.choices([key, None, b"", b"relay"], [30, 1, 1, 1])[0]
        value = (
            rng.choice(invalid_payloads) if rng.random() < 0.08 else encode(rng, report)
        )
        message = (sum(key or b"") % 3, _generate_timestamp(rng), key, value)
        if messages and rng.random() < 0.35:
            message = rng.choice([messages[0], messages[-1], rng.choice(messages)])[1:]
        offsets[message[0]] += rng.choice([1, 1, 2])
        messages.append((offsets[message[0]], *message))
    rng.shuffle(messages)
    return messages
