"""Tests for topic publishing, compaction and replay."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from stationbook.jobs.ingest import TOPIC_LOG
from stationbook.jobs.topics import (
    COMPACTED_LOG,
    DEAD_LETTERS,
    REPLAY_DEAD_LETTERS,
    compact_log,
    publish_readings,
    rebuild_table,
)
from stationbook.operators.messages import to_messages
from stationbook.operators.repeats import Deliveries
from stationbook.plans import topics
from stationbook.sources.tables import read_table
from tests.support import brute_force
from tests.support.brute_force import from_json, from_proto, is_valid, load, parse_date
from tests.support.compare import assert_same_rows, collect_records, collect_rows

REPORT_FIELDS = ("date", "degrees", "station_id")
MESSAGE_COLUMNS = ("log_offset", "log_partition", "logged_at", "msg_key", "msg_value")


def detect_and_decode(payload):
    """Return the payload's codec and decoded report. The report is empty if decoding fails."""
    if payload and payload.startswith(b"{"):
        return "json", from_json(payload) or {}
    return "proto", from_proto(payload) or {}


def test_json_messages_contain_raw_readings(spark, data_dir):
    messages = collect_records(topics.topic_publish_json(spark, data_dir))
    readings = brute_force.distinct(load(data_dir, "readings"))
    assert_same_rows(
        [
            (m["seq"], m["msg_key"], *json.loads(m["msg_value"]).values())
            for m in messages
        ],
        [
            (r["seq"], r["station_id"], *(r[name] for name in REPORT_FIELDS))
            for r in readings
        ],
    )
    key_partitions = {(m["msg_key"], m["log_partition"]) for m in messages}
    assert len(key_partitions) == len({key for key, _ in key_partitions})


def test_protobuf_messages_contain_raw_readings(spark, data_dir):
    expected = [
        (
            r["seq"],
            r["station_id"],
            brute_force.to_proto(*(r[name] for name in REPORT_FIELDS)).hex(),
        )
        for r in brute_force.distinct(load(data_dir, "readings"))
    ]
    assert_same_rows(topics.topic_publish_proto(spark, data_dir), expected)


def test_json_round_trip_is_lossless_and_protobuf_changes_only_nulls(spark, data_dir):
    readings = load(data_dir, "readings")
    payloads = [
        brute_force.to_proto(*(r[name] for name in REPORT_FIELDS)) for r in readings
    ]
    num_with_nulls = sum(
        any(r[name] is None for name in REPORT_FIELDS) for r in readings
    )
    num_newly_valid = sum(is_valid(from_proto(payload)) for payload in payloads) - sum(
        map(is_valid, readings)
    )
    json_stats, proto_stats = sorted(
        collect_rows(topics.topic_round_trip(spark, data_dir))
    )
    assert proto_stats == (
        "proto",
        len(readings),
        sum(map(len, payloads)),
        num_with_nulls,
        num_newly_valid,
    )
    assert (json_stats[1], *json_stats[3:]) == (len(readings), 0, 0)


def test_hot_log_partition_is_written_as_multiple_sorted_files(
    spark, awkward_dir, as_if_large, store
):
    published_store = publish_readings(
        store, read_table(spark, awkward_dir, "readings")
    )
    files = list(Path(store.root).glob("topic/*/log_partition=*/*.parquet"))
    offsets_per_file = [
        pq.ParquetFile(file).read()["log_offset"].to_pylist() for file in files
    ]
    assert all(offsets == sorted(set(offsets)) for offsets in offsets_per_file)
    assert max(map(len, offsets_per_file)) < published_store.row_count(TOPIC_LOG) / 5


def test_unknown_codec_is_rejected(spark, empty_dir):
    with pytest.raises(ValueError, match="unknown codec"):
        to_messages(
            Deliveries.of(read_table(spark, empty_dir, "readings")), codec="xml"
        )


def test_protobuf_decoding_matches_brute_force(spark, data_dir):
    expected = []
    for message in load(data_dir, "topic_proto"):
        report = from_proto(message["msg_value"])
        fields = ((report or {}).get(name) for name in REPORT_FIELDS)
        expected.append(
            (message["log_partition"], message["log_offset"], report is None, *fields)
        )
    assert_same_rows(topics.topic_decode_proto(spark, data_dir), expected)


def test_replay_matches_applying_messages_in_order(spark, data_dir):
    sorted_messages = sorted(
        (m["logged_at"], rank, m["log_offset"], m["log_partition"], m["msg_value"])
        for rank, topic in enumerate(["topic_json", "topic_proto"])
        for m in load(data_dir, topic)
    )
    latest_by_key = {}
    for *_, payload in sorted_messages:
        codec, report = detect_and_decode(payload)
        if is_valid(report):
            key = (report["station_id"], parse_date(report["date"]))
            latest_by_key[key] = (*key, report["degrees"], report["degrees"] - 5, codec)
    assert_same_rows(topics.topic_replay(spark, data_dir), list(latest_by_key.values()))


def test_replay_dead_letters_invalid_messages_unchanged(spark, awkward_dir, store):
    rebuilt_store = rebuild_table(
        store, {"binary": read_table(spark, awkward_dir, "topic_proto")}
    )
    expected = [
        ("binary", *message.values())
        for message in load(awkward_dir, "topic_proto")
        if not is_valid(detect_and_decode(message["msg_value"])[1])
    ]
    assert_same_rows(rebuilt_store.read(REPLAY_DEAD_LETTERS).drop("reason"), expected)


def test_compaction_preserves_retained_messages_and_is_idempotent(
    spark, awkward_dir, store
):
    topic_df = read_table(spark, awkward_dir, "topic_json")
    compacted_once = compact_log(store, topic_df)
    compacted_df = compacted_once.read(COMPACTED_LOG).select(*MESSAGE_COLUMNS)
    retained_messages = collect_rows(compacted_df)
    assert retained_messages and set(retained_messages) < set(collect_rows(topic_df))

    compacted_twice = compact_log(compacted_once, compacted_df)
    assert_same_rows(
        compacted_twice.read(COMPACTED_LOG).select(*MESSAGE_COLUMNS, "superseded"),
        [(*m, 0) for m in retained_messages],
    )
    assert_same_rows(compacted_df, retained_messages)

    invalid_messages = [
        message
        for message in collect_rows(topic_df)
        if not is_valid(from_json(message[-1]) or {})
    ]
    assert_same_rows(
        compact_log(compacted_twice, topic_df).read(DEAD_LETTERS).drop("reason"),
        invalid_messages,
    )
