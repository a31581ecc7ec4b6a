"""Tests that streaming jobs apply each micro-batch exactly once across stops and crashes."""

import dataclasses
import os
from datetime import date, timedelta

import pytest

from stationbook.jobs.ingest import QUARANTINE, TOPIC_LOG
from stationbook.jobs.statistics import read_statistics
from stationbook.jobs.topics import DEAD_LETTERS
from stationbook.models.binning import BinnedExamples
from stationbook.models.trees import train_tree
from stationbook.schemas import (
    LOOKUP_REQUESTS_SCHEMA,
    MESSAGES_SCHEMA,
    READINGS_SCHEMA,
    STATIONS_SCHEMA,
)
from stationbook.session import create_small_dataframe
from stationbook.sources.station_table import STATION_TABLE, read_stations
from stationbook.sources.store import Store
from stationbook.sources.tables import read_table, stream_table
from stationbook.streaming import changes, ingest, monitoring, serving
from stationbook.streaming.drill import crash_after_batch
from stationbook.streaming.runner import StreamJob
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.tables import START_TIME, write_parquet_file, write_tables

DAY = date(2024, 1, 1)
HIGH, OUTDATED, CORRECTION = (
    (seq, START_TIME, "2024-01-01", degrees, "A")
    for seq, degrees in [(5, 30.0), (2, 40.0), (8, 10.0)]
)
INVALID_READING = (6, START_TIME, "soon", 1.0, "A")
OTHER_STATION_READING = (7, START_TIME - timedelta(days=900), "2024-01-01", 20.0, "B")
BATCHES = [
    [HIGH, HIGH, INVALID_READING],
    [HIGH, OUTDATED, INVALID_READING, OTHER_STATION_READING],
    [CORRECTION, OTHER_STATION_READING],
]


class FileStreamInput:
    """A streaming file source that reads each delivered Parquet file as one micro-batch."""

    def __init__(self, spark, folder, schema):
        folder.mkdir()
        self.folder = folder
        self.schema = schema
        self.deliveries = 0
        reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1)
        self.stream = reader.parquet(str(folder))

    def deliver(self, *batches):
        for rows in batches:
            self.deliveries += 1
            staging_path = self.folder / "_incomplete"
            write_parquet_file(staging_path, self.schema, rows)
            os.utime(staging_path, (self.deliveries, self.deliveries))
            staging_path.rename(self.folder / f"{self.deliveries}.parquet")
        return self.stream


@pytest.fixture
def inbox(spark, tmp_path):
    return lambda schema: FileStreamInput(spark, tmp_path / "inbox", schema)


@pytest.fixture
def readings(inbox):
    return inbox(READINGS_SCHEMA).deliver(*BATCHES)


@pytest.fixture
def stations(spark):
    return create_small_dataframe(
        spark, [("A", DAY, 25.0, 0.0), ("C", DAY, None, None)], STATIONS_SCHEMA
    )


def crash_and_restart(job):
    """Crash between writing the second batch and committing its checkpoint, then restart.

    Return the store snapshots after the crash and after the restarted job finishes.
    """
    applied_batch_ids = []

    def apply_and_record(store, batch_df):
        job.apply(store, batch_df)
        applied_batch_ids.append(store.marks["batch"])

    instrumented_job = dataclasses.replace(job, apply=apply_and_record)
    crashed_store = crash_after_batch(instrumented_job, 1)
    assert applied_batch_ids == [0, 1] and not os.path.exists(
        f"{job.root}/_checkpoint/commits/1"
    )
    final_store = instrumented_job.drain()
    assert applied_batch_ids == [0, 1, 2]
    return crashed_store, final_store


def test_streaming_ingest(readings, store):
    crashed_store, final_store = crash_and_restart(
        ingest.build_ingest_job(readings, store.root)
    )
    assert_same_rows(
        read_stations(crashed_store), [("A", DAY, 30.0, 25.0), ("B", DAY, 20.0, 15.0)]
    )
    assert_same_rows(
        read_stations(final_store), [("A", DAY, 10.0, 5.0), ("B", DAY, 20.0, 15.0)]
    )
    assert_same_rows(
        final_store.read(TOPIC_LOG).select("log_offset"), [(2,), (5,), (6,), (7,), (8,)]
    )
    assert_same_rows(
        final_store.read(QUARANTINE).select("seq", "reason"), [(6, "date")]
    )
    assert (crashed_store.marks["stored"], final_store.marks["stored"]) == (3, 4)


def test_streaming_ingest_waits_for_input_and_stops_cleanly(spark, inbox, store):
    source = inbox(READINGS_SCHEMA)
    job = ingest.build_ingest_job(source.stream, store.root)
    query = job.start(interval="100 milliseconds")
    try:
        assert Store.open(spark, store.root).has(STATION_TABLE)
        source.deliver([HIGH])
        query.processAllAvailable()
    finally:
        query.stop()
    assert query.exception() is None
    assert Store.open(spark, store.root).marks["stored"] == 1


def test_streaming_statistics(readings, store):
    crashed_store, final_store = crash_and_restart(
        ingest.build_statistics_job(readings, store.root)
    )
    assert_same_rows(
        read_statistics(crashed_store), [("A", 1, 30.0, 30.0), ("B", 1, 20.0, 20.0)]
    )
    assert_same_rows(
        read_statistics(final_store), [("A", 1, 10.0, 10.0), ("B", 1, 20.0, 20.0)]
    )


def test_change_log_contains_only_new_versions(readings, store):
    _, final_store = crash_and_restart(
        changes.build_change_log_job(readings, store.root)
    )
    emitted = [
        collect_rows(final_store.read(changes.CHANGE_LOG, [part]), "id", "seq")
        for part in final_store.parts_of(changes.CHANGE_LOG)
    ]
    assert emitted == [[("A", 5)], [("B", 7)], [("A", 8)]]


def test_state_store_uses_requested_partition_count(spark, readings, store):
    changes.build_change_log_job(readings, store.root, state_partitions=3).drain()
    state_dirs = os.listdir(f"{store.root}/_checkpoint/state/0")
    assert sorted(filter(str.isdigit, state_dirs)) == ["0", "1", "2"]
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_ingest_rate(readings, store):
    crashed_store, final_store = crash_and_restart(
        monitoring.build_ingest_rate_job(readings, store.root)
    )
    assert_same_rows(
        crashed_store.read(monitoring.HOURLY_COUNTS),
        [(START_TIME, 6, 2, 1), (OTHER_STATION_READING[1], 1, 1, 0)],
    )
    assert_same_rows(
        final_store.read(monitoring.HOURLY_COUNTS),
        [(START_TIME, 7, 3, 1), (OTHER_STATION_READING[1], 2, 1, 0)],
    )


def test_record_alerts(readings, stations, store):
    _, final_store = crash_and_restart(
        monitoring.build_record_alerts_job(readings, stations, store.root)
    )
    expected = [(5, "A", DAY, 30.0, 25.0), (2, "A", DAY, 40.0, 25.0)]
    assert_same_rows(final_store.read(monitoring.ALERTS), expected)


def test_scoring(spark, readings, store):
    examples = [(12.0, 7.0, True), (33.0, 28.0, True)]
    training_df = create_small_dataframe(
        spark, examples, "tmax double, tmin double, is_train boolean"
    )
    tree = train_tree(BinnedExamples.of(training_df))
    _, final_store = crash_and_restart(
        serving.build_scoring_job(readings, tree, store.root)
    )
    scored_df = final_store.read(serving.SCORED_READINGS).select("seq", "prediction")
    assert_same_rows(scored_df, [(2, 33.0), (5, 33.0), (7, 12.0), (8, 12.0)])


def test_lookups(inbox, stations, store):
    batches = [
        [(1, START_TIME, "A")],
        [(2, START_TIME, "B"), (3, START_TIME, "")],
        [(4, START_TIME, "C")],
    ]
    requests_df = inbox(LOOKUP_REQUESTS_SCHEMA).deliver(*batches)
    _, final_store = crash_and_restart(
        serving.build_lookup_job(requests_df, stations, store.root)
    )
    responses_df = final_store.read(serving.ANSWERS).drop("station_id")
    expected = [
        (1, "found", 25.0),
        (2, "unknown", None),
        (3, "refused", None),
        (4, "found", None),
    ]
    assert_same_rows(responses_df, expected)


def test_topic_consumer(inbox, store):
    def make_message(offset, partition, degrees):
        value = f'{{"date": "2024-01-01", "degrees": {degrees}, "station_id": "A"}}'
        return offset, partition, START_TIME, None, value.encode()

    invalid_message = make_message(9, 9, "null")
    batches = [
        [make_message(7, 0, 1)],
        [make_message(7, 1, 2), invalid_message],
        [make_message(6, 5, 3)],
    ]
    _, final_store = crash_and_restart(
        ingest.build_topic_upsert_job(
            inbox(MESSAGES_SCHEMA).deliver(*batches), store.root
        )
    )
    assert_same_rows(read_stations(final_store), [("A", DAY, 2.0, -3.0)])
    assert_same_rows(final_store.read(DEAD_LETTERS), [(*invalid_message, "degrees")])


def test_new_query_does_not_skip_batch_id_committed_by_previous_query(
    inbox, stations, store
):
    store.mark(query="an earlier checkpoint", batch=0).commit()
    requests_df = inbox(LOOKUP_REQUESTS_SCHEMA).deliver([(1, START_TIME, "A")])
    final_store = serving.build_lookup_job(requests_df, stations, store.root).drain()
    assert final_store.row_count(serving.ANSWERS) == 1
    assert final_store.marks["query"] not in (None, "an earlier checkpoint")


@pytest.mark.parametrize("rows", [3, 4, 100])
def test_stream_table_emits_all_rows_in_at_least_three_batches(
    spark, tmp_path, store, rows
):
    input_dir = write_tables(
        tmp_path, lookup_requests=[(n, START_TIME, "A") for n in range(rows)]
    )
    batches = []
    stream_df = stream_table(store, input_dir, "lookup_requests")
    StreamJob(
        stream_df,
        store.root,
        lambda _, batch_df: batches.append(collect_rows(batch_df)),
    ).drain()
    assert len(batches) >= 3 and all(batches)
    assert_same_rows(
        sum(batches, []), collect_rows(read_table(spark, input_dir, "lookup_requests"))
    )
