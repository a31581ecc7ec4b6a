"""Tests for the versioned store and its station table."""

import random
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from stationbook.jobs.table import load_history, upsert
from stationbook.schemas import STATIONS_SCHEMA
from stationbook.session import (
    BROADCAST_THRESHOLD_CONF,
    JOB_ERRORS,
    temporary_conf_defaults,
    create_small_dataframe,
)
from stationbook.sources import store as store_module
from stationbook.sources.layout import cluster_by_station, inspect_file_layout
from stationbook.sources.station_table import STATION_TABLE, compact, read_stations
from stationbook.sources.store import ConcurrentWriteError, Dataset, Store
from tests.support.compare import assert_same_rows, get_physical_plan, collect_rows

LEFT = Dataset("left", "id bigint")
RIGHT = Dataset("right", "id bigint")
DAY = date(2024, 1, 1)
HISTORY = [
    (station_id, DAY + timedelta(day), 1.0, None)
    for station_id in "ABC"
    for day in range(20)
]


def reopen_store(store):
    return Store.open(store.spark, store.root)


def create_versions_df(spark, *rows):
    return create_small_dataframe(spark, rows, STATION_TABLE.schema)


def test_changes_become_visible_atomically_on_commit(spark, store):
    uncommitted = store.append({LEFT: spark.range(2), RIGHT: spark.range(3)}).mark(
        position=7
    )
    assert reopen_store(store) == store
    uncommitted.commit()
    committed = reopen_store(store)
    assert (committed.read(LEFT).count(), committed.read(RIGHT).count()) == (2, 3)
    assert (committed.row_count(RIGHT), committed.marks) == (3, {"position": 7})


def test_failed_write_leaves_store_unchanged(spark, store):
    snapshot = store.append({LEFT: spark.range(2)}).commit()
    failing_df = spark.range(9).filter(F.assert_true(F.col("id") < 8).isNull())
    with pytest.raises(JOB_ERRORS):
        snapshot.replace({LEFT: spark.range(5), RIGHT: failing_df}).commit()
    assert reopen_store(store) == snapshot
    assert snapshot.read(LEFT).count() == 2


def test_reader_keeps_snapshot_when_dataset_is_replaced(spark, store):
    old_snapshot = store.append({LEFT: spark.range(2)}).commit()
    old_df = old_snapshot.read(LEFT)
    new_snapshot = old_snapshot.replace({LEFT: spark.range(10, 11)}).commit()
    assert_same_rows(old_df, [(0,), (1,)])
    assert_same_rows(reopen_store(store).read(LEFT), [(10,)])
    assert new_snapshot.unused_folders() == [
        old_snapshot.path_of("left", *old_snapshot.parts_of(LEFT))
    ]


def test_open_defaults_to_latest_version_and_supports_time_travel(spark, store):
    for version in range(1, 19):
        store = store.mark(number=version).commit()
        assert reopen_store(store).marks == {"number": version}
    assert Store.open(spark, store.root, version=5).marks == {"number": 5}


def test_concurrent_commit_is_rejected(store):
    store.mark(writer="first").commit()
    with pytest.raises(ConcurrentWriteError):
        store.mark(writer="second").commit()
    assert reopen_store(store).marks == {"writer": "first"}


def test_merging_small_parts_preserves_table_contents(spark, store, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_PARTS", 3)
    store = load_history(store, create_small_dataframe(spark, HISTORY, STATIONS_SCHEMA))
    history_part = store.parts_of(STATION_TABLE)[0]
    seqs = random.Random(3).sample(range(7), 7)
    for seq in seqs:
        update_df = create_versions_df(
            spark, ("A", DAY + timedelta(seq % 2), float(seq), 0.0, seq, None)
        )
        store = upsert(store, update_df, alongside={LEFT: spark.range(seq, seq + 1)})
        assert max(map(len, store.parts.values())) <= 3
    assert store.parts_of(STATION_TABLE)[0] == history_part
    updated_rows = [("A", DAY, 6.0, 0.0), ("A", DAY + timedelta(1), 5.0, 0.0)]
    assert_same_rows(read_stations(store), updated_rows + HISTORY[2:])
    assert_same_rows(store.read(LEFT), [(seq,) for seq in seqs])


@pytest.mark.parametrize("broadcast_bytes", [0, 10_000])
def test_read_returns_highest_version_regardless_of_write_order(
    spark, store, broadcast_bytes
):
    store = load_history(store, create_small_dataframe(spark, HISTORY, STATIONS_SCHEMA))
    store = upsert(
        store,
        create_versions_df(
            spark, ("A", DAY, 9.0, 4.0, 9, 1), ("B", DAY, 8.0, 3.0, 5, 1)
        ),
    )
    late_rows = [
        ("A", DAY, 2.0, 0.0, 8, 7),
        ("B", DAY, 7.0, 2.0, 5, 2),
        ("C", DAY, 6.0, 1.0, -(2**63), 0),
    ]
    store = upsert(compact(store), create_versions_df(spark, *late_rows))
    with temporary_conf_defaults(
        spark, {BROADCAST_THRESHOLD_CONF: str(broadcast_bytes)}
    ):
        stations_df = read_stations(store)
    assert ("Broadcast" in get_physical_plan(stations_df)) == bool(broadcast_bytes)
    updated_rows = [("A", DAY, 9.0, 4.0), ("B", DAY, 7.0, 2.0), ("C", DAY, 6.0, 1.0)]
    assert_same_rows(
        stations_df, updated_rows + [row for row in HISTORY if row[1] != DAY]
    )


def test_load_history_is_idempotent(spark, store):
    history_df = create_small_dataframe(spark, HISTORY, STATIONS_SCHEMA)
    load_history(load_history(store, history_df).commit(), history_df).commit()
    assert_same_rows(read_stations(reopen_store(store)), HISTORY)


def test_layout_report_detects_fragmentation_and_compaction_fixes_it(spark, store):
    store = load_history(
        store,
        cluster_by_station(create_small_dataframe(spark, HISTORY, STATIONS_SCHEMA)),
    )
    store = upsert(
        store, create_versions_df(spark, ("A", DAY - timedelta(1), 0.0, 0.0, 1, None))
    )
    fragmented_layout = collect_rows(
        inspect_file_layout(store), "id", "files", "in_order"
    )
    assert_same_rows(
        fragmented_layout, [("A", 2, False), ("B", 1, True), ("C", 1, True)]
    )

    compacted = compact(store)
    assert ("A", 21, DAY - timedelta(1), HISTORY[-1][1], 1, True) in collect_rows(
        inspect_file_layout(compacted)
    )
    assert "Exchange" not in get_physical_plan(read_stations(compacted))


@pytest.mark.parametrize("stretch_rows", [1, 2, 100])
def test_layout_report_detects_interleaved_and_reversed_rows(
    spark, store, monkeypatch, stretch_rows
):
    monkeypatch.setattr("stationbook.sources.layout.STRETCH_ROWS", stretch_rows)
    station_days = [("A", 0), ("B", 0), ("B", 5), ("A", 1), ("C", 1), ("C", 0)]
    keys = [(station_id, DAY + timedelta(day)) for station_id, day in station_days]
    df = create_small_dataframe(spark, keys, "id string, date date")
    unsorted_store = store.append({STATION_TABLE: df.coalesce(1)})
    assert_same_rows(
        collect_rows(
            inspect_file_layout(unsorted_store), "id", "first_date", "in_order"
        ),
        [("A", DAY, False), ("B", DAY, True), ("C", DAY + timedelta(1), False)],
    )
