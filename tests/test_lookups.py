"""Tests for current and point-in-time lookups of a station's maximum temperature."""

from datetime import timedelta

import pytest

from stationbook.operators.lookups import highest_temperature
from stationbook.operators.point_in_time import get_point_in_time_maxima
from stationbook.plans.lookups import lookup_during_ingest, station_max
from stationbook.sources.tables import read_table
from tests.support.brute_force import spark_max, get_latest_degrees, load
from tests.support.compare import assert_same_rows, get_physical_plan
from tests.support.tables import START_TIME, write_tables


@pytest.mark.parametrize("station_id", [None, ""])
def test_rejects_null_or_empty_id_before_reading(spark, station_id):
    with pytest.raises(ValueError, match="neither null nor empty"):
        station_max(spark, "no such folder", ["A", station_id])


def test_station_ids_are_matched_exactly(spark, awkward_dir):
    lookup_keys = ["A", "a", "A ", "%", "faulty", "blank", 'say "hi"\\\n']
    stations = load(awkward_dir, "stations")
    expected = [
        (key, spark_max(r["tmax"] for r in stations if r["id"] == key))
        for key in lookup_keys
    ]
    assert_same_rows(station_max(spark, awkward_dir, lookup_keys), expected)


def test_lookup_uses_predicate_pushdown_and_column_pruning(spark, sample_dir):
    plan = get_physical_plan(
        highest_temperature(read_table(spark, sample_dir, "stations"), "A")
    )
    assert "EqualTo(id,A)" in plan
    assert "ReadSchema: struct<id:string,tmax:double>" in plan


def test_lookup_uses_table_state_as_of_request_time(spark, awkward_dir, as_if_large):
    table_names = ("lookup_requests", "stations", "readings")
    requests, stations, readings = (load(awkward_dir, name) for name in table_names)
    expected = []
    for request in requests:
        station_id, requested_at = request["station_id"], request["requested_at"]
        state = {
            (station_id, row["date"]): row["tmax"]
            for row in stations
            if station_id and row["id"] == station_id
        }
        state |= get_latest_degrees(
            row
            for row in readings
            if row["station_id"] == station_id and row["received_at"] <= requested_at
        )
        expected.append((request["request_id"], station_id, spark_max(state.values())))

    input_dfs = [read_table(spark, awkward_dir, name) for name in table_names]
    assert_same_rows(get_point_in_time_maxima(*input_dfs, levels_per_join=3), expected)


def test_readings_with_same_timestamp_become_visible_atomically(
    spark, tmp_path, as_if_large
):
    readings = [(seq, START_TIME, "2024-01-01", 500.0 - seq, "A") for seq in range(400)]
    requests = [
        (n, START_TIME - timedelta(microseconds=n % 2), "A") for n in range(400)
    ]
    source_dir = write_tables(tmp_path, readings=readings, lookup_requests=requests)
    expected = [(n, "A", None if n % 2 else 101.0) for n in range(400)]
    assert_same_rows(lookup_during_ingest(spark, source_dir), expected)
