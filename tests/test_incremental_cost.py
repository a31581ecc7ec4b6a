"""Tests that the cost of a run or lookup scales with its own size rather than the stored history."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from stationbook.jobs.ingest import TOPIC_LOG, ingest
from stationbook.jobs.statistics import STATISTICS, read_statistics
from stationbook.jobs.table import enable_statistics, load_history, upsert_readings
from stationbook.operators.statistics import summarise
from stationbook.schemas import REPORTS_SCHEMA
from stationbook.session import create_small_dataframe
from stationbook.sources import store as store_module
from stationbook.sources.station_table import read_station, read_stations
from stationbook.sources.store import Store
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.work import measured_work

STATION_COUNT, DAYS = 500, 720


def generate_feed(spark, row_count, day="2024-01-01"):
    return spark.range(row_count).selectExpr(
        "id AS seq",
        f"'{day}' AS date",
        "double(id % 7) AS degrees",
        f"concat('S', id % {STATION_COUNT}) AS station_id",
    )


@pytest.fixture(scope="module")
def history(spark):
    """Return two years of daily records per station, in an order uncorrelated with the key."""
    return (
        spark.range(STATION_COUNT * DAYS, numPartitions=2)
        .sortWithinPartitions(F.xxhash64("id"))
        .selectExpr(
            f"concat('S', id % {STATION_COUNT}) AS id",
            f"date_add(DATE '2022-01-01', int(id DIV {STATION_COUNT})) AS date",
            "double(id % 41) AS tmax",
            "0D AS tmin",
        )
    )


def test_deduplication_cost_stays_low_with_tenfold_history(spark, tmp_path):
    shuffled_row_counts = []
    for size in (20_000, 200_000):
        store = ingest(
            Store.open(spark, str(tmp_path / str(size))), generate_feed(spark, size)
        ).store
        rows = [(0, "2024-01-01", 0.0, "S0"), (size, "2024-01-02", 1.0, "S0")]
        with measured_work(spark) as metrics:
            run = ingest(store, create_small_dataframe(spark, rows, REPORTS_SCHEMA))
        assert (run.stored, run.store.row_count(TOPIC_LOG)) == (1, size + 1)
        assert metrics.rows_read < size / 20
        shuffled_row_counts.append(metrics.rows_shuffled)
    assert max(shuffled_row_counts) < 12


def test_deduplicates_extreme_and_sparse_sequence_numbers(spark, store, as_if_large):
    seqs = [-(2**63), -65, -64, -1, 0, 63, 64, 10**12, 2**63 - 1]
    readings = create_small_dataframe(
        spark, [(seq, "2024-01-01", 1.0, "A") for seq in seqs], REPORTS_SCHEMA
    )
    first_run = ingest(store, readings.filter(F.col("seq").isin(seqs[::2])))
    second_run = ingest(first_run.store, readings)
    assert (
        first_run.stored,
        second_run.stored,
        ingest(second_run.store, readings).stored,
    ) == (5, 4, 0)
    assert_same_rows(
        second_run.store.read(TOPIC_LOG).select("log_offset"), [(seq,) for seq in seqs]
    )


def test_initial_ingest_scans_feed_four_times(spark, store, tmp_path):
    generate_feed(spark, 100_000).write.parquet(str(tmp_path / "feed"))
    readings = spark.read.parquet(str(tmp_path / "feed"))
    with measured_work(spark) as metrics:
        ingest(store, readings)
    assert metrics.rows_read // 100_000 == 4


def test_single_day_upsert_recomputes_only_affected_month(spark, store, history):
    store = enable_statistics(load_history(store, history)).commit()
    with measured_work(spark) as metrics:
        store = upsert_readings(
            store, generate_feed(spark, STATION_COUNT, "2023-12-25")
        ).commit()
    assert metrics.rows_read < STATION_COUNT * DAYS / 10
    assert metrics.rows_shuffled < STATION_COUNT * 31
    assert_same_rows(
        read_statistics(store), collect_rows(summarise(read_stations(store))), 1e-9
    )


def test_statistics_append_only_updated_stations_and_survive_compaction(
    spark, store, monkeypatch
):
    monkeypatch.setattr(store_module, "MAX_PARTS", 2)
    store = upsert_readings(enable_statistics(store), generate_feed(spark, 9))
    for report in [
        (20, "2024-02-01", 50.0),
        (21, "2024-03-01", 4.0),
        (22, "2024-02-01", 2.0),
    ]:
        store = upsert_readings(
            store, create_small_dataframe(spark, [(*report, "S3")], REPORTS_SCHEMA)
        )
        assert store.parts_of(STATISTICS)[-1].rows == 1
    assert ("S3", 3, 3.0, 4.0) in collect_rows(read_statistics(store))
    assert_same_rows(
        read_statistics(store), collect_rows(summarise(read_stations(store)))
    )


def test_keyed_read_skips_most_rows_after_unsorted_load(spark, store, history):
    store = upsert_readings(
        load_history(store, history), generate_feed(spark, STATION_COUNT)
    ).commit()
    with measured_work(spark) as metrics:
        dates = collect_rows(read_station(store, "S250"), "date")
    assert len(dates) == DAYS + 1 and max(dates) == (date(2024, 1, 1),)
    assert metrics.rows_read < STATION_COUNT * DAYS / 20
