"""Tests for ingest outputs (topic log, quarantine, station table), limits, deduplication and sources."""

import math
from datetime import date

import pytest
from pyspark.sql import functions as F

from stationbook.jobs.ingest import (
    QUARANTINE,
    TOPIC_LOG,
    UNREADABLE_RECORDS,
    IngestOptions,
    ingest,
)
from stationbook.jobs.statistics import read_statistics
from stationbook.jobs.table import enable_statistics, load_history, upsert_readings
from stationbook.operators.feed import split_by_seq_range, limit_by_valid_count
from stationbook.plans import ingest as plans
from stationbook.plans.streams import LATEST_VERSIONS_SQL
from stationbook.schemas import REPORT_COLUMNS, REPORTS_SCHEMA, STATIONS_SCHEMA
from stationbook.session import JOB_ERRORS, create_small_dataframe
from stationbook.sources.report_files import ReportFiles, write_json_reports
from stationbook.sources.station_table import read_stations
from stationbook.sources.store import Store
from stationbook.sources.tables import read_table
from tests.support.brute_force import to_proto
from tests.support.compare import assert_matches_sql, assert_same_rows, collect_rows
from tests.support.tables import write_parquet_file

DAY, NEXT_DAY = date(2024, 1, 1), date(2024, 1, 2)
FEED = [
    (50, "2024-01-01", 7.0, "A"),
    (10, "2024-01-01", 9.0, "A"),
    (10, "2024-01-01", 9.0, "A"),
    (20, "2024-02-30", 1.0, "A"),
    (30, "2024-01-02", 8.0, "B"),
    (60, "2024-01-01", None, "A"),
]
EXPECTED_ROWS = [("A", DAY, 7.0, 2.0), ("B", NEXT_DAY, 8.0, 3.0)]


@pytest.fixture
def feed(spark):
    return create_small_dataframe(spark, FEED, REPORTS_SCHEMA)


def get_output_seqs(store):
    """Return two sorted lists of sequence numbers: published and quarantined."""
    published_df = store.read(TOPIC_LOG)
    quarantined_df = store.read(QUARANTINE)
    return (
        sorted(seq for (seq,) in collect_rows(published_df, "log_offset")),
        sorted(seq for (seq,) in collect_rows(quarantined_df, "seq")),
    )


def test_ingest_publishes_all_quarantines_invalid_and_stores_valid_readings(
    store, feed
):
    run = ingest(store, feed)
    assert (run.stored, run.rejected, run.first_seq, run.last_seq) == (3, 2, 10, 60)
    assert get_output_seqs(run.store) == ([10, 20, 30, 50, 60], [20, 60])
    assert_same_rows(
        run.store.read(QUARANTINE), [(*FEED[3], "date"), (*FEED[5], "degrees")]
    )
    assert_same_rows(read_stations(run.store), EXPECTED_ROWS)


def test_overlapping_out_of_order_runs_ingest_each_reading_exactly_once(store, feed):
    first_run = ingest(store, feed.filter("seq >= 30"))
    second_run = ingest(first_run.store, feed)
    third_run = ingest(second_run.store, feed)
    counts = [(run.stored, run.rejected) for run in (first_run, second_run, third_run)]
    assert counts == [(2, 1), (1, 1), (0, 0)]
    assert get_output_seqs(third_run.store) == ([10, 20, 30, 50, 60], [20, 60])
    assert third_run.store.marks == {"position": 60, "stored": 3}
    assert_same_rows(read_stations(third_run.store), EXPECTED_ROWS)


def test_ingest_stops_at_max_records_and_resumes(spark, store, feed):
    limited_run = ingest(store, feed, max_records=2)
    assert get_output_seqs(limited_run.store) == ([10, 20, 30], [20])
    resumed_run = ingest(Store.open(spark, store.root), feed, resume=True)
    assert (resumed_run.first_seq, resumed_run.stored) == (50, 1)
    assert_same_rows(read_stations(resumed_run.store), EXPECTED_ROWS)


@pytest.mark.parametrize(
    ("limit", "last_seq"),
    [(None, 60), (0, 60), (1, 10), (3, 50), (4, 60), (10**12, 60)],
)
def test_limit_counts_only_distinct_valid_readings(feed, limit, last_seq):
    assert limit_by_valid_count(feed, limit).agg(F.max("seq")).first()[0] == last_seq


def test_large_limit_cutoff_is_exact(spark):
    readings = spark.range(90_000).selectExpr(
        "id DIV 3 * 7 AS seq",
        "'2024-01-01' AS date",
        "1D AS degrees",
        "'A' AS station_id",
    )
    assert (
        limit_by_valid_count(readings, 25_000).agg(F.max("seq")).first()[0]
        == 24_999 * 7
    )


def test_small_limit_cutoff_is_exact_with_many_duplicates(spark):
    readings = spark.range(2_000).selectExpr(
        "id DIV 100 AS seq",
        "'2024-01-01' AS date",
        "1D AS degrees",
        "'A' AS station_id",
    )
    assert limit_by_valid_count(readings, 10).agg(F.max("seq")).first()[0] == 9


def test_seq_range_batches_are_ordered_and_cover_all_readings(feed):
    batch_seqs = [
        sorted(collect_rows(batch_df, "seq"))
        for batch_df in split_by_seq_range(feed, 3)
    ]
    assert batch_seqs == [[(10,), (10,), (20,)], [(30,)], [(50,), (60,)]]


def test_rejects_negative_limit_before_writing(store, feed, tmp_path):
    with pytest.raises(ValueError, match="negative"):
        ingest(store, feed, max_records=-1)
    assert not list(tmp_path.iterdir())


def test_mid_run_failure_leaves_table_unchanged(spark, store, feed):
    initial_store = ingest(store, feed).store
    failing_df = spark.range(100, 200).selectExpr(
        "id AS seq",
        "'2024-01-01' AS date",
        "if(id < 190, 1D, raise_error('lost')) AS degrees",
        "'A' AS station_id",
    )
    with pytest.raises(JOB_ERRORS):
        ingest(initial_store, failing_df)
    assert_same_rows(read_stations(Store.open(spark, store.root)), EXPECTED_ROWS)


def test_options_set_codec_partitions_and_tmin_offset(store, feed):
    options = IngestOptions(codec="proto", log_partitions=1, tmin_offset=1.0)
    updated_store = ingest(store, feed.filter("seq = 30"), options=options).store
    messages = collect_rows(
        updated_store.read(TOPIC_LOG), "log_partition", "msg_key", "msg_value"
    )
    assert messages == [(0, b"B", to_proto("2024-01-02", 8.0, "B"))]
    assert_same_rows(read_stations(updated_store), [("B", NEXT_DAY, 8.0, 7.0)])


def test_materialized_statistics_exclude_overwritten_values(spark, store, feed):
    history = [
        ("A", DAY, math.nan, 0.0),
        ("A", NEXT_DAY, 1.0, 0.0),
        ("C", DAY, None, None),
    ]
    store = enable_statistics(
        load_history(store, create_small_dataframe(spark, history, STATIONS_SCHEMA))
    ).commit()
    expected = [("A", 2, 4.0, 7.0), ("B", 1, 8.0, 8.0), ("C", 1, None, None)]
    updated_store = ingest(store, feed).store
    assert_same_rows(read_statistics(updated_store), expected)
    assert_same_rows(read_statistics(upsert_readings(updated_store, feed)), expected)


def test_open_snapshot_is_unchanged_while_new_readers_see_upserts(spark, store, feed):
    initial_store = upsert_readings(store, feed.filter("seq = 10")).commit()
    snapshot_df = read_stations(Store.open(spark, store.root))
    upsert_readings(initial_store, feed).commit()
    assert_same_rows(snapshot_df, [("A", DAY, 9.0, 4.0)])
    assert_same_rows(read_stations(Store.open(spark, store.root)), EXPECTED_ROWS)


def test_new_readers_see_rows_ingested_during_processing(spark, awkward_dir, store):
    plans.process_during_ingest(spark, awkward_dir, store_path=store.root)
    stations_df = read_stations(Store.open(spark, store.root))
    assert_matches_sql(stations_df, plans.INGESTED_TABLE_SQL, awkward_dir)


def test_writes_refreshed_maxima_for_all_stations(spark, awkward_dir, store):
    plans.station_max_changes(spark, awkward_dir, store.root)
    maxima_sql = f"SELECT id, max_temp FROM ({plans.INGESTED_STATISTICS_SQL})"
    maxima_df = Store.open(spark, store.root).read(plans.STATION_MAXIMA)
    assert_matches_sql(maxima_df, maxima_sql, awkward_dir)


def test_report_directory_ingest_matches_table_ingest(spark, awkward_dir, tmp_path):
    write_json_reports(
        read_table(spark, awkward_dir, "readings"), str(tmp_path / "reports")
    )
    ingested_df = plans.ingest_report_folder(spark, str(tmp_path / "reports"))
    assert_matches_sql(ingested_df, LATEST_VERSIONS_SQL, awkward_dir)


def test_json_report_round_trip_is_lossless(spark, awkward_dir, tmp_path):
    readings = read_table(spark, awkward_dir, "readings")
    write_json_reports(readings, str(tmp_path / "reports"))
    expected = [(*row, None) for row in collect_rows(readings, *REPORT_COLUMNS)]
    assert_same_rows(ReportFiles(str(tmp_path / "reports")).read(spark), expected)


def test_corrupt_lines_are_dead_lettered_once(spark, store, tmp_path):
    # These lines are corrupted on purpose.
    corrupt_lines = [
        b'{"seq": 2, "date',
        b'{"seq": "3"}',
        b'{"seq": 9223372036854775808}',
        b'{"degrees": 1}',
        b'{"seq": 4, "date": "\xff"}',
    ]
    valid_line = b'{"seq": 1, "date": "2024-01-01", "degrees": 7, "station_id": "A"}'
    wrong_type_line = (
        b'{"seq": 5, "date": "2024-01-01", "degrees": "7", "station_id": "A"}'
    )
    (tmp_path / "reports.json").write_bytes(
        b"\n".join([valid_line, b"", *corrupt_lines, wrong_type_line])
    )
    reports = ReportFiles(str(tmp_path / "reports.json")).read(spark)
    first_run = ingest(store, reports)
    second_run = ingest(first_run.store, reports)
    assert (first_run.unreadable, second_run.unreadable) == (len(corrupt_lines), 0)
    updated_store = second_run.store
    assert_same_rows(
        updated_store.read(UNREADABLE_RECORDS), [(line,) for line in corrupt_lines]
    )
    assert get_output_seqs(updated_store) == ([1, 5], [5])
    assert_same_rows(read_stations(updated_store), EXPECTED_ROWS[:1])


def test_parquet_record_with_null_seq_is_dead_lettered(spark, store, tmp_path):
    write_parquet_file(
        tmp_path / "reports.parquet",
        REPORTS_SCHEMA,
        [*FEED, (None, "2024-01-01", 99.0, "A")],
    )
    source = ReportFiles(str(tmp_path / "reports.parquet"), "parquet")
    updated_store = ingest(store, source.read(spark)).store
    assert updated_store.row_count(UNREADABLE_RECORDS) == 1
    assert_same_rows(read_stations(updated_store), EXPECTED_ROWS)


def test_orc_files_are_read_with_the_declared_schema(spark, store, feed, tmp_path):
    feed.select("station_id", "degrees", "date", "seq").write.orc(
        str(tmp_path / "reports")
    )
    updated_store = ingest(
        store, ReportFiles(str(tmp_path / "reports"), "orc").read(spark)
    ).store
    assert_same_rows(read_stations(updated_store), EXPECTED_ROWS)


def test_rejects_unknown_report_format():
    with pytest.raises(ValueError, match="unknown report format"):
        ReportFiles("anywhere", "xml")
