"""Tests that a stream restarted on the same store processes exactly the input added since its last run."""

import os

import pyarrow.parquet as pq
import pytest

from stationbook.plans import streams
from stationbook.plans.ingest import INGESTED_TABLE_SQL
from stationbook.sources import tables
from stationbook.sources.tables import ChangedSourceError, stream_table
from stationbook.streaming.runner import StreamJob
from tests.support.compare import assert_same_rows, collect_rows, run_sql
from tests.support.tables import START_TIME, write_edge_case_tables, write_tables

TABLE_AND_SQL = {
    streams.ingest_continuous: ("readings", INGESTED_TABLE_SQL),
    streams.ingest_restart: ("readings", streams.INGEST_RECONCILIATION_SQL),
    streams.stream_topic_to_stations: ("topic_json", streams.TABLE_AFTER_TOPIC_SQL),
    streams.stream_latest: ("readings", streams.LATEST_VERSIONS_SQL),
    streams.stream_station_stats: ("readings", streams.FEED_STATISTICS_SQL),
    streams.stream_ingest_rate: ("readings", streams.HOURLY_COUNTS_SQL),
    streams.stream_lookups: ("lookup_requests", streams.SERVED_ANSWERS_SQL),
    streams.stream_record_alerts: ("readings", streams.RECORD_ALERTS_SQL),
    streams.stream_scoring: ("readings", None),
}


class GrowingTable:
    """An edge-case dataset in which one table is a directory populated a quarter of its rows at a time."""

    def __init__(self, directory, name):
        directory.mkdir()
        self.data_dir = write_edge_case_tables(directory)
        self.path = directory / f"{name}.parquet"
        self.rows = pq.read_table(self.path)
        self.path.unlink()
        self.path.mkdir()

    def add(self, *file_indices):
        for file_index in file_indices:
            file_path = self.path / f"{file_index}.parquet"
            pq.write_table(
                self.rows.take(list(range(file_index, len(self.rows), 4))), file_path
            )
            # Simulate a file copied from an archive, which keeps its old modification time.
            if file_index == 3:
                os.utime(file_path, (1, 1))


@pytest.mark.parametrize("query", TABLE_AND_SQL, ids=lambda query: query.__name__)
def test_incremental_runs_match_full_recompute(
    spark, awkward_dir, tmp_path, store, query
):
    name, sql = TABLE_AND_SQL[query]
    table = GrowingTable(tmp_path / "tables", name)
    for file_indices in ([0], [1], [2, 3]):
        table.add(*file_indices)
        resumed_df = query(spark, table.data_dir, store_path=store.root)
    expected = run_sql(sql, awkward_dir) if sql else query(spark, awkward_dir)
    assert_same_rows(
        resumed_df, collect_rows(expected, *resumed_df.columns), tolerance=1e-9
    )


def test_rejects_modified_single_file_source(spark, tmp_path, store):
    source_dir = write_tables(tmp_path, lookup_requests=[(1, START_TIME, "A")])
    streams.stream_lookups(spark, source_dir, store.root)
    write_tables(tmp_path, lookup_requests=[(1, START_TIME, "A"), (2, START_TIME, "B")])
    with pytest.raises(ChangedSourceError):
        streams.stream_lookups(spark, source_dir, store.root)


def test_micro_batch_size_is_capped_by_max_files_per_batch(
    tmp_path, store, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_FILES_PER_BATCH", 1)
    table = GrowingTable(tmp_path / "tables", "lookup_requests")
    batch_sizes = []
    table.add(0, 1, 2, 3)
    stream = stream_table(store, table.data_dir, "lookup_requests", batches=1)
    StreamJob(
        stream, store.root, lambda _, batch_df: batch_sizes.append(batch_df.count())
    ).drain()
    assert batch_sizes == [len(table.rows) // 4] * 4
