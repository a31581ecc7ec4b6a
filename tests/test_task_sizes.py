"""Tests that sorting a large station table adds tasks while rows per task stay bounded."""

import re

import pytest
from pyspark.sql import functions as F

from stationbook.jobs.statistics import read_statistics
from stationbook.jobs.table import enable_statistics, load_history, upsert
from stationbook.operators.sizing import TASK_ROWS_CONF
from stationbook.session import overriding
from stationbook.sources import store as store_module
from stationbook.sources.layout import cluster_by_station, inspect_file_layout
from stationbook.sources.station_table import STATION_TABLE, compact, read_stations
from stationbook.sources.store import Store
from tests.support.compare import assert_same_rows, get_physical_plan, collect_rows
from tests.support.work import measured_work

ROWS_PER_TASK, DAYS = 200, 10
MAX_ROWS_PER_TASK = 2 * ROWS_PER_TASK


@pytest.fixture(autouse=True)
def small_tasks(spark):
    conf = {TASK_ROWS_CONF: str(ROWS_PER_TASK), "spark.sql.files.openCostInBytes": "1"}
    with overriding(spark, conf):
        yield


@pytest.fixture
def history(spark):
    """Return a single-partition DataFrame too large for one task per core or shuffle partition."""
    row_count = 4 * ROWS_PER_TASK * max(spark.sparkContext.defaultParallelism, 8)
    return spark.range(row_count, numPartitions=1).selectExpr(
        f"concat('S', id div {DAYS}) AS id",
        f"date_add(DATE '2024-01-01', int(id % {DAYS})) AS date",
        "0D AS tmax",
        "0D AS tmin",
    )


def make_corrections(history_df, seq):
    """Return an update for every row, with both its sequence number and ``tmax`` set to ``seq``."""
    return history_df.withColumns(
        {"tmax": F.lit(float(seq)), "seq": F.lit(seq).cast("bigint")}
    )


def test_compaction_and_snapshot_read_limit_rows_per_task(spark, store, history):
    store = upsert(load_history(store, history), make_corrections(history, 1)).commit()
    snapshot_df = read_stations(store)
    with measured_work(spark) as compaction_metrics:
        compacted = compact(store)
    with measured_work(spark) as read_metrics:
        snapshot_rows = collect_rows(snapshot_df)
    assert 0 < compaction_metrics.most_rows_shuffled_to_a_task <= MAX_ROWS_PER_TASK
    assert 0 < read_metrics.most_rows_shuffled_to_a_task <= MAX_ROWS_PER_TASK
    assert (
        compaction_metrics.rows_shuffled
        == read_metrics.rows_shuffled
        == store.row_count(STATION_TABLE)
    )
    expected = collect_rows(make_corrections(history, 1).drop("seq"))
    assert_same_rows(snapshot_rows, expected)
    assert_same_rows(read_stations(compacted), expected)


def test_compaction_sorts_once_and_writes_files_in_key_order(
    store, history, monkeypatch
):
    store = upsert(load_history(store, history), make_corrections(history, 1)).commit()
    plans, original_write = [], Store._write

    def capture_plan_and_write(self, dataset, df):
        plans.append(get_physical_plan(df))
        return original_write(self, dataset, df)

    monkeypatch.setattr(Store, "_write", capture_plan_and_write)
    assert set(collect_rows(inspect_file_layout(compact(store)), "in_order")) == {
        (True,)
    }
    assert [
        len(re.findall(r"^\(\d+\) Sort\b", plan, re.MULTILINE)) for plan in plans
    ] == [1]


def test_merging_parts_limits_rows_per_task(spark, store, history, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_PARTS", 2)
    store = upsert(
        upsert(store, make_corrections(history, 2)), make_corrections(history, 1)
    )
    with measured_work(spark) as metrics:
        store = upsert(store, make_corrections(history, 0))
    assert 0 < metrics.most_rows_shuffled_to_a_task <= MAX_ROWS_PER_TASK
    assert_same_rows(
        read_stations(store), collect_rows(make_corrections(history, 2).drop("seq"))
    )


def test_statistics_refresh_limits_rows_per_task(spark, store, history):
    store = enable_statistics(load_history(store, history))
    no_coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with overriding(spark, no_coalesce_conf), measured_work(spark) as metrics:
        store = upsert(store, make_corrections(history, 1))
    assert 0 < metrics.most_rows_shuffled_to_a_task <= MAX_ROWS_PER_TASK
    expected = [
        (station_id, DAYS, 1.0, 1.0)
        for (station_id,) in set(collect_rows(history, "id"))
    ]
    assert_same_rows(read_statistics(store), expected)


@pytest.mark.parametrize("in_one_piece", [False, True])
def test_load_history_limits_rows_per_task_and_shuffles_only_unsplittable_input(
    spark, store, history, tmp_path, in_one_piece
):
    path = str(tmp_path / "history")
    history.write.option("maxRecordsPerFile", 0 if in_one_piece else 100).parquet(path)
    with measured_work(spark) as metrics:
        store = load_history(store, spark.read.parquet(path))
    assert 0 < metrics.most_rows_written_by_a_task <= MAX_ROWS_PER_TASK
    assert (metrics.rows_shuffled >= history.count()) == in_one_piece
    assert spark.conf.get("spark.sql.files.minPartitionNum", None) is None
    assert_same_rows(read_stations(store), collect_rows(history))


def test_load_history_preserves_clustering_and_limits_rows_per_task(
    spark, store, history
):
    with measured_work(spark) as metrics:
        store = load_history(store, cluster_by_station(history))
    assert 0 < metrics.most_rows_written_by_a_task <= MAX_ROWS_PER_TASK
    assert set(
        collect_rows(inspect_file_layout(store), "row_count", "files", "in_order")
    ) == {(DAYS, 1, True)}
