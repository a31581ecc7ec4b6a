"""Streaming jobs, each consuming a full table in micro-batches until the input is drained."""

from pyspark.sql import DataFrame, SparkSession

from stationbook.jobs.ingest import reconcile_by_station
from stationbook.jobs.statistics import read_statistics
from stationbook.plans import shared_sql
from stationbook.plans.models import scoring_tree
from stationbook.plans.stores import open_output_store, open_seeded_store
from stationbook.sources.station_table import read_stations
from stationbook.sources.tables import read_table, stream_table
from stationbook.streaming import changes, drill, ingest, monitoring, serving


def ingest_continuous(
    spark: SparkSession, data_dir: str, store_path: str | None = None
) -> DataFrame:
    """Stream readings into the station table and topic log, and return the updated table."""
    store = open_seeded_store(spark, data_dir, store_path)
    job = ingest.build_ingest_job(stream_table(store, data_dir, "readings"), store.root)
    return read_stations(job.drain())


def ingest_restart(
    spark: SparkSession,
    data_dir: str,
    failing_batch: int = 1,
    store_path: str | None = None,
) -> DataFrame:
    """Simulate crash recovery, then reconcile the topic log, quarantine and table per station.

    The streaming ingest job crashes with input still unread and restarts from its checkpoint.
    """
    store = open_output_store(spark, store_path)
    job = ingest.build_ingest_job(stream_table(store, data_dir, "readings"), store.root)
    drill.crash_after_batch(job, failing_batch)
    return reconcile_by_station(job.drain())


INGEST_RECONCILIATION_SQL = f"""
WITH {shared_sql.READINGS_CTE}
SELECT station_id, published, quarantined, coalesce(table_rows, 0) AS table_rows, max_temp
FROM (SELECT coalesce(station_id, '') AS station_id, count(*) AS published,
             count(reason) AS quarantined FROM checked GROUP BY 1)
LEFT JOIN (SELECT id, count(*) AS table_rows, max(tmax) AS max_temp FROM latest GROUP BY id)
    ON id = station_id
"""


def stream_topic_to_stations(
    spark: SparkSession, data_dir: str, store_path: str | None = None
) -> DataFrame:
    """Upsert messages streamed from the JSON topic and return the updated station table."""
    store = open_seeded_store(spark, data_dir, store_path)
    job = ingest.build_topic_upsert_job(
        stream_table(store, data_dir, "topic_json"), store.root
    )
    return read_stations(job.drain())


TABLE_AFTER_TOPIC_SQL = f"""
WITH {shared_sql.JSON_REPORTS_CTE},
consumed AS (
    SELECT station_id AS id, date, degrees AS tmax, degrees - 5 AS tmin FROM last_reports)
SELECT * FROM consumed
UNION ALL SELECT id, date, tmax, tmin FROM stations ANTI JOIN consumed USING (id, date)
"""


def stream_latest(
    spark: SparkSession,
    data_dir: str,
    store_path: str | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Return the latest version of each station-day from the stateful job's change log."""
    store = open_output_store(spark, store_path)
    readings = stream_table(store, data_dir, "readings")
    job = changes.build_change_log_job(readings, store.root, state_partitions)
    return changes.read_latest_changes(job.drain())


LATEST_VERSIONS_SQL = (
    f"WITH {shared_sql.READINGS_CTE} SELECT id, date, tmax, tmin, seq FROM latest"
)


def stream_station_stats(
    spark: SparkSession, data_dir: str, store_path: str | None = None
) -> DataFrame:
    """Return the running count, average and maximum per station after the last micro-batch."""
    store = open_output_store(spark, store_path)
    job = ingest.build_statistics_job(
        stream_table(store, data_dir, "readings"), store.root
    )
    return read_statistics(job.drain())


FEED_STATISTICS_SQL = f"""
WITH {shared_sql.READINGS_CTE} SELECT id, {shared_sql.STATISTICS_COLUMNS} FROM latest GROUP BY id
"""


def stream_ingest_rate(
    spark: SparkSession, data_dir: str, store_path: str | None = None
) -> DataFrame:
    """Return the final counts of delivered, stored and rejected readings per arrival hour."""
    store = open_output_store(spark, store_path)
    job = monitoring.build_ingest_rate_job(
        stream_table(store, data_dir, "readings"), store.root
    )
    return job.drain().read(monitoring.HOURLY_COUNTS)


HOURLY_COUNTS_SQL = f"""
SELECT to_timestamp(floor(epoch(received_at) / 3600) * 3600) AS hour_start, count(*) AS delivered,
       count(DISTINCT seq) FILTER (reason IS NULL) AS stored,
       count(DISTINCT seq) FILTER (reason IS NOT NULL) AS rejected
FROM (SELECT *, {shared_sql.REJECTION_REASON} AS reason FROM readings) GROUP BY 1
"""


def stream_lookups(
    spark: SparkSession, data_dir: str, store_path: str | None = None
) -> DataFrame:
    """Serve a stream of maximum-temperature lookup requests and return the responses."""
    store = open_output_store(spark, store_path)
    requests = stream_table(store, data_dir, "lookup_requests")
    stations = read_table(spark, data_dir, "stations")
    job = serving.build_lookup_job(requests, stations, store.root)
    return job.drain().read(serving.ANSWERS)


SERVED_ANSWERS_SQL = """
SELECT request_id, station_id,
       CASE WHEN id IS NOT NULL THEN 'found' WHEN station_id <> '' THEN 'unknown' ELSE 'refused' END
           AS status,
       max_temp
FROM lookup_requests
LEFT JOIN (SELECT id, max(tmax) AS max_temp FROM stations WHERE id <> '' GROUP BY id)
    ON id = station_id
"""


def stream_record_alerts(
    spark: SparkSession, data_dir: str, store_path: str | None = None
) -> DataFrame:
    """Return alerts for streamed readings that exceed their station's stored record high."""
    store = open_output_store(spark, store_path)
    readings = stream_table(store, data_dir, "readings")
    stations = read_table(spark, data_dir, "stations")
    job = monitoring.build_record_alerts_job(readings, stations, store.root)
    return job.drain().read(monitoring.ALERTS)


RECORD_ALERTS_SQL = f"""
WITH {shared_sql.READINGS_CTE}
SELECT seq, id, date, tmax AS degrees, stored_max
FROM observed
JOIN (SELECT id, max(tmax) AS stored_max FROM stations WHERE NOT isnan(tmax) GROUP BY id) USING (id)
WHERE NOT isnan(tmax) AND tmax > stored_max
"""


def stream_scoring(
    spark: SparkSession,
    data_dir: str,
    model_path: str | None = None,
    store_path: str | None = None,
) -> DataFrame:
    """Score streamed readings with the saved tree and return the predictions."""
    tree = scoring_tree(spark, data_dir, model_path)
    store = open_output_store(spark, store_path)
    readings = stream_table(store, data_dir, "readings")
    job = serving.build_scoring_job(readings, tree, store.root)
    return job.drain().read(serving.SCORED_READINGS)
