"""Tests for ingestion into Kafka and Cassandra, using fake Spark data sources as connectors.

The fakes record the writes they receive. Hosts and credentials are dummy values.
"""

import pickle
import time
from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    SimpleDataSourceStreamReader,
    WriterCommitMessage,
)

from stationbook.application import StationMaxResult, Application
from stationbook.config import apply_overrides
from stationbook.jobs.ingest import QUARANTINE
from stationbook.jobs.live import UNSENT_MESSAGES, split_ordered_batches
from stationbook.schemas import REPORTS_SCHEMA, STATIONS_SCHEMA
from stationbook.sources.services import CassandraTable, KafkaTopic
from stationbook.sources.station_table import read_stations
from stationbook.streaming.ingest import build_topic_upsert_job
from tests.support.brute_force import from_json
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.tables import write_parquet_file

DAY = date(2024, 1, 1)
FEED = [
    (3, "2024-01-01", 7.0, "A"),
    (1, "2024-01-01", 9.0, "A"),
    (1, "2024-01-01", 9.0, "A"),
    (2, "never", 1.0, "A"),
]


def register_fake_data_sources(spark, output_dir):
    """Register ``recorder``, which saves writes for reading, and ``outage``, which fails them."""

    class Writer(DataSourceWriter):
        def __init__(self, options):
            self.options = dict(options)

        def write(self, rows):
            payload = pickle.dumps((self.options, [tuple(row) for row in rows]))
            sink_type = "topic" if "topic" in self.options else "table"
            (output_dir / f"{sink_type}-{time.time_ns()}").write_bytes(payload)
            return WriterCommitMessage()

    class Reader(DataSourceReader):
        def read(self, partition):
            writes = (
                pickle.loads(file.read_bytes())
                for file in sorted(output_dir.glob("table-*"))
            )
            yield from {row[:2]: row for _, rows in writes for row in rows}.values()

    class Recorder(DataSource):
        def schema(self):
            return STATIONS_SCHEMA

        def writer(self, schema, overwrite):
            return Writer(self.options)

        def reader(self, schema):
            return Reader()

    class Outage(DataSource):
        def writer(self, schema, overwrite):
            raise ConnectionError("no broker answers")

    spark.dataSource.register(Recorder)
    spark.dataSource.register(Outage)


def read_recorded_writes(output_dir, sink_type):
    """Return the options of the last topic or table write, and all rows in write order."""
    writes = [
        pickle.loads(file.read_bytes())
        for file in sorted(output_dir.glob(f"{sink_type}-*"))
    ]
    return writes[-1][0], [row for _, rows in writes for row in rows]


@pytest.fixture
def application_with(spark, tmp_path, monkeypatch):
    """Return a factory for applications on the services backend with a given Kafka connector."""
    register_fake_data_sources(spark, tmp_path)
    write_parquet_file(tmp_path / "reports.parquet", REPORTS_SCHEMA, FEED)
    monkeypatch.setattr(CassandraTable, "create_if_absent", lambda *_: None)

    def make_application(topic_connector):
        overrides = {
            "backend": "services",
            "source": {"path": str(tmp_path / "reports.parquet"), "format": "parquet"},
            "store": {"path": str(tmp_path / "store")},
            "model": {"path": str(tmp_path / "model")},
            "kafka": {
                "connector": topic_connector,
                "bootstrap_servers": ["one:1", "two:2"],
            },
            "cassandra": {
                "connector": "recorder",
                "username": "someone",
                "password": "made-up",
            },
        }
        return Application(spark, apply_overrides(overrides))

    return make_application


def test_ingest_publishes_readings_in_order_and_stores_latest(
    application_with, tmp_path
):
    application = application_with("recorder")
    result = application.ingest()
    assert (result.stored, result.rejected, result.store.marks["position"]) == (2, 1, 3)
    assert collect_rows(result.store.read(QUARANTINE), "seq", "reason") == [(2, "date")]

    producer_options, messages = read_recorded_writes(tmp_path, "topic")
    assert [(key, from_json(value)["degrees"]) for key, value in messages] == [
        (b"A", degrees) for degrees in (9.0, 1.0, 7.0)
    ]
    assert producer_options == {
        "topic": "temperatures",
        "kafka.bootstrap.servers": "one:1,two:2",
        "kafka.acks": "all",
        "kafka.retries": "10",
        "kafka.retry.backoff.ms": "500",
        "kafka.enable.idempotence": "true",
    }

    cassandra_options, rows = read_recorded_writes(tmp_path, "table")
    assert rows == [("A", DAY, 7.0, 2.0)]
    assert (cassandra_options["keyspace"], cassandra_options["table"]) == (
        "weather",
        "stations",
    )
    assert cassandra_options["spark.cassandra.auth.username"] == "someone"
    assert application.highest_temperature("A") == StationMaxResult(7.0, cached=False)
    assert_same_rows(application.process().statistics, [("A", 1, 7.0, 7.0)])


def test_kafka_outage_does_not_block_table_writes_or_lose_messages(
    application_with, tmp_path
):
    application = application_with("outage")
    application.ingest(max_records=1)
    unsent_df = application.ingest(resume=True).store.read(UNSENT_MESSAGES)
    assert_same_rows(unsent_df.select("log_offset"), [(1,), (2,), (3,)])
    assert_same_rows(application.stations(), [("A", DAY, 7.0, 2.0)])

    assert (
        application_with("recorder")
        .ingest(resume=True)
        .store.row_count(UNSENT_MESSAGES)
        == 0
    )
    _, messages = read_recorded_writes(tmp_path, "topic")
    assert [from_json(value)["degrees"] for _, value in messages] == [9.0, 1.0, 7.0]


def test_hot_key_is_split_into_bounded_ordered_batches(spark):
    offset = (F.col("id") * F.col("id")).alias("log_offset")
    key = F.lit(b"A").alias("msg_key")
    messages_df = spark.range(1_000).select(offset, key).repartition(4)
    batches = [
        collect_rows(df, "log_offset")
        for df in split_ordered_batches(messages_df, 1_000, 300)
    ]
    assert sum(batches, []) == [(i * i,) for i in range(1_000)]
    assert max(map(len, batches)) <= 300


def test_kafka_stream_upserts_into_station_table(spark, store):
    value = b'{"date": "2024-01-01", "degrees": 7, "station_id": "A"}'
    message = (b"A", value, 3, 41, datetime(2024, 1, 1, tzinfo=timezone.utc))

    class Consumer(SimpleDataSourceStreamReader):
        def initialOffset(self):
            return {"next": 0}

        def read(self, start):
            return iter([message][start["next"] :]), {"next": 1}

    class Broker(DataSource):
        def schema(self):
            return "key binary, value binary, partition int, offset bigint, timestamp timestamp"

        def simpleStreamReader(self, schema):
            return Consumer()

    spark.dataSource.register(Broker)
    topic = KafkaTopic(**apply_overrides({"kafka": {"connector": "broker"}})["kafka"])
    final_store = build_topic_upsert_job(topic.stream(spark), store.root).drain()
    assert_same_rows(read_stations(final_store, "seq"), [("A", DAY, 7.0, 2.0, 41)])


def test_cassandra_ddl_sets_replication_and_clustering():
    table = CassandraTable(
        **apply_overrides({"cassandra": {"password": "made-up"}})["cassandra"]
    )
    keyspace_ddl, table_ddl = table.definition("services")
    assert (
        "IF NOT EXISTS services.`weather`" in keyspace_ddl
        and "replication_factor = '3'" in keyspace_ddl
    )
    assert (
        "PARTITIONED BY (id)" in table_ddl
        and "clustering_key = 'date.asc'" in table_ddl
    )
    assert "made-up" not in repr(table)
