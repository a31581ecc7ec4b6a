"""Storage backends for the topic and station table: a file-based store, or Kafka and Cassandra."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationbook.config import Config
from stationbook.jobs.ingest import IngestOptions, IngestRun, ingest
from stationbook.jobs.live import ingest_live
from stationbook.session import checkpoint_dataframe
from stationbook.sources.services import CassandraTable, KafkaTopic
from stationbook.sources.station_table import compact, read_station, read_stations
from stationbook.sources.store import Store


@dataclass(frozen=True)
class FileBackend:
    """Keeps the topic log, quarantine and table as datasets in the store."""

    options: IngestOptions

    def ingest(
        self, store: Store, readings: DataFrame, max_records: int | None, resume: bool
    ) -> IngestRun:
        """Ingest the readings that are not yet in the store."""
        return ingest(store, readings, max_records, resume, self.options)

    def newest(self, store: Store) -> DataFrame:
        """Read the table, including all completed writes."""
        return read_stations(store)

    def station(self, store: Store, station_id: str) -> DataFrame:
        """Read one station's latest rows by key."""
        return read_station(store, station_id)

    def snapshot(self, store: Store) -> DataFrame:
        """Return a snapshot of the table. Every store version is isolated from later writes."""
        return read_stations(store)

    def compact(self, store: Store) -> None:
        """Compact all changes into the table to avoid merging them on read."""
        compact(store)


@dataclass(frozen=True)
class ServiceBackend:
    """Keeps the topic in Kafka, the table in Cassandra, and quarantine and position in the store."""

    options: IngestOptions
    topic: KafkaTopic
    table: CassandraTable

    def ingest(
        self, store: Store, readings: DataFrame, max_records: int | None, resume: bool
    ) -> IngestRun:
        """Publish the readings to the topic and upsert them into the table."""
        return ingest_live(
            store, readings, self.topic, self.table, max_records, resume, self.options
        )

    def newest(self, store: Store) -> DataFrame:
        """Read the table at consistency level ``ALL``."""
        return self.table.read(store.spark, consistency="ALL")

    def station(self, store: Store, station_id: str) -> DataFrame:
        """Read one station's latest rows, which form a single Cassandra partition."""
        return self.newest(store).filter(F.col("id") == station_id)

    def snapshot(self, store: Store) -> DataFrame:
        """Return a checkpointed copy of the table so that reads are repeatable."""
        return checkpoint_dataframe(self.table.read(store.spark))

    def compact(self, store: Store) -> None:
        """Do nothing, since Cassandra handles its own compaction."""


def open_backend(spark: SparkSession, config: Config) -> FileBackend | ServiceBackend:
    """Return the configured backend, creating the Cassandra keyspace and table if needed."""
    options = IngestOptions(**config["ingest"])
    if config["backend"] == "files":
        return FileBackend(options)
    table = CassandraTable(**config["cassandra"])
    table.create_if_absent(spark)
    return ServiceBackend(options, KafkaTopic(**config["kafka"]), table)
