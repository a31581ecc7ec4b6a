"""Read and write the Kafka topic and the Cassandra station table via their Spark connectors.

The connectors are separate packages, which ``spark-submit --packages`` must supply. Executors
connect to the services directly, and the connectors handle connections and retries.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationbook.schemas import STATION_COLUMNS, STATIONS_SCHEMA

_TABLE = "stations"


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic whose writes must be acknowledged by all in-sync replicas."""

    bootstrap_servers: Sequence[str]
    topic: str
    retries: int
    retry_backoff_ms: int
    connector: str

    def send(self, messages_df: DataFrame) -> None:
        """Publish ``msg_key`` and ``msg_value``, preserving per-task order even across retries."""
        producer_options = {
            "kafka.bootstrap.servers": ",".join(self.bootstrap_servers),
            "kafka.acks": "all",
            "kafka.retries": self.retries,
            "kafka.retry.backoff.ms": self.retry_backoff_ms,
            "kafka.enable.idempotence": self.retries > 0,
        }
        df = messages_df.select(
            F.col("msg_key").alias("key"), F.col("msg_value").alias("value")
        )
        df.write.format(self.connector).mode("append").save(
            topic=self.topic, **producer_options
        )

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream the topic from the earliest retained offsets, using the topic log schema."""
        consumer_options = {
            "kafka.bootstrap.servers": ",".join(self.bootstrap_servers),
            "subscribe": self.topic,
            "startingOffsets": "earliest",
        }
        return (
            spark.readStream.format(self.connector)
            .load(**consumer_options)
            .select(
                F.col("offset").alias("log_offset"),
                F.col("partition").cast("bigint").alias("log_partition"),
                F.col("timestamp").alias("logged_at"),
                F.col("key").alias("msg_key"),
                F.col("value").alias("msg_value"),
            )
        )


@dataclass(frozen=True)
class CassandraTable:
    """The station table in a replicated keyspace, partitioned by id and clustered by date."""

    contact_points: Sequence[str]
    port: int
    keyspace: str
    replication_factor: int
    connector: str
    username: str | None = None
    password: str | None = field(default=None, repr=False)

    def create_if_absent(
        self, spark: SparkSession, catalog: str = "stationbook_services"
    ) -> None:
        """Create the keyspace and table via the connector's catalog, preserving existing rows."""
        prefix = f"spark.sql.catalog.{catalog}"
        spark.conf.set(
            prefix, "com.datastax.spark.connector.datasource.CassandraCatalog"
        )
        for name, value in self._connection().items():
            spark.conf.set(f"{prefix}.{name}", value)
        for statement in self.definition(catalog):
            spark.sql(statement)

    def definition(self, catalog: str) -> list[str]:
        """Return the Spark SQL DDL statements for the keyspace and table."""
        keyspace = f"{catalog}.`{self.keyspace.replace('`', '``')}`"
        return [
            f"CREATE DATABASE IF NOT EXISTS {keyspace} WITH DBPROPERTIES "
            f"(class = 'SimpleStrategy', replication_factor = '{self.replication_factor:d}')",
            f"CREATE TABLE IF NOT EXISTS {keyspace}.{_TABLE} ({STATIONS_SCHEMA}) USING {self.connector} "
            "PARTITIONED BY (id) TBLPROPERTIES (clustering_key = 'date.asc')",
        ]

    def upsert(self, df: DataFrame) -> None:
        """Upsert rows by primary key. Keys must be unique within ``df``."""
        options = {**self._options(), "spark.cassandra.output.consistency.level": "ONE"}
        df.select(*STATION_COLUMNS).write.format(self.connector).mode("append").save(
            **options
        )

    def read(self, spark: SparkSession, consistency: str = "LOCAL_QUORUM") -> DataFrame:
        """Read the table. Writes use consistency ``ONE``, so only ``ALL`` rules out stale reads."""
        options = {
            **self._options(),
            "spark.cassandra.input.consistency.level": consistency,
        }
        return (
            spark.read.format(self.connector).load(**options).select(*STATION_COLUMNS)
        )

    def _options(self) -> dict[str, str]:
        return {**self._connection(), "keyspace": self.keyspace, "table": _TABLE}

    def _connection(self) -> dict[str, str]:
        settings = {
            "spark.cassandra.connection.host": ",".join(self.contact_points),
            "spark.cassandra.connection.port": str(self.port),
        }
        if self.username and self.password:
            settings["spark.cassandra.auth.username"] = self.username
            settings["spark.cassandra.auth.password"] = self.password
        return settings
