"""Streaming jobs that update the station table from readings or a topic."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationbook.jobs.ingest import IngestOptions, ingest
from stationbook.jobs.statistics import STATISTICS
from stationbook.jobs.table import enable_statistics, upsert, upsert_readings
from stationbook.jobs.topics import DEAD_LETTERS
from stationbook.operators.messages import (
    LOG_ORDER,
    decode_json_messages,
    compact_messages,
)
from stationbook.operators.readings import derive_temperature_columns
from stationbook.sources.station_table import STATION_TABLE
from stationbook.sources.store import Store
from stationbook.streaming.runner import StreamJob


def build_ingest_job(
    readings_df: DataFrame, root: str, options: IngestOptions = IngestOptions()
) -> StreamJob:
    """Build a job that ingests each micro-batch of readings, creating the table first if needed."""
    store = Store.open(readings_df.sparkSession, root)
    if not store.has(STATION_TABLE):
        store.emptied(STATION_TABLE).commit()
    return StreamJob(
        readings_df,
        root,
        lambda store, batch_df: ingest(store, batch_df, options=options),
    )


def build_topic_upsert_job(messages_df: DataFrame, root: str) -> StreamJob:
    """Build a job that upserts valid messages from a JSON topic and dead-letters the rest.

    The highest offset wins, with ties broken by highest log partition, regardless of batch order.
    """

    def process_batch(store: Store, batch_df: DataFrame) -> None:
        latest_df, invalid_df = compact_messages(
            decode_json_messages(batch_df), LOG_ORDER, "degrees"
        )
        changes_df = latest_df.select(
            F.col("station_id").alias("id"),
            "date",
            *derive_temperature_columns(F.col("degrees")),
            F.col("log_offset").alias("seq"),
            F.col("log_partition").alias("tiebreak"),
        )
        upsert(store, changes_df, alongside={DEAD_LETTERS: invalid_df}).commit()

    return StreamJob(messages_df, root, process_batch)


def build_statistics_job(readings_df: DataFrame, root: str) -> StreamJob:
    """Build a job that publishes station statistics after each batch, retracting superseded values.

    The station table in the same store holds the state needed for retractions.
    """
    store = Store.open(readings_df.sparkSession, root)
    if not store.has(STATISTICS):
        enable_statistics(store).commit()
    return StreamJob(
        readings_df,
        root,
        lambda store, batch_df: upsert_readings(store, batch_df).commit(),
    )
