"""Ingest job: publish every reading, quarantine the invalid ones and upsert the valid ones.

The topic log, quarantine, table and checkpoint position are written in one atomic store commit.
A failed run commits nothing, the three outputs stay consistent, and reruns are idempotent.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from stationbook.jobs.table import upsert
from stationbook.operators.feed import validate_max_records, limit_by_valid_count
from stationbook.operators.messages import LOG_PARTITIONS, to_messages
from stationbook.operators.readings import (
    TMIN_OFFSET,
    get_latest_observations,
    get_rejected_readings,
)
from stationbook.operators.repeats import SEQ_MASKS_SCHEMA, Deliveries, merge_masks
from stationbook.schemas import MESSAGES_SCHEMA, REPORT_COLUMNS, REPORTS_SCHEMA
from stationbook.sources.report_files import UNREADABLE
from stationbook.sources.station_table import PAGE_ROWS, read_stations
from stationbook.sources.store import Dataset, Store

log = logging.getLogger(__name__)

TOPIC_LOG = Dataset(
    "topic", MESSAGES_SCHEMA, partition_by=("log_partition",), sort_by=("log_offset",)
)
QUARANTINE = Dataset("quarantine", f"{REPORTS_SCHEMA}, reason string")
UNREADABLE_RECORDS = Dataset("unreadable", f"{UNREADABLE} binary")
# Bitmasks of the seqs that the store's job has already processed, used for deduplication.
SEEN_SEQS = Dataset(
    "seen", SEQ_MASKS_SCHEMA, sort_by=("block",), merge=merge_masks, page_rows=PAGE_ROWS
)


@dataclass(frozen=True)
class IngestOptions:
    """Options for converting readings to messages and table rows. Keep them fixed per store."""

    codec: str = "json"
    log_partitions: int = LOG_PARTITIONS
    tmin_offset: float = TMIN_OFFSET


@dataclass(frozen=True)
class IngestRun:
    """Result of an ingest run: the updated store, record counts and the seq range processed."""

    store: Store
    stored: int
    rejected: int
    unreadable: int
    first_seq: int | None
    last_seq: int | None


def ingest(
    store: Store,
    readings: DataFrame,
    max_records: int | None = None,
    resume: bool = False,
    options: IngestOptions = IngestOptions(),
) -> IngestRun:
    """Ingest the readings that are not yet in the store, in arrival order, and commit.

    The run stops once it has stored ``max_records`` readings; None and 0 mean no limit. With
    ``resume`` it starts after the highest seq ingested so far instead of deduplicating against
    earlier runs, which suits an append-only source.
    """
    batch = _select_batch(store, filter_readable(readings), max_records, resume)
    seq_range = Observation()
    messages = to_messages(batch, options.codec, options.log_partitions).observe(
        seq_range,
        F.min("log_offset").alias("first_seq"),
        F.max("log_offset").alias("last_seq"),
    )
    staged = upsert(
        store,
        get_latest_observations(batch.rows, options.tmin_offset),
        {
            TOPIC_LOG: messages,
            SEEN_SEQS: batch.masks.rows,
            **build_quarantine_outputs(store, readings, batch.rows),
        },
    )
    published_count = staged.row_count(TOPIC_LOG) - store.row_count(TOPIC_LOG)
    return commit_run(store, staged, published_count, **seq_range.get)


def commit_run(
    before: Store,
    staged: Store,
    reading_count: int,
    first_seq: int | None,
    last_seq: int | None,
) -> IngestRun:
    """Commit and report a run that processed ``reading_count`` distinct readings.

    The commit records ``position``, the highest seq so far, and the cumulative ``stored`` count.
    """
    rejected_count = staged.row_count(QUARANTINE) - before.row_count(QUARANTINE)
    unreadable_count = staged.row_count(UNREADABLE_RECORDS) - before.row_count(
        UNREADABLE_RECORDS
    )
    stored_count = reading_count - rejected_count
    total_stored = before.marks.get("stored", 0) + stored_count
    positions = [
        seq for seq in (before.marks.get("position"), last_seq) if seq is not None
    ]
    store = staged.mark(
        position=max(positions, default=None), stored=total_stored
    ).commit()
    log.info(
        "stored %d readings, %d so far; rejected %d",
        stored_count,
        total_stored,
        rejected_count,
    )
    if unreadable_count:
        log.warning("set aside %d records that are no readings", unreadable_count)
    return IngestRun(
        store, stored_count, rejected_count, unreadable_count, first_seq, last_seq
    )


def filter_readable(records: DataFrame) -> DataFrame:
    """Drop unreadable source records and select the report columns."""
    if UNREADABLE in records.columns:
        records = records.filter(F.isnotnull("seq"))
    return records.select(*REPORT_COLUMNS)


def build_quarantine_outputs(
    store: Store, records: DataFrame, batch: DataFrame
) -> dict[Dataset, DataFrame]:
    """Return the batch's invalid readings and any new unreadable records, keyed by dataset.

    Unreadable records have no seq, so they are deduplicated by their raw bytes.
    """
    outputs = {QUARANTINE: get_rejected_readings(batch)}
    if UNREADABLE in records.columns:
        unreadable = records.filter(F.isnull("seq")).select(UNREADABLE).distinct()
        outputs[UNREADABLE_RECORDS] = unreadable.join(
            store.read(UNREADABLE_RECORDS), UNREADABLE, "anti"
        )
    return outputs


def filter_after_checkpoint(store: Store, readings: DataFrame) -> DataFrame:
    """Return the readings whose seq is greater than the store's checkpoint position."""
    position = store.marks.get("position")
    return readings if position is None else readings.filter(F.col("seq") > position)


def filter_unseen(store: Store, readings: DataFrame) -> Deliveries:
    """Return the unprocessed readings. The caller must append their masks to ``SEEN_SEQS``."""
    deliveries = Deliveries.of(readings)
    return (
        deliveries.without(store.read(SEEN_SEQS))
        if store.row_count(SEEN_SEQS)
        else deliveries
    )


def reconcile_by_station(store: Store) -> DataFrame:
    """Return each station's message, quarantine and table row counts and maximum temperature.

    Every written row is counted, so duplicate ingestion is visible. Readings without a station
    are reported under the empty id.
    """
    row_marker = F.lit(1)
    published = store.read(TOPIC_LOG).select(
        F.col("msg_key").cast("string").alias("id"), row_marker.alias("published")
    )
    quarantined = store.read(QUARANTINE).select(
        F.col("station_id").alias("id"), row_marker.alias("quarantined")
    )
    stored = read_stations(store).select("id", row_marker.alias("table_rows"), "tmax")
    counts = (
        F.count(name).alias(name) for name in ("published", "quarantined", "table_rows")
    )
    return (
        published.unionByName(quarantined, allowMissingColumns=True)
        .unionByName(stored, allowMissingColumns=True)
        .groupBy(F.ifnull("id", F.lit("")).alias("station_id"))
        .agg(*counts, F.max("tmax").alias("max_temp"))
    )


def _select_batch(
    store: Store, readings: DataFrame, max_records: int | None, resume: bool
) -> Deliveries:
    """Select the readings to process in this run."""
    validate_max_records(max_records)
    if resume:
        readings = filter_after_checkpoint(store, readings)
    elif store.row_count(SEEN_SEQS):
        unseen = filter_unseen(store, readings)
        if not max_records:
            return unseen
        readings = unseen.rows
    return Deliveries.of(limit_by_valid_count(readings, max_records))
