"""Ingest into live services: a Kafka topic and a Cassandra table.

The two services cannot share a transaction, so delivery is at-least-once. Table writes are
idempotent upserts, and ``operators.topic_audit`` detects duplicate and missing messages. The table
is written first, so readings are stored even if publishing fails.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationbook.jobs.ingest import (
    IngestOptions,
    IngestRun,
    filter_after_checkpoint,
    commit_run,
    filter_readable,
    build_quarantine_outputs,
)
from stationbook.operators.feed import limit_by_valid_count
from stationbook.operators.messages import to_messages
from stationbook.operators.readings import get_latest_observations
from stationbook.operators.repeats import Deliveries
from stationbook.schemas import MESSAGES_SCHEMA
from stationbook.session import JOB_ERRORS, cached, get_scratch_dir
from stationbook.sources import files
from stationbook.sources.services import CassandraTable, KafkaTopic
from stationbook.sources.store import Dataset, Store

log = logging.getLogger(__name__)

UNSENT_MESSAGES = Dataset("unsent", MESSAGES_SCHEMA)
MESSAGES_PER_SEND = 20_000_000


def ingest_live(
    store: Store,
    readings: DataFrame,
    topic: KafkaTopic,
    table: CassandraTable,
    max_records: int | None = None,
    resume: bool = False,
    options: IngestOptions = IngestOptions(),
) -> IngestRun:
    """Upsert the valid readings into the table, then publish every reading to the topic.

    On conflict, the highest seq wins within a run and the later run wins across runs. The store
    holds only the quarantine, the checkpoint position and unsent messages.
    """
    reports = filter_readable(readings)
    batch = limit_by_valid_count(
        filter_after_checkpoint(store, reports) if resume else reports, max_records
    )
    table.upsert(get_latest_observations(batch, options.tmin_offset))
    encoded = to_messages(Deliveries.of(batch), options.codec, options.log_partitions)
    with cached(encoded) as messages:
        offset = F.col("log_offset")
        count, first_seq, last_seq = messages.agg(
            F.count("*"), F.min(offset), F.max(offset)
        ).first()
        staged = _send_or_defer(store, topic, messages, count)
    return commit_run(
        store,
        staged.append(build_quarantine_outputs(store, readings, batch)),
        count,
        first_seq,
        last_seq,
    )


def _send_or_defer(
    store: Store, topic: KafkaTopic, messages: DataFrame, count: int
) -> Store:
    """Send the unsent backlog and then ``messages``. On failure, queue them for the next run."""
    pending = store.read(UNSENT_MESSAGES).unionByName(messages)
    try:
        for batch in split_ordered_batches(
            pending, store.row_count(UNSENT_MESSAGES) + count
        ):
            topic.send(batch)
    except JOB_ERRORS as error:
        log.error(
            "sending failed, so %d more messages wait for the next run: %s",
            count,
            error,
        )
        return store.append({UNSENT_MESSAGES: messages})
    return store.emptied(UNSENT_MESSAGES)


def split_ordered_batches(
    messages: DataFrame, count: int, batch_size: int = MESSAGES_PER_SEND
) -> Iterator[DataFrame]:
    """Yield batches to send sequentially, each partitioned by key and sorted by offset.

    The broker orders a key's messages by arrival, so they cannot be sent in parallel. Batching
    limits how much a hot key's task has to send, or resend if its executor is lost. The batches are
    written in one pass to a temporary directory that exists until the last one has been consumed.
    """
    num_batches = math.ceil(count / batch_size)
    if num_batches <= 1:
        yield _repartition_and_sort(messages)
        return
    probabilities = [batch_index / num_batches for batch_index in range(1, num_batches)]
    lower_bounds = sorted(
        {
            -math.inf,
            *messages.approxQuantile("log_offset", probabilities, 0.1 / num_batches),
        }
    )
    bucketizer = Bucketizer(
        splits=[*lower_bounds, math.inf], inputCol="log_offset", outputCol="portion"
    )
    spark = messages.sparkSession
    with files.temporary_folder(
        spark, f"{get_scratch_dir(spark)}/portions"
    ) as temp_dir:
        bucketizer.transform(messages).write.partitionBy("portion").parquet(temp_dir)
        partitioned = spark.read.parquet(temp_dir)
        for batch_index in range(len(lower_bounds)):
            yield _repartition_and_sort(
                partitioned.filter(F.col("portion") == batch_index).drop("portion")
            )


def _repartition_and_sort(messages: DataFrame) -> DataFrame:
    return messages.repartition("msg_key").sortWithinPartitions("log_offset")
