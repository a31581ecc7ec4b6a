"""Topic log jobs: publishing, log compaction and rebuilding the table by replay."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationbook.jobs.ingest import SEEN_SEQS, TOPIC_LOG, filter_unseen
from stationbook.operators.messages import (
    LOG_ORDER,
    decode_json_messages,
    decode_mixed_messages,
    compact_messages,
    to_messages,
)
from stationbook.operators.readings import derive_temperature_columns
from stationbook.operators.topic_audit import union_topics
from stationbook.schemas import MESSAGES_SCHEMA, STATIONS_SCHEMA
from stationbook.sources.store import Dataset, Store

DEAD_LETTERS = Dataset("dead_letters", f"{MESSAGES_SCHEMA}, reason string")
COMPACTED_LOG = Dataset(
    "compacted",
    f"{MESSAGES_SCHEMA}, station_id string, date date, superseded bigint",
    partition_by=("log_partition",),
    sort_by=("log_offset",),
)
REPLAYED_TABLE = Dataset("replayed", f"{STATIONS_SCHEMA}, codec string")
REPLAY_DEAD_LETTERS = Dataset(
    "replay_dead_letters", f"topic string, {DEAD_LETTERS.schema}"
)


def publish_readings(
    store: Store, readings_df: DataFrame, codec: str = "json"
) -> Store:
    """Append one message per reading not already in the store's topic log, and commit."""
    unseen = filter_unseen(store, readings_df)
    return store.append(
        {TOPIC_LOG: to_messages(unseen, codec), SEEN_SEQS: unseen.masks.rows}
    ).commit()


def compact_log(store: Store, messages_df: DataFrame) -> Store:
    """Keep the latest valid JSON message per station and day, unmodified, and commit.

    Invalid messages go to the dead-letter dataset. The source log stays readable throughout,
    even if it is the output of an earlier compaction.
    """
    compacted_df, invalid_df = compact_messages(
        decode_json_messages(messages_df),
        LOG_ORDER,
        "logged_at",
        "msg_key",
        "msg_value",
    )
    new_invalid_df = invalid_df.join(store.read(DEAD_LETTERS), list(LOG_ORDER), "anti")
    outputs = {COMPACTED_LOG: compacted_df, DEAD_LETTERS: new_invalid_df}
    return store.emptied(COMPACTED_LOG).append(outputs).commit()


def rebuild_table(store: Store, topics: Mapping[str, DataFrame]) -> Store:
    """Rebuild the daily station records by replaying ``topics``, in either format, and commit.

    Offsets are not comparable across topics, so messages are ordered by producer timestamp. Ties go
    to the topic listed later, then to the higher offset and log partition.
    """
    precedence = F.array_position(F.lit(list(topics)), F.col("topic"))
    decoded_df = decode_mixed_messages(
        union_topics(topics).withColumn("precedence", precedence)
    )
    latest_df, invalid_df = compact_messages(
        decoded_df, ("logged_at", "precedence", *LOG_ORDER), "degrees", "codec"
    )
    replayed_df = latest_df.select(
        F.col("station_id").alias("id"),
        "date",
        *derive_temperature_columns(F.col("degrees")),
        "codec",
    )
    return store.replace(
        {REPLAYED_TABLE: replayed_df, REPLAY_DEAD_LETTERS: invalid_df}
    ).commit()
