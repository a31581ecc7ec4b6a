"""Topic audits: partition load, message keys and ordering, retries and table reconciliation."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationbook.functions.dates import utc_day
from stationbook.operators.keyed_join import KeyedTable
from stationbook.operators.messages import LOG_ORDER, filter_valid_messages
from stationbook.operators.ordered import least_before, previous, scan, sum_before
from stationbook.operators.skew import HotGroups
from stationbook.schemas import STATION_KEY
from stationbook.session import checkpoint_dataframe


def union_topics(topics: Mapping[str, DataFrame]) -> DataFrame:
    """Union the messages of several topics, adding a ``topic`` column with the source topic name."""
    labelled = (
        messages.withColumn("topic", F.lit(name)) for name, messages in topics.items()
    )
    return reduce(DataFrame.unionByName, labelled)


def compute_partition_load(topics: Mapping[str, DataFrame]) -> DataFrame:
    """Count each log partition's messages, bytes and keys, and the messages of its busiest key.

    A key always maps to one partition, so adding partitions cannot reduce the load below
    ``busiest_key_messages``.
    """
    per_key = (
        union_topics(topics)
        .groupBy("topic", "log_partition", "msg_key")
        .agg(
            F.count("*").alias("messages"),
            F.sum(F.length("msg_value")).alias("value_bytes"),
        )
    )
    return per_key.groupBy("topic", "log_partition").agg(
        F.sum("messages").alias("messages"),
        F.zeroifnull(F.sum("value_bytes")).alias("value_bytes"),
        F.count("msg_key").alias("keys"),
        F.max(F.when(F.isnotnull("msg_key"), F.col("messages"))).alias(
            "busiest_key_messages"
        ),
    )


def audit_message_keys(decoded: DataFrame) -> DataFrame:
    """Count valid messages, log partitions, wrong keys and out-of-order timestamps per station."""
    has_wrong_key = ~F.col("msg_key").eqNullSafe(F.col("station_id").cast("binary"))
    group_keys = ["station_id", "log_partition"]
    messages = checkpoint_dataframe(
        filter_valid_messages(decoded).select(
            *group_keys, "log_offset", "logged_at", has_wrong_key.alias("wrong_key")
        )
    )
    hot_groups = HotGroups.find(messages, group_keys, ["log_offset"])
    return (
        scan(messages, hot_groups, logged_before=previous(F.col("logged_at")))
        .groupBy("station_id")
        .agg(
            F.count("*").alias("messages"),
            F.count_distinct("log_partition").alias("log_partitions"),
            F.count_if("wrong_key").alias("wrong_keys"),
            F.count_if(F.col("logged_at") < F.col("logged_before")).alias(
                "time_reversals"
            ),
        )
    )


def find_retry_duplicates(topics: Mapping[str, DataFrame]) -> DataFrame:
    """Return duplicate messages (same key, value and timestamp) with the offsets of the originals.

    A duplicate is ``overtaken`` if a different message with the same key lies between it and the
    original. This holds exactly when the key's messages since the original outnumber the duplicates.
    Values are compared by SHA-256 digest to avoid shuffling large payloads.
    """
    group_keys = ["topic", "log_partition", "msg_key"]
    messages = union_topics(topics).select(
        *group_keys,
        "log_offset",
        "logged_at",
        F.unhex(F.sha2("msg_value", 256)).alias("digest")
    )
    hot_keys = HotGroups.find(messages, group_keys, ["log_offset"])
    numbered = scan(messages, hot_keys, place=sum_before(F.lit(1)))
    hot_messages = hot_keys.subdivided(messages, "logged_at", "digest")
    with_originals = scan(
        hot_messages.pinned(numbered),
        hot_messages,
        earlier_copies=sum_before(F.lit(1)),
        original_offset=least_before(F.col("log_offset")),
        original_place=least_before(F.col("place")),
    )
    is_overtaken = F.col("place") - F.col("original_place") > F.col("earlier_copies")
    return with_originals.filter(F.col("earlier_copies") > 0).select(
        "topic",
        "log_partition",
        "log_offset",
        "original_offset",
        is_overtaken.alias("overtaken"),
    )


def reconcile_topic_with_table(decoded: DataFrame, stations: DataFrame) -> DataFrame:
    """Return the station-days where the topic's latest message does not match the table.

    ``finding`` is ``not_stored``, ``differs`` or ``not_published``. Because topic retention is
    limited, ``not_published`` is reported only within the date range in which the station's
    messages were logged.
    """
    latest_message = F.max(F.struct(*LOG_ORDER, "degrees"))
    published = checkpoint_dataframe(
        filter_valid_messages(decoded)
        .groupBy(F.col("station_id").alias("id"), "date")
        .agg(
            latest_message["degrees"].alias("topic_degrees"),
            utc_day(F.min("logged_at")).alias("logged_from"),
            utc_day(F.max("logged_at")).alias("logged_to"),
        )
    )
    date_ranges = published.groupBy("id").agg(
        F.min("logged_from").alias("logged_from"),
        F.max("logged_to").alias("logged_to"),
        F.min("date").alias("dated_from"),
        F.max("date").alias("dated_to"),
    )
    date = F.col("date")
    # Most of a station's history is outside both date ranges, so drop it before the outer join.
    stored = (
        KeyedTable.compute(date_ranges, "id")
        .join(stations, "inner")
        .withColumn("expected", date.between(F.col("logged_from"), F.col("logged_to")))
        .filter(
            F.col("expected") | date.between(F.col("dated_from"), F.col("dated_to"))
        )
        .select(*STATION_KEY, F.col("tmax").alias("table_tmax"), "expected")
    )
    finding = (
        F.when(F.isnull("expected"), "not_stored")
        .when(F.isnull("topic_degrees"), F.when(F.col("expected"), "not_published"))
        .when(~F.equal_null("topic_degrees", "table_tmax"), "differs")
    )
    return (
        published.join(stored, list(STATION_KEY), "full")
        .select(*STATION_KEY, finding.alias("finding"), "topic_degrees", "table_tmax")
        .filter(F.isnotnull("finding"))
    )
