"""Publishing to, reading, compacting and auditing the keyed topics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationbook.jobs import topics
from stationbook.jobs.ingest import TOPIC_LOG
from stationbook.operators import messages, round_trip, topic_audit
from stationbook.plans import shared_sql
from stationbook.plans.stores import open_output_store
from stationbook.sources.tables import read_table


def topic_publish_json(
    spark: SparkSession, data_dir: str, store_path: str | None = None
) -> DataFrame:
    """Publish the readings as JSON to a log keyed by station, and read the log back as text."""
    log = _publish_and_read_back(spark, data_dir, "json", store_path)
    return log.select(
        "seq", "log_partition", "msg_key", F.col("msg_value").cast("string")
    )


def topic_publish_proto(
    spark: SparkSession, data_dir: str, store_path: str | None = None
) -> DataFrame:
    """Publish the readings as Protobuf, and read the values back as hex strings."""
    log = _publish_and_read_back(spark, data_dir, "proto", store_path)
    return log.select("seq", "msg_key", F.lower(F.hex("msg_value")).alias("value_hex"))


def topic_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare codecs by encoded feed size and by the readings altered in a round trip."""
    return round_trip.compare_codecs(read_table(spark, data_dir, "readings"))


def topic_decode_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the JSON topic's valid messages into typed reports."""
    reports = messages.filter_valid_messages(_read_decoded_json_topic(spark, data_dir))
    return reports.select(
        "log_partition", "log_offset", "station_id", "date", "degrees"
    )


JSON_REPORTS_SQL = f"""
WITH {shared_sql.JSON_REPORTS_CTE}
SELECT log_partition, log_offset, station_id, date, degrees FROM reports
"""


def topic_decode_proto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each message in the Protobuf topic into a raw report, or flag it as malformed."""
    return messages.decode_raw_proto_reports(read_table(spark, data_dir, "topic_proto"))


def topic_dead_letters(
    spark: SparkSession, data_dir: str, store_path: str | None = None
) -> DataFrame:
    """Write invalid JSON messages to the dead-letter table and list their rejection reasons."""
    rejected = messages.get_dead_letters(_read_decoded_json_topic(spark, data_dir))
    dead_letters = open_output_store(spark, store_path).publish(
        topics.DEAD_LETTERS, rejected
    )
    size = F.length("msg_value").cast("bigint")
    return dead_letters.select(
        "log_partition", "log_offset", "reason", size.alias("value_bytes")
    )


DEAD_LETTERS_SQL = f"""
WITH {shared_sql.JSON_REPORTS_CTE}
SELECT log_partition, log_offset, reason, octet_length(msg_value) AS value_bytes
FROM decoded WHERE reason IS NOT NULL
"""


def topic_replay(
    spark: SparkSession, data_dir: str, store_path: str | None = None
) -> DataFrame:
    """Rebuild the station table by replaying the retained JSON and Protobuf messages."""
    store = topics.rebuild_table(
        open_output_store(spark, store_path), _read_topics(spark, data_dir)
    )
    return store.read(topics.REPLAYED_TABLE)


def topic_compaction(
    spark: SparkSession, data_dir: str, store_path: str | None = None
) -> DataFrame:
    """Compact the JSON topic to the latest valid message per station-day and return the result."""
    log = read_table(spark, data_dir, "topic_json")
    compacted = topics.compact_log(open_output_store(spark, store_path), log).read(
        topics.COMPACTED_LOG
    )
    return compacted.select(
        "log_partition", "log_offset", "station_id", "date", "superseded"
    )


LAST_MESSAGES_SQL = f"""
WITH {shared_sql.JSON_REPORTS_CTE}
SELECT log_partition, log_offset, station_id, date, superseded FROM last_reports
"""


def topic_table_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find station-days where the topic and table differ because a publish or write failed."""
    stations = read_table(spark, data_dir, "stations")
    return topic_audit.reconcile_topic_with_table(
        _read_decoded_json_topic(spark, data_dir), stations
    )


TABLE_AUDIT_SQL = f"""
WITH {shared_sql.JSON_REPORTS_CTE},
spans AS (
    SELECT station_id AS id, make_timestamp(epoch_us(min(logged_at)))::DATE AS logged_from,
           make_timestamp(epoch_us(max(logged_at)))::DATE AS logged_to
    FROM reports GROUP BY ALL),
compared AS (
    SELECT id, date, degrees AS topic_degrees, tmax AS table_tmax, is_stored
    FROM (SELECT station_id AS id, date, degrees FROM last_reports)
    FULL JOIN (SELECT *, true AS is_stored FROM stations) USING (id, date))
SELECT id, date,
       CASE WHEN is_stored IS NULL THEN 'not_stored'
            WHEN topic_degrees IS NULL
                THEN CASE WHEN date BETWEEN logged_from AND logged_to THEN 'not_published' END
            WHEN topic_degrees IS DISTINCT FROM table_tmax THEN 'differs' END AS finding,
       topic_degrees, table_tmax
FROM compared JOIN spans USING (id) WHERE finding IS NOT NULL
"""


def topic_retry_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicates from producer retries and flag those with intervening same-key messages."""
    return topic_audit.find_retry_duplicates(_read_topics(spark, data_dir))


RETRY_DUPLICATES_SQL = f"""
WITH messages AS (
    SELECT *, min(log_offset) OVER (
        PARTITION BY topic, log_partition, msg_key, msg_value, logged_at) AS original_offset
    FROM ({shared_sql.TOPICS_UNION_SQL}))
SELECT topic, log_partition, log_offset, original_offset, EXISTS (
    SELECT 1 FROM messages AS other
    WHERE other.topic = retry.topic AND other.log_partition = retry.log_partition
      AND other.msg_key IS NOT DISTINCT FROM retry.msg_key
      AND other.log_offset BETWEEN retry.original_offset AND retry.log_offset
      AND other.original_offset <> retry.original_offset) AS overtaken
FROM messages AS retry WHERE log_offset > original_offset
"""


def topic_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each station's messages for correct keys, a single partition and timestamp order."""
    return topic_audit.audit_message_keys(_read_decoded_json_topic(spark, data_dir))


KEY_AUDIT_SQL = f"""
WITH {shared_sql.JSON_REPORTS_CTE}
SELECT station_id, count(*) AS messages, count(DISTINCT log_partition) AS log_partitions,
       count(*) FILTER (msg_key IS DISTINCT FROM encode(station_id)) AS wrong_keys,
       count(*) FILTER (logged_at < logged_before) AS time_reversals
FROM (SELECT *, lag(logged_at) OVER (PARTITION BY station_id, log_partition ORDER BY log_offset)
          AS logged_before FROM reports)
GROUP BY station_id
"""


def topic_partition_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the message load per partition of both topics, to detect skew."""
    return topic_audit.compute_partition_load(_read_topics(spark, data_dir))


PARTITION_LOAD_SQL = f"""
SELECT topic, log_partition, count(*) AS messages,
       coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes,
       count(DISTINCT msg_key) AS keys, nullif(max(of_key), 0) AS busiest_key_messages
FROM (SELECT *, count(msg_key) OVER (PARTITION BY topic, log_partition, msg_key) AS of_key
      FROM ({shared_sql.TOPICS_UNION_SQL}))
GROUP BY topic, log_partition
"""


def _publish_and_read_back(
    spark: SparkSession, data_dir: str, codec: str, store_path: str | None = None
) -> DataFrame:
    readings = read_table(spark, data_dir, "readings")
    log = topics.publish_readings(
        open_output_store(spark, store_path), readings, codec
    ).read(TOPIC_LOG)
    return log.withColumns(
        {"seq": F.col("log_offset"), "msg_key": F.col("msg_key").cast("string")}
    )


def _read_decoded_json_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    return messages.decode_json_messages(read_table(spark, data_dir, "topic_json"))


def _read_topics(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {
        name: read_table(spark, data_dir, f"topic_{name}") for name in ("json", "proto")
    }
