"""Encoding readings as keyed messages and decoding messages into reports."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationbook.functions.batches import evaluate_once
from stationbook.functions.dates import parse_day
from stationbook.functions.json_codec import REPORT_FIELDS, decode_json, encode_json
from stationbook.functions.proto_codec import decode_proto, encode_proto
from stationbook.functions.validity import rejection_reason
from stationbook.operators.repeats import Deliveries
from stationbook.session import checkpoint_dataframe


class Codec(NamedTuple):
    """Column functions that encode a report struct as a message value and decode it back."""

    encode: Callable[[Column], Column]
    decode: Callable[[Column], Column]


CODECS = {
    "json": Codec(encode_json, decode_json),
    "proto": Codec(encode_proto, decode_proto),
}
LOG_PARTITIONS = 12

# Sort key that orders the messages in a topic from earliest to latest.
LOG_ORDER = ("log_offset", "log_partition")

# The minimum number of offset ranges, and the maximum width of a range in bits.
_MIN_RANGES, _MAX_RANGE_BITS = 64, 18


def to_messages(
    readings: Deliveries, codec: str = "json", log_partitions: int = LOG_PARTITIONS
) -> DataFrame:
    """Encode each distinct reading, valid or not, as a message, partitioned for writing to a log.

    The station id is the message key and determines the log partition. The reading's ``seq`` is
    the offset, which keeps a station's messages in arrival order without numbering them. Large log
    partitions are split into offset ranges, which are written by separate tasks.
    """
    if codec not in CODECS:
        raise ValueError(f"unknown codec {codec!r}, expected one of {sorted(CODECS)}")
    range_bits = (readings.count // (2 * _MIN_RANGES)).bit_length()
    return (
        readings.thinned()
        .withColumn("log_partition", F.pmod(F.xxhash64("station_id"), log_partitions))
        .withColumn(
            "offset_range", F.shiftright("seq", min(range_bits, _MAX_RANGE_BITS))
        )
        .repartition("log_partition", "offset_range")
        .dropDuplicates(["log_partition", "offset_range", "seq"])
        .select(
            F.col("seq").alias("log_offset"),
            "log_partition",
            F.current_timestamp().alias("logged_at"),
            F.col("station_id").cast("binary").alias("msg_key"),
            CODECS[codec]
            .encode(F.struct(*REPORT_FIELDS))
            .cast("binary")
            .alias("msg_value"),
        )
    )


def decode_json_messages(messages_df: DataFrame) -> DataFrame:
    """Add ``station_id, date, degrees`` and a rejection ``reason``, null for valid messages."""
    return _validate_reports(messages_df, decode_json(F.col("msg_value")))


def decode_mixed_messages(messages_df: DataFrame) -> DataFrame:
    """Like ``decode_json_messages``, but detect JSON or Protobuf and record it in ``codec``.

    A value starting with ``{`` is treated as JSON, since no well-formed Protobuf message does.
    """
    value = F.col("msg_value")
    is_json = F.substring(value, 1, 1) == F.lit(b"{")
    report = F.coalesce(
        decode_json(F.when(is_json, value)), decode_proto(F.when(~is_json, value))
    )
    codec = F.when(is_json, "json").otherwise("proto")
    return _validate_reports(messages_df.withColumn("codec", codec), report)


def decode_raw_proto_reports(messages_df: DataFrame) -> DataFrame:
    """Decode Protobuf messages without validation. Failures get null fields and ``malformed``."""
    return messages_df.withColumn("report", decode_proto(F.col("msg_value"))).select(
        "log_partition", "log_offset", F.isnull("report").alias("malformed"), "report.*"
    )


def filter_valid_messages(decoded_df: DataFrame) -> DataFrame:
    """Return the decoded messages that passed validation."""
    return decoded_df.filter(F.isnull("reason")).drop("reason")


def get_dead_letters(decoded_df: DataFrame) -> DataFrame:
    """Return the invalid messages with their original bytes and rejection ``reason``."""
    return decoded_df.filter(F.isnotnull("reason")).drop(*REPORT_FIELDS)


class CompactedMessages(NamedTuple):
    """The result of compaction: the latest valid message per station-day, and all dead letters."""

    last: DataFrame
    dead_letters: DataFrame


def compact_messages(
    decoded_df: DataFrame, order_cols: Sequence[str], *extra_cols: str
) -> CompactedMessages:
    """Find the latest valid messages and the dead letters in one pass, to avoid decoding twice.

    ``last`` has ``station_id, date``, the ``order_cols`` and ``extra_cols``, and ``superseded``,
    the number of earlier valid messages replaced. ``order_cols`` must uniquely identify a message.
    """
    # An invalid message is included in the grouping key, so that it forms its own group.
    dead_letter = F.when(
        F.isnotnull("reason"), F.struct(*get_dead_letters(decoded_df).columns)
    )
    grouped_df = checkpoint_dataframe(
        decoded_df.groupBy("station_id", "date", dead_letter.alias("letter")).agg(
            F.max(F.struct(*order_cols, *extra_cols)).alias("last"),
            (F.count("*") - 1).alias("superseded"),
        )
    )
    return CompactedMessages(
        grouped_df.filter(F.isnull("letter")).select(
            "station_id", "date", "last.*", "superseded"
        ),
        grouped_df.filter(F.isnotnull("letter")).select("letter.*"),
    )


def _validate_reports(messages_df: DataFrame, decoded_report: Column) -> DataFrame:
    report = F.col("_report")
    station_id = report["station_id"]
    day = parse_day(report["date"])
    degrees = report["degrees"]
    reason = (
        F.when(F.zeroifnull(F.length("msg_value")) == 0, "empty")
        .when(report.isNull(), "malformed")
        .otherwise(rejection_reason(station_id, day, degrees))
    )
    return (
        messages_df.withColumn("_report", evaluate_once(decoded_report))
        .withColumns(
            {
                "station_id": station_id,
                "date": day,
                "degrees": degrees,
                "reason": reason,
            }
        )
        .drop("_report")
    )
