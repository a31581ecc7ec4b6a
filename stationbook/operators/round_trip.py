"""Measure each codec's payload size and data loss by encoding and then decoding the feed."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationbook.functions.dates import parse_day
from stationbook.functions.json_codec import REPORT_FIELDS
from stationbook.functions.validity import is_valid_report
from stationbook.operators.messages import CODECS


def compare_codecs(readings: DataFrame) -> DataFrame:
    """Return each codec's message count, payload bytes and count ``altered`` by a round trip.

    ``made_valid`` counts readings that ingestion rejects but a topic consumer would store. This
    happens with the binary format, which cannot distinguish a missing temperature from zero.
    """
    reports = readings.select(F.struct(*REPORT_FIELDS).alias("sent"))
    return reduce(
        DataFrame.union,
        (_measure_round_trip(reports, codec_name) for codec_name in CODECS),
    )


def _measure_round_trip(reports: DataFrame, codec_name: str) -> DataFrame:
    sent = F.col("sent")
    value = F.col("value")
    received = F.col("received")
    return (
        reports.withColumn("value", CODECS[codec_name].encode(sent).cast("binary"))
        .withColumn("received", CODECS[codec_name].decode(value))
        .agg(
            F.lit(codec_name).alias("codec"),
            F.count("*").alias("deliveries"),
            F.zeroifnull(F.sum(F.length(value))).alias("value_bytes"),
            F.count_if(~sent.eqNullSafe(received)).alias("altered"),
            F.count_if(_is_valid(received) & ~_is_valid(sent)).alias("made_valid"),
        )
    )


def _is_valid(report: Column) -> Column:
    return is_valid_report(
        report["station_id"], parse_day(report["date"]), report["degrees"]
    )
