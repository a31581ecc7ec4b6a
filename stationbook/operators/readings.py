"""Convert the raw feed to table rows: validation, type casting and last-write-wins deduplication."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationbook.functions.dates import parse_day
from stationbook.functions.validity import is_valid_report, rejection_reason
from stationbook.operators.repeats import deduplicate_by_seq
from stationbook.schemas import REPORT_COLUMNS, STATION_KEY

# Stations report only the daily high. The low is assumed to be this many degrees below it.
TMIN_OFFSET = 5.0


def is_valid_reading() -> Column:
    """Return whether a raw reading has a valid station ID, date and temperature."""
    return is_valid_report(
        F.col("station_id"), parse_day(F.col("date")), F.col("degrees")
    )


def derive_temperature_columns(
    degrees: Column, tmin_offset: float = TMIN_OFFSET
) -> list[Column]:
    """Derive the ``tmax`` and ``tmin`` columns from the reported temperature."""
    return [degrees.alias("tmax"), (degrees - tmin_offset).alias("tmin")]


def to_observations(readings: DataFrame, tmin_offset: float = TMIN_OFFSET) -> DataFrame:
    """Return valid readings as ``seq, id, date, tmax, tmin``, without removing duplicates."""
    return readings.filter(is_valid_reading()).select(
        "seq",
        F.col("station_id").alias("id"),
        F.col("date").try_cast("date").alias("date"),
        *derive_temperature_columns(F.col("degrees"), tmin_offset),
    )


def get_rejected_readings(readings: DataFrame) -> DataFrame:
    """Return deduplicated invalid readings with their raw values and a rejection ``reason``."""
    reason = rejection_reason(
        F.col("station_id"), parse_day(F.col("date")), F.col("degrees")
    )
    invalid = readings.filter(~is_valid_reading()).select(*REPORT_COLUMNS)
    return deduplicate_by_seq(invalid).withColumn("reason", reason)


def get_latest_observations(
    readings: DataFrame, tmin_offset: float = TMIN_OFFSET
) -> DataFrame:
    """Return the valid reading with the highest ``seq`` for each station-day.

    The columns are ``id, date, tmax, tmin, seq``. Partial aggregation emits one candidate per
    station-day from each task, so neither hot stations nor duplicates skew the shuffle.
    """
    latest = (
        to_observations(readings)
        .groupBy(*STATION_KEY)
        .agg(F.max_by("tmax", "seq").alias("degrees"), F.max("seq").alias("seq"))
    )
    return latest.select(
        *STATION_KEY, *derive_temperature_columns(F.col("degrees"), tmin_offset), "seq"
    )
