"""Lookups of a station's maximum stored temperature."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationbook.functions.validity import is_valid_station_id
from stationbook.operators.keyed_join import KeyedTable
from stationbook.operators.statistics import rank_top_n

# Number of most requested stations whose results are worth caching.
POPULAR_STATIONS = 10


def validate_station_id(station_id: str | None) -> None:
    """Raise ``ValueError`` if the station id is None or empty."""
    if not station_id:
        raise ValueError("a station id must be neither null nor empty")


def highest_temperature(stations_df: DataFrame, station_id: str) -> DataFrame:
    """Return one row, ``station_id, max_temp``, with a null maximum for an unknown station.

    The id is only ever used as a literal, and the filter is pushed down to the Parquet scan.
    """
    validate_station_id(station_id)
    return stations_df.filter(F.col("id") == station_id).agg(
        F.lit(station_id).alias("station_id"), F.max("tmax").alias("max_temp")
    )


def compute_station_maxima(stations_df: DataFrame) -> KeyedTable:
    """Precompute each station's maximum temperature for reuse across requests."""
    maxima_df = (
        stations_df.filter(is_valid_station_id(F.col("id")))
        .groupBy(F.col("id").alias("station_id"))
        .agg(F.max("tmax").alias("max_temp"), F.lit(True).alias("is_known"))
    )
    return KeyedTable.compute(maxima_df, "station_id")


def answer_requests(requests_df: DataFrame, maxima: KeyedTable) -> DataFrame:
    """Return one response per request, with the status ``found``, ``unknown`` or ``refused``."""
    status = (
        F.when(F.col("is_known"), "found")
        .when(is_valid_station_id(F.col("station_id")), "unknown")
        .otherwise("refused")
    )
    joined_df = maxima.join(requests_df, "left")
    return joined_df.select(
        "request_id", "station_id", status.alias("status"), "max_temp"
    )


def get_most_requested_stations(
    requests_df: DataFrame, top_n: int = POPULAR_STATIONS
) -> DataFrame:
    """Return the ``top_n`` most requested station ids and their request counts.

    The counts are exact, since partial aggregation costs no more than a frequency sketch.
    """
    counts_df = (
        requests_df.filter(is_valid_station_id(F.col("station_id")))
        .groupBy("station_id")
        .agg(F.count("*").alias("requests"))
    )
    return rank_top_n(counts_df, [F.desc("requests"), F.asc("station_id")], top_n)
