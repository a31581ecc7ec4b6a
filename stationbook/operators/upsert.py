"""Compute the result of upserting readings into the station table, without writing to it."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationbook.operators.readings import TMIN_OFFSET, to_observations
from stationbook.schemas import STATION_KEY


def join_old_and_new_values(
    stations: DataFrame, readings: DataFrame, tmin_offset: float = TMIN_OFFSET
) -> DataFrame:
    """Return one row per station-day found in the table, the valid readings or both.

    ``is_stored``, ``old_tmax`` and ``old_tmin`` describe the stored row. ``new_tmax`` and
    ``new_tmin`` come from the latest valid reading and are null if there is none. A single
    aggregation over both inputs selects that reading and acts as a full outer join.
    """
    stored = stations.select(
        *STATION_KEY, F.col("tmax").alias("old_tmax"), F.col("tmin").alias("old_tmin")
    )
    return (
        stored.unionByName(to_observations(readings), allowMissingColumns=True)
        .groupBy(*STATION_KEY)
        .agg(
            F.bool_or(F.isnull("seq")).alias("is_stored"),
            F.max("old_tmax").alias("old_tmax"),
            F.max("old_tmin").alias("old_tmin"),
            F.max_by("tmax", "seq").alias("new_tmax"),
        )
        .withColumn("new_tmin", F.col("new_tmax") - tmin_offset)
    )


def upsert_readings(stations: DataFrame, readings: DataFrame) -> DataFrame:
    """Return the upserted station table. A reading overwrites both ``tmax`` and ``tmin``."""
    return join_old_and_new_values(stations, readings).select(
        *STATION_KEY, _upserted_value("tmax"), _upserted_value("tmin")
    )


def compute_net_changes(stations: DataFrame, readings: DataFrame) -> DataFrame:
    """Return the net inserts and updates that upserting ``readings`` would apply to ``stations``."""
    is_unchanged = F.equal_null("old_tmax", "new_tmax") & F.equal_null(
        "old_tmin", "new_tmin"
    )
    change_type = (
        F.when(F.col("is_stored"), "update").otherwise("insert").alias("change")
    )
    return (
        join_old_and_new_values(stations, readings)
        .filter(F.isnotnull("new_tmax") & ~is_unchanged)
        .select(
            *STATION_KEY, change_type, "old_tmax", "old_tmin", "new_tmax", "new_tmin"
        )
    )


def compute_old_and_new_maxima(stations: DataFrame, readings: DataFrame) -> DataFrame:
    """Return each station's maximum temperature before and after the upsert: ``old_max, new_max``."""
    return (
        join_old_and_new_values(stations, readings)
        .groupBy("id")
        .agg(
            F.max("old_tmax").alias("old_max"),
            F.max(_upserted_value("tmax")).alias("new_max"),
        )
    )


def find_changed_maxima(maxima: DataFrame) -> DataFrame:
    """Return the stations whose maximum is ``new``, ``raised`` or ``lowered`` (by a correction)."""
    old_max = F.col("old_max")
    new_max = F.col("new_max")
    change_type = (
        F.when(old_max.isNull(), "new")
        .when(new_max > old_max, "raised")
        .otherwise("lowered")
    )
    return maxima.filter(~old_max.eqNullSafe(new_max)).select(
        "id", old_max, new_max, change_type.alias("change")
    )


def _upserted_value(column: str) -> Column:
    return F.coalesce(f"new_{column}", f"old_{column}").alias(column)
