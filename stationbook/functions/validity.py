"""Validation rules for storing readings and for using values in calculations."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_valid_station_id(station_id: Column) -> Column:
    """Return whether a station id is neither null nor empty."""
    return station_id.isNotNull() & (station_id != "")


def is_not_missing(value: Column) -> Column:
    """Return whether a value is neither null nor NaN."""
    return value.isNotNull() & ~F.isnan(value)


def is_finite(value: Column) -> Column:
    """Return whether a value is not null, NaN or infinite. Spark orders NaN above infinity."""
    return value.isNotNull() & (F.abs(value) < math.inf)


def is_valid_report(station_id: Column, day: Column, degrees: Column) -> Column:
    """Return whether a report can be stored in the table. ``day`` must already be parsed."""
    return is_valid_station_id(station_id) & degrees.isNotNull() & day.isNotNull()


def rejection_reason(station_id: Column, day: Column, degrees: Column) -> Column:
    """Return the name of a report's first invalid field, or null if the report is valid.

    NaN, implausible temperatures and future dates are not rejected.
    """
    return (
        F.when(~is_valid_station_id(station_id), "station_id")
        .when(day.isNull(), "date")
        .when(degrees.isNull(), "degrees")
    )
