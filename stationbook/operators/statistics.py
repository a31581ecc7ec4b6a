"""Summary statistics for the station table: counts, averages and extremes.

All use partial aggregation before the shuffle, so no single station or day becomes a bottleneck.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationbook.functions.validity import is_finite, is_not_missing
from stationbook.operators.keyed_join import KeyedTable
from stationbook.schemas import STATION_COLUMNS, STATION_KEY

# Number of stations in the console report and number of rows in a preview.
REPORT_STATIONS = 20
PREVIEW_ROWS = 10


def summarise(stations: DataFrame, *extra_keys: Column) -> DataFrame:
    """Return the record count and the average and maximum ``tmax`` per station, unordered.

    Rows with a null ``tmax`` are counted. A single NaN makes both the average and the maximum NaN.
    """
    return stations.groupBy("id", *extra_keys).agg(
        F.count("*").alias("record_count"),
        F.avg("tmax").alias("avg_temp"),
        F.max("tmax").alias("max_temp"),
    )


def summarise_by_month(stations: DataFrame) -> DataFrame:
    """Return station statistics per calendar month, keyed by the first day of the month."""
    return summarise(stations, F.trunc("date", "month").alias("month"))


def sort_by_record_count(statistics: DataFrame) -> DataFrame:
    """Sort station statistics by record count descending, then by ID."""
    return statistics.orderBy(*_record_count_order())


def get_top_stations(statistics: DataFrame, n: int = REPORT_STATIONS) -> DataFrame:
    """Return statistics for the top ``n`` stations by record count, each with its ``position``."""
    return rank_top_n(statistics, _record_count_order(), n)


def rank_top_n(df: DataFrame, order: list[Column], n: int) -> DataFrame:
    """Rank the top ``n`` rows by ``order``. Only those rows are moved to a single partition."""
    position = F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(*order))
    return df.orderBy(*order).limit(n).select(position.alias("position"), "*")


def preview(stations: DataFrame, n: int = PREVIEW_ROWS) -> DataFrame:
    """Return the first ``n`` rows ordered by ID and date."""
    return stations.select(*STATION_COLUMNS).orderBy(*STATION_KEY).limit(n)


def compute_row_counts(stations: DataFrame) -> DataFrame:
    """Return one row of data quality counts and flags for whether processing and training can run."""
    is_usable = is_not_missing(F.col("tmax")) & is_not_missing(F.col("tmin"))
    has_null = F.isnull("tmax") | F.isnull("tmin")
    return stations.agg(
        F.count("*").alias("total_rows"),
        F.count_if(is_usable).alias("usable_rows"),
        F.count_if(has_null).alias("null_rows"),
        F.count_if(~is_usable & ~has_null).alias("nan_rows"),
        (F.count("*") > 0).alias("can_process"),
        (F.count_if(is_usable) > 0).alias("can_train"),
    )


def summarise_network_by_day(stations: DataFrame) -> DataFrame:
    """Return the daily coverage, average high, extremes and hottest station across all stations.

    NaN values are ignored so that one faulty station does not corrupt a day's aggregates.
    """
    tmax, tmin = (
        F.when(is_not_missing(F.col(name)), F.col(name)) for name in ("tmax", "tmin")
    )
    hottest_sort_key = F.when(
        tmax.isNotNull(), F.struct((-tmax).alias("coldness"), "id")
    )
    return stations.groupBy("date").agg(
        F.count("*").alias("station_count"),
        F.count(tmax).alias("measured"),
        F.avg(tmax).alias("avg_temp"),
        F.max(tmax).alias("max_temp"),
        F.min(tmin).alias("min_temp"),
        F.min(hottest_sort_key)["id"].alias("hottest_id"),
    )


def get_latest_station_records(stations: DataFrame) -> DataFrame:
    """Return each station's latest record and its lag in days behind the table's latest date."""
    latest = stations.groupBy("id").agg(
        F.max("date").alias("date"),
        F.max_by("tmax", "date").alias("tmax"),
        F.max_by("tmin", "date").alias("tmin"),
    )
    max_date = stations.agg(F.max("date")).scalar()
    return latest.withColumn("days_behind", F.datediff(max_date, "date"))


def find_outliers(stations: DataFrame, z_threshold: float = 3.0) -> DataFrame:
    """Return finite highs more than ``z_threshold`` standard deviations from their station's mean.

    A station with constant highs has no outliers. This is checked with min and max, because merging
    partial aggregates introduces floating-point error into the standard deviation.
    """
    finite_highs = stations.filter(is_finite(F.col("tmax"))).select(
        *STATION_KEY, "tmax"
    )
    station_stats = (
        finite_highs.groupBy("id")
        .agg(
            F.avg("tmax").alias("mean"),
            F.when(F.min("tmax") < F.max("tmax"), F.stddev_pop("tmax")).alias(
                "deviation"
            ),
        )
        .filter(is_finite(F.col("deviation")) & (F.col("deviation") > 0))
    )
    z_score = (F.col("tmax") - F.col("mean")) / F.col("deviation")
    return (
        KeyedTable.compute(station_stats, "id")
        .join(finite_highs, "inner")
        .select(*STATION_KEY, "tmax", z_score.alias("score"))
        .filter(F.abs("score") > z_threshold)
    )


def _record_count_order() -> list[Column]:
    return [F.desc("record_count"), F.asc("id")]
