"""Reports on the stored station-day table."""

from pyspark.sql import DataFrame, SparkSession

from stationbook.jobs.table import load_history
from stationbook.operators import series, sketches, statistics
from stationbook.plans import shared_sql
from stationbook.plans.stores import open_output_store
from stationbook.sources.layout import cluster_by_station, inspect_file_layout
from stationbook.sources.store import Dataset
from stationbook.sources.tables import read_table

DAILY_SERIES = Dataset("series", "id string, date date, tmax double, filled boolean")


def station_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's record count, average high and maximum high, by descending count."""
    return statistics.sort_by_record_count(
        statistics.summarise(read_table(spark, data_dir, "stations"))
    )


STATISTICS_SQL = f"""
SELECT id, {shared_sql.STATISTICS_COLUMNS} FROM stations GROUP BY id ORDER BY record_count DESC, id
"""


def station_stats_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 stations by record count, as shown on the console."""
    return statistics.get_top_stations(
        statistics.summarise(read_table(spark, data_dir, "stations"))
    )


TOP_STATIONS_SQL = f"""
SELECT (row_number() OVER (ORDER BY record_count DESC, id))::INTEGER AS position, *
FROM ({STATISTICS_SQL} LIMIT 20)
"""


def station_monthly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute statistics per station and calendar month."""
    return statistics.summarise_by_month(read_table(spark, data_dir, "stations"))


MONTHLY_STATISTICS_SQL = f"""
SELECT id, date_trunc('month', date)::DATE AS month, {shared_sql.STATISTICS_COLUMNS}
FROM stations GROUP BY ALL
"""


def stations_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten stored rows for spot-checking an ingest run."""
    return statistics.preview(read_table(spark, data_dir, "stations"))


PREVIEW_SQL = "SELECT id, date, tmax, tmin FROM stations ORDER BY id, date LIMIT 10"


def stations_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts and whether the table has any rows to process or train on."""
    return statistics.compute_row_counts(read_table(spark, data_dir, "stations"))


ROW_COUNTS_SQL = """
SELECT *, total_rows - usable_rows - null_rows AS nan_rows,
       total_rows > 0 AS can_process, usable_rows > 0 AS can_train
FROM (SELECT count(*) AS total_rows,
             count(*) FILTER (NOT isnan(tmax) AND NOT isnan(tmin)) AS usable_rows,
             count(*) FILTER (tmax IS NULL OR tmin IS NULL) AS null_rows
      FROM stations)
"""


def stations_clustered_write(
    spark: SparkSession, data_dir: str, store_path: str | None = None
) -> DataFrame:
    """Write the table clustered by station and sorted by date, and report its file layout."""
    clustered = cluster_by_station(read_table(spark, data_dir, "stations"))
    return inspect_file_layout(
        load_history(open_output_store(spark, store_path), clustered).commit()
    )


CLUSTERED_LAYOUT_SQL = """
SELECT id, count(*) AS row_count, min(date) AS first_date, max(date) AS last_date,
       1::BIGINT AS files, true AS in_order
FROM stations GROUP BY id
"""


def daily_network_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily coverage, average high, extremes and hottest station across the network."""
    return statistics.summarise_network_by_day(read_table(spark, data_dir, "stations"))


NETWORK_DAILY_STATISTICS_SQL = """
SELECT date, count(*) AS station_count, count(high) AS measured, avg(high) AS avg_temp,
       max(high) AS max_temp, min(tmin) FILTER (NOT isnan(tmin)) AS min_temp,
       first(id ORDER BY high DESC, id) FILTER (high IS NOT NULL) AS hottest_id
FROM (SELECT *, CASE WHEN NOT isnan(tmax) THEN tmax END AS high FROM stations) GROUP BY date
"""


def station_latest_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's latest record and its lag in days behind the table's latest date."""
    return statistics.get_latest_station_records(
        read_table(spark, data_dir, "stations")
    )


LATEST_STATION_RECORDS_SQL = """
SELECT id, date, tmax, tmin, (max(date) OVER () - date)::INTEGER AS days_behind
FROM stations QUALIFY date = max(date) OVER (PARTITION BY id)
"""


def station_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the date ranges missing from each station's history, for backfilling."""
    return series.find_gaps(read_table(spark, data_dir, "stations"))


GAPS_SQL = """
SELECT id, before + 1 AS gap_start, date - 1 AS gap_end,
       (date - before - 1)::INTEGER AS missing_days
FROM (SELECT id, date, lag(date) OVER (PARTITION BY id ORDER BY date) AS before FROM stations)
WHERE date - before > 1
"""


def station_series_fill(
    spark: SparkSession, data_dir: str, max_gap: int = 7, store_path: str | None = None
) -> DataFrame:
    """Write a table of each station's daily highs with short gaps interpolated and flagged."""
    interpolated = series.interpolate_gaps(
        read_table(spark, data_dir, "stations"), max_gap
    )
    return open_output_store(spark, store_path).publish(DAILY_SERIES, interpolated)


INTERPOLATED_SERIES_SQL = """
WITH measured AS (
    SELECT id, date, tmax, lead(date) OVER history - date AS days, lead(tmax) OVER history AS next
    FROM stations WHERE isfinite(tmax) WINDOW history AS (PARTITION BY id ORDER BY date))
SELECT id, date, tmax, false AS filled FROM measured
UNION ALL
SELECT id, date + step::INTEGER, tmax + (next - tmax) * step / days, true
FROM measured JOIN range(1, 8) AS steps (step) ON step < days AND days <= 8
"""


def station_record_highs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days on which each station set a new record high."""
    return series.find_record_highs(read_table(spark, data_dir, "stations"))


RECORD_HIGHS_SQL = """
WITH records AS (
    SELECT id, date, tmax FROM stations WHERE NOT isnan(tmax)
    QUALIFY coalesce(tmax > max(tmax) OVER (
        PARTITION BY id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true))
SELECT *, lag(tmax) OVER history AS previous_tmax, lag(date) OVER history AS previous_date
FROM records WINDOW history AS (PARTITION BY id ORDER BY date)
"""


def station_rolling_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the seven-day rolling count, average and maximum of each station's highs."""
    return series.compute_rolling_statistics(read_table(spark, data_dir, "stations"))


ROLLING_STATISTICS_SQL = """
SELECT id, date, count(high) OVER week AS measured, avg(high) OVER week AS avg_temp,
       max(high) OVER week AS max_temp
FROM (SELECT *, CASE WHEN NOT isnan(tmax) THEN tmax END AS high FROM stations)
WINDOW week AS (
    PARTITION BY id ORDER BY date - DATE '1970-01-01' RANGE BETWEEN 6 PRECEDING AND CURRENT ROW)
"""


def station_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find z-score outliers among each station's highs, which distort maxima and models."""
    return statistics.find_outliers(read_table(spark, data_dir, "stations"))


OUTLIERS_SQL = """
SELECT id, date, tmax,
       (tmax - avg(tmax) OVER station) / nullif(stddev_pop(tmax) OVER station, 0) AS score
FROM stations WHERE isfinite(tmax) WINDOW station AS (PARTITION BY id)
QUALIFY abs(score) > 3 AND min(tmax) OVER station < max(tmax) OVER station
"""


def approx_monthly_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate monthly quantiles of daily highs across all stations."""
    return sketches.monthly_quantiles(read_table(spark, data_dir, "stations"))
