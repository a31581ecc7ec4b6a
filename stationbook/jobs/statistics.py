"""Incrementally maintained station statistics, with a cost that scales with the changed data.

Running totals are not enough, because an overwritten maximum or a NaN cannot be retracted. Partial
aggregates are therefore stored per station and month. A write recomputes only the affected
station-months, from a narrow copy of the table sorted by month, and appends one row per affected
station.
"""

from functools import reduce
from operator import or_

import numpy as np
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from stationbook.operators.keyed_join import KeyedTable
from stationbook.sources.station_table import PAGE_ROWS, gathered, winning_versions
from stationbook.sources.store import Dataset, Store

_METRIC_COLUMNS = ("record_count", "avg_temp", "max_temp")
# Maximum number of month ranges in the filter that the scan uses for data skipping.
_NUM_RANGES = 32
_MAX_DAYS_PER_MONTH = 31


def _roll_up_statistics(versions: DataFrame, listed_from: int = 0) -> DataFrame:
    """Roll up the latest monthly aggregates into per-station metrics.

    The ``months`` column only lists aggregates from run ``listed_from`` onwards.
    """
    latest_df = (
        versions.repartition("id")
        .select("id", "run", F.explode("months").alias("totals"))
        .groupBy("id", "totals.month")
        .agg(F.max_by("totals", "run").alias("totals"), F.max("run").alias("run"))
    )
    return latest_df.groupBy("id").agg(
        F.sum("totals.days").alias("record_count"),
        F.try_divide(F.sum("totals.sum"), F.sum("totals.measured")).alias("avg_temp"),
        F.max("totals.max").alias("max_temp"),
        F.collect_list(F.when(F.col("run") >= listed_from, F.col("totals"))).alias(
            "months"
        ),
        F.max("run").alias("run"),
    )


# Each row holds a station's metrics after a run and the monthly aggregates that the run changed.
STATISTICS = Dataset(
    "statistics",
    "id string, record_count bigint, avg_temp double, max_temp double, run bigint, "
    "months array<struct<month: date, days: bigint, measured: bigint, sum: double, max: double>>",
    merge=_roll_up_statistics,
)
DAYS_BY_MONTH = Dataset(
    "days_by_month",
    "month date, id string, date date, tmax double, seq bigint, tiebreak bigint",
    sort_by=("month", "id"),
    merge=winning_versions,
    page_rows=PAGE_ROWS,
    gather=gathered,
)


def read_statistics(store: Store) -> DataFrame:
    """Return ``id, record_count, avg_temp, max_temp`` as of this store snapshot."""
    latest_metrics = (F.max_by(name, "run").alias(name) for name in _METRIC_COLUMNS)
    return store.read(STATISTICS).groupBy("id").agg(*latest_metrics)


def initialize_statistics(store: Store, stations_df: DataFrame) -> Store:
    """Rebuild the statistics from a full table, which must include the version columns."""
    store = store.replace({DAYS_BY_MONTH: with_month(stations_df)})
    initial_df = _roll_up_statistics(
        _aggregate_by_month(store.read(DAYS_BY_MONTH), run=0)
    )
    return store.replace({STATISTICS: initial_df}).mark(statistics_run=0)


def refresh_statistics(store: Store) -> Store:
    """Incrementally update the statistics with the rows last appended to ``DAYS_BY_MONTH``."""
    run = store.marks["statistics_run"] + 1
    join_key = F.xxhash64("id", "month").alias("key")
    observation = Observation()
    changes_df = store.last_appended(DAYS_BY_MONTH)
    observed_df = changes_df.observe(
        observation, F.collect_set(F.unix_date("month")).alias("months")
    )
    station_months = KeyedTable.compute(observed_df.select(join_key).distinct(), "key")
    if not station_months.size_bytes:
        return store
    daily_df = (
        store.read(DAYS_BY_MONTH)
        .filter(_in_ranges(observation.get["months"]))
        .select("*", join_key)
    )
    affected_df = gathered(
        station_months.join(daily_df, "semi"), _max_affected_versions(store)
    )
    monthly_df = _aggregate_by_month(winning_versions(affected_df), run)
    station_ids = KeyedTable.compute(changes_df.select("id").distinct(), "id")
    existing_df = station_ids.join(
        store.read(STATISTICS).select(*monthly_df.columns), "semi"
    )
    refreshed_df = _roll_up_statistics(existing_df.union(monthly_df), listed_from=run)
    return store.append({STATISTICS: refreshed_df}).mark(statistics_run=run)


def with_month(daily_df: DataFrame) -> DataFrame:
    """Add the ``month`` column used by ``DAYS_BY_MONTH``: the first day of each row's month."""
    return daily_df.withColumn("month", F.trunc("date", "month"))


def _max_affected_versions(store: Store) -> int:
    """Return an upper bound on the number of row versions affected by the last append.

    Each appended row affects one station-month, and a part holds each station-day at most once.
    """
    parts = store.parts_of(DAYS_BY_MONTH)
    return sum(min(part.rows, _MAX_DAYS_PER_MONTH * parts[-1].rows) for part in parts)


def _aggregate_by_month(daily_df: DataFrame, run: int) -> DataFrame:
    totals = F.struct(
        "month",
        F.count("*").alias("days"),
        F.count("tmax").alias("measured"),
        F.sum("tmax").alias("sum"),
        F.max("tmax").alias("max"),
    )
    monthly_df = daily_df.groupBy("id", "month").agg(F.array(totals).alias("months"))
    return monthly_df.select("id", F.lit(run).cast("bigint").alias("run"), "months")


def _in_ranges(months: list[int]) -> Column:
    """Build a range predicate covering ``months`` (in epoch days), excluding the largest gaps."""
    sorted_months = np.sort(list(months))
    split_indices = np.sort(np.argsort(np.diff(sorted_months))[1 - _NUM_RANGES :]) + 1
    bounds = (
        (F.lit(int(group[0])), F.lit(int(group[-1])))
        for group in np.split(sorted_months, split_indices)
    )
    return reduce(
        or_,
        (F.col("month").between(*map(F.date_from_unix_date, pair)) for pair in bounds),
    )
