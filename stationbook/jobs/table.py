"""Write operations for a store's station table and its statistics.

These functions return an uncommitted snapshot, so callers can add their own changes.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from stationbook.jobs.statistics import (
    DAYS_BY_MONTH,
    STATISTICS,
    refresh_statistics,
    initialize_statistics,
    with_month,
)
from stationbook.operators.readings import get_latest_observations
from stationbook.operators.sizing import in_small_tasks
from stationbook.schemas import STATION_COLUMNS, STATION_KEY
from stationbook.sources.station_table import STATION_TABLE, read_stations
from stationbook.sources.store import Dataset, Store


def load_history(store: Store, stations_df: DataFrame) -> Store:
    """Overwrite the table with ``stations_df``, which must have one row per id and date.

    Each file is sorted by key, so key lookups can skip most of it. This only requires a shuffle (by
    station) if the input cannot be read in partitions small enough for a task to sort.
    """
    with in_small_tasks(stations_df.select(*STATION_COLUMNS), "id") as history_df:
        updated_store = store.replace(
            {STATION_TABLE: history_df.sortWithinPartitions(*STATION_KEY)}
        )
    return enable_statistics(updated_store) if store.has(STATISTICS) else updated_store


def enable_statistics(store: Store) -> Store:
    """Write statistics for the current table. Subsequent upserts keep them up to date."""
    return initialize_statistics(store, read_stations(store, "seq", "tiebreak"))


def upsert(
    store: Store,
    changes_df: DataFrame,
    alongside: Mapping[Dataset, DataFrame] | None = None,
) -> Store:
    """Upsert versioned rows with unique keys, creating the table if it does not exist.

    The rows in ``alongside`` are appended to their datasets at the same time.
    """
    sorted_df = changes_df.sortWithinPartitions(*STATION_KEY)
    updated_store = store.append({STATION_TABLE: sorted_df, **(alongside or {})})
    if not store.has(STATISTICS):
        return updated_store
    appended_df = with_month(updated_store.last_appended(STATION_TABLE))
    return refresh_statistics(updated_store.append({DAYS_BY_MONTH: appended_df}))


def upsert_readings(store: Store, readings_df: DataFrame) -> Store:
    """Upsert the valid readings into the table, without publishing or quarantining any."""
    return upsert(store, get_latest_observations(readings_df))
