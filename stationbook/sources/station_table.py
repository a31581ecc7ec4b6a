"""The merge-on-read station table: one row per ``(id, date)``, with last-write-wins semantics.

A write appends a part with the changed rows and never reads the table. Readers select the latest
version of each key: the highest ``seq``, then the highest ``tiebreak``. Backfilled history has no
``seq``, so any reading supersedes it. The result does not depend on the order of parts, so late
and replayed writes are safe. All writers to a table must use the same sequence numbering.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationbook.functions.dates import day_block
from stationbook.operators.sizing import spread
from stationbook.schemas import STATION_COLUMNS, STATION_KEY, STATIONS_SCHEMA
from stationbook.session import get_broadcast_threshold
from stationbook.sources.store import Dataset, Store

# Rows per Parquet page. A key lookup reads about this many rows from each file.
PAGE_ROWS = 4096

_BROADCAST_BYTES_PER_KEY = 16
# Avoiding a shuffle of the oldest part pays off once it is this many times larger than the rest.
_LARGE_BASE_RATIO = 4


def gathered(versions: DataFrame, total: int = 0) -> DataFrame:
    """Repartition to colocate each key's versions, with enough partitions for ``total`` rows.

    A station's adjacent days share a partition, which reduces the shuffle in later aggregations
    by station.
    """
    return spread(versions, total, "id", day_block(F.col("date")))


def winning_versions(versions: DataFrame) -> DataFrame:
    """Deduplicate to the latest version of each key. A part holds at most one version per key.

    Input already partitioned by ``gathered`` is not shuffled again. The window sorts by key first,
    so writing the result in key order needs no additional sort.
    """
    latest_first_window = Window.partitionBy(
        *STATION_KEY, day_block(F.col("date"))
    ).orderBy(F.desc("seq"), F.desc("tiebreak"))
    return (
        versions.withColumn("_rank", F.row_number().over(latest_first_window))
        .filter(F.col("_rank") == 1)
        .drop("_rank")
    )


STATION_TABLE = Dataset(
    "stations",
    f"{STATIONS_SCHEMA}, seq bigint, tiebreak bigint",
    merge=lambda versions: winning_versions(versions).sortWithinPartitions(
        *STATION_KEY
    ),
    page_rows=PAGE_ROWS,
    gather=gathered,
)


def read_stations(store: Store, *extra_columns: str) -> DataFrame:
    """Read the station table as of this snapshot. ``extra_columns`` may include ``seq``."""
    return _read_current_versions(store).select(*STATION_COLUMNS, *extra_columns)


def read_station(store: Store, station_id: str) -> DataFrame:
    """Read one station's rows. Files are sorted by key, so the scan skips other stations' pages."""
    versions = store.read(STATION_TABLE).filter(F.col("id") == station_id)
    return winning_versions(gathered(versions)).select(*STATION_COLUMNS)


def compact(store: Store) -> Store:
    """Compact the committed table into a single part, which can be read without a shuffle.

    This takes effect immediately. A concurrent ingest is unaffected and its writes are preserved.
    """
    return store.fold(STATION_TABLE)


def _read_current_versions(store: Store) -> DataFrame:
    parts = store.parts_of(STATION_TABLE)
    delta_count = sum(part.rows for part in parts[1:])
    if delta_count == 0:
        return store.read(STATION_TABLE)

    can_broadcast = delta_count * _BROADCAST_BYTES_PER_KEY <= get_broadcast_threshold(
        store.spark
    )
    if not can_broadcast or delta_count * _LARGE_BASE_RATIO > parts[0].rows:
        return winning_versions(
            gathered(store.read(STATION_TABLE), store.row_count(STATION_TABLE))
        )

    # The delta is small relative to the base (oldest) part. Base rows whose key hash is not in
    # the delta are already current and skip the shuffle.
    base_df = store.read(STATION_TABLE, parts[:1])
    delta_df = store.read(STATION_TABLE, parts[1:])
    key_hash = F.xxhash64(*STATION_KEY)
    changed_hashes_df = F.broadcast(delta_df.select(key_hash.alias("changed")))
    unchanged_df = base_df.join(changed_hashes_df, key_hash == F.col("changed"), "anti")
    matched_df = base_df.join(changed_hashes_df, key_hash == F.col("changed"), "semi")
    return unchanged_df.union(
        winning_versions(gathered(matched_df.union(delta_df), 2 * delta_count))
    )
