"""Track the latest reading per station and day in streaming state, and write a change log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationbook.operators.readings import to_observations, derive_temperature_columns
from stationbook.schemas import STATION_KEY, STATIONS_SCHEMA
from stationbook.sources.store import Dataset, Store
from stationbook.streaming.runner import StreamJob

CHANGE_LOG = Dataset("changes", f"{STATIONS_SCHEMA}, seq bigint")

# Corrections can arrive years late, so state never expires. RocksDB keeps it on disk, and each
# micro-batch checkpoints only its changes.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_STATE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"
_MIN_STATE_PARTITIONS = 8


def build_change_log_job(
    readings_df: DataFrame, root: str, state_partitions: int | None = None
) -> StreamJob:
    """Build a job that appends each micro-batch's new or updated station-days to the change log.

    ``state_partitions`` cannot change after the first run, so choose it for the table's eventual
    size. It defaults to the session's shuffle partitions if set, otherwise one per core.
    """
    # Spark emits every key that a batch touches. The latest version carries the negated timestamp
    # of the batch that first delivered it, which separates updates from duplicate or stale readings.
    batch_marker = -F.unix_micros(F.current_timestamp())
    latest_version = F.max(F.struct("seq", "batch", "tmax"))
    changes_df = (
        to_observations(readings_df)
        .withColumn("batch", batch_marker)
        .groupBy(*STATION_KEY)
        .agg(latest_version.alias("winner"))
        .filter(F.col("winner.batch") == batch_marker)
        .select(
            *STATION_KEY,
            *derive_temperature_columns(F.col("winner.tmax")),
            "winner.seq",
        )
    )
    default_partitions = max(
        readings_df.sparkSession.sparkContext.defaultParallelism, _MIN_STATE_PARTITIONS
    )
    return StreamJob(
        changes_df,
        root,
        lambda store, batch_df: store.append({CHANGE_LOG: batch_df}).commit(),
        output_mode="update",
        settings=(
            {_STATE_PARTITIONS_CONF: str(state_partitions)} if state_partitions else {}
        ),
        default_settings={
            **_STATE_SETTINGS,
            _STATE_PARTITIONS_CONF: str(default_partitions),
        },
    )


def read_latest_changes(store: Store) -> DataFrame:
    """Return the latest version of each station-day in the change log."""
    agg_exprs = (F.max_by(name, "seq").alias(name) for name in ("tmax", "tmin"))
    return (
        store.read(CHANGE_LOG)
        .groupBy(*STATION_KEY)
        .agg(*agg_exprs, F.max("seq").alias("seq"))
    )
