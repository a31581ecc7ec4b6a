"""Output locations for queries: a caller-supplied path or a new scratch path."""

from pyspark.sql import SparkSession

from stationbook.jobs.table import load_history
from stationbook.session import new_scratch_path
from stationbook.sources.station_table import STATION_TABLE
from stationbook.sources.store import Store
from stationbook.sources.tables import read_table


def open_output_store(spark: SparkSession, store_path: str | None = None) -> Store:
    """Open the store at ``store_path``, or an empty one in the shared scratch directory."""
    return Store.open(spark, store_path or new_scratch_path(spark, "store"))


def open_seeded_store(
    spark: SparkSession, data_dir: str, store_path: str | None = None
) -> Store:
    """Open the output store, seeding it from the ``stations`` input if it has no station table."""
    store = open_output_store(spark, store_path)
    if store.has(STATION_TABLE):
        return store
    return load_history(store, read_table(spark, data_dir, "stations")).commit()


def resolve_model_path(spark: SparkSession, model_path: str | None = None) -> str:
    """Return ``model_path``, or a new path in the shared scratch directory."""
    return model_path or new_scratch_path(spark, "model")
