"""Cluster rows by station in date order, and verify the resulting file layout."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationbook.schemas import STATION_KEY
from stationbook.sources.station_table import STATION_TABLE
from stationbook.sources.store import Store

# Files are checked in chunks of this many rows so that large files are split across tasks.
STRETCH_ROWS = 10_000


def cluster_by_station(df: DataFrame) -> DataFrame:
    """Repartition and sort so that each station's rows are written contiguously in date order.

    A station has at most one row per calendar day, so its rows always fit in a single task.
    """
    return df.repartition("id").sortWithinPartitions(*STATION_KEY)


def inspect_file_layout(store: Store) -> DataFrame:
    """Scan the table's files and summarize the physical layout of each station's rows.

    ``in_order`` is true if they form a single run: contiguous in one file, with ascending dates.
    """
    file_stats_df = (
        _with_run_starts(store.read(STATION_TABLE))
        .groupBy("id", "file")
        .agg(
            F.count("*").alias("row_count"),
            F.min_by("date", "index").alias("first_date"),
            F.max_by("date", "index").alias("last_date"),
            F.count_if("starts_run").alias("runs"),
        )
    )
    return file_stats_df.groupBy("id").agg(
        F.sum("row_count").alias("row_count"),
        F.min_by("first_date", "file").alias("first_date"),
        F.max_by("last_date", "file").alias("last_date"),
        F.count("*").alias("files"),
        (F.sum("runs") == 1).alias("in_order"),
    )


def _with_run_starts(scan_df: DataFrame) -> DataFrame:
    """Add each row's ``file`` and ``index``, and flag rows that start a new sorted run.

    The last row of each chunk is duplicated into the next so ``lag`` works across chunk boundaries.
    """
    row_index = F.col("index")
    chunk_id = F.floor(row_index / STRETCH_ROWS)
    target_chunk_ids = F.sequence(chunk_id, F.floor((row_index + 1) / STRETCH_ROWS))
    chunk_window = Window.partitionBy("file", "stretch").orderBy(row_index)
    is_same_station = F.equal_null(F.lag("id").over(chunk_window), "id")
    is_date_ascending = F.lag("date").over(chunk_window) < F.col("date")
    return (
        scan_df.select(
            *STATION_KEY,
            F.xxhash64("_metadata.file_name").alias("file"),
            F.col("_metadata.row_index").alias("index"),
        )
        .withColumn("stretch", F.explode(target_chunk_ids))
        .withColumn("starts_run", ~(is_same_station & is_date_ascending))
        .filter(F.col("stretch") == chunk_id)
    )
