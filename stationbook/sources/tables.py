"""Readers for input tables, each a ``<name>.parquet`` file or directory in the data directory."""

import math
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from stationbook import schemas
from stationbook.sources import files
from stationbook.sources.store import Store

TABLE_SCHEMAS = {
    "readings": schemas.READINGS_SCHEMA,
    "stations": schemas.STATIONS_SCHEMA,
    "topic_json": schemas.MESSAGES_SCHEMA,
    "topic_proto": schemas.MESSAGES_SCHEMA,
    "lookup_requests": schemas.LOOKUP_REQUESTS_SCHEMA,
}

# Maximum files per micro-batch, regardless of the backlog.
MAX_FILES_PER_BATCH = 1000

_MIN_ROWS_PER_FILE = 50_000
_MAX_ROWS_PER_FILE = 2_000_000


class ChangedSourceError(RuntimeError):
    """A stream was resumed with a source that does not match its recorded progress."""


def table_path(data_dir: str, name: str) -> str:
    """Return the path to an input table."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def build_file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Build a reader with bounded batches that, unlike Spark's default, never skips old files."""
    batch_size = files_per_batch or MAX_FILES_PER_BATCH
    return spark.readStream.options(maxFilesPerTrigger=batch_size, maxFileAge="36500d")


def stream_table(store: Store, data_dir: str, name: str, batches: int = 3) -> DataFrame:
    """Stream a table for a store's job, in at least ``batches`` micro-batches if its files allow.

    A directory is streamed in place, so a rerun picks up newly added files. Micro-batches consume
    whole files, so a single-file table is first split into multiple files staged in the store.
    The store records its source and rejects a different path or a modified single-file table.
    """
    spark = store.spark
    path = table_path(data_dir, name)
    key = f"input_{name}"
    source = {"path": path, "file": files.get_file_size_and_mtime(spark, path)}
    if key not in store.marks:
        if source["file"]:
            write_splits = partial(
                _write_batch_files, read_table(spark, data_dir, name), batches
            )
            store = store.replace_folder(key, write_splits)
        store = store.mark(**{key: source}).commit()
    elif store.marks[key] != source:
        raise ChangedSourceError(
            f"{store.root} streams {store.marks[key]}, but was given {source}"
        )

    input_dir = store.folder(key) or path
    file_count = len(
        spark.read.schema(TABLE_SCHEMAS[name]).parquet(input_dir).inputFiles()
    )
    files_per_batch = min(_chunk_size(file_count, batches), MAX_FILES_PER_BATCH)
    return (
        build_file_stream_reader(spark, files_per_batch)
        .schema(TABLE_SCHEMAS[name])
        .parquet(input_dir)
    )


def _write_batch_files(table: DataFrame, batches: int, path: str) -> None:
    """Write enough files for each micro-batch to use the available cores, without a shuffle."""
    rows_per_batch = _chunk_size(table.count(), batches)
    num_cores = table.sparkSession.sparkContext.defaultParallelism
    files_per_batch = max(min(num_cores, rows_per_batch // _MIN_ROWS_PER_FILE), 1)
    rows_per_file = min(math.ceil(rows_per_batch / files_per_batch), _MAX_ROWS_PER_FILE)
    writer = table.write.option("maxRecordsPerFile", rows_per_file)
    # The staged copy is streamed only once, so dictionary encoding would cost more than it saves.
    writer.option("parquet.enable.dictionary", False).parquet(path)


def _chunk_size(total: int, num_chunks: int) -> int:
    """Return a size that splits ``total`` items into at least ``num_chunks`` chunks if possible."""
    size = math.ceil(total / num_chunks)
    return size if size * (num_chunks - 1) < total else max(size - 1, 1)
