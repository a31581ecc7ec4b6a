"""Corpus tables, each stored as a file or directory ``<name>.parquet`` in one data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationbook.llm.memory import set_default_arrow_batch_size
from stationbook.sources.tables import table_path

TABLE_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "pages": "page_id bigint, url string, html string",
}

# Text processing is expensive enough that this many stored bytes justify a separate task.
_MIN_BYTES_PER_TASK = 256 << 10
# At or above this many bytes per core, Spark's own input splits give enough parallelism.
_SPARK_SPLIT_BYTES = 4 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table, expected to have at least the columns in ``TABLE_SCHEMAS``."""
    return spark.read.parquet(table_path(data_dir, name))


def read_texts(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a text table and distribute it across cores with ``spread``."""
    return spread(read_table(spark, data_dir, name))


def spread(texts_df: DataFrame) -> DataFrame:
    """Repartition the input across cores if it is too small for Spark to split on its own.

    Also calls ``set_default_arrow_batch_size`` on its session.
    """
    set_default_arrow_batch_size(texts_df.sparkSession)
    num_cores = texts_df.sparkSession.sparkContext.defaultParallelism
    size_bytes = int(
        texts_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )
    if (
        size_bytes >= num_cores * _SPARK_SPLIT_BYTES
        or size_bytes < 2 * _MIN_BYTES_PER_TASK
    ):
        return texts_df
    return texts_df.repartition(min(num_cores, size_bytes // _MIN_BYTES_PER_TASK))


def in_fold(fold: int, num_folds: int) -> Column:
    """Return a predicate for whether ``doc_id`` hashes to ``fold``, reproducible across engines."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds == fold
