"""Scale the partition count with table size to keep tasks small.

Spark sizes tasks by a fixed partition count or by compressed bytes. A station-day takes a few bytes
on disk but about a hundred in a sort, so full-table sorts are sized by row count instead.
"""

import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationbook.session import temporary_conf_defaults

# Session config key and default for the target number of rows per sort task.
TASK_ROWS_CONF = "spark.stationbook.taskRows"
_DEFAULT_TASK_ROWS = 1_000_000

_MIN_SCAN_PARTITIONS_CONF = "spark.sql.files.minPartitionNum"
# Files do not split evenly, so allow partitions up to this multiple of the target before shuffling.
_TOLERANCE = 2


def spread(rows: DataFrame, total_rows: int, *keys: str | Column) -> DataFrame:
    """Repartition by ``keys``, targeting at most about ``TASK_ROWS_CONF`` rows per task.

    ``total_rows`` is an upper bound on the row count. If the rows fit in one task, the partition
    count is left to Spark, which coalesces small partitions.
    """
    if total_rows <= _task_rows(rows.sparkSession):
        return rows.repartition(*keys)
    return rows.repartition(_task_count(rows.sparkSession, total_rows), *keys)


@contextmanager
def in_small_tasks(rows: DataFrame, *keys: str | Column) -> Iterator[DataFrame]:
    """Yield ``rows`` in partitions small enough to sort, for actions inside the ``with`` block.

    The input is counted first, so it should be a plain scan. A large scan is divided into more input
    splits. It is shuffled by ``keys`` only if that is not enough, e.g. with very large row groups.
    """
    spark = rows.sparkSession
    row_limit = _TOLERANCE * _task_rows(spark)
    total_rows, max_partition_rows = _measure_partition_sizes(rows)
    if max_partition_rows <= row_limit:
        yield rows
        return
    with temporary_conf_defaults(
        spark, {_MIN_SCAN_PARTITIONS_CONF: str(_task_count(spark, total_rows))}
    ):
        _, max_partition_rows = _measure_partition_sizes(rows)
        yield (
            rows if max_partition_rows <= row_limit else spread(rows, total_rows, *keys)
        )


def _measure_partition_sizes(rows: DataFrame) -> tuple[int, int]:
    sizes = rows.select().groupBy(F.spark_partition_id()).count()
    return sizes.agg(F.zeroifnull(F.sum("count")), F.zeroifnull(F.max("count"))).first()


def _task_count(spark: SparkSession, total_rows: int) -> int:
    return max(
        math.ceil(total_rows / _task_rows(spark)), spark.sparkContext.defaultParallelism
    )


def _task_rows(spark: SparkSession) -> int:
    return int(spark.conf.get(TASK_ROWS_CONF, str(_DEFAULT_TASK_ROWS)))
