"""Utilities for limiting executor memory overhead outside the JVM heap.

Spark reuses Python workers across tasks, and their allocators retain freed memory. In a
multi-stage job, every idle worker would otherwise stay at its peak memory usage.
"""

import ctypes
import sys
from collections.abc import Callable, Iterator
from functools import wraps

import pyarrow as pa
from pyspark.sql import SparkSession

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20


def set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to a few megabytes, unless a size is already configured.

    Spark's default suits small rows, and each batch is copied several times in transit. The setting
    is not restored afterwards, because it is only read when a plan executes.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)


def release_memory() -> None:
    """Release unused memory held by Arrow and the C allocator back to the operating system."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def releasing(task: Callable[..., Iterator]) -> Callable[..., Iterator]:
    """Decorate a partition function to call ``release_memory`` once its output is exhausted."""

    @wraps(task)
    def wrapper(*args):
        yield from task(*args)
        release_memory()

    return wrapper
