"""Helpers shared by the JSON and protobuf decoders, which process messages in Arrow batches."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F


def decode_with_fallback(
    decoded: pa.StructArray,
    messages: pa.Array,
    fallback: Callable[[bytes], tuple | None],
) -> pa.StructArray:
    """Fill nulls in ``decoded`` by calling ``fallback`` on the corresponding non-null messages."""
    fallback_indices = np.flatnonzero(pc.and_(decoded.is_null(), messages.is_valid()))
    fallback_rows = pa.array(
        map(fallback, messages.take(fallback_indices).to_pylist()), decoded.type
    )
    take_indices = np.arange(len(decoded))
    take_indices[fallback_indices] = len(decoded) + np.arange(len(fallback_rows))
    return pa.concat_arrays([decoded, fallback_rows]).take(take_indices)


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive ``withColumn`` expression in a single-row generator to evaluate it once.

    Spark pushes a filter below a projection by inlining the projected expression, which would
    decode every message twice. A generator blocks this predicate pushdown.
    """
    return F.explode(F.array(expr))
