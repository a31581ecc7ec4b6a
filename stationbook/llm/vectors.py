"""Validate and normalize embedding vectors."""

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def build_valid_vector_filter(embeddings: DataFrame) -> tuple[Column, int]:
    """Return a filter condition for rows with a valid ``embedding`` and the matching row count.

    A valid row has a non-null ``vec_id`` and a finite, non-zero vector. Dot products require equal
    dimensions, so the vector must also have the most common dimension among such rows.
    """
    vector = F.col("embedding")
    is_finite = F.forall(vector, lambda x: F.isnotnull(x) & (F.abs(x) < math.inf))
    is_valid = F.isnotnull("vec_id") & is_finite & F.exists(vector, lambda x: x != 0)
    dimension_counts = (
        embeddings.filter(is_valid).groupBy(F.size(vector).alias("length")).count()
    )
    dimension, count = dimension_counts.orderBy(F.desc("count"), "length").first() or (
        0,
        0,
    )
    return is_valid & (F.size(vector) == dimension), count


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize non-zero rows and cast to float32, which is sufficient for candidate search."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return (scaled / np.linalg.norm(scaled, axis=1, keepdims=True)).astype(np.float32)
