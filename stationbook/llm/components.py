"""Distributed connected components for graphs of any size."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationbook.llm.arrays import label_components
from stationbook.llm.memory import releasing
from stationbook.llm.scratch import ScratchDirectory

EDGE_SCHEMA = "node bigint, root bigint"

# Approximate limit on the number of edges a task contracts at once.
_MAX_EDGES_IN_MEMORY = 1_000_000


def connected_components(edges_df: DataFrame, scratch: ScratchDirectory) -> DataFrame:
    """Map each ``node`` to its ``root``, the minimum node in its connected component.

    ``edges_df`` holds undirected edges in the same two columns. Roots get no row of their own.

    Each iteration contracts the edges within a task into stars, then attaches each star to the
    minimum parent of its root. The number of iterations is logarithmic in the longest path. Edges
    are partitioned by their larger endpoint, so the leaves of a huge star do not skew one task.
    """
    while True:
        oriented_df = edges_df.select(
            F.greatest("node", "root").alias("node"),
            F.least("node", "root").alias("root"),
        )
        stars_df = scratch.table(
            oriented_df.repartition("node").mapInArrow(_contract_edges, EDGE_SCHEMA)
        )
        if _are_stars_disjoint(stars_df):
            return stars_df
        parents_df = stars_df.groupBy(F.col("node").alias("root")).agg(
            F.min("root").alias("higher")
        )
        joined_df = stars_df.join(scratch.table(parents_df), "root", "left")
        edges_df = joined_df.select("node", F.coalesce("higher", "root").alias("root"))


def build_star_edges(nodes: np.ndarray, roots: np.ndarray) -> pa.RecordBatch:
    """Build an ``EDGE_SCHEMA`` batch linking each node to its root, excluding self-loops."""
    is_leaf = nodes != roots
    return pa.record_batch({"node": nodes[is_leaf], "root": roots[is_leaf]})


@releasing
def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= _MAX_EDGES_IN_MEMORY:
            yield _contract_to_stars(pa.concat_batches(buffer))
            buffer.clear()
    if buffer:
        yield _contract_to_stars(pa.concat_batches(buffer))


def _contract_to_stars(edges: pa.RecordBatch) -> pa.RecordBatch:
    nodes, endpoints = np.unique(
        np.concatenate([edges["node"], edges["root"]]), return_inverse=True
    )
    return build_star_edges(
        nodes, nodes[label_components(len(nodes), *endpoints.reshape(2, -1))]
    )


def _are_stars_disjoint(stars_df: DataFrame) -> bool:
    """Return whether every node is either a root or a leaf of exactly one root."""
    endpoints_df = stars_df.select(
        F.posexplode(F.array("root", "node")).alias("is_leaf", "end")
    )
    degrees_df = endpoints_df.groupBy("end").agg(
        F.max("is_leaf").alias("is_leaf"), F.count("*").alias("links")
    )
    return (
        degrees_df.filter((F.col("is_leaf") == 1) & (F.col("links") > 1)).count() == 0
    )
