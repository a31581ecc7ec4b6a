"""Connect similar members within groups of any size without materializing all pairs.

Only connectivity is needed, so a task returns at most one edge per member. A group too large for
one task is split into blocks, and each pair of blocks (a tile) is compared separately. That is
expensive for heavily skewed groups, so these get a cheap first pass that finds partial components.
Members of the largest component are marked *settled*, and pairs of settled blocks are skipped.
Neither approach loses any connectivity.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationbook.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    build_star_edges,
)
from stationbook.llm.memory import releasing
from stationbook.llm.scratch import ScratchDirectory

# Takes a batch of members and returns a predicate that flags the candidates similar to a given row.
Comparer = Callable[[pa.RecordBatch], Callable[[int, np.ndarray], np.ndarray]]

# Groups with at least this many blocks are treated as skewed and get the first pass.
SKEWED_GROUP_BLOCKS = 8
_TILES_PER_BATCH = 2000


def spanning_links(
    members_df: DataFrame, compare: Comparer, scratch: ScratchDirectory
) -> DataFrame:
    """Return edges that give each group the same connectivity as all of its similar pairs.

    ``members_df`` must contain ``group``, ``node`` (unique within the group), ``load`` (the
    fraction of a block that the row occupies) and any columns that ``compare`` needs.
    """
    members_df = scratch.table(members_df)
    loads_df = (
        members_df.groupBy("group")
        .agg(F.sum("load").alias("total"))
        .filter(F.col("total") > 1)
    )
    large_groups_df, max_load = scratch.measured(loads_df, F.max("total"))
    if max_load is None:
        return _find_tile_edges(members_df.withColumn("tile", F.col("group")), compare)
    if max_load < SKEWED_GROUP_BLOCKS:
        block_counts_df = large_groups_df.select(
            "group", F.ceil("total").alias("open"), F.lit(0).alias("settled")
        )
        return _find_tile_edges(
            _replicate_to_tiles(
                members_df.withColumn("is_settled", F.lit(False)), block_counts_df
            ),
            compare,
        )

    skewed_df = members_df.join(
        large_groups_df.filter(F.col("total") >= SKEWED_GROUP_BLOCKS), "group"
    )
    components_df = connected_components(
        _find_tile_edges(_assign_two_blocks(skewed_df), compare), scratch
    )
    flagged_df = scratch.table(
        _flag_largest_component(members_df, skewed_df, components_df, scratch)
    )
    settled_load = F.when(F.col("is_settled"), F.col("load")).otherwise(0)
    block_counts_df = flagged_df.groupBy("group").agg(
        F.ceil(F.sum(F.col("load") - settled_load)).alias("open"),
        F.ceil(F.sum(settled_load)).alias("settled"),
    )
    block_counts_df = scratch.table(
        block_counts_df.filter(F.col("open") + F.col("settled") > 1)
    )
    return _find_tile_edges(
        _replicate_to_tiles(flagged_df, block_counts_df), compare
    ).union(components_df)


def _assign_two_blocks(skewed_df: DataFrame) -> DataFrame:
    """Hash each member into two independent blocks so that components can merge across blocks."""
    salted_df = skewed_df.withColumn("deal", F.explode(F.lit([0, 1])))
    block_id = F.pmod(F.xxhash64("deal", "group", "node"), F.ceil("total"))
    return salted_df.withColumn("tile", F.xxhash64("group", "deal", block_id)).drop(
        "deal", "total"
    )


def _flag_largest_component(
    members_df: DataFrame,
    skewed_df: DataFrame,
    components_df: DataFrame,
    scratch: ScratchDirectory,
) -> DataFrame:
    """Add ``is_settled``, which is true for members of a skewed group's largest known component."""
    roots_df = skewed_df.select("group", "node").join(components_df, "node", "left")
    roots_df = scratch.table(roots_df.withColumn("root", F.coalesce("root", "node")))
    sizes_df = roots_df.groupBy("group", "root").count()
    largest_df = sizes_df.groupBy("group").agg(
        F.max(F.struct("count", "root"))["root"].alias("root")
    )
    settled_df = roots_df.join(scratch.table(largest_df), ["group", "root"], "semi")
    joined_df = members_df.join(settled_df, ["group", "node"], "left")
    return joined_df.withColumn("is_settled", F.isnotnull("root")).drop("root")


def _replicate_to_tiles(members_df: DataFrame, block_counts_df: DataFrame) -> DataFrame:
    """Replicate each member once per block it is compared against. Open blocks are numbered first.

    ``block_counts_df`` holds the ``open`` and ``settled`` block counts of multi-block groups.
    """
    joined_df = members_df.join(block_counts_df, "group", "left").fillna(
        {"open": 1, "settled": 0}
    )
    node_hash = F.xxhash64("node")
    is_settled = F.col("is_settled")
    settled_block_id = F.col("open") + F.pmod(node_hash, "settled")
    block_id = F.when(is_settled, settled_block_id).otherwise(F.pmod(node_hash, "open"))
    num_replicas = F.col("open") + F.when(is_settled, 0).otherwise(F.col("settled"))
    replicated_df = joined_df.filter(F.col("open") > 0).withColumn(
        "other", F.explode(_index_sequence(num_replicas))
    )
    tile_id = F.xxhash64(
        "group", F.least(block_id, "other"), F.greatest(block_id, "other")
    )
    return replicated_df.withColumn("tile", tile_id).drop(
        "open", "settled", "is_settled", "other"
    )


def _index_sequence(count: Column) -> Column:
    return F.sequence(F.lit(0).cast("bigint"), count - 1)


def _find_tile_edges(tiled_df: DataFrame, compare: Comparer) -> DataFrame:
    """Find the edges in each tile. Small tiles can be expensive, so partitions aren't coalesced."""
    num_partitions = int(tiled_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitioned_df = tiled_df.drop("group", "load").repartition(num_partitions, "tile")
    return partitioned_df.sortWithinPartitions("tile", "node").mapInArrow(
        partial(_generate_edge_batches, compare), EDGE_SCHEMA
    )


@releasing
def _generate_edge_batches(
    compare: Comparer, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffer: list[pa.RecordBatch] = []
    for tile in _iter_tiles(batches):
        nodes = tile["node"].to_numpy()
        buffer.append(
            build_star_edges(
                nodes, nodes[_label_similar_rows(len(nodes), compare(tile))]
            )
        )
        if len(buffer) == _TILES_PER_BATCH:
            yield pa.concat_batches(buffer)
            buffer.clear()
    if buffer:
        yield pa.concat_batches(buffer)


def _iter_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield one batch per tile. The input batches must be sorted by tile."""
    buffer, current_tile_id = [], None
    for batch in filter(len, batches):
        tile_ids = batch["tile"].to_numpy()
        for start, end in pairwise(
            [0, *np.flatnonzero(np.diff(tile_ids)) + 1, len(tile_ids)]
        ):
            if buffer and tile_ids[start] != current_tile_id:
                yield pa.concat_batches(buffer)
                buffer.clear()
            buffer.append(batch[start:end])
            current_tile_id = tile_ids[start]
    if buffer:
        yield pa.concat_batches(buffer)


def _label_similar_rows(
    num_rows: int, is_similar: Callable[[int, np.ndarray], np.ndarray]
) -> np.ndarray:
    """Label each row with its component's first row, comparing only against unvisited rows."""
    labels = np.arange(num_rows)
    unvisited = np.arange(num_rows)
    while len(unvisited) > 1:
        root, unvisited = unvisited[0], unvisited[1:]
        frontier = [root]
        while frontier and len(unvisited):
            is_match = is_similar(frontier.pop(), unvisited)
            labels[unvisited[is_match]] = root
            frontier.extend(unvisited[is_match])
            unvisited = unvisited[~is_match]
    return labels
