"""Near-duplicate detection for embeddings by cosine similarity, using one HNSW index per shard.

1. Identical vectors are deduplicated into a single node, regardless of how many there are.
2. Nodes are hash-partitioned into shards of bounded size, which also spreads out groups of
   near-duplicates. Each shard's graph is built once and persisted.
3. Each pair of shards is compared in one task, where each queries the other's graph, increasing
   the beam width until a recall audit passes. Candidates are verified in double precision.
4. A task returns a count and at most one edge per node, never the full list of pairs. The connected
   components of those edges are the duplicate groups.

Every vector queries every shard, so the cost is the number of vectors times the number of shards.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stationbook.llm.arrays import (
    label_components,
    to_list_array,
    lengths_to_offsets,
    to_matrix,
)
from stationbook.llm.components import connected_components
from stationbook.llm.hnsw import HnswGraph, layer_sizes
from stationbook.llm.scratch import scratch_space
from stationbook.llm.shard_search import (
    GraphSearchConfig,
    Shard,
    find_candidate_cluster_pairs,
    verify_edges,
)
from stationbook.llm.vectors import normalize_vectors, build_valid_vector_filter
from stationbook.session import checkpoint_dataframe

_FINGERPRINT_COLUMNS = ["print_high", "print_low"]
# Above this many shard pairs, a task processes several pairs sequentially.
_MAX_TASKS = 100_000


def embedding_duplicate_groups(
    embeddings: DataFrame, config: GraphSearchConfig = GraphSearchConfig()
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id``, ``kept`` and ``audit_recall`` for each row.

    ``n_links`` counts the other rows found at or above the similarity threshold, including
    identical vectors and duplicate rows. ``component_id`` is the minimum id in the connected
    component and identifies the row to keep. ``audit_recall`` is the minimum recall across all
    audits in the run. Rows that fail ``build_valid_vector_filter`` have no links, and rows with a
    null id are dropped.
    """
    vectors_df = embeddings.select(F.col("vec_id").cast("bigint"), "embedding").dropna(
        subset="vec_id"
    )
    is_valid, _ = build_valid_vector_filter(vectors_df)
    fingerprints = (
        F.when(is_valid, F.xxhash64(F.lit(name), "embedding"))
        for name in _FINGERPRINT_COLUMNS
    )
    vectors_df = vectors_df.withColumns(
        dict(zip(_FINGERPRINT_COLUMNS, fingerprints, strict=True))
    )
    with scratch_space(vectors_df.sparkSession, "embedding-duplicates") as scratch:
        nodes_df, num_nodes = scratch.measured(
            vectors_df.where(is_valid)
            .groupBy(*_FINGERPRINT_COLUMNS)
            .agg(F.min("vec_id"), F.count("*"), F.first("embedding"))
            .toDF(*_FINGERPRINT_COLUMNS, "node", "copies", "embedding")
        )
        num_shards = max(math.ceil(num_nodes / config.shard_rows), config.min_shards)
        graphs_df = scratch.table(_build_shard_graphs(nodes_df, num_shards, config))
        matches_df, min_recall = scratch.measured(
            _search_shard_pairs(graphs_df, num_shards, config), F.min("recall")
        )
        components_df = connected_components(matches_df.select("node", "root"), scratch)
        degrees_df = matches_df.groupBy("node").agg(F.sum("links").alias("links"))
        node_stats_df = degrees_df.join(components_df, "node", "left")
        vector_stats_df = nodes_df.drop("embedding").join(node_stats_df, "node", "left")
        component_id = F.coalesce("root", "node", "vec_id")
        return checkpoint_dataframe(
            vectors_df.join(
                scratch.table(vector_stats_df), _FINGERPRINT_COLUMNS, "left"
            ).select(
                "vec_id",
                (F.zeroifnull("links") + F.zeroifnull(F.col("copies") - 1)).alias(
                    "n_links"
                ),
                component_id.alias("component_id"),
                (component_id == F.col("vec_id")).alias("kept"),
                F.lit(min_recall).cast("double").alias("audit_recall"),
            )
        )


def _build_shard_graphs(
    nodes_df: DataFrame, num_shards: int, config: GraphSearchConfig
) -> DataFrame:
    """Index each shard, returning nodes with ``shard``, ``row``, ``clump`` and ``neighbours``."""

    def build_graph(shard_table: pa.Table) -> pa.Table:
        shard_table = shard_table.sort_by("print_low").drop_columns("print_low")
        shard = Shard.build(to_matrix(shard_table["embedding"]), config)
        graph_columns = {
            "row": pa.array(np.arange(len(shard_table))),
            "clump": pa.array(shard.clumps),
            "neighbours": _neighbour_lists(shard.graph),
        }
        return pa.table(
            {
                **dict(zip(shard_table.column_names, shard_table.columns, strict=True)),
                **graph_columns,
            }
        )

    shard_id = F.pmod("print_high", F.lit(num_shards)).cast("int").alias("shard")
    sharded_df = nodes_df.select(shard_id, "node", "copies", "embedding", "print_low")
    schema_ddl = (
        f"{sharded_df.drop('print_low').schema.toDDL()}, row bigint, clump bigint"
    )
    by_shard = sharded_df.repartitionById(num_shards, "shard").groupBy("shard")
    return by_shard.applyInArrow(build_graph, f"{schema_ddl}, neighbours array<int>")


def _search_shard_pairs(
    graphs_df: DataFrame, num_shards: int, config: GraphSearchConfig
) -> DataFrame:
    """Find matches for every pair of shards, including each shard paired with itself."""
    output_schema = StructType.fromDDL(
        "node bigint, root bigint, links bigint, recall double"
    )

    def search_pair(pair_table: pa.Table) -> pa.Table:
        pair_table = pair_table.sort_by([("shard", "ascending"), ("row", "ascending")])
        shard_tables = [
            pair_table.filter(pc.equal(pair_table["shard"], s))
            for s in pc.unique(pair_table["shard"])
        ]
        if len(shard_tables) == 1 and pair_table["shard"][0] != pair_table["other"][0]:
            # The other shard is empty.
            return to_arrow_schema(output_schema).empty_table()
        return _compare_shards(
            pair_table,
            [_restore_shard(table, config) for table in shard_tables],
            config,
        )

    num_tasks = min(num_shards * (num_shards + 1) // 2, _MAX_TASKS)
    return (
        graphs_df.withColumn(
            "other", F.explode(F.sequence(F.lit(0), F.lit(num_shards - 1)))
        )
        .withColumn("meeting", _shard_pair_id(F.col("shard"), F.col("other")))
        .withColumn("task", (F.col("meeting") % num_tasks).cast("int"))
        .repartitionById(num_tasks, "task")
        .groupBy("task", "meeting")
        .applyInArrow(search_pair, output_schema)
    )


def _shard_pair_id(left_id: Column, right_id: Column) -> Column:
    max_id = F.greatest(left_id, right_id).cast("bigint")
    return F.shiftright(max_id * (max_id + 1), 1) + F.least(left_id, right_id)


def _compare_shards(
    pair_table: pa.Table, shards: list[Shard], config: GraphSearchConfig
) -> pa.Table:
    """Return the number of matching rows and the local component root for each matched node."""
    left, right = shards[0], shards[-1]
    forward, recall = find_candidate_cluster_pairs(left, right, config)
    reverse, reverse_recall = (
        (forward, recall)
        if left is right
        else find_candidate_cluster_pairs(right, left, config)
    )
    pairs = np.unique(np.vstack([forward, reverse[:, ::-1]]), axis=0)
    if left is right:
        # Drop self-pairs of singleton clusters, where a vector has only matched itself.
        pairs = pairs[
            (pairs[:, 0] != pairs[:, 1]) | (np.bincount(left.clumps)[pairs[:, 0]] > 1)
        ]

    nodes = pair_table["node"].to_numpy()
    copies = pair_table["copies"].to_numpy()
    degrees = np.zeros(len(nodes), np.int64)
    components = _IncrementalComponents(len(nodes))
    for rows, columns, adjacency in verify_edges(left, right, pairs, config.threshold):
        columns = columns + len(nodes) - len(right.clumps)
        # Within one shard, each pair appears in both orders and each vector matches itself.
        adjacency &= rows[:, None] < columns
        degrees[rows] += adjacency @ copies[columns]
        degrees[columns] += copies[rows] @ adjacency
        components.connect(rows, columns, adjacency)
    # Always include the first row so that the recall is reported.
    selected = np.union1d(np.flatnonzero(degrees), [0])
    min_recall = np.full(len(selected), min(recall, reverse_recall))
    arrays = [
        nodes[selected],
        _min_node_per_component(nodes, components.least())[selected],
        degrees[selected],
        min_recall,
    ]
    return pa.table(arrays, ["node", "root", "links", "recall"])


def _min_node_per_component(nodes: np.ndarray, components: np.ndarray) -> np.ndarray:
    """Map each node to its component's minimum id. Edges to it partition evenly by source node."""
    min_nodes = nodes.copy()
    np.minimum.at(min_nodes, components, nodes)
    return min_nodes[components]


class _IncrementalComponents:
    """Connected components computed incrementally from edge batches, using a bounded buffer."""

    def __init__(self, size: int):
        self._roots = np.arange(size)
        self._held: list[np.ndarray] = []
        self._edges = 0

    def connect(
        self, rows: np.ndarray, columns: np.ndarray, adjacency: np.ndarray
    ) -> None:
        left, right = np.nonzero(
            adjacency & (self._roots[rows, None] != self._roots[columns])
        )
        self._held.append(np.stack([rows[left], columns[right]]))
        self._edges += len(left) + 1
        if self._edges > len(self._roots):
            self.least()

    def least(self) -> np.ndarray:
        root_edges = np.stack([np.arange(len(self._roots)), self._roots])
        self._roots = label_components(
            len(self._roots), *np.hstack([root_edges, *self._held])
        )
        self._held, self._edges = [], 0
        return self._roots


def _neighbour_lists(graph: HnswGraph) -> pa.ListArray:
    """Return each node's neighbours across all of its layers, bottom layer first."""
    sources = np.concatenate(
        [np.indices(layer.shape)[0].ravel() for layer in graph.layers]
    )
    targets = np.concatenate([layer.ravel() for layer in graph.layers])
    return to_list_array(
        targets[np.argsort(sources, kind="stable")],
        lengths_to_offsets(np.bincount(sources)),
    )


def _restore_shard(shard_table: pa.Table, config: GraphSearchConfig) -> Shard:
    """Deserialize a shard from its persisted rows, which must be sorted by ``row``."""
    vectors = to_matrix(shard_table["embedding"])
    targets = pc.list_flatten(shard_table["neighbours"]).to_numpy()
    offsets = lengths_to_offsets(
        pc.list_value_length(shard_table["neighbours"]).to_numpy()
    )
    layers = []
    for size in layer_sizes(len(shard_table), config.degree):
        max_degree = config.degree if layers else 2 * config.degree
        layers.append(targets[offsets[:size, None] + np.arange(max_degree)])
        offsets = offsets + max_degree
    return Shard(
        vectors,
        HnswGraph(normalize_vectors(vectors), layers),
        shard_table["clump"].to_numpy(),
    )
