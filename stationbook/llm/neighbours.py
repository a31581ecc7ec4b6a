"""Approximate maximum inner product search (MIPS) over learned partitions.

A ``Router`` is fitted on a bounded sample and assigns every row to a partition. Each query probes
its most probable partitions, computes exact inner products with their rows, and merges the top
results. The probe count is tuned by a recall audit, which runs a brute-force search for a sample of
the queries. Partitions with many rows or many queries are split into blocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from stationbook.llm.arrays import (
    block_slices,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    to_matrix,
)
from stationbook.llm.router import Router
from stationbook.llm.selection import bounded_sample
from stationbook.llm.vectors import normalize_vectors, build_valid_vector_filter
from stationbook.session import checkpoint_dataframe, create_small_dataframe

_RESULT_SCHEMA = (
    "query_id bigint, rank int, vec_id bigint, score double, audit_recall double"
)
_MATCHES_SCHEMA = (
    "query_id bigint, matches array<struct<vec_id: bigint, score: double, part: int>>"
)
# Maximum number of inner products held in memory at once.
_MAX_MATRIX_CELLS = 1 << 21
_MIN_SAMPLES_PER_PARTITION = 16


@dataclass(frozen=True)
class IndexConfig:
    """Index sizing and target recall."""

    sample_rows: int = 16_384
    # Partitions target ``block_rows`` rows each. The training sample size caps their number.
    min_partitions: int = 64
    # Approximate maximum number of rows, and of queries, per task.
    block_rows: int = 65_536
    recall: float = 0.95
    audit_queries: int = 400


def nearest_neighbours(
    embeddings: DataFrame,
    queries: DataFrame,
    k: int,
    config: IndexConfig = IndexConfig(),
) -> DataFrame:
    """Return ``query_id, rank, vec_id, score, audit_recall`` for each query's top ``k`` rows.

    Both inputs have ``vec_id`` and ``embedding`` columns, and a query never matches its own id. The
    score is the double-precision inner product, with ties broken by the smaller id. A query returns
    fewer than ``k`` rows only if there are fewer candidates. Vectors that fail the
    ``build_valid_vector_filter`` check are excluded, and duplicate rows count once.
    """
    if k < 1:
        raise ValueError(f"k must be positive, but is {k}")
    columns = F.col("vec_id").cast("bigint"), "embedding"
    is_valid, row_count = build_valid_vector_filter(embeddings)
    rows, queries = (
        df.select(*columns).filter(is_valid) for df in (embeddings, queries)
    )
    queries = checkpoint_dataframe(queries.dropDuplicates(["vec_id"]))
    query_count = queries.count()
    if not row_count or not query_count:
        return create_small_dataframe(rows.sparkSession, [], _RESULT_SCHEMA)

    router = _fit_router(rows, row_count, config)
    indexed = checkpoint_dataframe(rows.withColumn("part", _assign_partition(router)))
    sizes = np.zeros(router.partitions, np.int64)
    for part, count in (
        indexed.groupBy("part").agg(F.count_distinct("vec_id")).collect()
    ):
        sizes[part] = count
    if sizes.sum() < row_count:
        # Deduplicate to avoid skew: blocks are assigned by id, so all copies would land in one.
        indexed = checkpoint_dataframe(indexed.distinct())
    sample = bounded_sample(
        queries, config.audit_queries, "vec_id", seed=1, total=query_count
    )
    audit_queries = sample.toArrow()
    probes, recall = _tune_probe_count(indexed, audit_queries, router, k, config.recall)
    layout = _PartitionLayout.of(
        router, sizes, probes, k, audit_queries, query_count, config.block_rows
    )
    top_k = _select_top_k(_probe_partitions(indexed, queries, layout), k)
    return top_k.select(
        "query_id", "rank", "vec_id", "score", F.lit(recall).alias("audit_recall")
    )


@dataclass(frozen=True)
class _PartitionLayout:
    """Query routing and the number of row blocks and query blocks per partition."""

    router: Router
    sizes: np.ndarray
    probes: int
    k: int
    row_blocks: np.ndarray
    query_blocks: np.ndarray

    @classmethod
    def of(
        cls,
        router: Router,
        sizes: np.ndarray,
        probes: int,
        k: int,
        sample: pa.Table,
        query_count: int,
        block_rows: int,
    ) -> _PartitionLayout:
        probed = router.ranked(normalize_vectors(to_matrix(sample["embedding"])))[
            :, :probes
        ]
        probe_counts = np.bincount(probed.ravel(), minlength=len(sizes)) + 1
        expected_sizes = (sizes, probe_counts * query_count / len(sample))
        block_counts = (
            np.maximum(np.ceil(size / block_rows), 1).astype(np.int64)
            for size in expected_sizes
        )
        return cls(router, sizes, probes, k, *block_counts)

    def routes(self, embeddings: pa.Array) -> pa.ListArray:
        """Return each query's top-ranked partitions, adding more until it has enough candidates."""
        ranked = self.router.ranked(normalize_vectors(to_matrix(embeddings)))
        sizes = self.sizes[ranked]
        needs_candidates = np.cumsum(sizes, axis=1) - sizes <= self.k
        probe_mask = ((np.arange(len(self.sizes)) < self.probes) | needs_candidates) & (
            sizes > 0
        )
        return to_list_array(
            ranked[probe_mask].astype(np.int32),
            lengths_to_offsets(probe_mask.sum(axis=1)),
        )


def _fit_router(rows: DataFrame, row_count: int, config: IndexConfig) -> Router:
    sample = bounded_sample(
        rows, config.sample_rows, "vec_id", total=row_count
    ).toArrow()
    # The sample can be empty if the table only contains copies of one row.
    sample = sample or rows.limit(1).toArrow()
    unit_vectors = np.unique(normalize_vectors(to_matrix(sample["embedding"])), axis=0)
    target_partitions = max(row_count / config.block_rows, config.min_partitions)
    max_partitions = max(len(unit_vectors) / _MIN_SAMPLES_PER_PARTITION, 1)
    return Router.fit(
        unit_vectors, int(math.log2(min(target_partitions, max_partitions)))
    )


def _assign_partition(router: Router) -> Column:
    @F.arrow_udf("int")
    def predict_partition(embeddings: pa.Array) -> pa.Array:
        return pa.array(
            router.best(normalize_vectors(to_matrix(embeddings))), pa.int32()
        )

    return predict_partition("embedding")


def _tune_probe_count(
    indexed: DataFrame, queries: pa.Table, router: Router, k: int, target_recall: float
) -> tuple[int, float]:
    """Return the minimum probe count that meets the target recall, and the measured recall."""

    def search_brute_force(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        top_rows = None
        for batch in filter(len, batches):
            rows = pa.concat_batches([top_rows, batch]) if top_rows else batch
            top_rows = rows.take(np.unique(_find_top_k_rows(queries, rows, k)[1]))
        if top_rows:
            yield from _search_block(k, queries, pa.table(top_rows)).to_batches()

    ground_truth = (
        _select_top_k(indexed.mapInArrow(search_brute_force, _MATCHES_SCHEMA), k)
        .select("query_id", "part")
        .toArrow()
    )
    if not ground_truth:
        return 1, 1.0
    queries = queries.sort_by("vec_id")
    probe_ranks = np.argsort(
        router.ranked(normalize_vectors(to_matrix(queries["embedding"]))), axis=1
    )
    query_idx = np.searchsorted(
        queries["vec_id"].to_numpy(), ground_truth["query_id"].to_numpy()
    )
    recalls = np.cumsum(
        np.bincount(probe_ranks[query_idx, ground_truth["part"].to_numpy()])
    ) / len(ground_truth)
    last_rank = int(np.searchsorted(recalls, target_recall))
    return last_rank + 1, float(recalls[last_rank])


def _probe_partitions(
    indexed: DataFrame, queries: DataFrame, layout: _PartitionLayout
) -> DataFrame:
    """Return each query's top matches from every block of the partitions it probes."""

    @F.arrow_udf("array<int>")
    def route_queries(embeddings: pa.Array) -> pa.Array:
        return layout.routes(embeddings)

    def group_by_tile(
        df: DataFrame, hashed_col: str, replicated_col: str
    ) -> GroupedData:
        counts = {"row_block": layout.row_blocks, "query_block": layout.query_blocks}
        block_count, replica_count = (
            F.lit(counts[n].tolist())[F.col("part")]
            for n in (hashed_col, replicated_col)
        )
        return (
            df.withColumn(
                hashed_col, F.pmod(F.xxhash64("vec_id"), block_count).cast("int")
            )
            .withColumn(
                replicated_col, F.explode(F.sequence(F.lit(0), replica_count - 1))
            )
            .groupBy("part", "row_block", "query_block")
        )

    def rerank(query_block: pa.Table, row_block: pa.Table) -> pa.Table:
        return _search_block(layout.k, query_block, row_block)

    routed = queries.withColumn("part", F.explode(route_queries("embedding")))
    query_tiles = group_by_tile(routed, "query_block", "row_block")
    return query_tiles.cogroup(
        group_by_tile(indexed, "row_block", "query_block")
    ).applyInArrow(rerank, _MATCHES_SCHEMA)


def _select_top_k(matches: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` matches per query. Spark applies the limit per task before shuffling."""
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    candidates = matches.select("query_id", F.inline("matches"))
    return candidates.withColumn("rank", F.row_number().over(rank_window)).filter(
        F.col("rank") <= k
    )


def _search_block(k: int, queries: pa.Table, rows: pa.Table) -> pa.Table:
    query_idx, row_idx, scores = _find_top_k_rows(queries, rows, k)
    top_rows = (
        rows.select(["vec_id", "part"])
        .take(row_idx)
        .add_column(1, "score", pa.array(scores))
    )
    offsets = np.searchsorted(query_idx, np.arange(len(queries) + 1))
    columns = [column.combine_chunks() for column in top_rows.columns]
    matches = to_list_array(
        pa.StructArray.from_arrays(columns, top_rows.column_names), offsets
    )
    return pa.table({"query_id": queries["vec_id"], "matches": matches})


def _find_top_k_rows(
    queries, rows, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (query indices, row indices, exact inner products) for each query's top ``k`` rows.

    Rounding in a matrix multiplication varies by position, which would break ties arbitrarily. It
    is therefore only used to shortlist candidates, which are rescored by summing left to right.
    """
    if not len(queries) or not len(rows):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
    query_vectors = to_matrix(queries["embedding"])
    query_ids = queries["vec_id"].to_numpy()
    vectors, ids = to_matrix(rows["embedding"]), rows["vec_id"].to_numpy()
    candidate_idx = _limit_duplicate_vectors(vectors, ids, k + 1)
    vectors, ids = vectors[candidate_idx], ids[candidate_idx]
    tolerance = 1e-12 * np.abs(query_vectors).sum(axis=1) * np.abs(vectors).max()
    depth, results = min(k + 1, len(ids)), []
    for block in block_slices(len(query_vectors), _MAX_MATRIX_CELLS // len(ids)):
        products = query_vectors[block] @ vectors.T
        cutoff = np.partition(products, -depth, axis=1)[:, -depth] - tolerance[block]
        query_idx, row_idx = np.nonzero(
            (products >= cutoff[:, None]) & (query_ids[block, None] != ids)
        )
        query_idx += block.start
        scores = sum(
            a[query_idx] * b[row_idx]
            for a, b in zip(query_vectors.T, vectors.T, strict=True)
        )
        order = np.lexsort((ids[row_idx], -scores, query_idx))
        order = order[np.arange(len(order)) - np.searchsorted(query_idx, query_idx) < k]
        results.append((query_idx[order], candidate_idx[row_idx[order]], scores[order]))
    return tuple(np.concatenate(parts) for parts in zip(*results, strict=True))


def _limit_duplicate_vectors(
    vectors: np.ndarray, ids: np.ndarray, limit: int
) -> np.ndarray:
    """Return candidate row indices, keeping the ``limit`` smallest ids for each distinct vector."""
    _, by_id = np.unique(ids, return_index=True)
    as_bytes = vectors[by_id].view(f"V{vectors.itemsize * vectors.shape[1]}").ravel()
    _, group_ids = np.unique(as_bytes, return_inverse=True)
    starts = lengths_to_offsets(np.bincount(group_ids))
    selected = concat_ranges(starts[:-1], np.minimum(starts[1:], starts[:-1] + limit))
    return by_id[np.argsort(group_ids, kind="stable")[selected]]
