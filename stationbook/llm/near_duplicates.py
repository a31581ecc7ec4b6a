"""Near-duplicate detection over word shingles, using HyperMinHash and LSH.

1. A single scan computes a fingerprint and a 256-byte sketch of each document's shingle set.
2. Documents with identical sets collapse into one node, regardless of how many there are.
3. Nodes that match on a band of registers share an LSH bucket.
4. Within each bucket, nodes whose collision-corrected Jaccard estimate could reach the threshold
   are connected into candidate clusters. This filters out texts that only share a passage.
5. Texts are fetched for candidates only. Edges are verified against the full shingle sets, and the
   connected components of the verified edges are the duplicate groups.

Templated or heavily revised texts produce a large bucket in every band, where even pairwise
estimates are too expensive. All nodes in such a bucket become candidates. Skewed clusters (many
thousands of candidates) are then pruned of nodes with too many unique shingles to reach the
threshold.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import TypeVar

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationbook.llm import hyperminhash
from stationbook.llm.arrays import from_matrix
from stationbook.llm.components import connected_components
from stationbook.llm.grouping import SKEWED_GROUP_BLOCKS, spanning_links
from stationbook.llm.memory import releasing
from stationbook.llm.scratch import ScratchDirectory, scratch_space
from stationbook.llm.selection import (
    bitmap_anti_join,
    bitmap_inner_join,
    split_by_bitmap,
)
from stationbook.llm.shingles import OverlapIndex, shingle_sets
from stationbook.llm.text import apply_text_udf, text_slices
from stationbook.session import checkpoint_dataframe

Sizes = TypeVar("Sizes", Column, np.ndarray)

_SIGNATURE_SCHEMA = (
    "n_shingles bigint, print_high bigint, print_low bigint, sketch binary"
)
_SHINGLE_BOUNDS_SCHEMA = "shingle bigint, first bigint, last bigint"
_FINGERPRINT_COLUMNS = ["print_high", "print_low"]


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity criteria and task sizing for near-duplicate detection."""

    # Minimum Jaccard similarity of two shingle sets. Applied exactly, to six decimal places.
    threshold: float = 0.8
    shingle_words: int = 5
    # LSH false negative rate for a pair exactly at the threshold. It drops steeply above that.
    miss_rate: float = 1e-5
    # Approximate maximum texts and bytes per block. Each task compares two blocks.
    block_texts: int = 1024
    block_bytes: int = 4 << 20

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError(
                f"the threshold lies above 0 and up to 1, but is {self.threshold}"
            )

    @property
    def crowd_texts(self) -> int:
        """Minimum size at which a candidate cluster is treated as skewed."""
        return SKEWED_GROUP_BLOCKS * self.block_texts

    def reached_by(self, intersection: Sizes, union: Sizes) -> Sizes:
        """Return whether the given intersection and union sizes meet the Jaccard threshold."""
        return intersection * 10**6 >= union * round(self.threshold * 10**6)


def near_duplicate_groups(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    The component id is the smallest id in the connected component and identifies the document to
    keep. Null texts and texts without words match nothing. Rows with a null id are omitted, and
    duplicate input rows produce duplicate output rows.
    """
    texts = docs.select(F.col("doc_id").cast("bigint"), "text").dropna(subset="doc_id")
    signature = apply_text_udf(
        "text", _SIGNATURE_SCHEMA, partial(_compute_signatures, likeness)
    ).alias("summary")
    with scratch_space(docs.sparkSession, "near-duplicates") as scratch:
        signatures = scratch.table(
            texts.select("doc_id", signature).select("doc_id", "summary.*")
        )
        nodes = scratch.table(
            signatures.filter(F.col("n_shingles") > 0)
            .groupBy(*_FINGERPRINT_COLUMNS)
            .agg(F.min("doc_id"), F.first("n_shingles"), F.first("sketch"))
            .toDF(*_FINGERPRINT_COLUMNS, "node", "n_shingles", "sketch")
        )
        candidates = _find_candidate_components(nodes, likeness, scratch)
        distinct_texts = _drop_exact_duplicates(
            texts, signatures.select("doc_id"), scratch
        )
        groups = _verify_candidates(
            distinct_texts, nodes, candidates, likeness, scratch
        )
        fingerprint_groups = nodes.join(groups, "node", "left").select(
            *_FINGERPRINT_COLUMNS, "node", "root"
        )
        component_id = F.coalesce("root", "node", "doc_id")
        return checkpoint_dataframe(
            signatures.join(
                scratch.table(fingerprint_groups), _FINGERPRINT_COLUMNS, "left"
            ).select(
                "doc_id",
                "n_shingles",
                component_id.alias("component_id"),
                (component_id == F.col("doc_id")).alias("kept"),
            )
        )


def drop_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per near-duplicate group, preserving all columns.

    Rows with a null id are all kept, and rows that share an id are deduplicated to one. Most rows
    have no duplicate and are not shuffled.
    """
    by_id = near_duplicate_groups(docs, likeness).groupBy("doc_id")
    duplicates = checkpoint_dataframe(
        by_id.agg(F.bool_or("kept").alias("kept"), F.count("*").alias("rows"))
        .filter(~F.col("kept") | (F.col("rows") > 1))
        .drop("rows")
    )
    unique_docs = bitmap_anti_join(docs, duplicates, "doc_id")
    repeated_ids = duplicates.filter("kept").select("doc_id")
    if repeated_ids.isEmpty():
        return unique_docs
    # Deduplicate before the join, which would otherwise send all rows for an id to one task.
    _, possible_duplicates = split_by_bitmap(docs, repeated_ids, "doc_id")
    return unique_docs.unionByName(
        possible_duplicates.dropDuplicates(["doc_id"]).join(repeated_ids, "doc_id")
    )


def _drop_exact_duplicates(
    texts: DataFrame, ids: DataFrame, scratch: ScratchDirectory
) -> DataFrame:
    """Drop identical rows, since rows that share an id cannot be split across blocks.

    The narrow ``ids`` DataFrame identifies the few rows that need to be shuffled.
    """
    repeated_ids, repeated_count = scratch.measured(
        ids.groupBy("doc_id").count().filter(F.col("count") > 1)
    )
    if not repeated_count:
        return texts
    unique_rows, possible_duplicates = split_by_bitmap(texts, repeated_ids, "doc_id")
    return unique_rows.union(possible_duplicates.distinct())


def _compute_signatures(likeness: SimilarityConfig, texts: pa.Array) -> pa.StructArray:
    sets = shingle_sets(texts, likeness.shingle_words)
    fingerprints = np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, sets)), np.int64)
    columns = {
        "n_shingles": [len(shingles) for shingles in sets],
        "print_high": fingerprints[0::2],
        "print_low": fingerprints[1::2],
        "sketch": [
            registers.tobytes() for registers in hyperminhash.compute_sketches(sets)
        ],
    }
    return pa.record_batch(columns).to_struct_array()


def _find_candidate_components(
    nodes: DataFrame, likeness: SimilarityConfig, scratch: ScratchDirectory
) -> DataFrame:
    """Return the connected components of pairs that share a band and pass the Jaccard estimate."""
    # Skip sets so small that one extra shingle misses the threshold: they only match exact copies.
    size = F.col("n_shingles")
    eligible_nodes = nodes.filter(likeness.reached_by(size, size + 1)).select(
        "node", size, "sketch"
    )
    shared_buckets = _find_shared_buckets(eligible_nodes, likeness, scratch)
    buckets, max_size = scratch.measured(shared_buckets, F.max("size"))
    is_large = F.col("size") > likeness.block_texts
    members = bitmap_inner_join(
        eligible_nodes, buckets.filter(~is_large).select("group", "node"), "node"
    )
    members = members.withColumn("load", F.lit(1 / likeness.block_texts))
    edges = spanning_links(members, partial(_make_sketch_comparer, likeness), scratch)
    if (max_size or 0) > likeness.block_texts:
        edges = edges.union(buckets.filter(is_large).select("node", "root").distinct())
    return connected_components(edges, scratch)


def _find_shared_buckets(
    nodes: DataFrame, likeness: SimilarityConfig, scratch: ScratchDirectory
) -> DataFrame:
    """Return each ``node`` in a multi-node bucket, with its ``group``, ``size`` and ``root``.

    The root is the bucket's smallest node id. Near duplicates collide in many bands, so buckets
    with identical members are deduplicated.
    """
    band_size = hyperminhash.band_size(likeness.threshold, likeness.miss_rate)

    @F.arrow_udf("array<bigint>")
    def compute_band_keys(sketches: pa.Array) -> pa.Array:
        return from_matrix(hyperminhash.band_keys(_registers(sketches), band_size))

    keyed = scratch.table(
        nodes.select("node", compute_band_keys("sketch").alias("keys"))
    )
    banded = keyed.select(F.explode("keys").alias("group"), "node")
    buckets = (
        banded.groupBy("group")
        .agg(F.count("*"), F.min("node"), F.bit_xor(F.xxhash64("node")))
        .toDF("group", "size", "root", "content")
        .filter(F.col("size") > 1)
        .groupBy("size", "root", "content")
        .agg(F.min("group").alias("group"))
    )
    return bitmap_inner_join(banded, scratch.table(buckets.drop("content")), "group")


def _verify_candidates(
    texts: DataFrame,
    nodes: DataFrame,
    candidates: DataFrame,
    likeness: SimilarityConfig,
    scratch: ScratchDirectory,
) -> DataFrame:
    """Return the connected components of candidate pairs that pass the exact Jaccard check."""
    sizes = candidates.groupBy("root").agg((F.count("*") + 1).alias("size"))
    sizes, max_size = scratch.measured(sizes, F.max("size"))
    clusters = candidates.union(sizes.select("root", "root")).toDF("node", "group")
    members = bitmap_inner_join(
        texts.withColumnRenamed("doc_id", "node"), clusters, "node"
    )
    if (max_size or 0) >= likeness.crowd_texts:
        members = scratch.table(members)
        skewed_groups = sizes.filter(F.col("size") >= likeness.crowd_texts).toDF(
            "group", "size"
        )
        isolated_nodes = _find_isolated_nodes(
            members.join(skewed_groups, "group", "semi"), nodes, likeness, scratch
        )
        members = members.join(isolated_nodes, "node", "anti")
    load = 1 / likeness.block_texts + F.octet_length("text") / likeness.block_bytes
    members = members.withColumn("load", F.least(load, F.lit(1.0)))
    edges = spanning_links(members, partial(_make_exact_comparer, likeness), scratch)
    return connected_components(edges, scratch)


def _find_isolated_nodes(
    members: DataFrame,
    nodes: DataFrame,
    likeness: SimilarityConfig,
    scratch: ScratchDirectory,
) -> DataFrame:
    """Return the nodes in skewed clusters that provably cannot match any other node.

    The upper bound on similarity assumes a best-case match that contains all of the node's
    non-unique shingles and is the smallest set in the cluster.
    """
    bounds = members.select("node", "text").mapInArrow(
        partial(_compute_shingle_bounds, likeness), _SHINGLE_BOUNDS_SCHEMA
    )
    unique_counts = (
        bounds.groupBy("shingle")
        .agg(F.min("first").alias("node"), F.max("last").alias("last"))
        .filter(F.col("node") == F.col("last"))
        .groupBy("node")
        .agg(F.count("*").alias("own"))
    )
    node_sizes = members.select("group", "node").join(
        nodes.select("node", "n_shingles"), "node"
    )
    node_sizes = scratch.table(node_sizes)
    min_sizes = scratch.table(
        node_sizes.groupBy("group").agg(F.min("n_shingles").alias("smallest"))
    )
    shared_count = F.col("n_shingles") - F.col("own")
    can_match = likeness.reached_by(
        shared_count, F.col("own") + F.greatest(shared_count, "smallest")
    )
    return (
        node_sizes.join(min_sizes, "group")
        .join(unique_counts, "node")
        .filter(~can_match)
        .select("node")
    )


@releasing
def _compute_shingle_bounds(
    likeness: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the minimum and maximum node id containing each shingle, per slice of texts."""
    for batch in batches:
        for rows, texts in text_slices(batch["text"]):
            sets = shingle_sets(texts, likeness.shingle_words)
            node_ids = np.repeat(
                batch["node"][rows].to_numpy(), [len(shingles) for shingles in sets]
            )
            postings = pa.table(
                {"shingle": np.concatenate(sets).view(np.int64), "node": node_ids}
            )
            by_shingle = postings.group_by("shingle", use_threads=False)
            bounds = by_shingle.aggregate([("node", "min"), ("node", "max")])
            yield from bounds.rename_columns(
                {"node_min": "first", "node_max": "last"}
            ).to_batches()


def _registers(sketches: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(sketches.to_pylist()), np.uint8).reshape(
        -1, hyperminhash.NUM_BUCKETS
    )


def _make_sketch_comparer(
    likeness: SimilarityConfig, members: pa.RecordBatch
) -> Callable:
    sizes = members["n_shingles"].to_numpy()
    estimator = hyperminhash.JaccardEstimator(_registers(members["sketch"]), sizes)
    lower_bound = hyperminhash.estimate_lower_bound(likeness.threshold)
    return (
        lambda index, other_indices: estimator.of(index, other_indices) >= lower_bound
    )


def _make_exact_comparer(
    likeness: SimilarityConfig, members: pa.RecordBatch
) -> Callable:
    overlaps = OverlapIndex(
        shingle_sets(members["text"].fill_null(""), likeness.shingle_words)
    )

    def is_similar(index: int, other_indices: np.ndarray) -> np.ndarray:
        intersection, union = overlaps.of(index)
        return likeness.reached_by(
            intersection[other_indices], np.maximum(union[other_indices], 1)
        )

    return is_similar
