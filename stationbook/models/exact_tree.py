"""An exact regression tree that uses a single column as both feature and label.

Binned trees stop improving once they have used all bin edges, so deeper ones tie. This tree avoids
that by evaluating every possible threshold. Rows are aggregated to a count per distinct value,
which stays distributed. Each node covers a range of those values, so cumulative sums score all
thresholds of a level in one pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from stationbook.operators.ordered import group_sum, scan, sum_before
from stationbook.operators.skew import HotGroups
from stationbook.session import checkpoint_dataframe

# Thresholds are part of the query plan, and each level doubles their number.
MAX_DEPTH = 10


def grow_exact_tree(
    df: DataFrame, column: str = "tmax", max_depth: int = 5
) -> DataFrame:
    """Fit a tree and return one row per node: ``node, depth, row_count, prediction, threshold``.

    The root is node 1. Values up to ``threshold``, which is null in leaves, go from node ``k`` to
    ``2k`` and the others to ``2k + 1``. The column must not contain nulls or NaNs.
    """
    if not 0 <= max_depth <= MAX_DEPTH:
        raise ValueError(
            f"max_depth must lie between 0 and {MAX_DEPTH}, got {max_depth}"
        )
    observation = Observation()
    counts_df = df.groupBy(F.col(column).alias("value")).agg(F.count("*").alias("rows"))
    counts_df = checkpoint_dataframe(
        counts_df.observe(observation, F.max("value").alias("greatest"))
    )
    hot_groups = HotGroups.find(counts_df, [], ["value"])

    thresholds: dict[int, float] = {}
    node_max = {1: observation.get["greatest"]}
    for _ in range(max_depth):
        routed_df = counts_df.withColumn("node", _route_to_leaf(thresholds))
        active_df = routed_df.withColumn("greatest", _lookup_by_node(node_max)).filter(
            F.isnotnull("greatest")
        )
        splits = _find_best_thresholds(active_df, hot_groups)
        if not splits:
            break
        thresholds |= splits
        node_max = {2 * k: splits[k] for k in splits} | {
            2 * k + 1: node_max[k] for k in splits
        }
    return _describe_nodes(counts_df, thresholds, max_depth)


def _find_best_thresholds(
    active_df: DataFrame, hot_groups: HotGroups
) -> dict[int, float]:
    """Return the threshold that minimises squared error for each node with at least two values.

    Values are shifted by their node's maximum, so that the sums keep their precision when a node
    covers a narrow range far from zero.
    """
    weight = F.col("rows").cast("double")
    weighted_value = weight * (F.col("value") - F.col("greatest"))
    cumulative_df = scan(
        active_df,
        hot_groups,
        ["node"],
        rows_before=sum_before(weight),
        mass_before=sum_before(weighted_value),
        node_rows=group_sum(weight),
        node_mass=group_sum(weighted_value),
    )
    left_count = F.col("rows_before") + weight
    left_sum = F.col("mass_before") + weighted_value
    right_count = F.col("node_rows") - left_count
    # Within a node, the gain is proportional to the square root of the reduction in squared error.
    imbalance = F.abs(left_sum - F.col("node_mass") * (left_count / F.col("node_rows")))
    gain = imbalance / F.sqrt(left_count * right_count)
    best_splits_df = (
        cumulative_df.filter(F.col("value") < F.col("greatest"))
        .groupBy("node")
        .agg(F.max(F.struct(gain.alias("gain"), "value"))["value"])
    )
    return dict(best_splits_df.collect())


def _describe_nodes(
    counts_df: DataFrame, thresholds: dict[int, float], max_depth: int
) -> DataFrame:
    # Integer parts sum exactly, so small values are not lost when large ones cancel out.
    row_count = F.col("rows")
    integer_part = F.rint("value")
    leaves_df = counts_df.groupBy(_route_to_leaf(thresholds).alias("leaf")).agg(
        F.sum(row_count).alias("rows"),
        F.sum(row_count * integer_part).alias("wholes"),
        F.sum(row_count * F.nanvl(F.col("value") - integer_part, F.lit(0.0))).alias(
            "fractions"
        ),
    )
    mean = (F.sum("wholes") + F.sum("fractions")) / F.sum(row_count)
    ancestors = F.array(
        *(F.shiftright("leaf", shift) for shift in range(max_depth + 1))
    )
    return (
        leaves_df.withColumn("node", F.explode(ancestors))
        .filter(F.col("node") > 0)
        .groupBy("node", (F.length(F.bin("node")) - 1).alias("depth"))
        .agg(F.sum(row_count).alias("row_count"), mean.alias("prediction"))
        .withColumn("threshold", _lookup_by_node(thresholds))
    )


def _route_to_leaf(thresholds: dict[int, float], node: int = 1) -> Column:
    """Build an expression that maps each value to its leaf in the subtree rooted at ``node``."""
    if node not in thresholds:
        return F.lit(node)
    left = _route_to_leaf(thresholds, 2 * node)
    right = _route_to_leaf(thresholds, 2 * node + 1)
    return F.when(F.col("value") <= thresholds[node], left).otherwise(right)


def _lookup_by_node(values_by_node: dict[int, float]) -> Column:
    entries = (F.lit(item) for entry in values_by_node.items() for item in entry)
    return F.try_element_at(F.create_map(*entries).cast("map<int, double>"), "node")
