"""Tests for the exact regression tree against a brute-force threshold search in exact arithmetic."""

import math
import random
from collections import Counter
from fractions import Fraction

import pytest

from stationbook.models.exact_tree import grow_exact_tree
from stationbook.plans.models import unbinned_tree_growth
from stationbook.session import create_small_dataframe
from tests.support.brute_force import load
from tests.support.compare import collect_rows


def compute_split_errors(values):
    """Return the sum of squared errors over both child nodes for each candidate threshold."""
    counts = [
        (value, Fraction(value), count)
        for value, count in sorted(Counter(values).items())
    ]
    total_sum = sum(exact * count for _, exact, count in counts)
    sum_of_squares = sum(exact * exact * count for _, exact, count in counts)
    errors, left_count, left_sum = {}, 0, 0
    for value, exact, count in counts[:-1]:
        left_count = left_count + count
        left_sum = left_sum + exact * count
        right_count = len(values) - left_count
        right_sum = total_sum - left_sum
        errors[value] = (
            sum_of_squares - left_sum**2 / left_count - right_sum**2 / right_count
        )
    return errors


def assert_optimal(tree, values):
    values_by_node = {1: values} if values else {}
    for node, depth, row_count, prediction, threshold in sorted(collect_rows(tree)):
        node_values = values_by_node.pop(node)
        assert (depth, row_count) == (node.bit_length() - 1, len(node_values))
        assert prediction == pytest.approx(
            math.fsum(node_values) / len(node_values), rel=1e-12, abs=1e-9
        )
        errors = compute_split_errors(node_values) if depth < 5 else {}
        assert (threshold is not None) == bool(errors)
        if errors:
            assert errors[threshold] <= min(errors.values()) * (1 + Fraction(1, 10**9))
            values_by_node[2 * node] = [
                value for value in node_values if value <= threshold
            ]
            values_by_node[2 * node + 1] = [
                value for value in node_values if value > threshold
            ]
    assert not values_by_node


def test_every_split_is_optimal_on_stations_table(spark, data_dir):
    pairs = [(row["tmax"], row["tmin"]) for row in load(data_dir, "stations")]
    values = [
        pair[0] for pair in pairs if None not in pair and not any(map(math.isnan, pair))
    ]
    assert_optimal(unbinned_tree_growth(spark, data_dir), values)


def test_preserves_precision_for_narrow_clusters_of_large_values(spark, as_if_large):
    rng = random.Random(2)
    values = [center + rng.random() for center in (-1e9, 0, 1e9) for _ in range(60)] + [
        -1e15
    ]
    assert_optimal(
        grow_exact_tree(create_small_dataframe(spark, zip(values), "tmax double")),
        values,
    )


@pytest.mark.parametrize(
    "values", [[4.0, 4.0], [0.0, -0.0, 1.0]], ids=["one value", "two values"]
)
def test_node_with_one_distinct_value_is_not_split(spark, values):
    assert_optimal(
        grow_exact_tree(create_small_dataframe(spark, zip(values), "tmax double")),
        values,
    )
