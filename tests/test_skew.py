"""Tests that skew handling spreads hot keys across tasks and matches a plain window or join."""

from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from stationbook.operators import ordered
from stationbook.operators.keyed_join import KeyedTable
from stationbook.operators.skew import SLICE_COLUMN, HotGroups
from stationbook.session import BROADCAST_THRESHOLD_CONF, temporary_conf_defaults
from tests.support.compare import assert_same_rows, get_physical_plan, collect_rows

ROW_COUNT = 6_000


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the keys are ``hot`` and another third are null."""
    row_id = F.col("id")
    cold_key = (row_id % 400).cast("string")
    return spark.range(ROW_COUNT).select(
        F.when(row_id % 3 == 0, "hot").when(row_id % 3 == 1, cold_key).alias("key"),
        (row_id * row_id * row_id - 10**9).alias("place"),
        F.pmod(F.xxhash64(row_id), 1_000).alias("value"),
    )


def test_small_input_has_no_hot_groups(skewed):
    assert HotGroups.find(skewed, ["key"], ["place"]) == HotGroups(("key",), ("place",))


def test_scan_without_hot_groups_uses_one_shuffle_and_no_join(skewed, as_if_large):
    uniform_df = skewed.filter("key != 'hot'")
    hot_groups = HotGroups.find(uniform_df, ["key"], ["place"])
    plan = get_physical_plan(
        ordered.scan_distinct(
            uniform_df, hot_groups, before=ordered.previous(F.col("value"))
        )
    )
    assert plan.count("hashpartitioning") == 1 and "Join" not in plan


def test_salting_splits_only_hot_groups_and_preserves_order(skewed, as_if_large):
    salted_df = HotGroups.find(skewed, ["key"], ["place"]).salted(skewed)
    rows = collect_rows(salted_df.orderBy("place"), "key", SLICE_COLUMN)
    assert {key for key, slice_id in rows if slice_id} == {"hot", None}
    assert max(Counter(rows).values()) < ROW_COUNT / 30
    hot_slice_ids = [slice_id for key, slice_id in rows if key == "hot"]
    assert hot_slice_ids == sorted(hot_slice_ids)


def test_salting_deduplicates_heavily_repeated_rows(skewed, as_if_large):
    df = skewed.union(skewed.select(F.lit("copied"), F.lit(0), F.lit(0)))
    hot_groups = HotGroups.find(df, ["key"], ["place"])
    assert len(hot_groups.copies) == 1
    assert_same_rows(
        hot_groups.salted(df).drop(SLICE_COLUMN),
        [*collect_rows(skewed), ("copied", 0, 0)],
    )


@pytest.mark.parametrize("broadcast_slices", [0, 1_000], ids=["shuffled", "broadcast"])
@pytest.mark.parametrize("keys", [["key"], []], ids=["by key", "one group"])
def test_scan_matches_plain_window(
    skewed, as_if_large, monkeypatch, keys, broadcast_slices
):
    monkeypatch.setattr(ordered, "MAX_BROADCAST_SLICES", broadcast_slices)
    value = F.col("value")
    ordered_window = Window.partitionBy(*keys).orderBy("place")
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    window_exprs = {
        ordered.sum_before: F.zeroifnull(F.sum(value).over(preceding_window)),
        ordered.group_sum: F.sum(value).over(Window.partitionBy(*keys)),
        ordered.least_before: F.min(value).over(preceding_window),
        ordered.greatest_before: F.max(value).over(preceding_window),
        ordered.previous: F.lag(value).over(ordered_window),
        ordered.following: F.lead(value).over(ordered_window),
    }
    expected = collect_rows(
        skewed.withColumns({step.__name__: window_exprs[step] for step in window_exprs})
    )
    steps = {step.__name__: step(value) for step in window_exprs}
    hot_groups = HotGroups.find(skewed, keys, ["place"])
    assert len(hot_groups.cuts) > 20
    result_df = ordered.scan(skewed, hot_groups, **steps)
    assert ("Broadcast" in get_physical_plan(result_df)) == bool(broadcast_slices)
    assert_same_rows(result_df, expected)
    assert_same_rows(
        ordered.scan_distinct(skewed.union(skewed), hot_groups, **steps), expected
    )


def test_scan_preserves_order_beyond_double_precision(spark, as_if_large):
    df = spark.range(2**62, 2**62 + ROW_COUNT)
    hot_groups = HotGroups.find(df, [], ["id"])
    numbered_df = ordered.scan(df, hot_groups, earlier=ordered.sum_before(F.lit(1)))
    assert_same_rows(numbered_df, [(2**62 + i, i) for i in range(ROW_COUNT)])


@pytest.mark.parametrize("how", ["inner", "left", "anti"])
def test_large_table_join_broadcasts_only_hot_keys(skewed, as_if_large, how):
    totals_df = (
        skewed.filter("key NOT LIKE '1%'")
        .groupBy("key")
        .agg(F.sum("value").alias("total"))
    )
    joined_df = KeyedTable.compute(totals_df, "key").join(skewed, how)
    plan = get_physical_plan(joined_df)
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" in plan
    assert_same_rows(joined_df, collect_rows(skewed.join(totals_df, "key", how)))


def test_large_table_filtered_to_batch_keys_is_broadcast(spark, skewed):
    batch_df = skewed.filter("key = '7'")
    with temporary_conf_defaults(spark, {BROADCAST_THRESHOLD_CONF: "1k"}):
        table = KeyedTable.compute(skewed.dropna().groupBy("key").count(), "key")
        joined_df = table.narrowed_to(batch_df).join(batch_df, "left")
        assert "SortMergeJoin" not in get_physical_plan(joined_df)
        assert_same_rows(joined_df, collect_rows(table.join(batch_df, "left")))


def test_small_table_is_broadcast_to_avoid_shuffle(skewed):
    table = KeyedTable.compute(skewed.dropna().groupBy("key").count(), "key")
    assert 400 * 32 < table.size_bytes < 400 * 40
    plan = get_physical_plan(table.join(skewed, "left"))
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan
