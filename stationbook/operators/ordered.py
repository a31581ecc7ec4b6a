"""Skew-aware window functions for groups of any size.

``scan`` is equivalent to a window partitioned by the keys, but runs per slice. Each slice of a hot
group is aggregated to a summary. These few summaries are combined into a carry per slice, holding
the other slices' contribution, which is then merged into the slice's local result. For example::

    hot_groups = HotGroups.find(df, keys=["log_partition"], order=["log_offset"])
    scan(df, hot_groups, earlier=sum_before(F.lit(1)), logged_before=previous(F.col("logged_at")))
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from stationbook.operators.skew import SLICE_COLUMN, HotGroups

# There is one carry row per slice. Above this limit, they are shuffled instead of broadcast.
MAX_BROADCAST_SLICES = 200_000


@dataclass(frozen=True)
class ScanStep:
    """A window function of ``value`` that can be computed slice by slice."""

    value: Column
    # The function over an ordered window, applied to both a slice's rows and the slice summaries.
    window: Callable[[Column, WindowSpec], Column]
    # Aggregates a slice to its summary, given the value and the sort key.
    summary: Callable[[Column, Column], Column]
    # Combines a row's local result within its slice with the carry for that slice.
    merge: Callable[[Column, Column], Column]


def sum_before(value: Column) -> ScanStep:
    """Sum ``value`` over the group's preceding rows, defaulting to 0 if there are none."""
    return ScanStep(
        value,
        window=lambda v, spec: F.zeroifnull(
            F.sum(v).over(_preceding_rows_window(spec))
        ),
        summary=lambda v, _: F.sum(v),
        merge=lambda local, carry: local + F.zeroifnull(carry),
    )


def group_sum(value: Column) -> ScanStep:
    """Sum ``value`` over the whole group."""
    unbounded_frame = (Window.unboundedPreceding, Window.unboundedFollowing)
    return ScanStep(
        value,
        window=lambda v, spec: F.sum(v).over(spec.rowsBetween(*unbounded_frame)),
        summary=lambda v, _: F.sum(v),
        merge=lambda local, carry: F.coalesce(carry, local),
    )


def least_before(value: Column) -> ScanStep:
    """Compute the minimum ``value`` over the group's preceding rows."""
    return ScanStep(
        value,
        window=lambda v, spec: F.min(v).over(_preceding_rows_window(spec)),
        summary=lambda v, _: F.min(v),
        merge=F.least,
    )


def greatest_before(value: Column) -> ScanStep:
    """Compute the maximum ``value`` over the group's preceding rows."""
    return ScanStep(
        value,
        window=lambda v, spec: F.max(v).over(_preceding_rows_window(spec)),
        summary=lambda v, _: F.max(v),
        merge=F.greatest,
    )


def previous(value: Column) -> ScanStep:
    """Get ``value`` from the group's previous row, like ``lag``. It must never be null."""
    return ScanStep(value, lambda v, spec: F.lag(v).over(spec), F.max_by, F.coalesce)


def following(value: Column) -> ScanStep:
    """Get ``value`` from the group's next row, like ``lead``. It must never be null."""
    return ScanStep(value, lambda v, spec: F.lead(v).over(spec), F.min_by, F.coalesce)


def scan(
    rows: DataFrame,
    hot_groups: HotGroups,
    subgroup_cols: Sequence[str] = (),
    /,
    **steps: ScanStep,
) -> DataFrame:
    """Add one column per step, within groups that ``subgroup_cols`` may split into a few subgroups.

    Rows with equal key and order columns must be exact duplicates. They are kept unless they are
    numerous enough to be hot on their own.
    """
    return _scan_salted(hot_groups.salted(rows), hot_groups, subgroup_cols, steps)


def scan_distinct(
    rows: DataFrame, hot_groups: HotGroups, /, **steps: ScanStep
) -> DataFrame:
    """Like ``scan``, but deduplicate the rows first."""
    return _scan_salted(hot_groups.distinct(rows), hot_groups, (), steps)


def _scan_salted(
    salted_df: DataFrame,
    hot_groups: HotGroups,
    subgroup_cols: Sequence[str],
    steps: dict[str, ScanStep],
) -> DataFrame:
    slice_window = hot_groups.window(*subgroup_cols)
    partial_df = salted_df.withColumns(
        {name: s.window(s.value, slice_window) for name, s in steps.items()}
    )
    if not hot_groups.cuts:
        return partial_df.drop(SLICE_COLUMN)

    keys = [*hot_groups.keys, *subgroup_cols]
    carry_df = _compute_slice_prefixes(salted_df, hot_groups, keys, steps)
    if hot_groups.max_slices <= MAX_BROADCAST_SLICES:
        carry_df = F.broadcast(carry_df)
    join_condition = [
        F.col(c).eqNullSafe(F.col(f"_carry.{c}")) for c in (*keys, SLICE_COLUMN)
    ]
    merged_cols = {
        name: s.merge(F.col(name), F.col(f"_carry.{name}")) for name, s in steps.items()
    }
    return (
        partial_df.join(carry_df, join_condition, "left")
        .withColumns(merged_cols)
        .drop(SLICE_COLUMN, "_carry")
    )


def _compute_slice_prefixes(
    salted_df: DataFrame,
    hot_groups: HotGroups,
    keys: list[str],
    steps: dict[str, ScanStep],
) -> DataFrame:
    sort_key = (
        F.col(hot_groups.order[0])
        if len(hot_groups.order) == 1
        else F.struct(*hot_groups.order)
    )
    summaries_df = (
        salted_df.filter(hot_groups.is_member())
        .groupBy(*keys, SLICE_COLUMN)
        .agg(
            *(
                step.summary(step.value, sort_key).alias(name)
                for name, step in steps.items()
            )
        )
    )
    group_window = Window.partitionBy(*keys or [F.lit(0)]).orderBy(SLICE_COLUMN)
    carry_cols = (
        step.window(F.col(name), group_window).alias(name)
        for name, step in steps.items()
    )
    return summaries_df.select(
        F.struct(*keys, SLICE_COLUMN, *carry_cols).alias("_carry")
    )


def _preceding_rows_window(spec: WindowSpec) -> WindowSpec:
    return spec.rowsBetween(Window.unboundedPreceding, -1)
