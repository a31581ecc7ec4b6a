"""Mitigate data skew by detecting and salting groups that are too large for one task.

A single station, station-day or even duplicated reading can make up a third of a feed. Aggregations
handle this through partial aggregation before the shuffle, but a window, sort or join would send
the whole group to one task.

These hot groups are detected by sampling and then salted. Windows need adjacent rows to stay
together, so the salt is not random: it indexes contiguous slices of the group in window order.
Other groups are not split, and without hot groups the regular query plan is used.

Sampling affects only how work is distributed, never the results.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
import pandas as pd
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from stationbook.session import checkpoint_dataframe

SLICE_COLUMN = "_slice"

# Session config key and default for the row count up to which a group is never worth splitting.
MIN_HOT_ROWS_CONF = "spark.stationbook.minHotRows"
_DEFAULT_MIN_HOT_ROWS = 20_000

# A group is hot if it exceeds one task's share of the rows. Capping the number of shares limits
# the sample to two million rows, which also bounds the number of hot groups and slice boundaries.
_MIN_SHARES, _MAX_SHARES = 8, 8192
_SAMPLES_PER_SHARE = 256
_SLICES_PER_SHARE = 8


@dataclass(frozen=True)
class HotGroups:
    """The hot groups for ``keys`` and the boundaries that split them along ``order``."""

    keys: tuple[str, ...]
    order: tuple[str, ...]
    # Hashes of the hot keys. At worst, a collision salts a group unnecessarily.
    groups: tuple[int, ...] = ()
    # Lower bounds of the slices on the first order column, which must be numeric.
    cuts: tuple[float, ...] = ()
    # Hashes of the key and order columns for rows with enough duplicates to cause skew on their own.
    copies: tuple[int, ...] = ()

    @classmethod
    def find(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str] = (),
        total: int | None = None,
    ) -> HotGroups:
        """Detect hot groups by sampling ``df``, which should be a plain scan.

        The rows are counted unless ``total`` is given. With no ``keys``, all rows form one group.
        If ``order`` is given, rows with equal key and order values must be exact duplicates.
        """
        keys, order = tuple(keys), tuple(order)
        total = df.count() if total is None else total
        threshold = compute_hot_group_threshold(df, total)
        if total <= threshold:
            return cls(keys, order)

        sample_threshold = min(threshold, _SAMPLES_PER_SHARE)
        hashes = _hash(keys).alias("_group"), _hash(keys + order).alias("_identity")
        sampled = df.sample(sample_threshold / threshold, seed=0).select(
            *hashes, *order[:1]
        )
        sample = sampled.toArrow().to_pandas()
        if not order:
            return cls(
                keys, order, _find_frequent_values(sample["_group"], sample_threshold)
            )

        duplicate_hashes = _find_frequent_values(sample["_identity"], sample_threshold)
        sample = sample[~sample["_identity"].isin(duplicate_hashes)]
        group_hashes = _find_frequent_values(sample["_group"], sample_threshold)
        order_values = np.sort(
            sample.loc[sample["_group"].isin(group_hashes), order[0]].astype(float)
        )
        boundaries = np.unique(
            order_values[:: math.ceil(sample_threshold / _SLICES_PER_SHARE)]
        )
        return cls(
            keys,
            order,
            group_hashes,
            tuple(boundaries[np.isfinite(boundaries)].tolist()),
            duplicate_hashes,
        )

    def subdivided(self, df: DataFrame, *extra_keys: str) -> HotGroups:
        """Find the groups that stay hot with ``extra_keys`` added. Skip the scan if none were hot."""
        keys = self.keys + extra_keys
        return (
            self.find(df, keys, self.order)
            if self.any_found
            else HotGroups(keys, self.order)
        )

    @property
    def any_found(self) -> bool:
        """Whether any hot groups or heavily duplicated rows were detected."""
        return bool(self.groups or self.copies)

    @property
    def max_slices(self) -> int:
        """Upper bound on the total number of slices across all hot groups."""
        return len(self.groups) * (len(self.cuts) + 1)

    def is_member(self) -> Column:
        """Return whether a row belongs to a hot group."""
        return _hash(self.keys).isin(*self.groups)

    def pinned(self, df: DataFrame) -> DataFrame:
        """Checkpoint an expensive DataFrame if skew handling will read it more than once."""
        return checkpoint_dataframe(df) if self.any_found else df

    def thinned(self, df: DataFrame) -> DataFrame:
        """Deduplicate only the heavily duplicated rows, which cannot be split across slices."""
        if not self.copies:
            return df
        dedup_keys = self.keys + self.order
        is_hot = _hash(dedup_keys).isin(*self.copies)
        return df.where(~is_hot).union(
            df.where(is_hot).dropDuplicates(list(dedup_keys))
        )

    def salted(self, df: DataFrame) -> DataFrame:
        """Apply ``thinned`` and add ``SLICE_COLUMN``, a salt that is non-decreasing in group order."""
        df = self.thinned(df)
        if not self.cuts:
            return df.withColumn(SLICE_COLUMN, F.lit(0))
        splits = [-math.inf, *self.cuts, math.inf]
        bucketed = Bucketizer(
            splits=splits, inputCol=self.order[0], outputCol=SLICE_COLUMN
        ).transform(df)
        salt = F.when(self.is_member(), F.col(SLICE_COLUMN).cast("int")).otherwise(0)
        return bucketed.withColumn(SLICE_COLUMN, salt)

    def window(self, *extra_keys: str) -> WindowSpec:
        """Return an ordered window partitioned by the group keys, ``extra_keys`` and slice."""
        return Window.partitionBy(*self.keys, *extra_keys, SLICE_COLUMN).orderBy(
            *self.order
        )

    def distinct(self, df: DataFrame) -> DataFrame:
        """Salt and deduplicate ``df``, leaving it partitioned and sorted for a later ``window``."""
        matches_previous = (
            F.equal_null(F.lag(c).over(self.window()), c) for c in self.order
        )
        flagged = self.salted(df).withColumn("_is_copy", reduce(and_, matches_previous))
        return flagged.where(~F.col("_is_copy")).drop("_is_copy")


def compute_hot_group_threshold(df: DataFrame, total: int) -> int:
    """Return the row count above which a group is hot, given ``total`` input rows."""
    conf = df.sparkSession.conf
    num_partitions = conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
        conf.get("spark.sql.shuffle.partitions"),
    )
    num_shares = min(max(int(num_partitions), _MIN_SHARES), _MAX_SHARES)
    return max(
        total // num_shares,
        int(conf.get(MIN_HOT_ROWS_CONF, str(_DEFAULT_MIN_HOT_ROWS))),
    )


def _find_frequent_values(values: pd.Series, threshold: int) -> tuple[int, ...]:
    counts = values.value_counts()
    return tuple(counts[counts > threshold].index.tolist())


def _hash(columns: Sequence[str]) -> Column:
    return F.xxhash64(*columns) if columns else F.lit(0)
