"""Deduplicate redelivered readings, both within and across runs or batches.

To deduplicate across them, a job stores the ``seq`` values it has seen as ``block, mask`` rows, each
a bitmask of 64 consecutive values. Duplicates are detected no matter how late they arrive, no state
accumulates in memory, and each batch checks only the blocks it touches.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from stationbook.functions.bits import shift_left
from stationbook.operators.keyed_join import KeyedTable
from stationbook.operators.skew import HotGroups, compute_hot_group_threshold

SEQ_MASKS_SCHEMA = "block bigint, mask bigint"

_BLOCK_BITS = 6
# Maximum number of range predicates used for data skipping when scanning the seen blocks.
_NUM_RANGES = 32


def deduplicate_by_seq(df: DataFrame) -> DataFrame:
    """Keep one row per ``seq``. Each task drops all of its local duplicates before the shuffle."""
    return df.dropDuplicates(["seq"])


def merge_masks(masks: DataFrame) -> DataFrame:
    """Merge bitmasks into one row per block using bitwise OR."""
    return masks.groupBy("block").agg(F.bit_or("mask").alias("mask"))


@dataclass(frozen=True)
class Deliveries:
    """A batch of readings with the bitmasks and statistics of its ``seq`` values."""

    rows: DataFrame
    masks: KeyedTable
    # Upper bounds on the total and per-block row counts, then lower and upper bounds on seq.
    count: int
    most_in_block: int
    low: int
    high: int

    @classmethod
    def of(cls, df: DataFrame) -> Deliveries:
        """Compute the ``seq`` bitmasks and statistics of ``df`` in a single pass."""
        blocks = df.groupBy(_seq_block_index().alias("block")).agg(
            F.bit_or(_seq_bit_mask()).alias("mask"), F.count("*").alias("rows")
        )
        metrics = {
            "count": F.sum("rows"),
            "most_in_block": F.max("rows"),
            "low": F.shiftleft(F.min("block"), _BLOCK_BITS),
            "high": F.shiftleft(F.max("block"), _BLOCK_BITS) + ((1 << _BLOCK_BITS) - 1),
        }
        observation = Observation()
        observed = blocks.observe(
            observation, *(F.zeroifnull(v).alias(k) for k, v in metrics.items())
        )
        return cls(
            df, KeyedTable.compute(observed.drop("rows"), "block"), **observation.get
        )

    def without(self, seen_masks: DataFrame) -> Deliveries:
        """Exclude readings whose ``seq`` is already recorded in ``seen_masks``.

        For a small batch, ``seen_masks`` is never shuffled.
        """
        candidate_masks = seen_masks.filter(self._in_ranges()).withColumnRenamed(
            "mask", "known"
        )
        overlap = (
            self.masks.join(candidate_masks, "inner")
            .groupBy("block")
            .agg(F.bit_or(F.col("mask").bitwiseAND(F.col("known"))).alias("repeated"))
        )
        duplicate_masks = KeyedTable.compute(
            overlap.filter(F.col("repeated") != 0), "block"
        )
        if not duplicate_masks.size_bytes:
            return self
        unseen_bits = F.bitwise_not(F.zeroifnull("repeated"))
        joined = duplicate_masks.join(
            self.rows.withColumn("block", _seq_block_index()), "left"
        )
        masks = duplicate_masks.join(self.masks.rows, "left")
        masks = masks.select(
            "block", F.col("mask").bitwiseAND(unseen_bits).alias("mask")
        )
        return replace(
            self,
            rows=joined.filter(_seq_bit_mask().bitwiseAND(unseen_bits) != 0).select(
                *self.rows.columns
            ),
            masks=replace(self.masks, rows=masks.filter(F.col("mask") != 0)),
        )

    def thinned(self) -> DataFrame:
        """Deduplicate only the readings that have enough duplicates to overload a task.

        Other duplicates are kept, to be colocated by a shuffle that the caller needs anyway.
        """
        if self.most_in_block <= compute_hot_group_threshold(self.rows, self.count):
            return self.rows
        return HotGroups.find(self.rows, [], ["seq"], total=self.count).thinned(
            self.rows
        )

    def _in_ranges(self) -> Column:
        """Build a range predicate that matches this batch's blocks and skips most distant ones."""
        first_block = self.low >> _BLOCK_BITS
        last_block = self.high >> _BLOCK_BITS
        block = F.col("block")
        if last_block - first_block < self.count:
            return block.between(first_block, last_block)
        bucket = F.floor(
            (block - first_block) / ((last_block - first_block) // _NUM_RANGES + 1)
        )
        ranges = (
            self.masks.rows.groupBy(bucket).agg(F.min(block), F.max(block)).collect()
        )
        return reduce(
            or_, (block.between(low, high) for _, low, high in ranges), F.lit(False)
        )


def _seq_block_index() -> Column:
    return F.shiftright("seq", _BLOCK_BITS)


def _seq_bit_mask() -> Column:
    return shift_left(F.lit(1), F.pmod("seq", F.lit(1 << _BLOCK_BITS)))
