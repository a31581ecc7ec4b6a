"""Skew-aware joins between a large DataFrame and a lookup table with one row per key."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from stationbook.operators.skew import HotGroups
from stationbook.session import get_broadcast_threshold, checkpoint_dataframe

# A row takes one word per field, one for the null bitmap and one of padding, plus the key string.
_WORD_BYTES = 8


@dataclass(frozen=True)
class KeyedTable:
    """A materialised lookup table with one row per ``key`` and fixed-width non-key columns.

    These tables grow with the number of stations, so their size is checked before broadcasting.
    """

    rows: DataFrame
    key: str
    size_bytes: int

    @classmethod
    def compute(cls, df: DataFrame, key: str) -> KeyedTable:
        """Checkpoint ``df`` and estimate its size, so that it can be reused across joins."""
        fixed_bytes = _WORD_BYTES * (len(df.columns) + 2)
        total_bytes = F.sum(F.octet_length(F.col(key).cast("string")) + fixed_bytes)
        observation = Observation()
        checkpointed_df = checkpoint_dataframe(
            df.observe(observation, F.zeroifnull(total_bytes).alias("bytes"))
        )
        return cls(checkpointed_df, key, observation.get["bytes"])

    def narrowed_to(self, batch_df: DataFrame) -> KeyedTable:
        """Filter the table to the keys in a micro-batch, unless it is small enough to broadcast.

        A small batch then costs a scan of the table instead of a shuffle.
        """
        if self._is_small():
            return self
        batch_keys = KeyedTable.compute(batch_df.select(self.key).distinct(), self.key)
        return KeyedTable.compute(batch_keys.join(self.rows, "semi"), self.key)

    def join(self, df: DataFrame, how: str) -> DataFrame:
        """Join ``df``, as the left side, to this table on the shared key column.

        A small table is broadcast to avoid shuffling ``df``. For a large table, only the rows for
        hot keys (a few thousand at most) are broadcast, and the remaining keys use a shuffle join.
        """
        if self._is_small():
            return df.join(F.broadcast(self.rows), self.key, how)
        is_hot = HotGroups.find(df, [self.key]).is_member()
        hot_joined_df = df.filter(is_hot).join(
            F.broadcast(self.rows.filter(is_hot)), self.key, how
        )
        return df.filter(~is_hot).join(self.rows, self.key, how).union(hot_joined_df)

    def _is_small(self) -> bool:
        return self.size_bytes <= get_broadcast_threshold(self.rows.sparkSession)
