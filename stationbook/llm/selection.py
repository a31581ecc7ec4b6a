"""Sampling and bitmap-filtered joins that avoid a full shuffle of a wide table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationbook.functions.bits import shift_left, shift_right

# Maximum rows in the broadcast bitmap, regardless of the number of keys. Each row holds 64 bits.
BITMAP_ROWS = 1 << 18


def bounded_sample(
    df: DataFrame, max_rows: int, *keys: str, seed: int = 0, total: int | None = None
) -> DataFrame:
    """Sample at most ``max_rows`` rows deterministically by hashing their keys.

    Rows are prefiltered based on the row count ``total``, which is computed if omitted. Without the
    prefilter, every task would send its own ``max_rows`` rows to the final merge.
    """
    total = df.count() if total is None else total
    # Pseudorandom position of each row in [0, total).
    position = F.pmod(F.xxhash64(F.lit(seed), *keys), F.lit(max(total, 1)))
    return (
        df.filter(position < 2 * max_rows + 20).orderBy(position, *keys).limit(max_rows)
    )


def bitmap_inner_join(df: DataFrame, keys_df: DataFrame, join_key: str) -> DataFrame:
    """Inner join a large DataFrame to a smaller, materialized table of keys.

    A bitmap of the key hashes drops non-matching rows before the shuffle. With more keys than bits,
    the bitmap saturates and this degrades to a regular join.
    """
    return _filter_by_bitmap(df, keys_df, join_key, "semi").join(keys_df, join_key)


def bitmap_anti_join(df: DataFrame, keys_df: DataFrame, join_key: str) -> DataFrame:
    """Anti join against a materialized table. Rows that miss the bitmap are not shuffled."""
    unmatched_df, candidates_df = split_by_bitmap(df, keys_df, join_key)
    return unmatched_df.unionByName(
        candidates_df.join(keys_df.select(join_key), join_key, "anti")
    )


def split_by_bitmap(
    df: DataFrame, keys_df: DataFrame, join_key: str
) -> tuple[DataFrame, DataFrame]:
    """Split rows into definite non-matches and possible matches against a materialized table.

    Neither output is shuffled. Rows with the same key go to the same output.
    """
    return _filter_by_bitmap(df, keys_df, join_key, "anti"), _filter_by_bitmap(
        df, keys_df, join_key, "semi"
    )


def _filter_by_bitmap(
    df: DataFrame, keys_df: DataFrame, join_key: str, how: str
) -> DataFrame:
    word_idx, bit_mask = _bitmap_position(F.col(join_key))
    bitmap = keys_df.groupBy(word_idx.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    word_idx, bit_mask = _bitmap_position(F.col(join_key))
    is_set = (word_idx == bitmap["_word"]) & (bit_mask.bitwiseAND(bitmap["_bits"]) != 0)
    return df.join(F.broadcast(bitmap), is_set, how)


def _bitmap_position(key: Column) -> tuple[Column, Column]:
    key_hash = F.xxhash64(key.cast("bigint"))
    return F.pmod(shift_right(key_hash, F.lit(6)), BITMAP_ROWS), shift_left(
        F.lit(1), F.pmod(key_hash, 64)
    )
