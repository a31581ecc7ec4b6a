"""Per-station time series operations: gaps, record highs and rolling statistics.

A station has one row per day, so a block of consecutive days has a bounded size. Row-level windows
are partitioned by these blocks, regardless of how long the history is. Only each block's reduced
output is compared across a station's blocks.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from stationbook.functions.bits import highest_bit, shift_left
from stationbook.functions.dates import MASK_DAYS, day_block, day_mask
from stationbook.functions.validity import is_finite, is_not_missing
from stationbook.schemas import STATION_KEY


def find_gaps(stations: DataFrame) -> DataFrame:
    """Return the ranges of missing dates between each station's stored days.

    Days are aggregated into bitmasks before the shuffle, making it up to 64 times smaller.
    A gap ends just before each run of set bits. It starts after the nearest lower set bit or, if
    there is none, after the last stored day in the station's previous block.
    """
    date = F.col("date")
    masks = stations.groupBy("id", day_block(date, MASK_DAYS).alias("block")).agg(
        day_mask(date).alias("mask"), F.unix_date(F.max(date)).alias("last_day")
    )
    day_before_block = F.lag("last_day").over(Window.partitionBy("id").orderBy("block"))

    mask, bit = F.col("mask"), F.col("bit")
    block_start = F.col("block") * MASK_DAYS
    run_starts = mask.bitwiseAND(F.bitwise_not(F.shiftleft(mask, 1)))
    lower_bits = F.nullifzero(
        mask.bitwiseAND(F.bitwise_not(shift_left(F.lit(-1), bit)))
    )
    previous_stored_day = F.coalesce(
        block_start + highest_bit(lower_bits), "day_before_block"
    )
    return (
        masks.withColumn("day_before_block", day_before_block)
        .withColumn("bit", F.explode(F.sequence(F.lit(0), F.lit(MASK_DAYS - 1))))
        .filter(F.getbit(run_starts, bit) == 1)
        .select(
            "id",
            (previous_stored_day + 1).alias("first"),
            (block_start + bit - 1).alias("last"),
        )
        .filter(F.col("first") <= F.col("last"))
        .select(
            "id",
            F.date_from_unix_date("first").alias("gap_start"),
            F.date_from_unix_date("last").alias("gap_end"),
            (F.col("last") - F.col("first") + 1).alias("missing_days"),
        )
    )


def find_record_highs(stations: DataFrame) -> DataFrame:
    """Return the days on which a station set a new record high.

    Candidates are filtered per block first, since an all-time record is also a record in its block.
    """
    measured = stations.filter(is_not_missing(F.col("tmax"))).select(
        *STATION_KEY, "tmax"
    )
    candidates = _filter_record_highs(measured, F.col("id"), day_block(F.col("date")))
    station_window = Window.partitionBy("id").orderBy("date")
    return _filter_record_highs(candidates, F.col("id")).select(
        "*",
        F.lag("tmax").over(station_window).alias("previous_tmax"),
        F.lag("date").over(station_window).alias("previous_date"),
    )


def compute_rolling_statistics(stations: DataFrame, days: int = 7) -> DataFrame:
    """Compute the count, average and maximum of non-missing highs over the trailing ``days`` days."""
    if days < 1:
        raise ValueError(f"a window spans at least one day, got {days}")
    tmax = F.col("tmax")
    measured = stations.select(
        *STATION_KEY, F.when(is_not_missing(tmax), tmax).alias("tmax")
    )
    rolling_window = _block_window().rangeBetween(1 - days, Window.currentRow)
    return _with_lookback_columns(
        measured,
        days - 1,
        measured=F.count(tmax).over(rolling_window),
        avg_temp=F.avg(tmax).over(rolling_window),
        max_temp=F.max(tmax).over(rolling_window),
    ).drop("tmax")


def interpolate_gaps(stations: DataFrame, max_gap: int = 7) -> DataFrame:
    """Return each station's finite highs, linearly interpolating gaps of up to ``max_gap`` days.

    Interpolated rows are flagged as ``filled``. Longer gaps are not filled, and no values are
    extrapolated before a station's first measurement or after its last.
    """
    if max_gap < 0:
        raise ValueError(f"max_gap must not be negative, got {max_gap}")
    measured = stations.filter(is_finite(F.col("tmax"))).select(*STATION_KEY, "tmax")
    days_since_previous = F.datediff("date", F.lag("date").over(_block_window()))
    with_previous = _with_lookback_columns(
        measured,
        max_gap + 1,
        days=F.when(days_since_previous <= max_gap + 1, days_since_previous).otherwise(
            1
        ),
        last_tmax=F.lag("tmax").over(_block_window()),
    )
    days_back, tmax = F.col("back"), F.col("tmax")
    weight = days_back / F.col("days")
    interpolated = F.col("last_tmax") * weight + tmax * (1 - weight)
    return with_previous.withColumn(
        "back", F.explode(F.sequence(F.col("days") - 1, F.lit(0)))
    ).select(
        "id",
        F.date_sub("date", days_back).alias("date"),
        F.when(days_back > 0, interpolated).otherwise(tmax).alias("tmax"),
        (days_back > 0).alias("filled"),
    )


def with_previous_day(stations: DataFrame) -> DataFrame:
    """Add ``last_tmax`` and ``last_tmin`` from the previous day, dropping rows if it is not stored."""
    lag_columns = {
        f"last_{c}": F.lag(c).over(_block_window()) for c in ("date", "tmax", "tmin")
    }
    with_previous = _with_lookback_columns(stations, 1, **lag_columns)
    return with_previous.filter(F.datediff("date", "last_date") == 1).drop("last_date")


def _with_lookback_columns(
    rows: DataFrame, lookback_days: int, /, **columns: Column
) -> DataFrame:
    """Add columns over ``_block_window`` that look back at most ``lookback_days`` days.

    The trailing days of each block are replicated into the next so that its windows include them.
    """
    source_block = day_block(F.col("date"))
    target_blocks = F.sequence(
        source_block, day_block(F.date_add("date", lookback_days))
    )
    return (
        rows.select(
            "*",
            F.unix_date("date").alias("_day"),
            F.explode(target_blocks).alias("_block"),
        )
        .withColumns(columns)
        .filter(F.col("_block") == source_block)
        .drop("_day", "_block")
    )


def _block_window() -> WindowSpec:
    return Window.partitionBy("id", "_block").orderBy("_day")


def _filter_record_highs(rows: DataFrame, *partition_cols: Column) -> DataFrame:
    preceding_window = (
        Window.partitionBy(*partition_cols)
        .orderBy("date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    with_previous_max = rows.withColumn("best", F.max("tmax").over(preceding_window))
    return with_previous_max.filter(
        F.isnull("best") | (F.col("tmax") > F.col("best"))
    ).drop("best")
