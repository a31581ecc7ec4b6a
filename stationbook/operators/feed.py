"""Raw feed metrics: delivery counts, progress, version history and per-station health."""

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationbook.functions.dates import MASK_DAYS, day_block, day_mask, utc_day
from stationbook.operators.ordered import following, previous, scan_distinct, sum_before
from stationbook.operators.readings import is_valid_reading, to_observations
from stationbook.operators.skew import HotGroups

# Number of stored readings between ingestion progress milestones.
PROGRESS_INTERVAL = 100

# For limits up to this size, try a few top-k scans before falling back to numbering the whole feed.
_TOP_K_LIMIT = 10_000
_TOP_K_SCANS = 3


def count_deliveries(readings_df: DataFrame) -> DataFrame:
    """Return one row counting delivered, repeated, rejected, stored and overwritten readings."""
    per_reading_df = readings_df.groupBy("seq").agg(
        F.count("*").alias("deliveries"), F.first(is_valid_reading()).alias("valid")
    )
    per_block_df = (
        to_observations(readings_df)
        .groupBy("id", day_block(F.col("date"), MASK_DAYS).alias("block"))
        .agg(F.bit_count(day_mask(F.col("date"))).alias("days"))
    )
    totals_df = per_reading_df.unionByName(per_block_df, allowMissingColumns=True).agg(
        F.zeroifnull(F.sum("deliveries")).alias("delivered"),
        F.zeroifnull(F.sum(F.col("deliveries") - 1)).alias("repeated"),
        F.count_if(~F.col("valid")).alias("rejected"),
        F.count_if("valid").alias("stored"),
        F.zeroifnull(F.sum("days")).alias("station_days"),
    )
    return totals_df.withColumn("overwritten", F.col("stored") - F.col("station_days"))


def number_stored_readings(readings_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Assign a row number to each distinct valid reading, keeping ``seq`` and ``extra_cols``.

    ``record_count`` numbers the valid readings from 1 in arrival order, and ``rejected_so_far``
    counts the invalid ones that arrived earlier.
    """
    is_valid = F.col("valid")
    # Including the extra columns in the sort order lets the slice summaries reuse the same shuffle.
    counted_df = scan_distinct(
        readings_df.select("seq", *extra_cols, is_valid_reading().alias("valid")),
        HotGroups.find(readings_df, [], ["seq", *extra_cols]),
        stored_so_far=sum_before(is_valid.cast("int")),
        rejected_so_far=sum_before((~is_valid).cast("int")),
    )
    record_count = (F.col("stored_so_far") + 1).alias("record_count")
    return counted_df.filter(is_valid).select(
        record_count, "seq", *extra_cols, "rejected_so_far"
    )


def get_progress_milestones(
    readings_df: DataFrame, interval: int = PROGRESS_INTERVAL
) -> DataFrame:
    """Return the readings at which the stored count reaches a multiple of ``interval``."""
    numbered_df = number_stored_readings(readings_df, "received_at")
    return numbered_df.filter(F.col("record_count") % interval == 0)


def limit_by_valid_count(readings_df: DataFrame, max_records: int | None) -> DataFrame:
    """Return all readings up to and including the ``max_records``-th valid one to arrive.

    Invalid readings and duplicates do not count toward the limit. None and 0 mean no limit.
    """
    validate_max_records(max_records)
    last_seq = _find_nth_valid_seq(readings_df, max_records) if max_records else None
    return (
        readings_df
        if last_seq is None
        else readings_df.filter(F.col("seq") <= last_seq)
    )


def split_by_seq_range(readings_df: DataFrame, num_splits: int) -> list[DataFrame]:
    """Split the readings into consecutive, equal-width ``seq`` ranges."""
    min_seq, max_seq = readings_df.agg(
        F.zeroifnull(F.min("seq")), F.zeroifnull(F.max("seq"))
    ).first()
    starts = [
        min_seq + (max_seq - min_seq) * i // num_splits for i in range(num_splits)
    ]
    seq = F.col("seq")
    leading_dfs = [
        readings_df.filter((seq >= start) & (seq < end))
        for start, end in pairwise(starts)
    ]
    return [*leading_dfs, readings_df.filter(seq >= starts[-1])]


def validate_max_records(max_records: int | None) -> None:
    """Raise ``ValueError`` if ``max_records`` is negative."""
    if max_records is not None and max_records < 0:
        raise ValueError(f"max_records must not be negative, got {max_records}")


def _find_nth_valid_seq(readings_df: DataFrame, n: int) -> int | None:
    """Return the ``seq`` of the ``n``-th valid reading, or None if there are fewer than ``n``."""
    for _ in range(_TOP_K_SCANS if n <= _TOP_K_LIMIT else 0):
        # Fetch 2n rows to allow for duplicates. If that is not enough, resume after the last seq.
        candidates_df = (
            to_observations(readings_df).select("seq").orderBy("seq").limit(2 * n)
        )
        first_n_df = candidates_df.distinct().orderBy("seq").limit(n)
        num_found, last_seq = first_n_df.agg(F.count("*"), F.max("seq")).first()
        if num_found in (0, n):
            return last_seq
        readings_df = readings_df.filter(F.col("seq") > last_seq)
        n = n - num_found
    numbered_df = number_stored_readings(readings_df)
    return numbered_df.filter(F.col("record_count") == n).agg(F.max("seq")).first()[0]


def build_version_history(readings_df: DataFrame) -> DataFrame:
    """Return each valid reading as a version of its station-day, linked to adjacent versions."""
    valid_df = readings_df.filter(is_valid_reading()).select(
        "seq", "station_id", "date", "degrees"
    )
    # A valid date has only one string representation, so the raw string is safe to use as a key.
    versions_df = scan_distinct(
        valid_df,
        HotGroups.find(readings_df, ["station_id", "date"], ["seq"]),
        earlier=sum_before(F.lit(1)),
        previous_tmax=previous(F.col("degrees")),
        replaced_by=following(F.col("seq")),
    )
    return versions_df.select(
        "seq",
        F.col("station_id").alias("id"),
        F.col("date").try_cast("date").alias("date"),
        F.col("degrees").alias("tmax"),
        (F.col("earlier") + 1).alias("version"),
        "previous_tmax",
        "replaced_by",
    )


def compute_feed_health(readings_df: DataFrame) -> DataFrame:
    """Compute per-station received, rejected, overwritten and late counts and last arrival time.

    Readings without a station id are grouped under the empty string.
    """
    day = F.when(is_valid_reading(), F.col("date").try_cast("date"))
    parsed_df = readings_df.select("station_id", "seq", "received_at", day.alias("day"))
    delay_days = F.datediff(utc_day(F.col("received_at")), "day")
    per_block_df = (
        HotGroups.find(readings_df, ["station_id"], ["seq"])
        .distinct(parsed_df)
        .groupBy("station_id", day_block(F.col("day"), MASK_DAYS))
        .agg(
            F.count("*").alias("received"),
            F.count("day").alias("stored"),
            F.zeroifnull(F.bit_count(day_mask(F.col("day")))).alias("days"),
            F.count_if(delay_days > 0).alias("late"),
            F.max(delay_days).alias("max_delay"),
            F.max("received_at").alias("last_received_at"),
        )
    )
    return per_block_df.groupBy(
        F.ifnull("station_id", F.lit("")).alias("station_id")
    ).agg(
        F.sum("received").alias("received"),
        F.sum(F.col("received") - F.col("stored")).alias("rejected"),
        F.sum(F.col("stored") - F.col("days")).alias("overwritten"),
        F.sum("late").alias("late"),
        F.max("max_delay").alias("max_delay"),
        F.max("last_received_at").alias("last_received_at"),
    )
