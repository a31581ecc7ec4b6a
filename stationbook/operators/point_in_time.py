"""Point-in-time lookup of a station's maximum temperature as of each request.

A running maximum is not enough because a correction can lower the maximum, and joining each
request to every reading of its station is quadratic. This module uses a segment tree instead:

1. Assign each of a station's requests a slot number, starting at 1 for the most recent.
2. Compute the range of slots for which each version of a station-day is visible.
3. Split each range into aligned blocks of 1, 2, 4, ... slots and take the maximum per block.
   For example, slots 3 to 9 become blocks 3, 4-7 and 8-9.
4. For each request, take the maximum over the blocks that contain its slot, one per block size.
   For example, slot 5 reads blocks 5, 4-5 and 4-7.

The cost is O(n log r) for n input rows and r requests.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationbook.functions.bits import highest_bit, shift_right
from stationbook.functions.validity import is_valid_station_id
from stationbook.operators.ordered import greatest_before, scan, sum_before
from stationbook.operators.readings import is_valid_reading
from stationbook.operators.skew import HotGroups

_BLOCK_KEY = ["station_id", "level", "block"]
_TICK_FRACTIONS = 1024
_LAST_RANK = 2**63 - 1


def get_point_in_time_maxima(
    requests: DataFrame,
    stations: DataFrame,
    readings: DataFrame,
    levels_per_join: int = 16,
) -> DataFrame:
    """Return ``request_id, station_id, max_temp`` as of each request's timestamp.

    The maximum covers ``stations`` and the readings received by that time. Each block is joined
    to at most ``2 ** levels_per_join`` rows.
    """
    request_count, mean_time = requests.agg(
        F.count("*"), F.avg(F.unix_micros("requested_at"))
    ).first()
    num_levels = max(request_count.bit_length(), 1)
    reading_count = readings.count()
    origin = round(mean_time or 0)
    slots, arrivals, hot_stations = _assign_request_slots(
        requests, readings, origin, request_count + reading_count
    )
    baseline = _build_baseline_versions(stations, every_slot=(1 << num_levels) - 1)

    # A station-day can only be hot if its station is, so the second sample can usually be skipped.
    hot_days = HotGroups(("station_id", "date"), ("rank", "is_stored"))
    if hot_stations.any_found:
        hot_days = HotGroups.find(
            _with_version_rank(readings), hot_days.keys, hot_days.order, reading_count
        )
    updates = hot_days.pinned(_with_version_rank(arrivals).select(*baseline.columns))
    ranges = _compute_visibility_ranges(updates.union(baseline), hot_days)
    return _compute_slot_maxima(
        slots, _compute_block_maxima(ranges), num_levels, levels_per_join
    )


def _assign_request_slots(
    requests: DataFrame, readings: DataFrame, origin: int, total_rows: int
) -> tuple[DataFrame, DataFrame, HotGroups]:
    """Return the requests with ``slot``, the readings with ``last_slot``, and the hot stations.

    Only valid readings received by the time of at least one request are kept. A reading is
    available to slots 1 through ``last_slot``.
    """
    request_events = _with_timeline_position(
        requests, "requested_at", "request_id", origin, is_request=True
    )
    reading_events = _with_timeline_position(
        readings, "received_at", "seq", origin, is_request=False
    )
    timeline = request_events.unionByName(reading_events, allowMissingColumns=True)
    hot_stations = HotGroups.find(
        timeline, ["station_id"], ["place", "tick", "number"], total_rows
    )

    slots = scan(request_events, hot_stations, newer=sum_before(F.lit(1))).select(
        F.col("number").alias("request_id"),
        "station_id",
        (F.col("newer") + 1).alias("slot"),
    )
    is_request = F.col("is_request")
    with_last_slot = scan(
        timeline.filter(is_request | is_valid_reading()),
        hot_stations,
        last_slot=sum_before(is_request.cast("int")),
    )
    arrivals = with_last_slot.filter(~is_request & (F.col("last_slot") > 0))
    return slots, arrivals.withColumnRenamed("number", "seq"), hot_stations


def _with_timeline_position(
    df: DataFrame, time_col: str, key_col: str, origin: int, is_request: bool
) -> DataFrame:
    """Add ``tick``, a reverse-chronological sort key that puts requests before readings on ties.

    Any number of rows may share a tick, so ``place`` adds a hash-based fraction that lets them be
    split across slices. Measuring time from a nearby ``origin`` leaves enough double precision
    for that fraction.
    """
    tick = (origin - F.unix_micros(time_col)) * 2 + (0 if is_request else 1)
    position = tick + F.pmod(F.xxhash64(key_col), _TICK_FRACTIONS) / _TICK_FRACTIONS
    events = df.withColumns(
        {"is_request": F.lit(is_request), "tick": tick, "place": position}
    )
    return events.withColumnRenamed(key_col, "number").drop(time_col)


def _with_version_rank(readings: DataFrame) -> DataFrame:
    """Add ``rank``, which orders a station-day's versions by precedence, highest ``seq`` first."""
    return readings.withColumns(
        {"rank": F.bitwise_not("seq"), "is_stored": F.lit(False)}
    )


def _build_baseline_versions(stations: DataFrame, every_slot: int) -> DataFrame:
    """Convert stored rows to versions that are available to all slots and rank after any reading."""
    return stations.filter(
        is_valid_station_id(F.col("id")) & F.isnotnull("tmax")
    ).select(
        F.col("id").alias("station_id"),
        F.col("date").cast("string").alias("date"),
        F.col("tmax").alias("degrees"),
        F.lit(every_slot).cast("bigint").alias("last_slot"),
        F.lit(_LAST_RANK).alias("rank"),
        F.lit(True).alias("is_stored"),
    )


def _compute_visibility_ranges(versions: DataFrame, hot_days: HotGroups) -> DataFrame:
    """Return the maximum ``degrees`` per station and visible slot range ``[start, end)``.

    A version is superseded in every slot where a higher-precedence version is also available.
    """
    start = F.zeroifnull("hidden_through") + 1
    end = F.col("last_slot") + 1
    return (
        scan(versions, hot_days, hidden_through=greatest_before(F.col("last_slot")))
        .filter(start < end)
        .groupBy("station_id", start.alias("start"), end.alias("end"))
        .agg(F.max("degrees").alias("degrees"))
    )


def _compute_block_maxima(ranges: DataFrame) -> DataFrame:
    """Split the ranges into aligned blocks and return the maximum per block.

    Block ``b`` of a level starts at slot ``b * 2 ** level``. Of a level's blocks that fit within
    a range, only the first and last can lack a sibling. The rest are covered by the next level.
    """
    start, end = F.col("start"), F.col("end")
    first_block = _block_index(start - 1) + 1
    last_block = _block_index(end) - 1
    unpaired = F.array(
        F.when(first_block % 2 == 1, first_block),
        F.when(last_block % 2 == 0, last_block),
    )
    return (
        ranges.withColumn(
            "level", F.explode(F.sequence(F.lit(0), highest_bit(end - start)))
        )
        .filter(first_block <= last_block)
        .withColumn("block", F.explode(unpaired))
        .filter(F.isnotnull("block"))
        .groupBy(*_BLOCK_KEY)
        .agg(F.max("degrees").alias("max_temp"))
    )


def _compute_slot_maxima(
    slots: DataFrame, blocks: DataFrame, num_levels: int, levels_per_join: int
) -> DataFrame:
    """Return the maximum over the blocks that contain each request's slot.

    A large block covers many of a hot station's requests and would be a skewed join key. To avoid
    this, maxima are propagated down ``levels_per_join`` levels at a time, joining only the first
    slot of each block on behalf of the whole block.
    """

    def lookup_maxima(
        query_slots: DataFrame, block_maxima: DataFrame, min_level: int
    ) -> DataFrame:
        max_level = F.least(
            highest_bit(F.col("slot")), F.lit(min_level + levels_per_join)
        )
        return (
            query_slots.withColumn(
                "level", F.explode(F.sequence(F.lit(min_level), max_level))
            )
            .withColumn("block", _block_index(F.col("slot")))
            .join(block_maxima, _BLOCK_KEY, "left")
            .groupBy(*query_slots.columns)
            .agg(F.max("max_temp").alias("max_temp"))
        )

    block_maxima = blocks
    for level in reversed(range(levels_per_join, num_levels, levels_per_join)):
        is_block_start = F.col("slot") % (1 << level) == 0
        propagated = (
            lookup_maxima(slots.filter(is_block_start), block_maxima, level)
            .withColumn("level", F.lit(level))
            .withColumn("block", _block_index(F.col("slot")))
        )
        block_maxima = blocks.union(propagated.select(*blocks.columns))
    return lookup_maxima(slots, block_maxima, 0).drop("slot")


def _block_index(slot: Column) -> Column:
    return shift_right(slot, F.col("level"))
